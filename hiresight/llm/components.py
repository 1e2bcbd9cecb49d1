"""Connected components of an undirected graph kept in a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``: the smallest node it can reach.

    Alternates two steps until nothing changes: every node hangs its larger neighbours on its
    smallest one, then every node hangs itself and its smaller neighbours there. Edges stay
    linear in number and the rounds grow with the logarithm of the graph. Each round is
    written to the shared folder, so a lost executor costs one round. Nodes are longs; nulls
    and loops are ignored.
    """
    pairs, before = stored(_larger_first(edges.select("a", "b")), "links"), None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _larger_first(_hang(both, _least(both)).where("moved > a").select(F.col("moved").alias("a"), "b"))
        least = _least(large)
        hung = _hang(large, least).select(F.col("moved").alias("a"), "b")
        pairs = stored(_larger_first(hung.unionByName(least.select("a", F.col("least").alias("b")))), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _larger_first(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def _hang(edges: DataFrame, least: DataFrame) -> DataFrame:
    """``a, moved, b``: each neighbour ``moved`` of ``a`` with the smallest one, ``b``.

    The smallest is joined back rather than gathered with the others in one row. The join is on
    the flipped bits of ``a``: the smallest ones lie dealt out by ``a`` itself, and only when
    both sides are shuffled for the join can Spark split a node that very many others hang on.
    """
    keyed = least.select(F.bitwise_not("a").alias("key"), "least")
    return edges.join(keyed, F.bitwise_not(edges["a"]) == keyed["key"]).select(
        "a", F.col("b").alias("moved"), F.col("least").alias("b")
    )


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 and links ``left[i]``-``right[i]``, the smallest node each can reach."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        after = root.copy()
        np.minimum.at(after, root[left], low)
        np.minimum.at(after, root[right], low)
        after = after[after]
        if (after == root).all():
            break
        root = after
    return root
