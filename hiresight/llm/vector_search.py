"""Nearest neighbours by inner product with vantage-point trees.

Vectors are dealt into shards and every shard holds a tree of its own. Inner products become
distances once each vector is given one more component that lifts it to a common length. A
subtree is passed over when the triangle inequality, tightened by a factor, says that it holds
nothing near enough; with the factor 1 the search is exact. A larger factor can miss neighbours,
above all among equal vectors, where a border between subtrees is as far away as the vectors
themselves. Queries walk a tree together, so each step is one matrix product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8_192
QUERY_ROWS = 8_192
LEAF = 128
#: Further candidates that are ranked again by their exact product.
SPARE = 12
FOUND = "query_id long, vec_id long, score double"


class VantageTree:
    """A tree over the rows of ``vectors``; ``longest`` is at least the longest row's length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        lift = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        self.lifted = np.hstack([vectors, lift[:, None]])
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        point = self.lifted[rows[len(rows) // 2]]
        apart = np.sqrt(((self.lifted[rows] - point) ** 2).sum(1))
        # Halves by rank, so that any number of equal vectors still divides.
        order = np.argsort(apart, kind="stable")
        half = len(rows) // 2
        return point, apart[order[half]], self._build(rows[order[:half]]), self._build(rows[order[half:]])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float):
        """For each query, row numbers and exact products of its ``k`` best rows but its own."""
        keep = k + SPARE
        self.queries, self.query_ids, self.factor = queries, query_ids, factor
        self.square = (queries**2).sum(1) + self.longest**2
        self.score = np.full((len(queries), keep), -np.inf)
        self.row = np.full((len(queries), keep), -1)
        self._visit(self.root, np.arange(len(queries)))
        exact = (self.vectors[self.row] * queries[:, None]).sum(2)
        exact[self.row < 0] = -np.inf
        order = np.lexsort((self.ids[self.row], -exact))[:, :k]
        return np.take_along_axis(self.row, order, 1), np.take_along_axis(exact, order, 1)

    def _visit(self, node, active: np.ndarray) -> None:
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            self._scan(node, active)
            return
        point, border, inner, outer = node
        product = self.queries[active] @ point[:-1]
        apart = np.sqrt(np.maximum(self.square[active] - 2 * product, 0))
        inside = apart < border
        self._visit(inner, active[inside])
        self._visit(outer, active[~inside])
        # The other side can hold nothing nearer than the way to the border.
        # Squares are differences of large numbers, so a small distance is known only roughly.
        rough = 1e-11 * (1 + self.square[active])
        worst = np.sqrt(np.maximum(self.square[active] - 2 * self.score[active, -1], 0) + rough) + np.sqrt(rough)
        near = np.abs(apart - border) * self.factor <= worst
        self._visit(outer, active[inside & near])
        self._visit(inner, active[~inside & near])

    def _scan(self, rows: np.ndarray, active: np.ndarray) -> None:
        # Rounded, so that equal vectors tie whatever the order of summation.
        found = np.round(self.queries[active] @ self.vectors[rows].T, 12)
        found[self.query_ids[active][:, None] == self.ids[rows]] = -np.inf
        better = found.max(1) >= self.score[active, -1]
        active, found = active[better], found[better]
        score = np.hstack([self.score[active], found])
        row = np.hstack([self.row[active], np.broadcast_to(rows, found.shape)])
        row[score == -np.inf] = -1
        order = np.lexsort((self.ids[row], -score))[:, : self.score.shape[1]]
        self.score[active] = np.take_along_axis(score, order, 1)
        self.row[active] = np.take_along_axis(row, order, 1)


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    factor: float = 1.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query.

    Both tables have the columns ``id_col`` and ``vector_col``. A vector is no neighbour of a
    query with its own id. Ties go to the smaller id. Vectors that are null, zero, or hold a
    null or non-finite component take no part, and only vectors of equal length are compared.
    Shards and blocks of queries have a fixed size; each pair of them is one task's work.
    """
    stored_rows, asked = (_usable(table, id_col, vector_col) for table in (vectors, queries))
    total, longest = stored_rows.agg(
        F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x * x))
    ).first()
    shards, blocks = (max(1, -(-n // size)) for n, size in ((total, SHARD_ROWS), (asked.count(), QUERY_ROWS)))
    longest = float(np.sqrt(longest or 0.0)) * (1 + 1e-12)

    def dealt(rows: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        placed = rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_n)))
        every = F.sequence(F.lit(0).cast("long"), F.lit(other_n - 1).cast("long"))
        placed = placed.withColumn(other, F.explode(every))
        return placed.groupBy(F.size("vector").alias("length"), F.col("shard"), F.col("block"))

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        if not len(rows) or not len(wanted):
            return pa.Table.from_arrays([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        ids, query_ids = rows["id"].to_numpy(), wanted["id"].to_numpy()
        tree = VantageTree(ids, _matrix(rows), longest)
        row, score = tree.search(query_ids, _matrix(wanted), k, factor)
        found = score > -np.inf
        of = np.repeat(query_ids, found.sum(1))
        return pa.Table.from_arrays([pa.array(of), pa.array(ids[row[found]]), pa.array(score[found])], names)

    names = [column.split()[0] for column in FOUND.split(", ")]
    groups = dealt(stored_rows, "shard", shards, "block", blocks)
    found = groups.cogroup(dealt(asked, "block", blocks, "shard", shards)).applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _usable(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where("id is not null and vector is not null").where(~bad & F.exists("vector", lambda x: x != 0))


def _matrix(rows: pa.Table) -> np.ndarray:
    return np.concatenate([chunk.flatten().to_numpy() for chunk in rows["vector"].chunks]).reshape(len(rows), -1)
