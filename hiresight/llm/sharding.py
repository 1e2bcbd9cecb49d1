"""Sharding by weighted rendezvous hashing of stable record keys.

Every shard draws a score from the key and its own number, and the highest score wins. The
winner depends on nothing but the key and the shards, so a further shard takes records only
into itself and moves none between the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiresight.llm.tables import uniform

BLOCKS = 1024


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key``; a shard's share of keys follows its weight.

    Ties go to the lower shard. All null keys count as one key.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    shards = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(float(w)).alias("w")) for n, w in enumerate(weights)])

    def score(shard: Column) -> Column:
        drawn = -shard["w"] / F.log(uniform(key, shard["n"]))
        return F.struct(drawn.alias("score"), (-shard["n"]).alias("n"))

    return -F.array_max(F.transform(shards, score))["n"]


def shard_records(
    docs: DataFrame,
    weights: Sequence[float],
    grown_by: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every row: ``doc_id, size, text_crc32, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 16, ``slot`` numbers a shard's rows from 0 without
    gaps, and ``grown_shard`` is the place once a shard of weight ``grown_by`` joins. A null
    text has no bytes; repeated rows each get a slot; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    key = F.col("doc_id")
    placed = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).select(
        "*",
        rendezvous(key, weights).alias("shard"),
        rendezvous(key, [*weights, grown_by]).alias("grown_shard"),
    )
    return number_rows(placed, "shard", ["doc_id", "size", "text_crc32"], "slot")


def number_rows(df: DataFrame, group: str, keys: Sequence[str], name: str) -> DataFrame:
    """Add column ``name`` numbering each group's rows from 0 without gaps.

    A group is cut into blocks by a hash of ``keys``. Blocks are numbered on their own and
    moved up by the rows of the blocks before them, so no task holds a whole group. The
    table of offsets has ``BLOCKS`` rows for each group.
    """
    blocked = df.withColumn("_block", F.pmod(F.xxhash64(*keys), F.lit(BLOCKS)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocked.groupBy(group, "_block").count()
    offsets = offsets.select(group, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*keys))
    numbered = blocked.withColumn("_within", within).join(F.broadcast(offsets), [group, "_block"])
    return numbered.withColumn(name, F.col("_before") + F.col("_within") - 1).drop("_block", "_before", "_within")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], id_col: str = "doc_id") -> None:
    """Write ``docs`` with all columns to one folder per shard, ``<path>/shard=<n>``."""
    docs.withColumn("shard", rendezvous(F.col(id_col), weights)).write.partitionBy("shard").parquet(path)
