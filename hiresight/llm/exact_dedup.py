"""Exact deduplication by sorting the content itself.

Spark samples splitters and range-partitions the normalised bytes, every partition is
sorted (spilling to disk when large), and neighbours are compared byte for byte. Texts are
ordered by their first bytes and then by their digest, so splitters stay short however long the
texts are. The sort key ends with the document id, so one text that fills a third of the corpus is
cut over many partitions; the first and last run of each partition are then joined up.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.llm.tables import one_spaced, stored

#: Bytes of a text that lead its place in the order.
HEAD = 32
RUNS = (
    "doc_id long, keep_id long, run_size long, text_sha256 string, first boolean, "
    "part int, edge boolean"
)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they agree after every run of ASCII white space became one space; a
    null text counts as empty. ``keep_id`` is the smallest id of the group and ``kept`` marks
    its row. A null id counts as the largest, and of rows that repeat both id and text one is
    kept. An empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(
        one_spaced(F.col(text_col)).cast("binary").alias("text"),
        F.col(id_col).cast("long").alias("doc_id"),
    )
    rows = rows.withColumns({"head": F.substring("text", 1, HEAD), "text_sha256": F.sha2("text", 256)})
    order = [F.col("head").asc(), F.col("text_sha256").asc(), F.col("doc_id").asc_nulls_last()]
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    runs = stored(in_order.mapInArrow(_runs, RUNS), "sorted-runs")
    # Two runs per partition at most, so this table is small whatever the corpus.
    edges = (
        runs.where("edge")
        .groupBy("text_sha256")
        .agg(
            F.min("part").alias("lead"),
            F.min_by("keep_id", "part").alias("lead_id"),
            F.sum("run_size").alias("joined_size"),
        )
    )
    return runs.join(F.broadcast(edges), "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("lead").isNull(), F.col("keep_id")).otherwise(F.col("lead_id")).alias("keep_id"),
        F.coalesce("joined_size", "run_size").alias("group_size"),
        (F.col("first") & (F.coalesce("lead", "part") == F.col("part"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Rows are chosen as in :func:`find_copies`. Where rows repeat both id and text, any one of
    them stays.
    """
    rows = find_copies(docs, id_col, text_col).groupBy("doc_id", "text_sha256")
    kept = rows.agg(F.max("kept").alias("kept"), F.count("*").alias("n")).where("kept")

    def among(chosen: DataFrame) -> DataFrame:
        same = docs[id_col].cast("long").eqNullSafe(chosen["doc_id"])
        digest = F.sha2(one_spaced(docs[text_col]).cast("binary"), 256)
        return docs.join(chosen, same & (digest == chosen["text_sha256"]), "left_semi")

    repeated = among(kept.where("n > 1")).dropDuplicates([id_col, text_col])
    return among(kept.where("n = 1")).unionByName(repeated)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal neighbours of one sorted partition, one output row per row.

    Only the open run's text and ids are held between batches. ``edge`` marks the first row of
    the partition's first and last run, which may go on next door.
    """
    part = TaskContext.get().partitionId()
    text, digest, ids, opening = None, None, [], True

    def closed(edge: bool) -> list[tuple]:
        rows = [(i, ids[0], len(ids), digest, False, part, False) for i in ids]
        rows[0] = (*rows[0][:4], True, part, edge)
        return rows

    for batch in batches:
        texts, doc_ids, out = batch.column("text"), batch.column("doc_id").to_pylist(), []
        if not len(texts):
            continue
        differs = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        starts = [0, *(differs.nonzero()[0] + 1).tolist()]
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            this = texts[start].as_py()
            if this != text:
                if ids:
                    out += closed(opening)
                    opening = False
                text, digest, ids = this, batch.column("text_sha256")[start].as_py(), []
            ids += doc_ids[start:end]
        yield from _batches(out)
    if ids:
        yield from _batches(closed(True))


def _batches(rows: list[tuple], size: int = 50_000) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.int32(), pa.bool_()]
    names = [column.split()[0] for column in RUNS.split(", ")]
    for at in range(0, len(rows), size):
        columns = zip(*rows[at : at + size])
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)
