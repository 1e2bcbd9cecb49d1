"""Hard negatives for contrastive training: near rows of another label, but not too near.

Rows are dealt into shards, and every block of anchors meets every shard once to find positives
and once to find negatives. Within a shard an inverted index lists the rows by dimension, without
the last dimensions of each row, those too short together to lift any anchor's score to the
threshold. Scores are added up dimension by dimension, and a row is given up once the lengths of
what remains cannot lift it there. The threshold starts high and is lowered until enough rows
are found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiresight.llm.tables import stored

SHARD_ROWS = 8_192
ANCHOR_ROWS = 8_192
#: Dimensions that are looked up together.
STEP = 8
#: Thresholds as shares of the largest score that the lengths allow.
SHARES = (0.75, 0.5, 0.375, 0.3, 0.2, 0.1, 0.0)
FOUND = "anchor_id long, other_id long, score double"


class ThresholdIndex:
    """Rows of one shard, ready to be searched for scores above a threshold.

    ``longest`` is at least the length of any anchor.
    """

    def __init__(self, vectors: np.ndarray, longest: float):
        # Dimensions with large values come first, so that little remains after a few.
        self.order = np.argsort(-(vectors**2).sum(0), kind="stable")
        self.vectors, self.longest = vectors[:, self.order], longest
        self.rest = _lengths_after(self.vectors)
        self.top = float(self.rest[:, 0].max(initial=0)) * longest
        self._lists: dict[float, tuple] = {}

    def _list(self, threshold: float) -> tuple:
        """Rows by how many of their dimensions are listed, and how many rows each step lists."""
        level = next((share * self.top for share in SHARES if share * self.top <= threshold), -np.inf)
        if level not in self._lists:
            listed = (self.rest[:, :-1] * self.longest >= level).sum(1)
            rows = np.argsort(-listed, kind="stable")
            counts = [int((listed > step).sum()) for step in range(self.rest.shape[1] - 1)]
            self._lists[level] = rows, counts, self.vectors[rows], self.rest[rows]
        return self._lists[level]

    def above(self, anchor: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows whose inner product with ``anchor`` is at least ``threshold``, and the products."""
        anchor = anchor[self.order]
        rest = _lengths_after(anchor[None])[0]
        rows, counts, vectors, lengths = self._list(threshold)
        listed = counts[0] if counts else 0
        partial = np.zeros(listed)
        remaining = rest[0] * lengths[:listed, 0]
        least = threshold - 1e-9 * (1 + self.top)  # lengths are rounded
        for step, count in enumerate(counts):
            at = slice(step * STEP, (step + 1) * STEP)
            partial[:count] += vectors[:count, at] @ anchor[at]
            remaining[:count] = rest[step + 1] * lengths[:count, step + 1]
            hopeful = np.flatnonzero(partial + remaining >= least)
            if 8 * len(hopeful) < listed:
                break
        else:
            hopeful = np.flatnonzero(partial + remaining >= least)
        scores = vectors[hopeful] @ anchor
        reached = scores >= threshold
        return rows[hopeful[reached]], scores[reached]


def _lengths_after(vectors: np.ndarray) -> np.ndarray:
    """Length of each row from dimension 0, ``STEP``, twice ``STEP`` and so on to its end, and 0."""
    squares = np.cumsum(vectors[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.hstack([squares[:, ::STEP], np.zeros((len(vectors), 1))]))


def mine_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have the three named columns. An anchor's positives are the ``positives`` rows of
    its label with the largest inner product, its own id aside. For each of them the ``negatives``
    best rows of other labels follow whose score is within ``window`` per cent of the positive's.
    Ties go to the smaller id. A positive below zero has no such window, nor rows.

    Rows without an id or label, and vectors that are null or hold a null or non-finite component,
    take no part; only vectors of equal length are compared. Of rows that repeat an id each counts.
    An empty table gives no rows; other columns are ignored. Whole-numbered scores are exact up
    to 2^53.
    """
    kept, asked = (stored(_usable(t, id_col, label_col, vector_col), "labelled-vectors") for t in (rows, anchors))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    asked_rows, longest = asked.agg(F.count("*"), F.max(square)).first()
    longest = float(np.sqrt(longest or 0.0)) * (1 + 1e-12)
    shards = max(1, -(-kept.count() // SHARD_ROWS))
    blocks = max(1, -(-asked_rows // ANCHOR_ROWS))

    def meet(asked: DataFrame, search) -> DataFrame:
        """What ``search(index, ids, labels, anchor)`` finds for each anchor in every shard."""

        def task(shard: pa.Table, wanted: pa.Table) -> pa.Table:
            found = []
            if len(shard) and len(wanted):
                ids, labels = shard["id"].to_numpy(), shard["label"].to_numpy()
                index = ThresholdIndex(_matrix(shard), longest)
                vectors = _matrix(wanted)
                for anchor, vector in zip(wanted.drop_columns("vector").to_pylist(), vectors):
                    picked, scores = search(index, ids, labels, anchor, vector)
                    found.append((np.full(len(picked), anchor["id"]), ids[picked], scores))
            columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 2 + [np.empty(0)]
            return pa.table(dict(zip(("anchor_id", "other_id", "score"), columns)))

        left = _dealt(kept, "shard", shards, "block", blocks)
        return left.cogroup(_dealt(asked, "block", blocks, "shard", shards)).applyInArrow(task, FOUND)

    def same_label(index, ids, labels, anchor, vector):
        wanted = (labels == anchor["label"]) & (ids != anchor["id"])
        return _best(index, vector, ids, wanted, positives, index.top, -np.inf)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    near = meet(asked, same_label).withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    near = stored(near, "positives")
    limits = near.groupBy("anchor_id").agg(F.collect_list("score").alias("scores"))

    def other_labels(index, ids, labels, anchor, vector):
        wanted = (labels != anchor["label"]) & (ids != anchor["id"])
        found = []
        for score in sorted({s for s in anchor["scores"] if s >= 0}, reverse=True):
            found.append(_best(index, vector, ids, wanted, negatives, window[1] * score / 100, window[0] * score / 100))
        if not found:
            return np.empty(0, int), np.empty(0)
        picked, first = np.unique(np.concatenate([f[0] for f in found]), return_index=True)
        return picked, np.concatenate([f[1] for f in found])[first]

    windowed = asked.join(limits, asked["id"] == limits["anchor_id"]).drop("anchor_id")
    far = meet(windowed, other_labels).withColumnsRenamed({"other_id": "negative_id", "score": "negative_score"})
    pairs = near.withColumnsRenamed({"other_id": "positive_id", "score": "positive_score"}).join(far, "anchor_id")
    hundredfold = 100 * F.col("negative_score")
    within = hundredfold.between(window[0] * F.col("positive_score"), window[1] * F.col("positive_score"))
    first = Window.partitionBy("anchor_id", "positive_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    ranked = pairs.where(within).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _best(index: ThresholdIndex, vector, ids, wanted, k: int, most: float, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of the ``wanted`` rows that score from ``least`` to ``most``.

    The threshold is lowered until so many are found or it has reached ``least``.
    """
    reach = float(np.sqrt((vector**2).sum())) * float(index.rest[:, 0].max(initial=0))
    for threshold in (*(share * reach for share in SHARES if least < share * reach < most), least):
        # A little more than the limits, which the caller compares without rounding.
        rows, scores = index.above(vector, threshold - 1e-9 * abs(threshold) if threshold > -np.inf else threshold)
        fits = wanted[rows] & (scores <= most + 1e-9 * abs(most))
        rows, scores = rows[fits], scores[fits]
        if len(rows) >= k:
            break
    order = np.lexsort((ids[rows], -scores))[:k]
    return rows[order], scores[order]


def _usable(table: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    rows = table.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.dropna().where(~bad & (F.size("vector") > 0))


def _dealt(rows: DataFrame, own: str, own_n: int, other: str, other_n: int):
    every = F.sequence(F.lit(0).cast("long"), F.lit(other_n - 1).cast("long"))
    placed = rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_n))).withColumn(other, F.explode(every))
    return placed.groupBy(F.size("vector").alias("length"), F.col("shard"), F.col("block"))


def _matrix(rows: pa.Table) -> np.ndarray:
    return np.concatenate([chunk.flatten().to_numpy() for chunk in rows["vector"].chunks]).reshape(len(rows), -1)
