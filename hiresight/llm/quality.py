"""Quality classifier: a factorisation machine over words and structure.

A text is described by its distinct words, hashed to a fixed number of places, and by levels
of its structure and metadata (length, capitals, repetition, line lengths and so on). Every
feature has a weight and a short vector; two features that occur together add the inner
product of their vectors. The sum over all pairs needs only the sum of the vectors and the sum
of their squares, so scoring is linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.llm.hashing import ALPHANUMERIC, FOLDED, word_hashes

WORD_PLACES = 1 << 17
LEVELS = 24
_PUNCTUATION = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])


def text_features(text: bytes) -> np.ndarray:
    """Places of a text's features: one for each structure statistic, then its words."""
    data = np.frombuffer(text, np.uint8)
    count = np.bincount(data, minlength=256)
    words, starts, ends = word_hashes(text, ALPHANUMERIC, FOLDED)
    distinct, times = np.unique(words, return_counts=True)
    n, n_words = max(len(data), 1), max(len(words), 1)
    letters = max(int(count[ALPHANUMERIC].sum()), 1)
    marks = count[_PUNCTUATION]
    shares = [
        len(distinct) / n_words,
        times.max(initial=0) / n_words,
        count[65:91].sum() / letters,
        count[48:58].sum() / letters,
        3 * marks.sum() / n,
        marks.max() / max(marks.sum(), 1),
        (ends - starts).mean() / 20 if len(words) else 0,
    ]
    sizes = [np.log2(n), np.log2(n_words), np.log2(n / (1 + count[10]))]
    levels = [int(min(max(s, 0), 0.999) * LEVELS) for s in shares] + [min(int(s), LEVELS - 1) for s in sizes]
    structure = WORD_PLACES + np.arange(len(levels)) * LEVELS + levels
    return np.concatenate([structure, np.unique(distinct % np.uint64(WORD_PLACES))]).astype(np.int32)


STATISTICS = len(text_features(b""))
PLACES = WORD_PLACES + STATISTICS * LEVELS


def _values(length: int) -> np.ndarray:
    """Structure counts in full; words share one unit, so long texts do not outweigh it."""
    values = np.ones(length, np.float32)
    values[STATISTICS:] = 1 / np.sqrt(max(length - STATISTICS, 1))
    return values


@dataclass
class FactorisationMachine:
    """``bias``, one weight and one vector for each feature place."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, features: np.ndarray) -> float:
        """Probability of label 1."""
        x = _values(len(features))
        vectors = self.vectors[features] * x[:, None]
        pairs = (vectors.sum(0) ** 2 - (vectors**2).sum(0)).sum() / 2
        margin = self.bias + self.weights[features] @ x + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    @classmethod
    def fit(
        cls,
        texts: list[np.ndarray],
        labels: np.ndarray,
        rank: int = 8,
        epochs: int = 12,
        batch: int = 128,
        rate: float = 0.05,
        decay: float = 1e-4,
        seed: int = 1,
    ) -> FactorisationMachine:
        """Minimise the log loss by stochastic gradient steps scaled per feature."""
        rng = np.random.default_rng(seed)
        # One table for all parameters: column 0 holds the weights.
        table = np.zeros((PLACES, rank + 1), np.float32)
        table[:, 1:] = rng.normal(0, 0.02, (PLACES, rank))
        seen, bias = np.full_like(table, 1e-6), 0.0
        for _ in range(epochs if len(texts) else 0):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                rows = [texts[i] for i in order[at : at + batch]]
                lengths = np.array([len(r) for r in rows])
                starts = np.cumsum(lengths) - lengths
                places, x = np.concatenate(rows), np.concatenate([_values(n) for n in lengths])[:, None]
                part = table.take(places, 0) * x
                total = np.add.reduceat(part, starts)
                squares = np.add.reduceat(part[:, 1:] ** 2, starts)
                margin = bias + total[:, 0] + ((total[:, 1:] ** 2) - squares).sum(1) / 2
                error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[order[at : at + batch]]
                slope = np.repeat(total, lengths, 0) - part
                slope[:, 0] = 1
                slope *= x * np.repeat(error, lengths)[:, None]
                # The slopes of one place stand together, so that they can be summed in one pass.
                by_place = places.argsort()
                in_order = places.take(by_place)
                first = np.flatnonzero(np.diff(in_order, prepend=-1))
                used = in_order.take(first)
                now = table.take(used, 0)
                step = np.add.reduceat(slope.take(by_place, 0), first) / len(rows) + decay * now
                squared = seen.take(used, 0) + step**2
                seen[used] = squared
                table[used] = now - rate * step / np.sqrt(squared)
                bias -= rate * float(error.mean())
        return cls(bias, table[:, 0].copy(), table[:, 1:].copy())


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, id_col: str = "doc_id", text_col: str = "text"
) -> FactorisationMachine:
    """Learn from ``labels(doc_id, quality)``, at most ``max_rows`` of them, chosen by id hash.

    Only feature places and labels reach the driver. Rows without an id or a label are passed
    over; without any labelled row every text scores 0.5.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    rows = texts.join(F.broadcast(chosen), "doc_id").mapInArrow(_describe, "quality int, features binary")
    sample = rows.toArrow()
    order = np.argsort(sample["features"].to_numpy(), kind="stable")
    features = [np.frombuffer(sample["features"][int(i)].as_py(), np.int32) for i in order]
    return FactorisationMachine.fit(features, sample["quality"].to_numpy()[order].astype(np.float32))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [text_features(t.as_py()).tobytes() for t in batch.column("text")]
        quality = batch.column("quality").cast(pa.int32())
        yield pa.record_batch([quality, pa.array(features, pa.binary())], ["quality", "features"])


def quality_score(docs: DataFrame, model: FactorisationMachine, text_col: str = "text") -> Column:
    """A column for ``docs``: the probability that a text is of good quality, from 0 to 1.

    Nothing but the text is an input. Null counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(text_features(t)) for t in texts], dtype="float64")

    return score(F.coalesce(docs[text_col], F.lit("")).cast("binary"))


def drop_poor(
    docs: DataFrame, labels: DataFrame, at_least: float = 0.3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the rows that score below ``at_least``; columns are unchanged."""
    return docs.where(quality_score(docs, fit_quality(docs, labels, id_col=id_col, text_col=text_col), text_col) >= at_least)
