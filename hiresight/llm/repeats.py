"""Stretches of a text that say the same words over and over.

A run is a stretch of words in which every word equals the one a period later, and which no
neighbouring word continues. A word inside a run of four periods occurs there four times at
least, so words that are rarer than that within a segment cannot be in a run and split it. What
they split off is counted again, until nothing more falls away. Only the segments that survive
are compared with themselves at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS = 4
WORDS = 6
RUN = "struct<start: long, length: long, period: long>"


def find_runs(
    docs: DataFrame, periods: int = PERIODS, words: int = WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, runs, strongest, collapsed``: the periodic runs of every document.

    Words are runs of anything but ASCII white space, numbered from 0. ``runs`` holds ``start,
    length, period`` of each run of at least ``periods`` periods and ``words`` words, by start,
    then period; periods are the smallest possible. ``strongest`` is the run with the most
    periods, of equal ones the first and then the shortest period, and null without runs.
    ``collapsed`` is the text with only the first period of every run, its words joined by
    single spaces.

    A null text is empty. Rows that repeat an id are looked at one by one, an empty table gives
    no rows, and other columns are ignored. Whole texts are read, whatever their length.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_row(text.as_py() or b"", periods, words) for text in batch.column("text")]
            runs, strongest, collapsed = zip(*found) if found else ((), (), ())
            columns = [pa.array(runs, kinds[0]), pa.array(strongest, kinds[1]), pa.array(collapsed, kinds[2])]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "runs", "strongest", "collapsed"])

    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    kinds = pa.list_(run), run, pa.string()
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(search, f"doc_id long, runs array<{RUN}>, strongest {RUN}, collapsed string")


def _row(text: bytes, periods: int, least: int) -> tuple[list[dict], dict | None, str]:
    words = text.split()
    runs = [dict(zip(("start", "length", "period"), run)) for run in periodic_runs(words, periods, least)]
    strongest = max(runs, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None)
    if runs:
        kept = np.ones(len(words), bool)
        for run in runs:
            kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return runs, strongest, b" ".join(words).decode()


def periodic_runs(words: list, periods: int = PERIODS, least: int = WORDS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in ``words``, by start and then period."""
    if len(words) < least:
        return []
    number: dict = {}
    codes = np.fromiter((number.setdefault(word, len(number)) for word in words), np.int64, len(words))
    found = []
    for start, end in _segments(codes, periods, max(least, periods)):
        found += [(start + at, length, period) for at, length, period in _scan(codes[start:end], periods, least)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def _segments(codes: np.ndarray, periods: int, least: int) -> list[tuple[int, int]]:
    """Stretches in which every word occurs ``periods`` times or more, found by repeated splitting."""
    place = np.arange(len(codes))
    segment = np.zeros(len(codes), np.int64)
    while len(place):
        _, word, times = np.unique(segment * (codes.max() + 1) + codes[place], return_inverse=True, return_counts=True)
        often = times[word] >= periods
        kept, old = place[often], segment[often]
        breaks = np.flatnonzero((np.diff(kept) != 1) | (np.diff(old) != 0)) + 1
        sizes = np.diff(np.concatenate([[0], breaks, [len(kept)]]))
        long_enough = np.repeat(sizes >= least, sizes)
        segment = np.repeat(np.arange(len(sizes)), sizes)[long_enough]
        stable = long_enough.sum() == len(place)
        place = kept[long_enough]
        if stable:
            break
    edges = np.flatnonzero(np.diff(segment)) + 1
    return [(int(part[0]), int(part[-1]) + 1) for part in np.split(place, edges) if len(part)]


def _scan(codes: np.ndarray, periods: int, least: int) -> list[tuple[int, int, int]]:
    """Runs within one segment, lag by lag.

    A run of period ``lag`` covers at least ``periods`` multiples of the lag with equal words, so
    those places alone are looked at first.
    """
    found: list[tuple[int, int, int]] = []
    for lag in range(1, len(codes) // periods + 1):
        grid = codes[::lag]
        same = grid[1:] == grid[:-1]
        several = same[: len(same) - periods + 2].copy()
        for k in range(1, periods - 1):
            several &= same[k : len(several) + k]
        places = np.flatnonzero(several) * lag
        at, checked = 0, False
        while at < len(places):
            place = int(places[at])
            until = _covered(found, lag, place, place + (periods - 1) * lag + 1)
            if until:
                at = max(at + 1, int(np.searchsorted(places, until - (periods - 1) * lag)))
                continue
            if not checked:  # chance hits of frequent words rarely agree in between as well
                places, at, checked = places[at:], 0, True
                for offset in range(1, (periods - 2) * lag, max(1, lag // 8)):
                    places = places[codes[places + offset] == codes[places + offset + lag]]
                continue
            start = place - _agreeing(codes[:place][::-1], codes[lag : place + lag][::-1])
            end = place + _agreeing(codes[place:-lag], codes[place + lag :])
            length = end - start + lag
            if length >= max(least, periods * lag) and not _covered(found, lag, start, start + length):
                found.append((start, length, lag))
            at = int(np.searchsorted(places, end + 1))
    return found


def _covered(found: list[tuple[int, int, int]], lag: int, start: int, end: int) -> int:
    """The end of a run that holds this stretch and repeats at a fraction of ``lag``, else 0."""
    return next((s + n for s, n, p in found if lag % p == 0 and s <= start and end <= s + n), 0)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common from their beginnings on."""
    at, step = 0, 32
    while at < len(a):
        differs = np.flatnonzero(a[at : at + step] != b[at : at + step])
        if len(differs):
            return at + int(differs[0])
        at, step = at + step, step * 2
    return len(a)
