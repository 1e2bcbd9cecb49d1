"""Kinds of job within a role, told apart by the skills that postings ask for.

This is k-means over sets of names. A set's distance to a kind needs only the share of the kind's
postings that carry each name, so a kind is one row of shares over the catalogue. Several starts are
followed side by side in the same passes over the distinct sets. Tasks add up whole postings, hence
the sums, and with them the split, don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.functions.name_sets import carried_names, summed
from hiresight.operators.links import posting_skill_pairs
from hiresight.sources.store import ResultStore
from hiresight.sources.tables import JobTables

STARTS = 16


def posting_kinds(tables: JobTables, out_dir: str, role: str | None = "Data Scientist", k: int = 2) -> DataFrame:
    """``kind, skills, kind_postings, job_count`` for every name carried in each of ``k`` kinds.

    The postings of the role that carry a name are split so that names scatter little within a kind:
    over kinds and names, the sum of ``job_count * (1 - job_count / kind_postings)`` is low. Postings
    with equal names share a kind, and no kind is empty; with fewer than ``k`` different sets of
    names, each set is a kind. Kinds are numbered from the largest. The kind of every posting is
    written under ``out_dir`` as ``posting_kinds``.
    """
    named = posting_skill_pairs(tables, role).where("skills is not null")
    postings = named.groupBy("job_id").agg(F.sort_array(F.collect_set("skills")).alias("names")).checkpoint()
    sets = postings.groupBy("names").agg(F.count("*").alias("postings")).checkpoint()
    counts = sets.select(F.explode("names").alias("name"), "postings").groupBy("name").agg(F.sum("postings").alias("n"))
    names = [row["name"] for row in counts.orderBy(F.desc("n"), "name").collect()]
    shares, number = _split(sets, names, max(1, min(k, sets.count())))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = number[_nearest(carried_names(batch, names), shares[None])[:, 0]]
            yield pa.record_batch([batch["job_id"], pa.array(kind, pa.int32()), batch["names"]], ["job_id", "kind", "names"])

    run = ResultStore(tables.spark, out_dir).begin()
    placed = run.write("posting_kinds", postings.mapInArrow(place, "job_id long, kind int, names array<string>"))
    run.commit()
    sizes = placed.groupBy("kind").agg(F.count("*").alias("kind_postings"))
    carried = placed.select("kind", F.explode("names").alias("skills")).groupBy("kind", "skills")
    found = carried.agg(F.count("*").alias("job_count")).join(sizes, "kind")
    return found.select("kind", "skills", "kind_postings", "job_count")


def _split(sets: DataFrame, names: list[str], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares by kind of the best split found, and the number of each kind by size."""
    shares, best = _starts(len(names), k), (np.inf, None, None)
    lowest = np.full(len(shares), np.inf)
    while len(shares):
        sums = _sums(sets, names, shares)
        sizes, carried = sums[:, :, -1], sums[:, :, :-1]
        mean = carried / np.maximum(sizes, 1)[:, :, None]
        scatter = (carried * (1 - mean)).sum((1, 2))
        full = (sizes > 0).all(1) | (sizes.sum(1) == 0)
        first = np.where(full, scatter, np.inf).argmin()
        if full[first] and scatter[first] < best[0]:
            best = scatter[first], shares[first], sizes[first]
        for i in np.flatnonzero(~full):
            _fill_empty(mean[i], sizes[i])
        going = ~full | (scatter < lowest * (1 - 1e-6))
        shares, lowest = mean[going], np.where(full, scatter, np.inf)[going]
    number = np.empty(k, int)
    number[np.argsort(-best[2], kind="stable")] = np.arange(1, k + 1)
    return best[1], number


def _starts(names: int, k: int) -> np.ndarray:
    """Each start has a kind for each of ``k - 1`` frequent names and one for all other postings."""
    chosen = min(k - 1, names)
    head = chosen
    while head < names and comb(head, chosen) < STARTS and chosen:
        head += 1
    picks = list(islice(combinations(range(head), chosen), STARTS))
    shares = np.zeros((len(picks), k, names))
    for start, pick in zip(shares, picks):
        start[range(chosen), pick] = 1
    return shares


def _fill_empty(mean: np.ndarray, sizes: np.ndarray) -> None:
    """Give an empty kind those postings of another that carry the name most divided there."""
    divided = sizes[:, None] * mean * (1 - mean)
    kind, name = np.unravel_index(divided.argmax(), divided.shape)
    empty = np.flatnonzero(sizes == 0)
    # The other empty kinds wait out of reach for a later pass.
    mean[empty] = 2
    mean[empty[0]] = mean[kind]
    mean[empty[0], name] = 1


def _nearest(carried: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The nearest kind of each row, for every start. Rounded, so that ties don't hang on the batch."""
    starts, k, names = shares.shape
    product = (carried @ shares.reshape(-1, names).T).reshape(-1, starts, k)
    return np.round((shares**2).sum(2) - 2 * product, 9).argmin(2)


def _sums(sets: DataFrame, names: list[str], shares: np.ndarray) -> np.ndarray:
    """Postings per start, kind and name, and in the last place those of the kind."""
    starts, k, _ = shares.shape

    def part(batch: pa.RecordBatch) -> np.ndarray:
        carried = carried_names(batch, names)
        member = _nearest(carried, shares)[:, :, None] == np.arange(k)
        weight = member.reshape(-1, starts * k) * batch["postings"].to_numpy()[:, None]
        counted = np.hstack([carried, np.ones((len(carried), 1))])
        return (weight.T @ counted).reshape(starts, k, -1)

    return summed(sets, part, (starts, k, len(names) + 1))
