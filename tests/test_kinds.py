"""Kinds of job against every possible split of few postings, and on the small tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from hiresight.operators.kinds import posting_kinds
from hiresight.sources.store import ResultStore
from hiresight.sources.tables import read_job_tables
from tests.fixture import DS, make_tables, rows
from tests.plain import PlainTables


def scatter(groups) -> float:
    """Of groups of sets, each set given once per posting."""
    return sum(n * (1 - n / len(group)) for group in groups for n in Counter(name for s in group for name in s).values())


def check(spark, scratch, tables, k, sets: dict) -> float:
    """The result fits the written kinds, and these keep all promises but the low scatter, returned here."""
    found = rows(posting_kinds(tables, scratch, k=k))
    groups = defaultdict(list)
    kind_of = {row["job_id"]: row["kind"] for row in ResultStore(spark, scratch).read("posting_kinds").collect()}
    assert kind_of.keys() == sets.keys()
    for job, kind in kind_of.items():
        groups[kind].append(sets[job])
    assert sorted(groups) == list(range(1, min(k, len(set(sets.values()))) + 1))
    assert len({(kind_of[job], names) for job, names in sets.items()}) == len(set(sets.values()))
    sizes = [len(groups[kind]) for kind in sorted(groups)]
    assert sizes == sorted(sizes, reverse=True)
    counts = {kind: Counter(name for s in group for name in s) for kind, group in groups.items()}
    assert sorted(found) == sorted((g, name, len(groups[g]), n) for g, c in counts.items() for name, n in c.items())
    return scatter(groups.values())


@pytest.mark.parametrize("k, seed", [(1, 0), (2, 1), (2, 2), (3, 3), (5, 4), (9, 5)])
def test_close_to_the_best_of_all_splits(spark, scratch, k, seed):
    draw = random.Random(seed)
    kinds = [frozenset(draw.sample("abcdef", draw.randint(1, 4))) for _ in range(6)]
    sets = {job: draw.choice(kinds) for job in range(40)}
    catalog = [(i, name) for i, name in enumerate("abcdef")] + [(6, "a"), (7, None)]
    links = [(job, "abcdef".index(name)) for job, names in sets.items() for name in names]
    links += [(job, 6) for job, names in sets.items() if "a" in names] + [(job, 7) for job in range(42)]
    tables = make_tables(spark, [(job, DS, None, None, None, None) for job in range(42)], catalog, links)
    got = check(spark, scratch, tables, k, sets)
    distinct = sorted(set(sets.values()), key=sorted)
    best = float("inf")
    for split in product(range(min(k, len(distinct))), repeat=len(distinct)):
        groups = defaultdict(list)
        for names in sets.values():
            groups[split[distinct.index(names)]].append(names)
        best = min(best, scatter(groups.values()))
    assert got <= 1.02 * best + 1e-9


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_kinds_of_the_small_tables(spark, scratch, data_dir, size):
    sets = PlainTables(f"{data_dir}/{size}").skill_sets
    got = check(spark, scratch, read_job_tables(spark, f"{data_dir}/{size}"), 2, sets)
    by_name = {name: scatter([[s for s in sets.values() if (name in s) == side] for side in (True, False)]) for name in set().union(*sets.values())}
    assert got <= min(by_name.values())


def test_no_postings_no_kinds(spark, scratch):
    assert rows(posting_kinds(make_tables(spark, links=[]), scratch)) == []
