"""Periodic runs against a search of every lag, on word lists made up for these tests."""

from __future__ import annotations

import random

import pytest

from hiresight.llm.repeats import find_runs, periodic_runs


def every_lag(words: list, periods: int, least: int) -> list[tuple[int, int, int]]:
    found = []
    for lag in range(1, len(words) // periods + 1):
        at = 0
        while at + lag < len(words):
            start = at
            while at + lag < len(words) and words[at] == words[at + lag]:
                at += 1
            length = at - start + lag
            part = words[start : start + length]
            shorter = any(part[p:] == part[:-p] for p in range(1, lag))
            if length >= max(least, periods * lag) and not shorter:
                found.append((start, length, lag))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("periods,least", [(4, 6), (3, 4), (2, 2)])
def test_finds_what_every_lag_shows(periods, least):
    rng = random.Random(periods)
    for _ in range(1_500):
        letters, words = "abcdefgh"[: rng.choice([1, 2, 3, 8])], []
        while len(words) < rng.choice([5, 20, 70]):
            period = rng.choices(letters, k=rng.randint(1, 9))
            words += (period * 40)[: rng.randint(1, 40)]
        assert periodic_runs(words, periods, least) == every_lag(words, periods, least)


def test_long_repetitive_texts_take_seconds():
    assert periodic_runs(["a"] * 200_000) == [(0, 200_000, 1)]
    paragraph = [f"w{i}" for i in range(900)]
    assert periodic_runs(["start", *paragraph * 100]) == [(1, 90_000, 900)]


def test_documents_keep_one_period(spark, nothing):
    rows = [
        (1, "say it  again\nsay it again say it again say it again say on"),
        (2, "no no no no no no"),
        (3, "no no no no no"),
        (4, None),
        (4, ""),
        (None, " \t "),
    ]
    docs = spark.createDataFrame([(i, text, 5) for i, text in rows], "doc_id long, text string, runs int")
    found = sorted((tuple(row) for row in find_runs(docs).collect()), key=lambda row: (row[0] or 0, row[3]))
    assert found[0] == (None, [], None, "")
    assert found[1] == (1, [(0, 13, 3)], (0, 13, 3), "say it again on")
    assert found[2] == (2, [(0, 6, 1)], (0, 6, 1), "no")
    assert found[3:] == [(3, [], None, "no no no no no"), (4, [], None, ""), (4, [], None, "")]
    assert find_runs(nothing).count() == 0


def test_strongest_run_has_most_periods(spark):
    text = "a b a b a b a b a | c c c c c c | d d d d d d"
    row = find_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(run) for run in row["runs"]] == [(0, 9, 2), (10, 6, 1), (17, 6, 1)]
    assert tuple(row["strongest"]) == (10, 6, 1) and row["collapsed"] == "a b | c | d"
