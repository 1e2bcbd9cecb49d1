"""Skill demand kept right through corrections and withdrawals, on versions made up for these tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from hiresight.plans.corrections import SkillDemandStore
from hiresight.sources.store import Run

COLUMNS = "job_id long, version long, withdrawn boolean, job_title_short string, job_posted_date timestamp_ntz, skill_ids array<long>"
JAN, FEB = datetime(2023, 1, 31, 23), datetime(2023, 2, 1)


@pytest.fixture()
def merge(spark, scratch):
    """Merges rows into a store opened anew each time, and returns its table."""
    catalog = spark.createDataFrame([(1, "sql"), (2, "sql"), (3, None), (4, "go")], "skill_id long, skills string")

    def merged(batch_id: str, *versions) -> set:
        SkillDemandStore(spark, scratch).merge(spark.createDataFrame(versions, COLUMNS), batch_id, catalog)
        return {tuple(row) for row in SkillDemandStore(spark, scratch).demand().collect()}

    return merged


def test_corrections_move_counts(merge):
    january, february = date(2023, 1, 1), date(2023, 2, 1)
    first = merge("a", (7, 1, False, "x", JAN, [1, 2, 1, 3]), (8, 1, False, "x", JAN, [1]), (9, 1, False, None, None, [4, 99]))
    assert first == {("x", january, "sql", 2), ("x", january, None, 1), (None, None, "go", 1)}
    corrected = merge("b", (7, 3, False, "x", FEB, [2, 4]), (9, 2, True, None, None, [4]), (10, 1, False, "y", FEB, None))
    assert corrected == {("x", january, "sql", 1), ("x", february, "sql", 1), ("x", february, "go", 1)}
    # A version that arrives after a higher one changes nothing, nor does a batch merged twice.
    assert merge("c", (7, 2, False, "z", JAN, [1])) == corrected
    assert merge("b", (8, 5, True, "x", JAN, [1])) == corrected
    # A posting can come back after it was withdrawn.
    assert merge("d", (9, 3, False, "y", FEB, [4])) == corrected | {("y", february, "go", 1)}


def test_batch_with_several_versions_of_a_posting(merge):
    versions = [(1, n, n == 2, f"role {n}", JAN, [1]) for n in (2, 3, 1)]
    assert merge("a", *versions, versions[1]) == {("role 3", date(2023, 1, 1), "sql", 1)}
    assert merge("b") == merge("a")


def test_merge_that_stopped_half_way_leaves_no_trace(spark, scratch, merge, monkeypatch):
    version = (1, 1, False, "x", JAN, [1])
    with monkeypatch.context() as patch:
        patch.setattr("hiresight.sources.store.Run.commit", lambda run: None)
        assert merge("a", version) == set()
    assert merge("a", version) == {("x", date(2023, 1, 1), "sql", 1)}


def test_a_batch_is_dealt_out_by_posting_once(merge, monkeypatch):
    plans, write = {}, Run.write

    def noted(run, name, df, *rest):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(run, name, df, *rest)

    monkeypatch.setattr(Run, "write", noted)
    merge("a", (7, 1, False, "x", JAN, [1, 4]))
    # The second one is for the versions of earlier batches, of which there are none yet.
    assert plans["versions"].count("hashpartitioning(job_id") <= 2


def test_a_skill_renamed_between_batches(spark, scratch):
    """What a posting added under the former name is taken back under that name."""
    store = SkillDemandStore(spark, scratch)
    for version, name in enumerate(["sql", "SQL"]):
        batch = spark.createDataFrame([(1, version, False, "x", JAN, [1])], COLUMNS)
        store.merge(batch, f"batch {version}", spark.createDataFrame([(1, name)], "skill_id long, skills string"))
    assert [tuple(row) for row in store.demand().collect()] == [("x", date(2023, 1, 1), "SQL", 1)]
