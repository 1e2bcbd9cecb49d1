"""Results at the edges: large counts, values exactly at a limit, empty input."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hiresight.functions.numeric import exact_pct
from hiresight.operators import demand, stacks, trend
from hiresight.operators.model import salary_model_fit
from hiresight.plans import analysis, jobs
from tests.fixture import make_tables, rows

ROLE = "Data Scientist"


def posting(job_id, month=1, salary=None):
    return (job_id, ROLE, "Anywhere", "Full-time", salary, datetime(2023, month, 5))


def test_percentage_of_large_counts(spark):
    counts = spark.createDataFrame([(1000, 20_000_001), (999_999_999_999, 10**12)], "n long, of long")
    assert [r[0] for r in counts.select(exact_pct("n", "of")).collect()] == [0.0, 100.0]


def test_names_at_the_limit_are_joined(spark):
    # 55 of 100 postings of the rarer name carry both.
    links = [(j, 1) for j in range(100)] + [(j, 2) for j in range(45, 200)]
    t = make_tables(spark, postings=[posting(j) for j in range(200)], catalog=[(1, "a"), (2, "b")], links=links)
    assert {r[1] for r in rows(stacks.skill_stacks(t, min_share=0.55))} == {"a"}
    assert {r[1] for r in rows(stacks.skill_stacks(t, min_share=0.56))} == {"a", "b"}


def test_long_chain_of_names_is_one_stack(spark):
    names = [(i, f"n{i:03}") for i in range(40)]
    links = [(j, i) for j in range(39) for i in (j, j + 1)]
    t = make_tables(spark, postings=[posting(j) for j in range(39)], catalog=names, links=links)
    assert {tuple(r[1:]) for r in rows(stacks.skill_stacks(t))} == {("n000", 40)}


def test_month_at_the_limit_is_whole(spark):
    # The median month has 100 postings, the first one 55.
    months = [1] * 55 + [2] * 100 + [3] * 100
    t = make_tables(spark, postings=[posting(j, m) for j, m in enumerate(months)])
    assert [r[2] for r in rows(trend.partial_months(t, min_share=0.55))] == [False, False, False]
    assert [r[2] for r in rows(trend.partial_months(t, min_share=0.56))] == [True, False, False]


def test_no_salaries_give_no_model(spark):
    assert rows(salary_model_fit(make_tables(spark, postings=[posting(1), posting(2)]))) == []


def test_one_heavily_repeated_link(spark, scratch, monkeypatch):
    monkeypatch.setattr(analysis, "COPY_BLOCK", 999)
    links = [(1, 1)] * 50_000 + [(2, 1), (9, 1)]
    t = make_tables(spark, postings=[posting(1), posting(2, salary=Decimal(1))], catalog=[(1, "a")], links=links)
    assert sorted(rows(analysis.clean_links(t, scratch))) == [(1, 1), (2, 1)]
    found = spark.read.parquet(f"{scratch}/*/links_quarantine").groupBy("reason").count()
    assert dict(map(tuple, found.collect())) == {"repeat": 49_999, "orphan": 1}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_approximate_demand_stays_within_five_percent(spark, data_dir, scale):
    t = jobs.read_job_tables(spark, f"{data_dir}/{scale}")
    both = demand.skill_demand(t).join(demand.skill_demand_approx(t).withColumnRenamed("skills", "name"), F.col("skills").eqNullSafe(F.col("name")))
    off = both.select(F.max(F.abs(F.col("approx_demand") - F.col("demand_count")) / F.col("demand_count")), F.count("*")).first()
    assert off[0] <= 0.05 and off[1] == demand.skill_demand(t).count()
