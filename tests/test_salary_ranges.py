"""Salary ranges against salaries that were hidden from them."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from hiresight.operators.ranges import salary_ranges
from hiresight.sources.tables import JobTables, in_scope, read_job_tables, salaried
from tests.fixture import DS, make_tables, rows


def within(found: dict, truth: dict, jobs) -> float:
    return float(np.mean([found[job][0] <= truth[job] <= found[job][1] for job in jobs]))


@pytest.mark.parametrize("coverage", [0.8, 0.5])
def test_coverage_holds_for_every_common_skill(spark, coverage):
    """Pay is made up: overlapping skills move and widen it, and a fifth of it is one round figure."""
    draw = random.Random(7)
    skills = {job: [s for s, part in enumerate((0.5, 0.4, 0.3, 0.01)) if draw.random() < part] for job in range(9_000)}
    truth = {
        job: 90_000.0 if draw.random() < 0.2 else 100_000 + 60_000 * (0 in own) + draw.gauss(0, 8_000 + 20_000 * (1 in own))
        for job, own in skills.items()
    }
    postings = [(job, DS, None, None, Decimal(f"{truth[job]:.2f}") if job % 3 else None, None) for job in skills]
    links = [(job, s) for job, own in skills.items() for s in own]
    tables = make_tables(spark, postings, [(s, f"s{s}") for s in range(4)], links)
    found = {row[0]: row[1:] for row in rows(salary_ranges(tables, coverage=coverage))}
    assert found.keys() == {job for job in skills if job % 3 == 0}
    for group in [found, *[[job for job in found if s in skills[job]] for s in range(3)]]:
        # Equal salaries at an end lie within together, so the share can only be higher.
        assert within(found, truth, group) >= coverage - 0.05
    by_names = {}
    assert all(by_names.setdefault(tuple(s for s in skills[job] if s < 3), ends) == ends for job, ends in found.items())


def test_hidden_salaries_of_the_tables(spark, data_dir):
    tables = read_job_tables(spark, f"{data_dir}/sf0.1")
    paid = [(row["job_id"], float(row["salary_year_avg"])) for row in salaried(in_scope(tables, DS)).collect()]
    truth = dict(random.Random(3).sample(sorted(paid), len(paid) // 2))
    hide = F.when(~F.col("job_id").isin(list(truth)), F.col("salary_year_avg"))
    hidden = JobTables(tables.postings.withColumn("salary_year_avg", hide), tables.catalog, tables.links)
    found = {row[0]: row[1:] for row in rows(salary_ranges(hidden))}
    assert len(found) == in_scope(hidden, DS).where("salary_year_avg is null").count()
    assert abs(within(found, truth, truth) - 0.8) < 0.05
    low, high = np.quantile([pay for job, pay in paid if job not in truth], [0.1, 0.9])
    assert all(a <= b for a, b in found.values())
    assert np.mean([b - a for a, b in found.values()]) <= 1.1 * (high - low)


def test_few_or_no_salaries(spark):
    postings = [(job, DS, None, None, pay, None) for job, pay in enumerate([None, None, Decimal(500)])]
    (_, low, high), other = rows(salary_ranges(make_tables(spark, postings)))
    assert low <= 500 <= high and other[1:] == (low, high)
    assert rows(salary_ranges(make_tables(spark, postings[:1]))) == [(0, None, None)]
    assert rows(salary_ranges(make_tables(spark, postings[2:]))) == []
