"""Plan shape: filters and column selections reach the Parquet scan, no Python runs in
the plans, and no cartesian products appear."""

from __future__ import annotations

import re

import pytest

from hiresight.operators import demand
from hiresight.operators.moves import role_skill_counts
from hiresight.plans import jobs
from tests.compare import assert_same_rows
from tests.fixture import make_tables

SQL_ONLY = [
    "posting_skill_pairs", "top_demand_skills", "skill_cooccurrence", "monthly_demand_trend",
    "top_paying_postings", "top_paying_posting_skills", "avg_salary_by_skill",
    "salary_distribution_by_skill", "optimal_skills", "dq_double_linked_postings", "dq_duplicate_links",
    "skill_pair_cooccurrence_all", "demand_pay_segments", "skill_demand_share", "salary_outlier_postings",
    "skill_salary_premium", "remote_pay_gap", "skill_demand_growth", "schedule_mix_by_role",
    "monthly_skill_salary", "monthly_skill_share", "location_demand",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", SQL_ONLY)
def test_no_python_and_no_cartesian(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_role_and_salary_filters_reach_the_scan(spark, folder):
    plan = plan_of(jobs.optimal_skills(spark, folder))
    assert "PushedFilters: [IsNotNull(job_title_short), EqualTo(job_title_short,Data Scientist), IsNotNull(salary_year_avg)" in plan


def test_scans_read_only_needed_columns(spark, folder):
    plan = plan_of(jobs.monthly_demand_trend(spark, folder))
    assert "ReadSchema: struct<job_id:bigint,job_title_short:string,job_posted_date:timestamp_ntz>" in plan
    assert "company_name" not in plan


def test_optimal_skills_scans_each_table_once(spark, folder):
    plan = plan_of(jobs.optimal_skills(spark, folder))
    for table in ("job_postings_fact", "skills_dim", "skills_job_dim"):
        assert plan.count(f"{table}.parquet]") == 1


def test_exact_quartiles_use_one_buffer(spark, folder):
    plan = plan_of(jobs.salary_distribution_by_skill(spark, folder))
    assert plan.count("partial_percentile(") == 1


def test_remote_pay_gap_is_one_aggregation_without_joins(spark, folder):
    plan = plan_of(jobs.remote_pay_gap(spark, folder))
    assert "Join" not in plan
    assert plan.count("job_postings_fact.parquet]") == 1
    assert plan.count("partial_percentile(") == 2


def test_skill_demand_growth_drops_other_months_before_the_bridge_join(spark, folder):
    plan = plan_of(jobs.skill_demand_growth(spark, folder))
    month_filters = [
        line for line in plan.splitlines()
        if "Filter" in line and "Data Scientist" in line and "job_posted_date" in line and "Subquery" in line
    ]
    assert month_filters, "the two kept months do not filter the postings"
    assert plan.index(month_filters[0]) > plan.index("BroadcastHashJoin [job_id")


@pytest.mark.parametrize("result", [demand.top_demand_skills_by_role, role_skill_counts])
def test_links_of_all_roles_are_dealt_out_by_number(spark, monkeypatch, result):
    """A task gets a bounded number of links, however few bytes they take."""
    tables = make_tables(spark)
    expected = result(tables).collect()
    monkeypatch.setattr("hiresight.operators.links.LINKS_PER_TASK", 1)
    spread = result(tables)
    assert f"hashpartitioning(job_id, {tables.links.count()})" in re.sub(r"#\d+L?", "", plan_of(spread))
    assert_same_rows(spread.collect(), expected)
