"""Jobs that write results: loading with quarantine, the quality audit, the role analysis,
bridge cleaning and the monthly count merge."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hiresight.operators import trend
from hiresight.plans import analysis
from hiresight.plans.upsert import MonthlyCountStore
from hiresight.sources import loader
from hiresight.sources.store import ResultStore
from hiresight.sources.tables import MissingColumnError, conform, POSTINGS_SCHEMA
from tests.fixture import CATALOG, LINKS, POSTINGS, make_tables, rows


def write_raw(spark, folder, postings, catalog, links_):
    t = make_tables(spark, postings=postings, catalog=catalog, links=links_)
    t.postings.withColumn("company_name", F.lit("made-up employer")).write.parquet(f"{folder}/job_postings_fact.parquet")
    t.catalog.write.parquet(f"{folder}/skills_dim.parquet")
    t.links.write.parquet(f"{folder}/skills_job_dim.parquet")


def test_load_job_tables_quarantines(spark, scratch):
    postings = POSTINGS + [(3, "Data Scientist", None, None, None, None), (None, "x", None, None, None, None)]
    catalog = CATALOG + [(7, "lua again")]
    write_raw(spark, f"{scratch}/in", postings, catalog, LINKS + [(None, 1)])
    report = sorted(rows(loader.load_job_tables(spark, f"{scratch}/in", f"{scratch}/out")))
    # both rows of posting 3 and the null id are quarantined, both rows of skill 7, and the
    # links to posting 3, to posting 99, to (3, 98) and the link with a null id
    assert report == [("job_postings_fact", 9, 6, 3), ("skills_dim", 8, 6, 2), ("skills_job_dim", 18, 13, 5)]
    store = ResultStore(spark, f"{scratch}/out")
    reasons = rows(store.read("skills_job_dim_quarantine").groupBy("reason").count().orderBy("reason"))
    assert reasons == [("missing posting", 3), ("missing posting and skill", 1), ("null id", 1)]
    kept = store.read("job_postings_fact")
    assert [f.dataType for f in kept.schema.fields] == [f.dataType for f in POSTINGS_SCHEMA.fields]
    assert sorted(r[0] for r in rows(kept.select("job_id"))) == [1, 2, 4, 5, 6, 7]


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, "x")], "job_id long, job_title_short string")
    with pytest.raises(MissingColumnError, match="salary_year_avg"):
        conform(df, POSTINGS_SCHEMA, "job_postings_fact")


def test_quality_audit(spark, scratch):
    summary = rows(analysis.data_quality_audit(make_tables(spark), scratch).orderBy("check_name"))
    assert summary == [
        ("double_linked_postings", 2, False), ("duplicate_links", 1, False),
        ("duplicate_skill_ids", 2, False), ("duplicate_skill_names", 1, False),
    ]
    clean = make_tables(spark, catalog=[(1, "python")], links=[(1, 1)])
    assert [r[2] for r in rows(analysis.data_quality_audit(clean, scratch))] == [True] * 4
    assert all(r[2] for r in rows(ResultStore(spark, scratch).read("data_quality_summary")))


def test_job_market_analysis_rerun_replaces(spark, scratch):
    t = make_tables(spark)
    first = dict(rows(analysis.job_market_analysis(t, scratch)))
    assert first == {
        "monthly_demand_trend": 3, "top_demand_skills": 5, "skill_cooccurrence": 3, "top_paying_postings": 3,
        "top_paying_posting_skills": 7, "avg_salary_by_skill": 4, "salary_distribution_by_skill": 0, "optimal_skills": 0,
    }
    smaller = make_tables(spark, postings=POSTINGS[:3])
    second = dict(rows(analysis.job_market_analysis(smaller, scratch)))
    store = ResultStore(spark, scratch)
    assert store.read("monthly_demand_trend").count() == second["monthly_demand_trend"] == 2
    assert dict(rows(store.read("analysis_summary"))) == second


def test_clean_links_is_idempotent(spark, scratch):
    t = make_tables(spark)
    clean = rows(analysis.clean_links(t, f"{scratch}/a"))
    assert sorted(clean) == sorted(set(l for l in LINKS if l[0] in {p[0] for p in POSTINGS} and l[1] <= 7))
    quarantine = rows(ResultStore(spark, f"{scratch}/a").read("links_quarantine").orderBy("reason", "job_id"))
    assert quarantine == [(3, 98, "orphan", 1), (99, 1, "orphan", 1), (2, 2, "repeat", 2)]
    again = make_tables(spark, links=clean)
    assert sorted(rows(analysis.clean_links(again, f"{scratch}/b"))) == sorted(clean)
    assert ResultStore(spark, f"{scratch}/b").read("links_quarantine").count() == 0


def test_monthly_count_merge_is_restart_safe(spark, scratch):
    t = make_tables(spark)
    store = MonthlyCountStore(spark, scratch)
    parts = [t.postings.where(F.col("job_id") % 2 == i) for i in (0, 1)]
    assert store.merge(parts[0], "a")
    assert not store.merge(parts[0], "a")
    reopened = MonthlyCountStore(spark, scratch)
    assert reopened.merge(parts[1], "b")
    assert not reopened.merge(parts[1], "b")
    expected = rows(trend.monthly_demand_trend(t).select("month_posted", "job_count"))
    assert rows(MonthlyCountStore(spark, scratch).counts()) == expected
    assert sorted(r[0] for r in rows(reopened.merged_batches())) == ["a", "b"]


def test_salary_type_is_kept(spark):
    t = make_tables(spark)
    assert t.postings.schema["salary_year_avg"].dataType.simpleString() == "decimal(18,6)"
    assert rows(t.postings.where("job_id = 1").select("salary_year_avg"))[0][0] == Decimal("100000.500000")


def test_job_market_analysis_results_equal_the_queries(spark, scratch):
    t = make_tables(spark)
    analysis.job_market_analysis(t, scratch)
    store = ResultStore(spark, scratch)
    for name, df in analysis.analysis_results(t, "Data Scientist"):
        assert sorted(rows(store.read(name)), key=repr) == sorted(rows(df), key=repr), name
    assert store.read("posting_skill_pairs").count() == 10
    assert store.read("salaried_skill_links").count() == 10
