"""One runnable job per result, each taking ``(spark, base_dir)``.

``base_dir`` holds the three tables as ``<table>.parquet``. Jobs use each analysis's
default parameters (role ``"Data Scientist"``). Jobs that write tables or keep stream
checkpoints put them under the session's ``spark.checkpoint.dir`` (see
``hiresight.sources.store``), in a folder named after the job and its input, so a
rerun on the same input resumes or replaces rather than mixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.operators import (
    demand,
    effects,
    kinds,
    links,
    model,
    moves,
    openings,
    pay,
    quality,
    ranges,
    skill_sets,
    stacks,
    trend,
    wide,
)
from hiresight.plans import analysis
from hiresight.sources import loader
from hiresight.sources.arrivals import Arrivals
from hiresight.sources.store import job_dir
from hiresight.sources.tables import (
    CATALOG,
    DEFAULT_ROLE,
    LINKS,
    POSTINGS,
    SCHEMAS,
    read_adverts,
    read_job_tables,
    read_table,
    role_is,
    table_version,
)
from hiresight.streaming import jobs as streams
from hiresight.streaming.sinks import table_stream

# Bumped when a stored layout changes, so old checkpoints are not resumed by new code.
STATE_VERSION = "v3"


def input_key(base_dir: str, *params: object) -> str:
    """A short stable name for an input folder and parameters."""
    text = "|".join([STATE_VERSION, base_dir.rstrip("/"), *map(str, params)])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def _t(spark: SparkSession, base_dir: str):
    return read_job_tables(spark, base_dir)


# Shared datasets
def posting_skill_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return links.posting_skill_pairs(_t(spark, base_dir))


def salaried_skill_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return links.salaried_skill_links(_t(spark, base_dir))


def canonical_skill_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return links.canonical_skill_ids(_t(spark, base_dir))


# Data quality
def dq_duplicate_skill_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_skill_names(_t(spark, base_dir))


def dq_duplicate_skill_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_skill_ids(_t(spark, base_dir))


def dq_duplicate_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_links(_t(spark, base_dir))


def dq_double_linked_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.double_linked_postings(_t(spark, base_dir))


def dq_orphan_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_links(_t(spark, base_dir))


def dq_postings_without_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.postings_without_skills(_t(spark, base_dir))


def dq_role_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.role_variants(_t(spark, base_dir))


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dataset_profile(_t(spark, base_dir))


def schedule_mix_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.schedule_mix_by_role(_t(spark, base_dir))


def location_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.location_demand(_t(spark, base_dir))


def demand_dedup_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.demand_dedup_impact(_t(spark, base_dir))


def duplicate_id_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_id_figures(_t(spark, base_dir))


# Trend
def monthly_demand_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return trend.monthly_demand_trend(_t(spark, base_dir))


def monthly_demand_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    return trend.monthly_demand_by_role(_t(spark, base_dir))


def partial_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return trend.partial_months(_t(spark, base_dir))


def trend_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return trend.trend_summary(_t(spark, base_dir))


def remote_demand_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return trend.remote_demand_trend(_t(spark, base_dir))


def monthly_salary_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return trend.monthly_salary_trend(_t(spark, base_dir))


# Demand
def top_demand_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.top_demand_skills(_t(spark, base_dir))


def skill_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.skill_cooccurrence(_t(spark, base_dir))


def skill_cooccurrence_anchored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Co-occurrence anchored on the catalogue's first named skill (lowest id)."""
    tables = _t(spark, base_dir)
    first = tables.catalog.where(F.col("skills").isNotNull()).orderBy("skill_id").select("skills").first()
    return demand.skill_cooccurrence_anchored(tables, first["skills"] if first else None)


def cooccurrence_dedup_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.cooccurrence_dedup_impact(_t(spark, base_dir))


def skill_companion_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.skill_companion_rate(_t(spark, base_dir))


def skill_pair_cooccurrence_all(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.skill_pair_cooccurrence_all(_t(spark, base_dir))


def monthly_skill_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.monthly_skill_demand(_t(spark, base_dir))


def monthly_top_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.monthly_top_skills(_t(spark, base_dir))


def top_demand_skills_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.top_demand_skills_by_role(_t(spark, base_dir))


def skill_demand_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.skill_demand_share(_t(spark, base_dir))


def skill_demand_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.skill_demand_approx(_t(spark, base_dir))


def posting_skill_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.posting_skill_counts(_t(spark, base_dir))


def skill_demand_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.skill_demand_growth(_t(spark, base_dir))


def monthly_skill_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.monthly_skill_share(_t(spark, base_dir))


def skill_stacks(spark: SparkSession, base_dir: str) -> DataFrame:
    return stacks.skill_stacks(_t(spark, base_dir))


def frequent_skill_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return skill_sets.frequent_skill_sets(_t(spark, base_dir))


def skill_learning_path(spark: SparkSession, base_dir: str) -> DataFrame:
    return skill_sets.skill_learning_path(_t(spark, base_dir))


# Pay
def skill_pay_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    return effects.skill_pay_effects(_t(spark, base_dir))


def top_paying_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.top_paying_postings(_t(spark, base_dir))


def top_paying_posting_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.top_paying_posting_skills(_t(spark, base_dir))


def top_paying_posting_skills_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.top_paying_posting_skills_dedup(_t(spark, base_dir))


def top_paying_skill_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.top_paying_skill_coverage(_t(spark, base_dir))


def avg_salary_by_skill(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.avg_salary_by_skill(_t(spark, base_dir))


def avg_salary_by_skill_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.avg_salary_by_skill_dedup(_t(spark, base_dir))


def thin_sample_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.thin_sample_audit(_t(spark, base_dir))


def salary_distribution_by_skill(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.salary_distribution_by_skill(_t(spark, base_dir))


def salary_distribution_by_skill_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.salary_distribution_by_skill_dedup(_t(spark, base_dir))


def salary_quartiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.salary_quartiles_approx(_t(spark, base_dir))


def mean_median_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.mean_median_gap(_t(spark, base_dir))


def salary_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.salary_spread(_t(spark, base_dir))


def optimal_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.optimal_skills(_t(spark, base_dir))


def optimal_skills_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.optimal_skills_dedup(_t(spark, base_dir))


def optimal_skills_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.optimal_skills_by_role(_t(spark, base_dir))


def demand_pay_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.demand_pay_correlation(_t(spark, base_dir))


def demand_pay_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.demand_pay_segments(_t(spark, base_dir))


def salary_distribution_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.salary_distribution_by_role(_t(spark, base_dir))


def salary_outlier_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.salary_outlier_postings(_t(spark, base_dir))


def skill_salary_premium(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.skill_salary_premium(_t(spark, base_dir))


def remote_pay_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.remote_pay_gap(_t(spark, base_dir))


def monthly_skill_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.monthly_skill_salary(_t(spark, base_dir))


def salary_by_skill_from_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit of the salary model over all roles, on training and held-out postings."""
    return model.salary_model_fit(_t(spark, base_dir))


# Jobs that write results
def load_job_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return loader.load_job_tables(spark, base_dir, job_dir(spark, "load_job_tables", input_key(base_dir)))


def data_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    out = job_dir(spark, "data_quality_audit", input_key(base_dir))
    return analysis.data_quality_audit(_t(spark, base_dir), out)


def job_market_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    out = job_dir(spark, "job_market_analysis", input_key(base_dir, DEFAULT_ROLE))
    return analysis.job_market_analysis(_t(spark, base_dir), out, DEFAULT_ROLE)


def clean_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.clean_links(_t(spark, base_dir), job_dir(spark, "clean_links", input_key(base_dir)))


def wide_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return wide.store_wide_postings(_t(spark, base_dir), job_dir(spark, "wide_postings", input_key(base_dir)))


def job_openings(spark: SparkSession, base_dir: str) -> DataFrame:
    out = job_dir(spark, "job_openings", input_key(base_dir))
    return openings.job_openings(read_adverts(spark, base_dir), out)


def employer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    out = job_dir(spark, "employer_profiles", input_key(base_dir, DEFAULT_ROLE))
    return openings.employer_profiles(_t(spark, base_dir), read_adverts(spark, base_dir), out)


def hard_to_fill_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    return openings.hard_to_fill_skills(_t(spark, base_dir), read_adverts(spark, base_dir))


def scrape_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return openings.scrape_gaps(read_adverts(spark, base_dir))


def salary_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranges.salary_ranges(_t(spark, base_dir))


def posting_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    return kinds.posting_kinds(_t(spark, base_dir), job_dir(spark, "posting_kinds", input_key(base_dir, DEFAULT_ROLE)))


def role_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    return moves.role_moves(_t(spark, base_dir))


# Streams: each table is read as a stream of its Parquet files
def _stream(spark: SparkSession, base_dir: str, table: str):
    # In braces the path is a pattern, which a stream follows to one file or to a folder.
    return table_stream(spark, f"{base_dir.rstrip('/')}/{{{table}.parquet}}", SCHEMAS[table])


def _stream_dirs(
    spark: SparkSession, job: str, base_dir: str, table: str, *params: object, beside: Sequence[str] = ()
) -> tuple[str, str]:
    """Checkpoint and sink of a job over the stream of ``table``, joined with the tables ``beside`` it.

    Files added to ``table`` continue the stream. A replaced file, or any change to the other
    tables, starts it anew.
    """
    versions = [table_version(spark, base_dir, other) for other in beside]
    root = job_dir(spark, job, input_key(base_dir, *versions, *params))
    root = f"{root}/start-{Arrivals(spark, base_dir, table, root).update()}"
    return f"{root}/checkpoint", f"{root}/sink"


def _conformed_stream(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    stream = _stream(spark, base_dir, table)
    return stream.select(*[F.col(f.name) for f in SCHEMAS[table].fields])


def monthly_demand_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint, sink = _stream_dirs(spark, "monthly_demand_stream", base_dir, POSTINGS, DEFAULT_ROLE)
    streams.run_to_end(streams.start_monthly_demand(_conformed_stream(spark, base_dir, POSTINGS), checkpoint, sink))
    return streams.monthly_demand_view(spark, sink)


def skill_demand_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint, sink = _stream_dirs(
        spark, "skill_demand_stream", base_dir, LINKS, DEFAULT_ROLE, beside=[POSTINGS, CATALOG]
    )
    scoped = read_table(spark, base_dir, POSTINGS).where(role_is(DEFAULT_ROLE)).select("job_id")
    query = streams.start_skill_demand(
        _conformed_stream(spark, base_dir, LINKS),
        scoped.repartition("job_id").checkpoint(),
        read_table(spark, base_dir, CATALOG),
        checkpoint,
        sink,
    )
    streams.run_to_end(query)
    return streams.skill_demand_view(spark, sink)


def dq_duplicate_links_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint, sink = _stream_dirs(spark, "dq_duplicate_links_stream", base_dir, LINKS)
    streams.run_to_end(streams.start_duplicate_links(_conformed_stream(spark, base_dir, LINKS), checkpoint, sink))
    return streams.duplicate_links_view(spark, sink)


def top_paying_postings_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint, sink = _stream_dirs(spark, "top_paying_postings_stream", base_dir, POSTINGS, DEFAULT_ROLE)
    streams.run_to_end(streams.start_top_paying(_conformed_stream(spark, base_dir, POSTINGS), checkpoint, sink))
    return streams.top_paying_view(spark, sink)
