"""End-to-end jobs that write their results: the quality audit, the eight-question
analysis of one role, and the cleaned bridge.

Each job writes into a new run of a ``ResultStore`` and commits it at the end, so a
rerun replaces earlier results for readers without deleting anything, and a failed run
is never visible. Row counts in the summaries are read back from the written tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.operators import demand, pay, quality, trend
from hiresight.operators import links as links_ops
from hiresight.sources.store import ResultStore
from hiresight.sources.tables import JobTables

QUALITY_CHECKS: list[tuple[str, Callable[[JobTables], DataFrame]]] = [
    ("duplicate_skill_names", quality.duplicate_skill_names),
    ("duplicate_skill_ids", quality.duplicate_skill_ids),
    ("duplicate_links", quality.duplicate_links),
    ("double_linked_postings", quality.double_linked_postings),
]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def write_quality_checks(tables: JobTables, run) -> DataFrame:
    """Write each check's detail rows and the four-row summary into ``run``."""
    rows = []
    for name, check in QUALITY_CHECKS:
        detail = run.write(name, check(tables))
        if name == "double_linked_postings":
            findings = detail.select(F.col("jobs_linked_to_both_ids").cast("long").alias("findings"))
        else:
            findings = detail.agg(F.count("*").alias("findings"))
        rows.append(findings.select(F.lit(name).alias("check_name"), "findings"))
    summary = _union_all(rows).withColumn("passed", F.col("findings") == 0)
    return run.write("data_quality_summary", summary)


def data_quality_audit(tables: JobTables, out_dir: str) -> DataFrame:
    """Run the four catalogue and bridge checks over whole tables and store them.

    Returns the summary: one row per check with its number of findings and whether it
    passed (no findings).
    """
    run = ResultStore(tables.spark, out_dir).begin()
    summary = write_quality_checks(tables, run)
    run.commit()
    return summary


def analysis_results(
    tables: JobTables,
    role: str | None,
    pairs: DataFrame | None = None,
    links: DataFrame | None = None,
) -> list[tuple[str, DataFrame]]:
    """The eight results of the role analysis, each with its default parameters.

    ``pairs`` and ``links`` are the shared datasets (``posting_skill_pairs`` and
    ``salaried_skill_links``) when already computed; the demand and pay results are then
    derived from them instead of joining the bridge again.
    """
    return [
        ("monthly_demand_trend", trend.monthly_demand_trend(tables, role)),
        ("top_demand_skills", demand.top_demand_skills(tables, role, pairs=pairs)),
        ("skill_cooccurrence", demand.skill_cooccurrence(tables, role, pairs=pairs)),
        ("top_paying_postings", pay.top_paying_postings(tables, role)),
        ("top_paying_posting_skills", pay.top_paying_posting_skills(tables, role)),
        ("avg_salary_by_skill", pay.avg_salary_by_skill(tables, role, links=links)),
        ("salary_distribution_by_skill", pay.salary_distribution_by_skill(tables, role, links=links)),
        ("optimal_skills", pay.optimal_skills(tables, role, links=links)),
    ]


def job_market_analysis(tables: JobTables, out_dir: str, role: str | None = "Data Scientist") -> DataFrame:
    """Run the quality checks, then the eight questions for one role, and store all results.

    The two shared datasets are written first, as tables of the same run, so the bridge
    is joined once for the demand results and once for the pay results; the written
    tables also cut the lineage, so a lost executor does not redo those joins. Returns
    one row per written result (``result_name``, ``result_rows``); an empty result is
    still written and reported with 0. The shared datasets are not counted as results.
    """
    run = ResultStore(tables.spark, out_dir).begin()
    write_quality_checks(tables, run)
    pairs = run.write("posting_skill_pairs", links_ops.posting_skill_pairs(tables, role))
    salaried_links = run.write("salaried_skill_links", links_ops.salaried_skill_links(tables, role))
    counts = []
    for name, df in analysis_results(tables, role, pairs, salaried_links):
        written = run.write(name, df)
        counts.append(written.agg(F.lit(name).alias("result_name"), F.count("*").alias("result_rows")))
    summary = run.write("analysis_summary", _union_all(counts))
    run.commit()
    return summary


#: Copies of one pair that are written out together.
COPY_BLOCK = 100_000


def clean_links(tables: JobTables, out_dir: str) -> DataFrame:
    """Write the bridge without repeated pairs and orphan links; return the clean table.

    Every dropped row goes to ``links_quarantine`` with its reason: ``orphan`` (posting
    or skill missing, or an id null; one row per bridge row) or ``repeat`` (a further
    copy of a kept pair, one row per extra copy). Cleaning a clean bridge gives the same
    rows.

    The rows of each pair are counted first, which Spark combines before the shuffle, and the
    pairs are checked against the posting and catalogue ids and written as ``links_checked``. Both
    outputs are read from that table, so the joins run once and a lost executor does not redo
    them. Extra copies are written out in blocks, so that one pair with very many of them is
    spread over several tasks.
    """
    jobs = tables.postings.select("job_id").distinct().withColumn("has_job", F.lit(True))
    skills = tables.catalog.select("skill_id").distinct().withColumn("has_skill", F.lit(True))
    valid = F.col("has_job").isNotNull() & F.col("has_skill").isNotNull()
    checked = (
        tables.links.groupBy("job_id", "skill_id")
        .agg(F.count("*").alias("copies"))
        .join(jobs, "job_id", "left")
        .join(skills, "skill_id", "left")
        .select("job_id", "skill_id", valid.alias("valid"), "copies")
    )
    run = ResultStore(tables.spark, out_dir).begin()
    checked = run.write("links_checked", checked)
    clean = run.write("links", checked.where("valid").select("job_id", "skill_id"))
    first = F.when(F.col("valid"), F.lit(2)).otherwise(F.lit(1)).cast("long")
    last = F.least(F.col("start") + COPY_BLOCK - 1, F.col("copies"))
    reason = F.when(F.col("valid"), "repeat").otherwise("orphan")
    blocks = (
        checked.where(F.col("copies") >= first)
        .withColumn("start", F.explode(F.sequence(first, F.col("copies"), F.lit(COPY_BLOCK).cast("long"))))
        .repartition("job_id", "skill_id", "start")
    )
    copy = F.explode(F.sequence("start", last)).alias("copy")
    run.write("links_quarantine", blocks.select("job_id", "skill_id", reason.alias("reason"), copy))
    run.commit()
    return clean
