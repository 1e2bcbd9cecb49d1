"""Validated loading of the raw tables.

Each table is read, checked for its required columns (a missing one fails the job,
extra ones are ignored) and cast to its declared types. Rows that break a key or a
reference are not dropped silently: they go to a quarantine table with the reason.

* postings and catalogue: a row is kept when its id is not null and no other row has
  the same id; every copy of a repeated id is quarantined;
* bridge: a row is kept when both ids are set, the posting is a kept posting and the
  skill a kept catalogue row. Repeated pairs are kept (they are reported by the quality
  checks, not removed here).

Repeated ids are found with a partially aggregated count, so a hot id costs one row per
map task; a join that adaptive execution may split then tags their rows. Tagged rows are
written once, and the kept and the quarantined table come from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.sources.store import ResultStore, Run
from hiresight.sources.tables import CATALOG, LINKS, POSTINGS, SCHEMAS, validated_table


def check_keys(df: DataFrame, key: str) -> DataFrame:
    """``df`` with ``reason``: why a row's key is no key, null for rows to keep."""
    present = df.where(F.col(key).isNotNull())
    repeated = present.groupBy(key).agg(F.count("*").alias("copies")).where("copies > 1")
    reason = F.when(F.col(key).isNull(), f"null {key}").when(F.col("copies").isNotNull(), f"repeated {key}")
    return df.join(repeated, key, "left").select(*df.columns, reason.alias("reason"))


def check_links(links: DataFrame, kept_postings: DataFrame, kept_catalog: DataFrame) -> DataFrame:
    """``links`` with ``reason``: what a row lacks, null for rows to keep. The ids are checked
    against those of the kept postings and catalogue rows."""
    jobs = kept_postings.select("job_id").withColumn("has_job", F.lit(True))
    skills = kept_catalog.select("skill_id").withColumn("has_skill", F.lit(True))
    no_job, no_skill = F.col("has_job").isNull(), F.col("has_skill").isNull()
    reason = (
        F.when(F.col("job_id").isNull() | F.col("skill_id").isNull(), "null id")
        .when(no_job & no_skill, "missing posting and skill")
        .when(no_job, "missing posting")
        .when(no_skill, "missing skill")
    )
    tagged = links.join(jobs, "job_id", "left").join(skills, "skill_id", "left")
    return tagged.select("job_id", "skill_id", reason.alias("reason"))


def _write_checked(run: Run, name: str, tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the tagged rows once, then the kept and the rejected ones from that table."""
    checked = run.write(f"{name}_checked", tagged)
    kept = run.write(name, checked.where("reason is null").drop("reason"))
    return kept, run.write(f"{name}_quarantine", checked.where("reason is not null"))


def _report_row(name: str, kept: DataFrame, bad: DataFrame) -> DataFrame:
    flags = kept.select(F.lit(True).alias("kept")).unionByName(bad.select(F.lit(False).alias("kept")))
    return flags.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("rows_read"),
        F.count_if("kept").alias("rows_kept"),
        F.count_if(~F.col("kept")).alias("rows_quarantined"),
    )


def load_job_tables(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Read, validate and store the three tables; return the per-table report.

    Kept rows are written as typed tables ``<table>`` and rejected rows as
    ``<table>_quarantine`` (with ``reason``) in a new run of the store at ``out_dir``.
    The report has one row per table: ``rows_read = rows_kept + rows_quarantined``,
    counted from what was written. Postings and catalogue are written first and the
    bridge is checked against those written tables, so the repeated-id checks run once.
    """
    raw = {name: validated_table(spark, base_dir, name) for name in SCHEMAS}
    run = ResultStore(spark, out_dir).begin()
    written = {}
    for name, key in ((POSTINGS, "job_id"), (CATALOG, "skill_id")):
        written[name] = _write_checked(run, name, check_keys(raw[name], key))
    checked_links = check_links(raw[LINKS], written[POSTINGS][0], written[CATALOG][0])
    written[LINKS] = _write_checked(run, LINKS, checked_links)
    report = None
    for name in (POSTINGS, CATALOG, LINKS):
        row = _report_row(name, *written[name])
        report = row if report is None else report.unionByName(row)
    report = run.write("load_report", report)
    run.commit()
    return report
