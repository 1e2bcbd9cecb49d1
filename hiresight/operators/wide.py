"""The joined table behind most questions: every posting with its month and skill names.

It is stored in one folder per role and month. Folder names must be safe for any role text, and
must tell a missing role from an empty one, so they hold a digest of the role; the role itself
stays an ordinary column.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.functions.dates import date_of, month_of
from hiresight.sources.store import ResultStore
from hiresight.sources.tables import JobTables

TABLE = "wide_postings"


def _role_folder(role: Column) -> Column:
    return F.coalesce(F.concat(F.lit("role-"), F.md5(role.cast("binary"))), F.lit("none"))


def _month_folder(month: Column) -> Column:
    return F.coalesce(F.concat(F.lit("month-"), F.date_format(month, "yyyy-MM")), F.lit("none"))


def wide_postings(tables: JobTables) -> DataFrame:
    """Every posting, as stored, with its day, month and the sorted names of its skills.

    A name counts once however many ids or links lead to it; null names and links to missing
    skills add nothing. A posting without skills has an empty list.
    """
    names = (
        tables.links.join(tables.catalog.where("skills is not null"), "skill_id")
        .groupBy("job_id")
        .agg(F.sort_array(F.collect_set("skills")).alias("skills"))
    )
    return tables.postings.join(names, "job_id", "left").select(
        "job_id",
        "job_title_short",
        "job_location",
        "job_schedule_type",
        "salary_year_avg",
        date_of("job_posted_date").alias("job_posted_date"),
        month_of("job_posted_date").alias("month_posted"),
        F.coalesce("skills", F.array().cast("array<string>")).alias("skills"),
    )


def store_wide_postings(tables: JobTables, out_dir: str) -> DataFrame:
    """Replace the stored table under ``out_dir`` and return it.

    Each run writes a whole new table that readers see once it is complete, so nothing of an
    earlier run is left in it. Spark sizes the files itself, also for a role or month with very
    many postings.
    """
    rows = wide_postings(tables)
    placed = rows.withColumns(
        {"role_folder": _role_folder(F.col("job_title_short")), "month_folder": _month_folder(F.col("month_posted"))}
    )
    run = ResultStore(tables.spark, out_dir).begin()
    folders = ("role_folder", "month_folder")
    stored = run.write(TABLE, placed.hint("rebalance", *folders), partition_by=folders)
    run.commit()
    return stored.select(rows.columns)


def read_wide_postings(store: ResultStore, role: str | None, month: date | None) -> DataFrame:
    """The postings of one role and month, of which ``None`` means those without; reads no others."""
    rows = store.read(TABLE)
    here = (F.col("role_folder") == _role_folder(F.lit(role).cast("string"))) & (
        F.col("month_folder") == _month_folder(F.lit(month).cast("date"))
    )
    return rows.where(here).drop("role_folder", "month_folder")
