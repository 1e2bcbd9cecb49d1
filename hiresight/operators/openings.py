"""Openings: postings that advertise the same job again, on other boards or later.

Whether a posting continues an opening depends on calendar days alone, so the days of each
employer, title and location are chained, not its postings. Those days are few however often
a job is advertised, and Spark combines them before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiresight.functions.dates import date_of
from hiresight.functions.numeric import exact_pct, share_of
from hiresight.operators.links import posting_skill_pairs
from hiresight.sources.store import ResultStore
from hiresight.sources.tables import REMOTE_LOCATION, JobTables, role_is

ADVERT = ["company_name", "job_title", "job_location"]


def posting_openings(adverts: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """``adverts`` with ``opening_id`` and ``posted_day``, one row per posting.

    ``adverts`` holds ``job_id``, employer, title, location and ``job_posted_date``. Postings
    that agree in all three texts as stored share an opening while no gap between their days
    exceeds ``max_gap_days``; the opening is named after its first posting by time, then id. A
    posting without one of the texts or without a date is an opening of its own.
    """
    adverts = adverts.withColumn("posted_day", date_of("job_posted_date"))
    days = (
        adverts.dropna(subset=[*ADVERT, "posted_day"])
        .groupBy(*ADVERT, "posted_day")
        .agg(F.min(F.struct("job_posted_date", "job_id")).alias("first"))
    )
    in_order = Window.partitionBy(*ADVERT).orderBy("posted_day")
    gap = F.date_diff("posted_day", F.lag("posted_day").over(in_order))
    opens = F.when(gap.isNull() | (gap > max_gap_days), F.col("first.job_id"))
    chained = days.withColumn("opens", opens).select(
        *ADVERT, "posted_day", F.last("opens", ignorenulls=True).over(in_order).alias("opening_id")
    )
    return adverts.join(chained, [*ADVERT, "posted_day"], "left").withColumn(
        "opening_id", F.coalesce("opening_id", "job_id")
    )


def summarise_openings(assigned: DataFrame) -> DataFrame:
    """One row per opening of ``posting_openings``: its texts, postings, boards and days."""
    return (
        assigned.groupBy("opening_id", *ADVERT)
        .agg(
            F.count("*").alias("postings"),
            F.count_distinct("job_via").alias("boards"),
            F.min("posted_day").alias("first_posted"),
            F.max("posted_day").alias("last_posted"),
        )
    )


def job_openings(adverts: DataFrame, out_dir: str, max_gap_days: int = 30) -> DataFrame:
    """Write ``posting_openings`` and ``openings`` as a new run under ``out_dir``; return the latter."""
    run = ResultStore(adverts.sparkSession, out_dir).begin()
    assigned = run.write("posting_openings", posting_openings(adverts, max_gap_days))
    openings = run.write("openings", summarise_openings(assigned))
    run.commit()
    return openings


def hard_to_fill_skills(
    tables: JobTables,
    adverts: DataFrame,
    role: str | None = "Data Scientist",
    max_gap_days: int = 30,
    more_than: int = 10,
) -> DataFrame:
    """``skills, openings, readvertised, readvertised_pct``: how often openings return, by skill.

    An opening counts by the role and skill names of its first posting, and only if it began at
    least ``max_gap_days`` before the latest day of ``adverts``, so that it had time to return. It
    is readvertised when its last day is later than its first; copies on other boards on the same
    day don't count. Names that at most ``more_than`` openings ask for are left out.
    """
    latest = adverts.agg(F.max(date_of("job_posted_date"))).first()[0]
    span = posting_openings(adverts, max_gap_days).groupBy("opening_id")
    span = span.agg(F.min("posted_day").alias("first_day"), F.max("posted_day").alias("last_day"))
    settled = span.where(F.date_diff(F.lit(latest).cast("date"), "first_day") >= max_gap_days)
    named = posting_skill_pairs(tables, role).where(F.col("skills").isNotNull())
    return (
        named.join(settled, named["job_id"] == settled["opening_id"])
        .groupBy("skills")
        .agg(F.count("*").alias("openings"), F.count_if(F.col("last_day") > F.col("first_day")).alias("readvertised"))
        .where(F.col("openings") > more_than)
        .withColumn("readvertised_pct", exact_pct("readvertised", "openings"))
    )


def employer_profiles(
    tables: JobTables, adverts: DataFrame, out_dir: str, role: str | None = "Data Scientist", k: int = 5
) -> DataFrame:
    """Write and return one row per employer of the role: how much it hires, pays and asks for.

    ``postings`` and the ``openings`` they belong to, ``remote`` and ``salaried`` postings, the exact
    ``median_salary``, and the ``top_skills``: up to ``k`` names that most of its postings carry.
    Employers compare as stored, and postings without one are left out.
    """
    scoped = posting_openings(adverts).where(role_is(role) & F.col("company_name").isNotNull())
    figures = scoped.groupBy("company_name").agg(
        F.count("*").alias("postings"),
        F.count_distinct("opening_id").alias("openings"),
        F.count_if(F.col("job_location") == REMOTE_LOCATION).alias("remote"),
        F.count("salary_year_avg").alias("salaried"),
        F.median("salary_year_avg").alias("median_salary"),
    )
    named = posting_skill_pairs(tables, role).where(F.col("skills").isNotNull())
    counts = named.join(scoped.select("job_id", "company_name"), "job_id").groupBy("company_name", "skills").count()
    # An employer has at most one row for each name of the catalogue here.
    most = Window.partitionBy("company_name").orderBy(F.desc("count"), "skills")
    ranked = counts.withColumn("place", F.row_number().over(most)).where(F.col("place") <= k)
    top = ranked.groupBy("company_name").agg(F.sort_array(F.collect_list(F.struct("place", "skills"))).alias("top"))
    profiles = figures.join(top, "company_name", "left").select(
        *figures.columns, F.coalesce(F.col("top.skills"), F.array().cast("array<string>")).alias("top_skills")
    )
    run = ResultStore(adverts.sparkSession, out_dir).begin()
    written = run.write("employer_profiles", profiles)
    run.commit()
    return written


def scrape_gaps(adverts: DataFrame, min_share: float = 0.25, more_than: int = 10) -> DataFrame:
    """``job_via, first_day, last_day, days, job_count, missing_count``: days a board delivered little.

    A board's usual count is the median of its postings a day, over the days on which it has any.
    Boards with a usual count above ``more_than`` are looked at on every day from the first to the
    last of any board; days with fewer than ``min_share`` of the usual count, or none, are thin, and
    thin days in a row are one gap. Postings without a board or date are left out.
    """
    day = date_of("job_posted_date").alias("day")
    counts = adverts.select("job_via", day).dropna().groupBy("job_via", "day").agg(F.count("*").alias("n")).checkpoint()
    # Medians of counts are whole or half numbers, so twice the median is whole.
    boards = counts.groupBy("job_via").agg((2 * F.median("n")).cast("long").alias("twice")).where(F.col("twice") > 2 * more_than)
    first, last = counts.agg(F.min("day"), F.max("day")).first()
    every = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day")
    daily = boards.select("job_via", "twice", every).join(counts, ["job_via", "day"], "left").fillna(0, ["n"])
    thin = daily.where((2 * F.col("n")).cast("decimal(18,0)") < share_of(min_share, "twice"))
    in_order = Window.partitionBy("job_via").orderBy("day")
    gaps = thin.withColumn("gap", F.date_sub("day", F.row_number().over(in_order))).groupBy("job_via", "twice", "gap")
    return gaps.agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("days"),
        F.sum("n").alias("job_count"),
    ).select(
        "job_via",
        "first_day",
        "last_day",
        "days",
        "job_count",
        (F.col("days") * F.col("twice") / 2 - F.col("job_count")).alias("missing_count"),
    )
