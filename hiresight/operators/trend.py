"""Monthly series of in-scope postings: counts, change from the previous listed month,
thin edge months, a summary of the trend, and its per-role, remote and salary variants.

Every series is aggregated first, so the ordering windows that follow see one row per
month (per role); a window without a partition is then a single small task, not a
bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiresight.functions.dates import month_of
from hiresight.functions.numeric import exact_pct, exact_ratio, share_of, whole_mean
from hiresight.sources.tables import JobTables, in_scope, salaried

PARTIAL_MONTHS_SQL = """
WITH monthly AS (
  SELECT CAST(date_trunc('month', CAST(job_posted_date AS DATE)) AS DATE) AS month_posted,
         count(*) AS job_count
  FROM job_postings_fact
  WHERE job_title_short = 'Data Scientist' AND job_posted_date IS NOT NULL
  GROUP BY 1),
stats AS (SELECT min(month_posted) AS lo, max(month_posted) AS hi,
                 quantile_cont(job_count, 0.5) AS med FROM monthly)
SELECT month_posted, job_count,
       (month_posted = lo OR month_posted = hi) AND job_count < 0.25 * med AS is_partial
FROM monthly, stats
"""

REMOTE_DEMAND_TREND_SQL = """
SELECT CAST(date_trunc('month', CAST(job_posted_date AS DATE)) AS DATE) AS month_posted,
       count(*) AS job_count,
       count(*) FILTER (WHERE job_location = 'Anywhere') AS remote_count,
       ((count(*) FILTER (WHERE job_location = 'Anywhere')) * 20000 + count(*)) // (2 * count(*)) / 100.0
         AS remote_pct
FROM job_postings_fact WHERE job_title_short = 'Data Scientist'
GROUP BY 1
"""

MONTHLY_SALARY_TREND_SQL = """
SELECT CAST(date_trunc('month', CAST(job_posted_date AS DATE)) AS DATE) AS month_posted,
       count(*) AS salaried,
       CAST((2 * CAST(sum(salary_year_avg) * 1000000 AS HUGEINT) + count(*) * 1000000)
            // (2 * count(*) * 1000000) AS BIGINT) AS avg_salary,
       quantile_cont(CAST(salary_year_avg AS DOUBLE), 0.5) AS median_salary
FROM job_postings_fact
WHERE job_title_short = 'Data Scientist' AND salary_year_avg IS NOT NULL
GROUP BY 1
"""


def monthly_counts(postings: DataFrame, *keys: str) -> DataFrame:
    """Postings per calendar month (null month for undated postings), per ``keys``."""
    return postings.groupBy(*keys, month_of("job_posted_date").alias("month_posted")).agg(
        F.count("job_id").alias("job_count")
    )


def _with_change(counts: DataFrame, *keys: str) -> DataFrame:
    order = F.asc_nulls_last("month_posted")
    window = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    prev = F.lag("job_count").over(window)
    return (
        counts.withColumn("previous_month_count", prev)
        .withColumn("abs_var", F.col("job_count") - F.col("previous_month_count"))
        .withColumn("relative_var", exact_pct("abs_var", "previous_month_count"))
    )


def monthly_demand_trend(tables: JobTables, role: str | None = "Data Scientist") -> DataFrame:
    """In-scope postings per calendar month, with change from the previous listed month.

    Months without postings have no row, so a month is compared with the last month
    present. The first row has null change columns; undated postings form a last row
    with a null month. ``relative_var`` is an exact percentage rounded to 2 places.
    """
    counts = monthly_counts(in_scope(tables, role))
    return _with_change(counts).select(
        "month_posted", "job_count", "previous_month_count", "abs_var", "relative_var"
    ).orderBy(F.asc_nulls_last("month_posted"))


def monthly_demand_by_role(tables: JobTables) -> DataFrame:
    """``monthly_demand_trend`` for every role (null a group) in one pass."""
    counts = monthly_counts(tables.postings, "job_title_short")
    return _with_change(counts, "job_title_short").select(
        "job_title_short", "month_posted", "job_count", "previous_month_count", "abs_var", "relative_var"
    )


def partial_months(tables: JobTables, role: str | None = "Data Scientist", min_share: float = 0.25) -> DataFrame:
    """Dated months of the trend, flagging thin edge months.

    A month is partial when it is the first or last dated month and its count is below
    ``min_share`` times the median monthly count (interpolated for an even number of
    months). Such months are scraping edges rather than market moves.
    """
    counts = monthly_counts(in_scope(tables, role)).where(F.col("month_posted").isNotNull())
    every = Window.partitionBy()
    edge = (F.col("month_posted") == F.min("month_posted").over(every)) | (
        F.col("month_posted") == F.max("month_posted").over(every)
    )
    # The median of counts is a whole or a half number, so twice the median is whole.
    twice_median = (2 * F.median("job_count").over(every)).cast("long")
    thin = (2 * F.col("job_count")).cast("decimal(18,0)") < share_of(min_share, twice_median)
    return counts.select("month_posted", "job_count", (edge & thin).alias("is_partial")).orderBy("month_posted")


def trend_summary(tables: JobTables, role: str | None = "Data Scientist", min_share: float = 0.25) -> DataFrame:
    """One row summarising the trend without partial edge months.

    Start-to-end change, mean monthly count, and the least and greatest change between
    consecutive kept months, all in exact arithmetic rounded to 2 places. Changes are
    taken after the partial months are dropped.
    """
    kept = partial_months(tables, role, min_share).where(~F.col("is_partial"))
    step = F.try_divide(
        (F.col("job_count") - F.col("prev")).cast("decimal(18,0)") * F.lit(100).cast("decimal(3,0)"),
        F.col("prev").cast("decimal(18,0)"),
    )
    steps = kept.withColumn("prev", F.lag("job_count").over(Window.orderBy("month_posted"))).withColumn("step", step)
    agg = steps.agg(
        F.min("month_posted").alias("first_month"),
        F.max("month_posted").alias("last_month"),
        F.min_by("job_count", "month_posted").alias("first_count"),
        F.max_by("job_count", "month_posted").alias("last_count"),
        F.sum("job_count").alias("total"),
        F.count("job_count").alias("months"),
        F.min("step").alias("min_step"),
        F.max("step").alias("max_step"),
    )
    return agg.select(
        "first_month",
        "last_month",
        exact_pct(F.col("last_count") - F.col("first_count"), "first_count").alias("change_pct"),
        exact_ratio("total", "months", 2, 1).alias("avg_monthly"),
        F.round("min_step", 2).cast("double").alias("min_change_pct"),
        F.round("max_step", 2).cast("double").alias("max_change_pct"),
    )


def remote_demand_trend(
    tables: JobTables, role: str | None = "Data Scientist", location: str = "Anywhere"
) -> DataFrame:
    """Monthly in-scope postings, those at ``location`` (exact text), and their share."""
    at = F.col("job_location") == F.lit(location)
    return (
        in_scope(tables, role)
        .groupBy(month_of("job_posted_date").alias("month_posted"))
        .agg(F.count("*").alias("job_count"), F.count_if(at).alias("remote_count"))
        .withColumn("remote_pct", exact_pct("remote_count", "job_count"))
        .orderBy(F.asc_nulls_last("month_posted"))
    )


def monthly_salary_trend(tables: JobTables, role: str | None = "Data Scientist") -> DataFrame:
    """Per month: salaried in-scope postings, their whole mean salary and median salary."""
    return (
        salaried(in_scope(tables, role))
        .groupBy(month_of("job_posted_date").alias("month_posted"))
        .agg(
            F.count("*").alias("salaried"),
            F.sum("salary_year_avg").alias("total"),
            F.median("salary_year_avg").alias("median_salary"),
        )
        .select(
            "month_posted",
            "salaried",
            whole_mean("total", "salaried").alias("avg_salary"),
            "median_salary",
        )
        .orderBy(F.asc_nulls_last("month_posted"))
    )
