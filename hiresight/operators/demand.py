"""Demand for skill names: rankings, co-occurrence, companions, shares and monthly
series, all counted in distinct in-scope postings.

Counting starts from ``posting_skill_pairs`` (one row per posting and name). That set is
built by joining on ``job_id``, so the per-posting steps here (pairing two names of one
posting, counting a posting's names) reuse its partitioning. Counts per name are
partially aggregated before the shuffle, so the hot skill costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiresight.functions.dates import month_of
from hiresight.functions.numeric import exact_pct
from hiresight.operators.links import named_links, posting_skill_link_counts, posting_skill_pairs, spread_by_posting
from hiresight.operators.trend import monthly_counts, partial_months
from hiresight.sources.tables import JobTables, in_scope

SKILL_COMPANION_RATE_SQL = """
WITH pairs AS (
  SELECT DISTINCT l.job_id, c.skills
  FROM skills_job_dim l
  JOIN skills_dim c ON l.skill_id = c.skill_id
  JOIN job_postings_fact p ON l.job_id = p.job_id
  WHERE p.job_title_short = 'Data Scientist'),
sized AS (SELECT skills, count(*) OVER (PARTITION BY job_id) AS names FROM pairs)
SELECT skills, count(*) AS demand_count,
       count(*) FILTER (WHERE names >= 2) AS with_others,
       ((count(*) FILTER (WHERE names >= 2)) * 20000 + count(*)) // (2 * count(*)) / 100.0
         AS with_others_pct
FROM sized GROUP BY skills
"""

SKILL_PAIR_COOCCURRENCE_ALL_SQL = """
WITH pairs AS (
  SELECT DISTINCT l.job_id, c.skills
  FROM skills_job_dim l
  JOIN skills_dim c ON l.skill_id = c.skill_id
  JOIN job_postings_fact p ON l.job_id = p.job_id
  WHERE p.job_title_short = 'Data Scientist' AND c.skills IS NOT NULL)
SELECT a.skills AS skill_a, b.skills AS skill_b, count(*) AS pair_count
FROM pairs a JOIN pairs b ON a.job_id = b.job_id AND a.skills < b.skills
GROUP BY 1, 2
HAVING count(*) >= 1
"""

MONTHLY_SKILL_DEMAND_SQL = """
WITH pairs AS (
  SELECT DISTINCT l.job_id, c.skills,
         CAST(date_trunc('month', CAST(p.job_posted_date AS DATE)) AS DATE) AS month_posted
  FROM skills_job_dim l
  JOIN skills_dim c ON l.skill_id = c.skill_id
  JOIN job_postings_fact p ON l.job_id = p.job_id
  WHERE p.job_title_short = 'Data Scientist')
SELECT month_posted, skills, count(*) AS demand_count
FROM pairs GROUP BY 1, 2
"""

MONTHLY_TOP_SKILLS_SQL = """
WITH pairs AS (
  SELECT DISTINCT l.job_id, c.skills,
         CAST(date_trunc('month', CAST(p.job_posted_date AS DATE)) AS DATE) AS month_posted
  FROM skills_job_dim l
  JOIN skills_dim c ON l.skill_id = c.skill_id
  JOIN job_postings_fact p ON l.job_id = p.job_id
  WHERE p.job_title_short = 'Data Scientist'),
counted AS (SELECT month_posted, skills, count(*) AS demand_count FROM pairs GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month_posted
                                    ORDER BY demand_count DESC, skills ASC NULLS LAST) AS INTEGER)
              AS demand_rank
  FROM counted)
SELECT month_posted, demand_rank, skills, demand_count FROM ranked WHERE demand_rank <= 3
"""

SKILL_DEMAND_SHARE_SQL = """
WITH pairs AS (
  SELECT DISTINCT l.job_id, c.skills
  FROM skills_job_dim l
  JOIN skills_dim c ON l.skill_id = c.skill_id
  JOIN job_postings_fact p ON l.job_id = p.job_id
  WHERE p.job_title_short = 'Data Scientist'),
total AS (SELECT count(*) AS n FROM job_postings_fact WHERE job_title_short = 'Data Scientist')
SELECT skills, count(*) AS demand_count,
       (count(*) * 20000 + any_value(total.n)) // (2 * any_value(total.n)) / 100.0 AS share_pct
FROM pairs, total GROUP BY skills
"""

SKILL_DEMAND_GROWTH_SQL = """
WITH monthly AS (
  SELECT CAST(date_trunc('month', CAST(job_posted_date AS DATE)) AS DATE) AS month_posted,
         count(*) AS job_count
  FROM job_postings_fact
  WHERE job_title_short = 'Data Scientist' AND job_posted_date IS NOT NULL
  GROUP BY 1),
stats AS (SELECT min(month_posted) AS lo, max(month_posted) AS hi,
                 quantile_cont(job_count, 0.5) AS med FROM monthly),
kept AS (
  SELECT month_posted FROM monthly, stats
  WHERE NOT ((month_posted = lo OR month_posted = hi) AND job_count < 0.25 * med)),
span AS (SELECT min(month_posted) AS first_month, max(month_posted) AS last_month FROM kept),
pairs AS (
  SELECT DISTINCT l.job_id, c.skills,
         CAST(date_trunc('month', CAST(p.job_posted_date AS DATE)) AS DATE) AS month_posted
  FROM skills_job_dim l
  JOIN skills_dim c ON l.skill_id = c.skill_id
  JOIN job_postings_fact p ON l.job_id = p.job_id
  WHERE p.job_title_short = 'Data Scientist'),
counted AS (
  SELECT skills, first_month, last_month,
         count(*) FILTER (WHERE month_posted = first_month) AS first_demand,
         count(*) FILTER (WHERE month_posted = last_month) AS last_demand
  FROM pairs, span
  WHERE month_posted = first_month OR month_posted = last_month
  GROUP BY skills, first_month, last_month)
SELECT skills, first_month, first_demand, last_month, last_demand,
       last_demand - first_demand AS change,
       CASE WHEN first_demand > 0 THEN
         sign(last_demand - first_demand)
           * ((abs(last_demand - first_demand) * 20000 + first_demand) // (2 * first_demand)) / 100.0
       END AS change_pct
FROM counted
"""

MONTHLY_SKILL_SHARE_SQL = """
WITH pairs AS (
  SELECT DISTINCT l.job_id, c.skills,
         CAST(date_trunc('month', CAST(p.job_posted_date AS DATE)) AS DATE) AS month_posted
  FROM skills_job_dim l
  JOIN skills_dim c ON l.skill_id = c.skill_id
  JOIN job_postings_fact p ON l.job_id = p.job_id
  WHERE p.job_title_short = 'Data Scientist'),
counted AS (SELECT month_posted, skills, count(*) AS demand_count FROM pairs GROUP BY 1, 2),
months AS (
  SELECT CAST(date_trunc('month', CAST(job_posted_date AS DATE)) AS DATE) AS month_posted,
         count(*) AS month_postings
  FROM job_postings_fact WHERE job_title_short = 'Data Scientist' GROUP BY 1)
SELECT c.month_posted, c.skills, c.demand_count, m.month_postings,
       (c.demand_count * 20000 + m.month_postings) // (2 * m.month_postings) / 100.0 AS share_pct
FROM counted c JOIN months m ON c.month_posted IS NOT DISTINCT FROM m.month_posted
"""

POSTING_SKILL_COUNTS_SQL = """
WITH pairs AS (
  SELECT DISTINCT l.job_id, c.skills
  FROM skills_job_dim l
  JOIN skills_dim c ON l.skill_id = c.skill_id),
per_posting AS (
  SELECT p.job_id, count(pairs.job_id) AS skill_count
  FROM job_postings_fact p LEFT JOIN pairs ON p.job_id = pairs.job_id
  WHERE p.job_title_short = 'Data Scientist'
  GROUP BY p.job_id)
SELECT skill_count, count(*) AS postings FROM per_posting GROUP BY skill_count
"""

def _by_demand():
    """Demand descending, then name ascending with null last."""
    return [F.desc("demand_count"), F.asc_nulls_last("skills")]


def skill_demand(tables: JobTables, role: str | None = "Data Scientist", pairs: DataFrame | None = None) -> DataFrame:
    """Distinct in-scope postings per skill name (null a group), unranked and unlimited.

    ``pairs`` is ``posting_skill_pairs`` when already computed (a job may write it once
    and share it); by default it is built from ``tables``.
    """
    pairs = posting_skill_pairs(tables, role) if pairs is None else pairs
    return pairs.groupBy("skills").agg(F.count("*").alias("demand_count"))


def top_demand_skills(
    tables: JobTables, role: str | None = "Data Scientist", k: int = 5, pairs: DataFrame | None = None
) -> DataFrame:
    """The ``k`` skill names asked for by the most distinct in-scope postings.

    Salaried or not, every in-scope posting counts; two ids of one name or a repeated
    link count once. Ties go to the name that sorts first, null last.
    """
    return skill_demand(tables, role, pairs).orderBy(*_by_demand()).limit(k)


def _anchor_pairs(pairs: DataFrame, anchor: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows of ``pairs`` sharing a posting with the anchor name, the anchor itself excluded.

    ``anchor`` has at most one row (``skill_a``); it is broadcast, so the anchor's
    postings are selected without a shuffle and paired on ``job_id``, which both sides
    are already partitioned by. Each posting contributes one row per other name.
    """
    cols = ["job_id", "skill_a"] + ([F.col(weight).alias("anchor_weight")] if weight else [])
    anchor_jobs = pairs.join(F.broadcast(anchor), pairs["skills"] == anchor["skill_a"]).select(*cols)
    partners = anchor_jobs.join(pairs, "job_id")
    return partners.where(F.col("skills") != F.col("skill_a"))


def _top_anchor(pairs: DataFrame) -> DataFrame:
    """The most demanded name of ``pairs`` as a lazy one-row DataFrame, empty if it is null."""
    top = pairs.groupBy("skills").agg(F.count("*").alias("demand_count")).orderBy(*_by_demand()).limit(1)
    return top.where(F.col("skills").isNotNull()).select(F.col("skills").alias("skill_a"))


def _cooccurrence(pairs: DataFrame, anchor: DataFrame) -> DataFrame:
    return (
        _anchor_pairs(pairs, anchor)
        .groupBy("skill_a", F.col("skills").alias("skill_b"))
        .agg(F.count("*").alias("co_occurrence_count"))
        .orderBy(F.desc("co_occurrence_count"), F.asc("skill_b"))
    )


def skill_cooccurrence(tables: JobTables, role: str | None = "Data Scientist", pairs: DataFrame | None = None) -> DataFrame:
    """Postings pairing the most demanded skill name with each other name.

    The anchor is found at run time (first row of ``top_demand_skills``) and never
    collected to the driver. A null or missing anchor gives no rows. Counts are distinct
    postings; ordered by count, then partner name. ``pairs`` as in ``skill_demand``.
    """
    pairs = posting_skill_pairs(tables, role) if pairs is None else pairs
    return _cooccurrence(pairs, _top_anchor(pairs))


def skill_cooccurrence_anchored(tables: JobTables, anchor: str | None, role: str | None = "Data Scientist") -> DataFrame:
    """As ``skill_cooccurrence`` with a caller-chosen anchor name, matched as stored."""
    pairs = posting_skill_pairs(tables, role)
    spark = tables.spark
    chosen = spark.createDataFrame([(anchor,)], "skill_a string").where(F.col("skill_a").isNotNull())
    return _cooccurrence(pairs, chosen)


def cooccurrence_dedup_impact(tables: JobTables, role: str | None = "Data Scientist") -> DataFrame:
    """Anchor pair counts before and after removing duplicate ids and repeated links.

    ``raw_count`` is what pairing raw link rows would give: per posting, the product of
    its link rows naming the anchor and naming the partner. ``co_occurrence_count`` is
    the deduplicated count of ``skill_cooccurrence``.
    """
    counts = posting_skill_link_counts(tables, role)
    pairs = counts.select("job_id", "skills", "link_rows")
    anchor = _top_anchor(pairs.select("job_id", "skills"))
    joined = _anchor_pairs(pairs.withColumnRenamed("link_rows", "n"), anchor, weight="n")
    return (
        joined.groupBy("skill_a", F.col("skills").alias("skill_b"))
        .agg(
            F.sum(F.col("anchor_weight") * F.col("n")).alias("raw_count"),
            F.count("*").alias("co_occurrence_count"),
        )
        .withColumn("overcount", F.col("raw_count") - F.col("co_occurrence_count"))
        .orderBy(F.desc("co_occurrence_count"), F.asc("skill_b"))
    )


def skill_companion_rate(tables: JobTables, role: str | None = "Data Scientist") -> DataFrame:
    """Per skill name, the share of its postings that ask for at least one other name.

    The per-posting name count is a window partitioned by ``job_id``, which the pairs
    are already partitioned by; a posting holds at most one row per catalogue name.
    """
    pairs = posting_skill_pairs(tables, role)
    sized = pairs.withColumn("names", F.count("*").over(Window.partitionBy("job_id")))
    return (
        sized.groupBy("skills")
        .agg(F.count("*").alias("demand_count"), F.count_if(F.col("names") >= 2).alias("with_others"))
        .withColumn("with_others_pct", exact_pct("with_others", "demand_count"))
    )


def skill_pair_cooccurrence_all(
    tables: JobTables,
    role: str | None = "Data Scientist",
    min_postings: int = 1,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Postings per unordered pair of different skill names, for pairs with at least
    ``min_postings`` postings.

    ``skill_a`` sorts before ``skill_b`` in binary order of the stored text. Pairs are
    formed within a posting (at most one row per catalogue name, so the fan-out per
    posting is bounded by the catalogue, not by the data) and partially aggregated in
    the same stage, so only per-task pair counts are shuffled.
    """
    pairs = posting_skill_pairs(tables, role) if pairs is None else pairs
    pairs = pairs.where(F.col("skills").isNotNull())
    left = pairs.select("job_id", F.col("skills").alias("skill_a"))
    right = pairs.select("job_id", F.col("skills").alias("skill_b"))
    return (
        left.join(right, "job_id")
        .where(F.col("skill_a") < F.col("skill_b"))
        .groupBy("skill_a", "skill_b")
        .agg(F.count("*").alias("pair_count"))
        .where(F.col("pair_count") >= min_postings)
    )


def monthly_skill_demand(tables: JobTables, role: str | None = "Data Scientist") -> DataFrame:
    """Distinct in-scope postings per calendar month and skill name."""
    scoped = in_scope(tables, role).withColumn("month_posted", month_of("job_posted_date"))
    pairs = named_links(tables, scoped, "month_posted").select("job_id", "skills", "month_posted").distinct()
    return pairs.groupBy("month_posted", "skills").agg(F.count("*").alias("demand_count"))


def monthly_top_skills(tables: JobTables, role: str | None = "Data Scientist", k: int = 3) -> DataFrame:
    """The ``k`` most demanded skill names of each month (the undated month included)."""
    monthly = monthly_skill_demand(tables, role)
    rank = F.row_number().over(Window.partitionBy("month_posted").orderBy(*_by_demand()))
    return (
        monthly.withColumn("demand_rank", rank.cast("int"))
        .where(F.col("demand_rank") <= k)
        .select("month_posted", "demand_rank", "skills", "demand_count")
    )


def top_demand_skills_by_role(tables: JobTables, k: int = 5) -> DataFrame:
    """``top_demand_skills`` for every non-null role in one pass, with ``demand_rank``."""
    tables = spread_by_posting(tables)
    scoped = tables.postings.where(F.col("job_title_short").isNotNull())
    pairs = named_links(tables, scoped, "job_title_short").select("job_id", "skills", "job_title_short").distinct()
    counted = pairs.groupBy("job_title_short", "skills").agg(F.count("*").alias("demand_count"))
    rank = F.row_number().over(Window.partitionBy("job_title_short").orderBy(*_by_demand()))
    return (
        counted.withColumn("demand_rank", rank.cast("int"))
        .where(F.col("demand_rank") <= k)
        .select("job_title_short", "demand_rank", "skills", "demand_count")
    )


def skill_demand_share(tables: JobTables, role: str | None = "Data Scientist") -> DataFrame:
    """Each name's demand as a percentage of all in-scope postings, linked or not.

    The total is a scalar subquery evaluated once, not a join.
    """
    total = in_scope(tables, role).agg(F.count("*")).scalar()
    return skill_demand(tables, role).withColumn("share_pct", exact_pct("demand_count", total))


def skill_demand_approx(tables: JobTables, role: str | None = "Data Scientist", lg_k: int = 14) -> DataFrame:
    """Approximate distinct in-scope postings per skill name, for very large postings sets.

    HyperLogLog sketches per name replace the ``(job_id, name)`` deduplication, so the
    bridge is aggregated map-side into fixed-size sketches and never shuffled by posting
    for this count. ``2 ** lg_k`` registers: under 1 % standard error,
    and near exact for small counts. On tables that fit a few executors the exact
    ``skill_demand`` is as fast.
    """
    links = named_links(tables, in_scope(tables, role))
    return links.groupBy("skills").agg(F.hll_sketch_estimate(F.hll_sketch_agg("job_id", F.lit(lg_k))).cast("double").alias("approx_demand"))


def posting_skill_counts(tables: JobTables, role: str | None = "Data Scientist") -> DataFrame:
    """How many in-scope postings ask for 0, 1, 2, ... distinct skill names."""
    per_posting = posting_skill_pairs(tables, role).groupBy("job_id").agg(F.count("*").alias("skill_count"))
    scoped = in_scope(tables, role).select("job_id")
    return (
        scoped.join(per_posting, "job_id", "left")
        .select(F.coalesce("skill_count", F.lit(0)).cast("long").alias("skill_count"))
        .groupBy("skill_count")
        .agg(F.count("*").alias("postings"))
        .orderBy("skill_count")
    )


def skill_demand_growth(tables: JobTables, role: str | None = "Data Scientist", min_share: float = 0.25) -> DataFrame:
    """Per skill name, distinct in-scope postings in the first and in the last month of
    the trend that is not a partial edge month, and the change between them.

    The two months come from ``partial_months`` as one scalar subquery, and postings
    outside them are dropped before the bridge join, so only two months of links are
    shuffled. Names asked for in either month are listed, with 0 for the other month;
    ``change_pct`` is exact and null when the first month has no demand. Ranked by
    change, rising skills first.
    """
    kept = partial_months(tables, role, min_share).where(~F.col("is_partial"))
    span = kept.agg(F.struct(F.min("month_posted").alias("first"), F.max("month_posted").alias("last")).alias("s"))
    span = span.scalar()
    first, last = span.getField("first"), span.getField("last")
    month = F.col("month_posted")
    scoped = (
        in_scope(tables, role)
        .withColumn("month_posted", month_of("job_posted_date"))
        .where((month == first) | (month == last))
    )
    pairs = named_links(tables, scoped, "month_posted").select("job_id", "skills", "month_posted").distinct()
    counted = pairs.groupBy("skills").agg(
        F.count_if(month == first).alias("first_demand"),
        F.count_if(month == last).alias("last_demand"),
    )
    change = F.col("last_demand") - F.col("first_demand")
    return counted.select(
        "skills",
        first.alias("first_month"),
        "first_demand",
        last.alias("last_month"),
        "last_demand",
        change.alias("change"),
        exact_pct(change, "first_demand").alias("change_pct"),
    ).orderBy(F.desc("change"), F.asc_nulls_last("skills"))


def monthly_skill_share(tables: JobTables, role: str | None = "Data Scientist") -> DataFrame:
    """Per calendar month and skill name, demand as an exact percentage of that month's
    in-scope postings (those without skills included), so a shrinking market does not
    read as falling demand for a skill.

    The month totals are one row per month; the join to them is on the month (null for
    undated postings, matched null-safely) and Spark broadcasts the totals by size.
    """
    demand = monthly_skill_demand(tables, role)
    totals = monthly_counts(in_scope(tables, role)).select(
        F.col("month_posted").alias("total_month"), F.col("job_count").alias("month_postings")
    )
    return demand.join(totals, demand["month_posted"].eqNullSafe(totals["total_month"])).select(
        "month_posted",
        "skills",
        "demand_count",
        "month_postings",
        exact_pct("demand_count", "month_postings").alias("share_pct"),
    )
