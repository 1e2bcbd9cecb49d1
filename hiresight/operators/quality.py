"""Data-quality checks: duplicate names and ids in the catalogue, repeated and orphan
bridge rows, postings without skills, role spelling variants, and dataset profiles.

The four catalogue and bridge checks cover whole tables with no role filter; they are
meant to run before any skill-level aggregate is trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiresight.functions.dates import date_of
from hiresight.functions.numeric import exact_pct, whole_mean
from hiresight.operators.links import posting_skill_link_counts, salaried_skill_links
from hiresight.sources.tables import JobTables, in_scope

ORPHAN_LINKS_SQL = """
WITH tagged AS (
  SELECT l.job_id, l.skill_id,
         CASE WHEN p.job_id IS NULL AND c.skill_id IS NULL THEN 'missing_both'
              WHEN p.job_id IS NULL THEN 'missing_posting'
              WHEN c.skill_id IS NULL THEN 'missing_skill' END AS orphan_kind
  FROM skills_job_dim l
  LEFT JOIN (SELECT DISTINCT job_id FROM job_postings_fact) p ON l.job_id = p.job_id
  LEFT JOIN (SELECT DISTINCT skill_id FROM skills_dim) c ON l.skill_id = c.skill_id
  WHERE l.job_id IS NOT NULL AND l.skill_id IS NOT NULL),
kinds AS (SELECT * FROM (VALUES ('missing_posting'), ('missing_skill'), ('missing_both')) k(orphan_kind))
SELECT k.orphan_kind,
       CAST(count(t.job_id) AS BIGINT) AS link_rows,
       CAST(count(DISTINCT CASE WHEN t.job_id IS NOT NULL THEN (t.job_id, t.skill_id) END) AS BIGINT) AS distinct_pairs
FROM kinds k LEFT JOIN tagged t ON t.orphan_kind = k.orphan_kind
GROUP BY k.orphan_kind
"""

POSTINGS_WITHOUT_SKILLS_SQL = """
WITH linked AS (
  SELECT DISTINCT l.job_id FROM skills_job_dim l JOIN skills_dim c ON l.skill_id = c.skill_id),
flagged AS (
  SELECT p.job_title_short, p.salary_year_avg, linked.job_id IS NULL AS no_skill
  FROM job_postings_fact p LEFT JOIN linked ON p.job_id = linked.job_id)
SELECT job_title_short,
       count(*) AS postings,
       count(*) FILTER (WHERE no_skill) AS without_skills,
       count(*) FILTER (WHERE no_skill AND salary_year_avg IS NOT NULL) AS salaried_without_skills,
       ((count(*) FILTER (WHERE no_skill)) * 20000 + count(*)) // (2 * count(*)) / 100.0 AS without_skills_pct
FROM flagged
GROUP BY job_title_short
"""

ROLE_VARIANTS_SQL = """
WITH roles AS (
  SELECT job_title_short,
         lower(regexp_replace(job_title_short, '^\\s+|\\s+$', '', 'g')) AS folded_role,
         count(*) AS postings
  FROM job_postings_fact WHERE job_title_short IS NOT NULL
  GROUP BY job_title_short)
SELECT job_title_short, folded_role, postings
FROM roles
WHERE folded_role IN (SELECT folded_role FROM roles GROUP BY folded_role HAVING count(*) > 1)
"""

DATASET_PROFILE_SQL = """
SELECT job_title_short,
       count(*) AS postings,
       count(salary_year_avg) AS salaried,
       (count(salary_year_avg) * 20000 + count(*)) // (2 * count(*)) / 100.0 AS salaried_pct,
       min(CAST(job_posted_date AS DATE)) AS first_date,
       max(CAST(job_posted_date AS DATE)) AS last_date
FROM job_postings_fact
GROUP BY job_title_short
"""

SCHEDULE_MIX_BY_ROLE_SQL = """
WITH counted AS (
  SELECT job_title_short, job_schedule_type, count(*) AS postings
  FROM job_postings_fact GROUP BY job_title_short, job_schedule_type),
totals AS (
  SELECT *, sum(postings) OVER (PARTITION BY job_title_short) AS role_postings FROM counted)
SELECT job_title_short, job_schedule_type, postings, CAST(role_postings AS BIGINT) AS role_postings,
       (postings * 20000 + role_postings) // (2 * role_postings) / 100.0 AS share_pct
FROM totals
"""

LOCATION_DEMAND_SQL = """
WITH s AS (SELECT * FROM job_postings_fact WHERE job_title_short = 'Data Scientist'),
total AS (SELECT count(*) AS n, count(*) FILTER (job_location = 'Anywhere') AS remote FROM s)
SELECT job_location, count(*) AS postings,
       (count(*) * 20000 + any_value(total.n)) // (2 * any_value(total.n)) / 100.0 AS share_pct,
       count(salary_year_avg) AS salaried,
       CASE WHEN count(salary_year_avg) > 0 THEN
         CAST((2 * CAST(sum(salary_year_avg) * 1000000 AS HUGEINT) + count(salary_year_avg) * 1000000)
              // (2 * count(salary_year_avg) * 1000000) AS BIGINT) END AS avg_salary,
       (any_value(total.remote) * 20000 + any_value(total.n)) // (2 * any_value(total.n)) / 100.0 AS remote_share_pct
FROM s, total
GROUP BY job_location
ORDER BY postings DESC, job_location ASC NULLS LAST
"""

DEMAND_DEDUP_IMPACT_SQL = """
WITH links AS (
  SELECT l.job_id, c.skills
  FROM skills_job_dim l
  JOIN skills_dim c ON l.skill_id = c.skill_id
  JOIN job_postings_fact p ON l.job_id = p.job_id
  WHERE p.job_title_short = 'Data Scientist'),
per_name AS (
  SELECT skills, count(*) AS raw_count, count(DISTINCT job_id) AS demand_count
  FROM links GROUP BY skills)
SELECT skills, raw_count, demand_count, raw_count - demand_count AS overcount,
       CAST(rank() OVER (ORDER BY raw_count DESC) AS INTEGER) AS raw_rank,
       CAST(rank() OVER (ORDER BY demand_count DESC) AS INTEGER) AS demand_rank
FROM per_name
"""

DUPLICATE_ID_FIGURES_SQL = """
WITH dup AS (
  SELECT skill_id, skills FROM skills_dim
  WHERE skills IN (SELECT skills FROM skills_dim WHERE skills IS NOT NULL
                   GROUP BY skills HAVING count(*) > 1)),
fig AS (
  SELECT l.skill_id, count(*) AS n,
         round(quantile_cont(CAST(p.salary_year_avg AS DOUBLE), 0.5), 4) AS med
  FROM job_postings_fact p JOIN skills_job_dim l ON p.job_id = l.job_id
  WHERE p.job_title_short = 'Data Scientist' AND p.salary_year_avg IS NOT NULL
  GROUP BY l.skill_id),
per_id AS (
  SELECT d.skills, coalesce(f.n, 0) AS n, f.med
  FROM dup d LEFT JOIN fig f ON d.skill_id = f.skill_id)
SELECT skills, count(*) AS id_count,
       (min(n) = max(n)) AND (count(med) = 0 OR (count(med) = count(*) AND min(med) = max(med)))
         AS figures_identical
FROM per_id GROUP BY skills
"""


def duplicate_skill_names(tables: JobTables) -> DataFrame:
    """Skill names stored on more than one catalogue row, with how many rows carry each.

    Names compare exactly as stored; null names form one group.
    """
    return (
        tables.catalog.groupBy("skills")
        .agg(F.count("*").alias("id_count"))
        .where(F.col("id_count") > 1)
    )


def duplicate_skill_ids(tables: JobTables) -> DataFrame:
    """The catalogue rows whose non-null name is shared with another row, by name then id."""
    names = duplicate_skill_names(tables).where(F.col("skills").isNotNull()).select("skills")
    return (
        tables.catalog.join(names, "skills", "left_semi")
        .select("skill_id", "skills")
        .orderBy("skills", "skill_id")
    )


def duplicate_links(tables: JobTables) -> DataFrame:
    """Posting-skill pairs stored more than once in the bridge, with their number of copies.

    Orphan pairs count like any other; partial aggregation keeps the shuffle to one row
    per pair and map task.
    """
    return (
        tables.links.groupBy("job_id", "skill_id")
        .agg(F.count("*").alias("repetitions"))
        .where(F.col("repetitions") > 1)
    )


def double_linked_postings(tables: JobTables) -> DataFrame:
    """Number of postings linked to two or more different ids that share one non-null name.

    Written as a grouping instead of a self-join of the bridge: only links to duplicated
    ids (a small catalogue subset) are kept, then grouped by posting and name. Always
    one row, 0 when clean.
    """
    dup_ids = duplicate_skill_ids(tables)
    per_name = (
        tables.links.join(dup_ids, "skill_id")
        .groupBy("job_id", "skills")
        .agg(F.min("skill_id").alias("lo"), F.max("skill_id").alias("hi"))
        .where(F.col("lo") < F.col("hi"))
    )
    return per_name.agg(F.count_distinct("job_id").alias("jobs_linked_to_both_ids"))


def orphan_links(tables: JobTables) -> DataFrame:
    """Bridge rows whose posting or skill does not exist, by kind, always three rows.

    Kinds are exclusive: ``missing_posting`` (only the posting is absent),
    ``missing_skill`` (only the skill) and ``missing_both``. ``link_rows`` counts rows,
    repeats included; ``distinct_pairs`` counts distinct pairs.
    """
    jobs = tables.postings.select("job_id").distinct().withColumn("has_job", F.lit(True))
    skills = tables.catalog.select("skill_id").distinct().withColumn("has_skill", F.lit(True))
    tagged = (
        tables.links.where(F.col("job_id").isNotNull() & F.col("skill_id").isNotNull())
        .join(jobs, "job_id", "left")
        .join(skills, "skill_id", "left")
        .where(F.col("has_job").isNull() | F.col("has_skill").isNull())
        .withColumn(
            "orphan_kind",
            F.when(F.col("has_job").isNull() & F.col("has_skill").isNull(), "missing_both")
            .when(F.col("has_job").isNull(), "missing_posting")
            .otherwise("missing_skill"),
        )
    )
    pairs = tagged.groupBy("orphan_kind", "job_id", "skill_id").agg(F.count("*").alias("n"))
    kinds = ["missing_posting", "missing_skill", "missing_both"]
    totals = pairs.agg(
        *[F.coalesce(F.sum(F.when(F.col("orphan_kind") == k, F.col("n"))), F.lit(0)).alias(f"rows_{i}") for i, k in enumerate(kinds)],
        *[F.count_if(F.col("orphan_kind") == k).alias(f"pairs_{i}") for i, k in enumerate(kinds)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(k).alias("orphan_kind"),
                F.col(f"rows_{i}").cast("long").alias("link_rows"),
                F.col(f"pairs_{i}").cast("long").alias("distinct_pairs"),
            )
            for i, k in enumerate(kinds)
        ]
    )
    return totals.select(F.inline(rows))


def postings_without_skills(tables: JobTables) -> DataFrame:
    """Per role as stored, postings with no link to an existing catalogue skill.

    ``without_skills_pct`` is their share of the role's postings, in percent.
    """
    linked = (
        tables.links.join(tables.catalog.select("skill_id"), "skill_id", "left_semi")
        .select("job_id")
        .distinct()
        .withColumn("has_skill", F.lit(True))
    )
    flagged = tables.postings.join(linked, "job_id", "left")
    no_skill = F.col("has_skill").isNull()
    return (
        flagged.groupBy("job_title_short")
        .agg(
            F.count("*").alias("postings"),
            F.count_if(no_skill).alias("without_skills"),
            F.count_if(no_skill & F.col("salary_year_avg").isNotNull()).alias("salaried_without_skills"),
        )
        .withColumn("without_skills_pct", exact_pct("without_skills", "postings"))
    )


def fold_role(col: str = "job_title_short"):
    """Role text with surrounding white space, also non-breaking, removed and lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def role_variants(tables: JobTables) -> DataFrame:
    """Role texts that differ from another only by case or surrounding white space.

    An exact role filter misses such variants. One row per stored value whose folded
    form is shared with a different stored value.
    """
    roles = (
        tables.postings.where(F.col("job_title_short").isNotNull())
        .groupBy("job_title_short")
        .agg(F.count("*").alias("postings"))
        .withColumn("folded_role", fold_role())
    )
    shared = F.count("*").over(Window.partitionBy("folded_role"))
    return (
        roles.withColumn("variants", shared)
        .where(F.col("variants") > 1)
        .select("job_title_short", "folded_role", "postings")
    )


def location_demand(tables: JobTables, role: str | None = "Data Scientist", k: int | None = None) -> DataFrame:
    """In-scope postings per location: their exact share of the role, salaried postings and
    their exact whole mean salary (null when none), the busiest location first. ``k`` keeps
    the first ones only. ``remote_share_pct`` repeats the remote share of the whole role.

    A null location is a group of its own; the remote location (``"Anywhere"``) ranks
    like any other. One aggregate per location, combined map-side, so a location holding
    most postings costs one row per map task; the role total is a scalar subquery.
    Ties go to the location that sorts first, null last.
    """
    scoped = in_scope(tables, role)
    total = scoped.agg(F.count("*")).scalar()
    remote = scoped.agg(F.count_if(F.col("job_location") == F.lit("Anywhere"))).scalar()
    per_location = scoped.groupBy("job_location").agg(
        F.count("*").alias("postings"),
        F.count("salary_year_avg").alias("salaried"),
        F.sum("salary_year_avg").alias("total"),
    )
    ordered = (
        per_location.select(
            "job_location",
            "postings",
            exact_pct("postings", total).alias("share_pct"),
            "salaried",
            F.when(F.col("salaried") > 0, whole_mean("total", "salaried")).alias("avg_salary"),
            exact_pct(remote, total).alias("remote_share_pct"),
        )
        .orderBy(F.desc("postings"), F.asc_nulls_last("job_location"))
    )
    return ordered if k is None else ordered.limit(k)


def dataset_profile(tables: JobTables) -> DataFrame:
    """Per role: postings, salaried postings and their share, first and last posting date."""
    day = date_of("job_posted_date")
    return (
        tables.postings.groupBy("job_title_short")
        .agg(
            F.count("*").alias("postings"),
            F.count("salary_year_avg").alias("salaried"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
        )
        .withColumn("salaried_pct", exact_pct("salaried", "postings"))
        .select("job_title_short", "postings", "salaried", "salaried_pct", "first_date", "last_date")
    )


def schedule_mix_by_role(tables: JobTables) -> DataFrame:
    """Per role, postings per schedule type and their exact share of the role's postings.

    A null role or schedule is a group of its own. The postings are counted per role and
    schedule with a map-side partial count; the role totals are a window over those few
    counted rows, so no posting row is shuffled twice.
    """
    counted = tables.postings.groupBy("job_title_short", "job_schedule_type").agg(F.count("*").alias("postings"))
    role_total = F.sum("postings").over(Window.partitionBy("job_title_short"))
    return counted.withColumn("role_postings", role_total.cast("long")).select(
        "job_title_short",
        "job_schedule_type",
        "postings",
        "role_postings",
        exact_pct("postings", "role_postings").alias("share_pct"),
    )


def demand_dedup_impact(tables: JobTables, role: str | None = "Data Scientist") -> DataFrame:
    """Raw link counts against distinct-posting demand per skill name, with both ranks.

    ``overcount`` is how much counting link rows inflates demand; ranks share a place on
    ties (1, 1, 3). The ranking windows see one row per name.
    """
    per_posting = posting_skill_link_counts(tables, role)
    per_name = per_posting.groupBy("skills").agg(
        F.sum("link_rows").alias("raw_count"), F.count("*").alias("demand_count")
    )
    return per_name.select(
        "skills",
        "raw_count",
        "demand_count",
        (F.col("raw_count") - F.col("demand_count")).alias("overcount"),
        F.rank().over(Window.orderBy(F.desc("raw_count"))).cast("int").alias("raw_rank"),
        F.rank().over(Window.orderBy(F.desc("demand_count"))).cast("int").alias("demand_rank"),
    )


def duplicate_id_figures(tables: JobTables, role: str | None = "Data Scientist") -> DataFrame:
    """For each duplicated name, whether its ids show identical salaried demand and median.

    Per id: salaried in-scope link rows (repeats kept) and their median salary rounded to
    4 places; an id without such links has 0 and a null median. Two null medians count
    as equal.
    """
    dup_ids = duplicate_skill_ids(tables)
    figures = (
        salaried_skill_links(tables, role)
        .join(dup_ids.select("skill_id"), "skill_id", "left_semi")
        .groupBy("skill_id")
        .agg(F.count("*").alias("n"), F.round(F.median("salary_year_avg"), 4).alias("med"))
    )
    per_id = dup_ids.join(figures, "skill_id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    same_n = F.min("n") == F.max("n")
    meds = F.count("med")
    same_med = (meds == 0) | ((meds == F.count("*")) & (F.min("med") == F.max("med")))
    return per_id.groupBy("skills").agg(
        F.count("*").alias("id_count"), (same_n & same_med).alias("figures_identical")
    )


def data_quality_summary(tables: JobTables) -> DataFrame:
    """The four catalogue and bridge checks with their number of findings, four rows.

    ``passed`` is true when a check found nothing.
    """
    counts = [
        ("duplicate_skill_names", duplicate_skill_names(tables).agg(F.count("*").alias("findings"))),
        ("duplicate_skill_ids", duplicate_skill_ids(tables).agg(F.count("*").alias("findings"))),
        ("duplicate_links", duplicate_links(tables).agg(F.count("*").alias("findings"))),
        (
            "double_linked_postings",
            double_linked_postings(tables).select(F.col("jobs_linked_to_both_ids").alias("findings")),
        ),
    ]
    out = None
    for name, df in counts:
        row = df.select(F.lit(name).alias("check_name"), F.col("findings").cast("long"))
        out = row if out is None else out.unionByName(row)
    return out.withColumn("passed", F.col("findings") == 0)
