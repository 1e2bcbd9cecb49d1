"""Shared building blocks: postings joined to skill names through the bridge.

Two facts about the data shape everything here:

* the catalogue stores some names under two ids, and the bridge repeats some pairs, so
  counting by name without removing repeats double-counts;
* the bridge grows with the postings while the catalogue stays small. Joins are left to
  Spark's size-based choice: the catalogue is broadcast, and the bridge only while its
  estimated size stays under the broadcast threshold (small tables); beyond it the join
  shuffles on ``job_id``. The bridge is never repartitioned by skill (one skill holds
  about a tenth of all links).

The in-scope postings are joined to the bridge on ``job_id``. Later steps group by
``(job_id, ...)`` or join on ``job_id`` again, which reuses that partitioning instead of
shuffling a second time.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiresight.sources.tables import JobTables, in_scope, salaried

#: Links that one task joins and groups when every posting takes part; this takes a few hundred MB.
LINKS_PER_TASK = 1_000_000

CANONICAL_SKILL_IDS_SQL = """
SELECT skill_id, skills,
       CASE WHEN skills IS NULL THEN skill_id
            ELSE min(skill_id) OVER (PARTITION BY skills) END AS canonical_skill_id,
       (CASE WHEN skills IS NULL THEN skill_id
             ELSE min(skill_id) OVER (PARTITION BY skills) END) <> skill_id AS is_duplicate
FROM skills_dim
"""


def spread_by_posting(tables: JobTables) -> JobTables:
    """``tables`` with postings and bridge dealt out by ``job_id``, so that a task's share stays small.

    For results that take in every posting. Spark sizes the parts of a shuffle by their bytes, and
    links are so small that such a part holds many millions of them, which then fill a task's memory.
    A bridge with fewer than ``LINKS_PER_TASK`` links for each core is left as it is.
    """
    parts = -(-tables.links.count() // LINKS_PER_TASK)
    if parts <= tables.spark.sparkContext.defaultParallelism:
        return tables
    dealt = {name: getattr(tables, name).repartition(parts, "job_id") for name in ("postings", "links")}
    return replace(tables, **dealt)


def named_links(tables: JobTables, postings: DataFrame, *posting_cols: str) -> DataFrame:
    """Bridge rows of ``postings`` whose skill exists, with the catalogue name.

    Returns ``job_id, skill_id, skills`` plus ``posting_cols`` taken from ``postings``.
    Repeats are kept; orphans on either side drop out. ``postings`` must have unique
    ``job_id``; with no extra columns a semi-join keeps the bridge side narrow.
    """
    if posting_cols:
        scoped = postings.select("job_id", *posting_cols)
        joined = tables.links.join(scoped, "job_id")
    else:
        joined = tables.links.join(postings.select("job_id"), "job_id", "left_semi")
    return joined.join(tables.catalog, "skill_id").select("job_id", "skill_id", "skills", *posting_cols)


def posting_skill_link_counts(tables: JobTables, role: str | None, *posting_cols: str) -> DataFrame:
    """One row per in-scope posting and skill name, with ``link_rows``: how many bridge
    rows (repeats and duplicate ids included) connect them."""
    links = named_links(tables, in_scope(tables, role), *posting_cols)
    return links.groupBy("job_id", "skills", *posting_cols).agg(F.count("*").alias("link_rows"))


def posting_skill_pairs(tables: JobTables, role: str | None = "Data Scientist", *posting_cols: str) -> DataFrame:
    """The deduplicated set of in-scope postings and the skill names they ask for.

    One row per distinct ``(job_id, skills)``: two ids of one name, or a repeated pair,
    give one row. A null name is kept as a value. Salary plays no part. This is the base
    of every demand count by name.
    """
    links = named_links(tables, in_scope(tables, role), *posting_cols)
    return links.select("job_id", "skills", *posting_cols).distinct()


def salaried_skill_links(tables: JobTables, role: str | None = "Data Scientist", *posting_cols: str) -> DataFrame:
    """One row per bridge row of a salaried in-scope posting whose skill exists.

    Not deduplicated: a repeated pair, or a name under two ids, gives two rows. Columns
    ``job_id, skill_id, skills, salary_year_avg`` plus ``posting_cols``. The base of the
    pay-by-skill results.
    """
    postings = salaried(in_scope(tables, role))
    cols = ("salary_year_avg",) + tuple(c for c in posting_cols if c != "salary_year_avg")
    links = named_links(tables, postings, *cols)
    return links.select("job_id", "skill_id", "skills", "salary_year_avg", *cols[1:])


def canonical_skill_ids(tables: JobTables) -> DataFrame:
    """Map every catalogue id to the lowest id that carries the same name as stored.

    A null-named id is its own canonical id. ``is_duplicate`` marks ids folded into
    another. The window is partitioned by name, so each partition holds the few ids of
    one name.
    """
    lowest = F.min("skill_id").over(Window.partitionBy("skills"))
    canonical = F.when(F.col("skills").isNull(), F.col("skill_id")).otherwise(lowest)
    return (
        tables.catalog.select("skill_id", "skills", canonical.alias("canonical_skill_id"))
        .withColumn("is_duplicate", F.col("canonical_skill_id") != F.col("skill_id"))
    )


def folded_salaried_postings(tables: JobTables, role: str | None) -> DataFrame:
    """Salaried in-scope postings per canonical skill id, one row per posting and id.

    Duplicate ids of a name are folded into the lowest one and repeated links collapse,
    so each posting counts once per skill. Columns ``job_id, skill_id, skills,
    salary_year_avg`` with ``skill_id`` the canonical id.
    """
    canon = canonical_skill_ids(tables).select("skill_id", "canonical_skill_id", "skills")
    links = tables.links.join(salaried(in_scope(tables, role)).select("job_id", "salary_year_avg"), "job_id")
    return (
        links.join(canon, "skill_id")
        .groupBy("job_id", F.col("canonical_skill_id").alias("skill_id"), "skills")
        .agg(F.max("salary_year_avg").alias("salary_year_avg"))
    )
