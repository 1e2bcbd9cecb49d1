"""Postings as sets of skill names: combinations asked for together, and an order to learn them."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.operators.links import posting_skill_pairs
from hiresight.sources.tables import JobTables

#: After so many steps the sets are written anew without the names learnt since.
FOLD_STEPS = 8


def posting_skill_sets(tables: JobTables, role: str | None = "Data Scientist") -> DataFrame:
    """``skills, postings``: each set of names and how many in-scope postings ask for just it.

    Names are in binary order and never null. Postings are grouped one by one first, so a set
    is at most as long as the catalogue.
    """
    pairs = posting_skill_pairs(tables, role).where(F.col("skills").isNotNull())
    each = pairs.groupBy("job_id").agg(F.sort_array(F.collect_list("skills")).alias("skills"))
    return each.groupBy("skills").agg(F.count("*").alias("postings"))


def frequent_skill_sets(
    tables: JobTables,
    role: str | None = "Data Scientist",
    more_than: int = 10,
    min_share: float = 0.001,
) -> DataFrame:
    """``skills, set_size, posting_count`` of every set of three or more names asked for together.

    A set counts when more than ``more_than`` postings carry all its names, and at least
    ``min_share`` of the postings that carry any name. The share is compared exactly. Sets are
    grown over prefix trees that Spark deals out by skill, so no size is left out.
    """
    pairs = posting_skill_pairs(tables, role).where(F.col("skills").isNotNull())
    carried = pairs.groupBy("job_id").agg(F.collect_list("skills").alias("items")).select("items").checkpoint()
    postings = carried.count()
    least = max(more_than + 1, int((Decimal(str(min_share)) * postings).to_integral_value(ROUND_CEILING)))
    # Half a posting less, so that rounding the share up gives the least count again.
    share = (least - 0.5) / max(postings, least)
    found = FPGrowth(itemsCol="items", minSupport=share, minConfidence=1.0).fit(carried).freqItemsets
    return found.where((F.size("items") >= 3) & (F.col("freq") >= least)).select(
        F.sort_array("items").alias("skills"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("posting_count"),
    )


def skill_learning_path(tables: JobTables, role: str | None = "Data Scientist", k: int = 20) -> DataFrame:
    """The order in which to learn ``k`` names, so that each step completes most further postings.

    A posting is covered once all its names are known. Every step adds the name that covers most
    postings that are not yet covered; ties go to the name with more postings, then to the
    smaller one. Columns ``step, skills, new_postings, covered_postings, covered_pct``.

    Postings are kept as the sets of names they still lack, each with its count, and sets that
    become equal are merged. A step reads the sets that lack a single name and brings one count
    per name to the driver, so at most a row for each name of the catalogue.
    """
    lacking = posting_skill_sets(tables, role).checkpoint()
    demand = dict(lacking.select(F.explode("skills"), "postings").groupBy("col").agg(F.sum("postings")).collect())
    total = lacking.agg(F.coalesce(F.sum("postings"), F.lit(0))).first()[0]
    steps, covered, learnt = [], 0, []
    while len(steps) < k and demand:
        still = F.array_except("skills", F.array(*map(F.lit, learnt))) if learnt else F.col("skills")
        lacking_now = lacking.select(still.alias("skills"), "postings").where(F.size("skills") > 0)
        if len(learnt) == FOLD_STEPS:
            lacking = lacking_now.groupBy("skills").agg(F.sum("postings").alias("postings")).checkpoint()
            lacking_now, learnt = lacking, []
        last_names = lacking_now.where(F.size("skills") == 1).groupBy(F.col("skills")[0])
        gains = dict(last_names.agg(F.sum("postings")).collect())
        name = min(demand, key=lambda n: (-gains.get(n, 0), -demand[n], n.encode()))
        covered += gains.get(name, 0)
        hundredths = (20_000 * covered + total) // (2 * total)
        steps.append((len(steps) + 1, name, gains.get(name, 0), covered, hundredths / 100))
        learnt.append(name)
        del demand[name]
    columns = "step int, skills string, new_postings long, covered_postings long, covered_pct double"
    return tables.spark.createDataFrame(steps, columns)
