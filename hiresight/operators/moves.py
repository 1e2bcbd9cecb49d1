"""How far the skills of one role carry in another, for people who change role."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.operators.links import named_links, spread_by_posting
from hiresight.sources.tables import JobTables


def role_skill_counts(tables: JobTables) -> DataFrame:
    """``role, skills, postings``: how many postings of each role carry each name.

    The row with a null name counts the role's postings that carry any name. Postings without a
    role are left out, and a name counts once per posting.
    """
    tables = spread_by_posting(tables)
    links = named_links(tables, tables.postings.where("job_title_short is not null"), "job_title_short")
    named = links.where("skills is not null").groupBy("job_id", F.col("job_title_short").alias("role"))
    names = named.agg(F.collect_set("skills").alias("names"))
    any_name = F.array(F.lit(None).cast("string"))
    return names.select("role", F.explode(F.concat("names", any_name)).alias("skills")).groupBy("role", "skills").agg(
        F.count("*").alias("postings")
    )


def role_moves(tables: JobTables, k: int = 5) -> DataFrame:
    """``from_role, to_role, carried_pct, skills_to_add`` for each ordered pair of different roles.

    A name's share in a role is the part of the role's postings with any name that carry it.
    ``carried_pct`` compares the shares that both roles have in common with all shares of
    ``to_role``. ``skills_to_add`` lists up to ``k`` names whose share rises most, by largest rise,
    then name; it is empty when none rises.

    Once the bridge is counted, the rows left number at most roles times names, and those of a pair
    of roles at most the names of the catalogue.
    """
    counts = role_skill_counts(tables).checkpoint()
    roles, names = counts.where("skills is null"), counts.where("skills is not null")
    start = roles.select(F.col("role").alias("from_role"), F.col("postings").alias("from_all"))
    target = roles.select(F.col("role").alias("to_role"), F.col("postings").alias("to_all"))
    asked = names.select(F.col("role").alias("to_role"), "skills", F.col("postings").alias("to_n"))
    known = names.select(F.col("role").alias("from_role"), "skills", F.col("postings").alias("from_n"))
    # One row per role: a list too long to broadcast would have more pairs than could be written.
    both = (
        target.join(asked, "to_role")
        .join(F.broadcast(start), F.col("from_role") != F.col("to_role"))
        .join(known, ["from_role", "skills"], "left")
        .fillna(0, ["from_n"])
    )

    # Both shares over the common denominator from_all * to_all, so that they compare exactly.
    def product(a: str, b: str):
        return F.col(a).cast("decimal(15,0)") * F.col(b).cast("decimal(15,0)")

    before, after = product("from_n", "to_all"), product("to_n", "from_all")
    rise = F.when(after > before, F.struct((before - after).alias("order"), "skills"))
    moves = both.groupBy("from_role", "to_role").agg(
        F.sum(F.least(before, after)).alias("carried"),
        F.sum(after).alias("whole"),
        F.slice(F.sort_array(F.collect_list(rise)), 1, k).alias("rises"),
    )
    # Whole-number division rounds halves up, and no digit is lost before it.
    hundredths = F.expr("(20000 * carried + whole) div (2 * whole)")
    return moves.select(
        "from_role", "to_role", (hundredths / 100).alias("carried_pct"), F.col("rises.skills").alias("skills_to_add")
    )
