"""What each skill adds to yearly pay when the other skills of a posting are held equal."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.operators.links import named_links
from hiresight.sources.tables import JobTables, in_scope, salaried


def skill_pay_effects(tables: JobTables, role: str | None = "Data Scientist", more_than: int = 10) -> DataFrame:
    """``skills, salaried, pay_effect`` for each name that more than ``more_than`` postings carry.

    A posting's pay is modelled as a base plus the effects of its names. Base and effects
    minimise the squared errors plus the squared effects; the base is free. Only salaried
    in-scope postings with a name count, each once per name.

    Spark adds up postings and pay for each pair of names. These sums have at most as many rows
    as the catalogue has pairs of names, whatever the number of postings; the equations over
    them are solved on the driver.
    """
    links = named_links(tables, salaried(in_scope(tables, role)), "salary_year_avg")
    named = links.where(F.col("skills").isNotNull()).select("job_id", "skills", "salary_year_avg").distinct().checkpoint()
    pay = F.sum("salary_year_avg").alias("pay")
    counts = named.groupBy("skills").agg(F.count("*").alias("n"), pay).where(F.col("n") > more_than)
    factors = {row["skills"]: row for row in counts.orderBy("skills").collect()}
    columns = "skills string, salaried long, pay_effect double"
    if not factors:
        return tables.spark.createDataFrame([], columns)
    everyone = named.select("job_id", "salary_year_avg").distinct().agg(F.count("*").alias("n"), pay).first()

    chosen = named.join(counts.select("skills"), "skills", "left_semi")
    left, right = (chosen.select("job_id", F.col("skills").alias(side)) for side in ("a", "b"))
    both = left.join(right, "job_id").where("a < b").groupBy("a", "b").agg(F.count("*").alias("n"))
    names = list(factors)
    place = {name: i for i, name in enumerate(names)}
    shared = np.diag([factors[name]["n"] for name in names]).astype(object)
    for a, b, n in both.collect():
        shared[place[a], place[b]] = shared[place[b], place[a]] = n
    effects = _ridge(shared, [factors[name]["pay"] for name in names], everyone["n"], everyone["pay"])
    rows = [(name, factors[name]["n"], effect) for name, effect in zip(names, effects)]
    return tables.spark.createDataFrame(rows, columns)


def _ridge(shared: np.ndarray, pay: list, postings: int, total_pay) -> list[float]:
    """Effects from ``shared[i, j]``, the postings that carry both names, and the pay summed by name.

    Names carried by the same postings become one factor, which then splits its effect evenly:
    so they get equal effects to the last digit. Sums are centred in whole numbers.
    """
    leader = [next(j for j in range(i + 1) if shared[i, j] == shared[i, i] == shared[j, j]) for i in range(len(pay))]
    kept = sorted(set(leader))
    alike = np.array([leader.count(i) for i in kept], float)
    count = shared[np.ix_(kept, kept)]
    own = count.diagonal()
    centred = (postings * count - np.outer(own, own)).astype(float) / postings
    mean_pay = Fraction(total_pay) / postings
    above = np.array([float(Fraction(pay[i]) - shared[i, i] * mean_pay) for i in kept])
    together = np.linalg.solve(centred + np.diag(1 / alike), above)
    return [float(together[kept.index(i)] / alike[kept.index(i)]) for i in leader]
