"""Ranges in which the salary of a posting probably lies when the posting doesn't name it.

Both ends of the range are quantile regressions on the skill names of a posting. At the best fit, the
share of salaries beyond an end is as asked for, over all postings and among those that carry any one
name of the model, also when names overlap. The fit solves weighted least squares again and again, each
salary weighing less the further it lies from the end; every pass is one sum over the salaried postings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.functions.name_sets import carried_names, summed
from hiresight.operators.links import posting_skill_pairs
from hiresight.sources.tables import JobTables, in_scope, salaried

PASSES = 40
#: Parts of the plain range: where a fit counts as settled, and what is added at either end so that
#: salaries exactly at the end, often round figures of many postings, lie within.
SETTLED, MARGIN = 0.001, 0.005


def salary_ranges(
    tables: JobTables, role: str | None = "Data Scientist", coverage: float = 0.8, more_than: int = 200
) -> DataFrame:
    """``job_id, low_salary, high_salary`` for each posting of the role without a yearly salary.

    The share ``coverage`` of such salaries is expected within the range, as many below as above.
    Names that more than ``more_than`` salaried postings carry shift the range; rarer ones would
    follow chance. Postings with the same names get the same range. Without any salary to learn from,
    both ends are null.
    """
    hidden = in_scope(tables, role).where("salary_year_avg is null").select("job_id")
    pairs = posting_skill_pairs(tables, role, "salary_year_avg").where("skills is not null")
    paid_pairs = pairs.where("salary_year_avg is not null")
    counts = paid_pairs.groupBy("skills").count().where(F.col("count") > more_than)
    names = sorted(row["skills"] for row in counts.collect())

    lists = paid_pairs.where(F.col("skills").isin(names)).groupBy("job_id").agg(F.collect_set("skills").alias("names"))
    paid = salaried(in_scope(tables, role)).join(lists, "job_id", "left")
    known = paid.select(
        F.sort_array(F.coalesce("names", F.array().cast("array<string>"))).alias("names"),
        F.col("salary_year_avg").cast("double").alias("salary"),
    )
    known = known.groupBy("names", "salary").agg(F.count("*").alias("postings")).checkpoint()
    if known.isEmpty():
        nothing = F.lit(None).cast("double")
        return hidden.select("job_id", nothing.alias("low_salary"), nothing.alias("high_salary"))

    (low, *low_shifts), (high, *high_shifts) = _ends(known, names, (1 - coverage) / 2).tolist()
    # Decimals add up to the same sum in any order.
    shifts = tables.spark.createDataFrame(
        list(zip(names, low_shifts, high_shifts)), "skills string, low double, high double"
    ).select("skills", *[F.col(end).cast("decimal(18,2)") for end in ("low", "high")])
    shifted = pairs.where("salary_year_avg is null").join(shifts, "skills").groupBy("job_id")
    sums = shifted.agg(F.sum("low").alias("low"), F.sum("high").alias("high"))
    ends = [F.lit(base) + F.coalesce(F.col(end).cast("double"), F.lit(0.0)) for base, end in ((low, "low"), (high, "high"))]
    return hidden.join(sums, "job_id", "left").select(
        "job_id", F.least(*ends).alias("low_salary"), F.greatest(*ends).alias("high_salary")
    )


def _ends(known: DataFrame, names: list[str], tail: float) -> np.ndarray:
    """For the lower and the upper end: its base, then the shift by each name."""
    beyond, size = np.array([tail, 1 - tail]), len(names) + 1
    plain = np.array(known.agg(F.percentile("salary", beyond.tolist(), F.col("postings"))).first()[0])
    width = max(plain[1] - plain[0], 1.0)
    ends = np.zeros((2, size))
    ends[:, 0] = plain
    # Names that always come together leave their shares open; this keeps them finite and even.
    steady = np.diag([0.0, *[0.001 / width] * len(names)])
    for _ in range(PASSES):
        fitted = ends

        def part(batch: pa.RecordBatch) -> np.ndarray:
            carried = np.hstack([np.ones((len(batch), 1)), carried_names(batch, names)])
            salary, postings = batch["salary"].to_numpy(), batch["postings"].to_numpy()
            sums = []
            for end, below in zip(fitted, beyond):
                weight = postings / (SETTLED * width + np.abs(salary - carried @ end))
                target = weight * salary + (2 * below - 1) * postings
                sums.append(np.column_stack([carried.T @ (weight[:, None] * carried), carried.T @ target]))
            return np.array(sums)

        sums = summed(known, part, (2, size, size + 1))
        ends = np.linalg.solve(sums[:, :, :-1] + steady, sums[:, :, -1:])[:, :, 0]
        if np.abs(ends - fitted).max() < SETTLED * width:
            break
    ends[:, 0] += np.array([-MARGIN, MARGIN]) * width
    return ends
