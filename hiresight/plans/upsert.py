"""A stored monthly posting-count table kept current by merging batches of postings.

The store holds versions of one small table, partitioned by ``version``: the month
counts and the ids of the batches already merged, written together so a version is
complete or absent. Merging a batch reads the latest version, skips the batch when its
id is recorded there, and otherwise appends the next version with the batch's counts
added. A batch processed twice, or a restart after a stop, therefore leaves the counts
unchanged, and no earlier version is ever deleted. One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiresight.functions.dates import month_of
from hiresight.sources.tables import role_is

STATE_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("month_posted", T.DateType()),
        T.StructField("job_count", T.LongType()),
        T.StructField("merged_batch", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)


class MonthlyCountStore:
    """Monthly in-scope posting counts stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, role: str | None = "Data Scientist"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.role = role

    def _state(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self.root)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return self.spark.createDataFrame([], STATE_SCHEMA)
            raise

    def latest_version(self) -> int:
        value = self._state().agg(F.max("version")).first()[0]
        return int(value) if value is not None else 0

    def _at(self, version: int) -> DataFrame:
        return self._state().where(F.col("version") == version)

    def merged_batches(self) -> DataFrame:
        """Ids of the batches merged so far."""
        return self._at(self.latest_version()).where(F.col("kind") == "batch").select("merged_batch")

    def counts(self) -> DataFrame:
        """The current table: ``month_posted, job_count``."""
        return (
            self._at(self.latest_version())
            .where(F.col("kind") == "count")
            .select("month_posted", "job_count")
            .orderBy(F.asc_nulls_last("month_posted"))
        )

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge one batch of postings; return False when it was merged before."""
        version = self.latest_version()
        current = self._at(version)
        seen = current.where((F.col("kind") == "batch") & (F.col("merged_batch") == batch_id)).limit(1).count()
        if seen:
            return False
        delta = (
            batch.where(role_is(self.role))
            .groupBy(month_of("job_posted_date").alias("month_posted"))
            .agg(F.count("job_id").alias("job_count"))
        )
        old = current.where(F.col("kind") == "count").select("month_posted", "job_count")
        counts = old.unionByName(delta).groupBy("month_posted").agg(F.sum("job_count").cast("long").alias("job_count"))
        batches = current.where(F.col("kind") == "batch").select("merged_batch").unionByName(
            self.spark.createDataFrame([(batch_id,)], "merged_batch string")
        )
        nxt = F.lit(version + 1).cast("long")
        rows = counts.select(
            F.lit("count").alias("kind"), "month_posted", "job_count", F.lit(None).cast("string").alias("merged_batch"), nxt.alias("version")
        ).unionByName(
            batches.select(
                F.lit("batch").alias("kind"),
                F.lit(None).cast("date").alias("month_posted"),
                F.lit(None).cast("long").alias("job_count"),
                "merged_batch",
                nxt.alias("version"),
            )
        )
        rows.coalesce(1).write.mode("append").partitionBy("version").parquet(self.root)
        return True
