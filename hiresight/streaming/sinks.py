"""Sources and sinks shared by the streaming jobs.

Sinks are append-only Parquet tables partitioned by micro-batch id. A micro-batch that
is re-run after a failure writes the same rows again under the same id, so readers take,
per key, the rows of the latest batch and drop exact repeats; nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def table_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet table at ``path``, a folder of files or a pattern that matches a
    single file or a folder, as a stream with a fixed schema. Files count however old they are."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def append_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Append one micro-batch's rows to the sink at ``path`` under its batch id."""
    df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(BATCH).parquet(path)


def read_latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The latest row per key of an update sink; empty with ``schema`` when nothing was written."""
    try:
        rows = spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    latest = F.max(BATCH).over(Window.partitionBy(*keys))
    return (
        rows.withColumn("_latest", latest)
        .where(F.col(BATCH) == F.col("_latest"))
        .select(*[f.name for f in schema.fields])
        .distinct()
    )


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The snapshot of one batch, read from its own folder; empty when it wrote no rows."""
    names = [f.name for f in schema.fields]
    try:
        return spark.read.schema(schema).parquet(f"{path}/{BATCH}={batch_id}").select(*names).distinct()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_latest_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of the latest batch of a snapshot sink."""
    try:
        rows = spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    last = rows.agg(F.max(BATCH)).scalar()
    return rows.where(F.col(BATCH) == last).select(*[f.name for f in schema.fields]).distinct()
