"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.sources.store import job_dir

WHITE = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Table ``<base_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new folder under ``spark.checkpoint.dir`` and read back.

    Later steps read the files instead of computing ``df`` again, also after executors
    were lost. The folders are scratch data: they may be removed once no job reads them.
    """
    spark = df.sparkSession
    path = job_dir(spark, "corpus", label, uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def one_spaced(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE, " ")


def uniform(*keys: Column) -> Column:
    """A number strictly between 0 and 1 that depends on ``keys`` alone."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / F.lit(float(2**52))
