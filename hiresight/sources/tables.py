"""The three input tables and how they are read.

Only the columns the analyses use are declared; extra columns in the files are ignored,
and a missing one is an error. Reading is lazy: the column selection and the role filter
reach the Parquet scan, so a query reads only the columns and row groups it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSTINGS = "job_postings_fact"
CATALOG = "skills_dim"
LINKS = "skills_job_dim"

DEFAULT_ROLE = "Data Scientist"
REMOTE_LOCATION = "Anywhere"

POSTINGS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("job_title_short", T.StringType()),
        T.StructField("job_location", T.StringType()),
        T.StructField("job_schedule_type", T.StringType()),
        T.StructField("salary_year_avg", T.DecimalType(18, 6)),
        T.StructField("job_posted_date", T.TimestampNTZType()),
    ]
)
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("skill_id", T.LongType()),
        T.StructField("skills", T.StringType()),
    ]
)
LINKS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("skill_id", T.LongType()),
    ]
)

#: The columns of the postings table that tell adverts of one opening from others.
ADVERTS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("job_title_short", T.StringType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("job_location", T.StringType()),
        T.StructField("job_via", T.StringType()),
        T.StructField("salary_year_avg", T.DecimalType(18, 6)),
        T.StructField("job_posted_date", T.TimestampNTZType()),
    ]
)

SCHEMAS = {POSTINGS: POSTINGS_SCHEMA, CATALOG: CATALOG_SCHEMA, LINKS: LINKS_SCHEMA}


class MissingColumnError(ValueError):
    """A table lacks a column the analyses need."""


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns of ``schema`` from ``df``, cast to their declared types.

    Raises MissingColumnError naming every absent column. Casting a column that already
    has the declared type is a no-op and does not stop filter pushdown.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks required column(s): {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


@dataclass(frozen=True)
class JobTables:
    """The postings fact table, the skill catalogue and the bridge, already conformed.

    Preconditions, not enforced by Spark: ``postings.job_id`` and ``catalog.skill_id``
    are unique and never null (``load_job_tables`` checks and quarantines violations).
    """

    postings: DataFrame
    catalog: DataFrame
    links: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.postings.sparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` (``<name>.parquet``) with its declared schema.

    The schema is given rather than inferred, so no file footers are read to plan the
    query and only the declared columns are ever scanned. Files are trusted to carry
    the columns; ``validated_table`` (used by the loading job) checks them.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_adverts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The postings table with employer, full title and board."""
    return spark.read.schema(ADVERTS_SCHEMA).parquet(table_path(base_dir, POSTINGS))


def validated_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its stored schema, fail on a missing required column, and
    cast the required columns to their declared types."""
    return conform(spark.read.parquet(table_path(base_dir, name)), SCHEMAS[name], name)


def read_job_tables(spark: SparkSession, base_dir: str) -> JobTables:
    """Read the three tables stored as ``<base_dir>/<table>.parquet``."""
    return JobTables(
        postings=read_table(spark, base_dir, POSTINGS),
        catalog=read_table(spark, base_dir, CATALOG),
        links=read_table(spark, base_dir, LINKS),
    )


def tables_from_frames(postings: DataFrame, catalog: DataFrame, links: DataFrame) -> JobTables:
    """Wrap caller-supplied DataFrames (catalog tables, test data, other formats)."""
    return JobTables(
        postings=conform(postings, POSTINGS_SCHEMA, POSTINGS),
        catalog=conform(catalog, CATALOG_SCHEMA, CATALOG),
        links=conform(links, LINKS_SCHEMA, LINKS),
    )


def role_is(role: str | None) -> Column:
    """Predicate for in-scope postings: the role text equals ``role`` exactly as stored.

    ``None`` puts every posting in scope. No trimming or case folding is done, so
    variants such as ``"data scientist"`` are out of scope (see ``role_variants``).
    """
    if role is None:
        return F.lit(True)
    return F.col("job_title_short") == F.lit(role)


def in_scope(tables: JobTables, role: str | None) -> DataFrame:
    """Postings of one role (all roles for ``None``)."""
    return tables.postings.where(role_is(role))


def salaried(postings: DataFrame) -> DataFrame:
    """Postings that disclose a yearly salary."""
    return postings.where(F.col("salary_year_avg").isNotNull())


def table_version(spark: SparkSession, base_dir: str, table: str) -> str:
    """A short text that changes when a file of the table is added, removed or replaced."""
    files = spark.read.format("binaryFile").load(f"{base_dir.rstrip('/')}/{table}.parquet")
    marks = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count("*"), F.sum(marks)).first()
    return f"{count}-{total}"
