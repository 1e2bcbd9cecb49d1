"""A hand-computed fixture of seven postings, seven catalogue rows and seventeen links.

Made up for the tests. It has a name under two ids (ruby), a repeated link (2, 2), an
unsalaried posting (4), a posting without skills (5), a posting with a null location
(6), a posting of another role (7) and two orphan links (99, 1) and (3, 98).
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from hiresight.sources.tables import CATALOG_SCHEMA, LINKS_SCHEMA, POSTINGS_SCHEMA, JobTables

DS = "Data Scientist"

POSTINGS = [
    (1, DS, "Anywhere", "Full-time", Decimal("100000.50"), datetime(2022, 12, 31, 23, 59, 59)),
    (2, DS, "Anywhere", "Full-time", Decimal("100001.40"), datetime(2023, 1, 1, 0, 0, 0)),
    (3, DS, "Madrid", "Contractor", Decimal("80000.00"), datetime(2023, 1, 15, 12, 0, 0)),
    (4, DS, "Anywhere", "Full-time", None, datetime(2023, 1, 31, 23, 59, 59)),
    (5, DS, "Anywhere", None, Decimal("300000.00"), datetime(2023, 3, 1, 8, 0, 0)),
    (6, DS, None, "Full-time", Decimal("250000.00"), datetime(2023, 3, 10, 8, 0, 0)),
    (7, "Senior Data Scientist", "Anywhere", "Full-time", Decimal("400000.00"), datetime(2023, 2, 10, 8, 0, 0)),
]

CATALOG = [(1, "python"), (2, "sql"), (3, "r"), (4, "ruby"), (5, "ruby"), (6, "elixir"), (7, "lua")]

LINKS = [
    (1, 1), (1, 2), (1, 4), (1, 5),
    (2, 1), (2, 2), (2, 2),
    (3, 1), (3, 4),
    (4, 1), (4, 3),
    (6, 6),
    (7, 1), (7, 4), (7, 5),
    (99, 1), (3, 98),
]


def make_tables(spark: SparkSession, postings=None, catalog=None, links=None, partitions: int = 2) -> JobTables:
    """Build ``JobTables`` from row lists (the fixture by default)."""
    p = spark.createDataFrame(POSTINGS if postings is None else postings, POSTINGS_SCHEMA).repartition(partitions)
    c = spark.createDataFrame(CATALOG if catalog is None else catalog, CATALOG_SCHEMA)
    l_ = spark.createDataFrame(LINKS if links is None else links, LINKS_SCHEMA).repartition(partitions)
    return JobTables(postings=p, catalog=c, links=l_)


def rows(df) -> list[tuple]:
    """Collected rows as plain tuples, in the DataFrame's order."""
    return [tuple(r) for r in df.collect()]
