"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("job_postings_fact", "skills_dim", "skills_job_dim")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the three tables of ``folder`` as views."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _plain(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    return tuple(
        (v is None, type(v).__name__, round(v, 6) if isinstance(v, float) else v) for v in row
    )


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        return a == b
    return a == b


def assert_same_rows(got, expected) -> None:
    """``got`` and ``expected`` hold the same rows, in any order, numbers within 1e-6."""
    a = sorted((tuple(_plain(v) for v in r) for r in got), key=_key)
    b = sorted((tuple(_plain(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), f"{x} != {y}"
