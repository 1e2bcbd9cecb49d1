"""Exact rounding of ratios and means.

Percentages and means are computed in decimal arithmetic and rounded half away from zero
before they become doubles, so 23 / 160 gives 14.38 and not the 14.37 a double gives.

Precisions are chosen so that Spark's decimal division keeps enough scale for the
rounding to be exact: counts are cast to ``decimal(18,0)`` and the factor of 100 to
``decimal(3,0)`` (division keeps 16 places), salary sums to ``decimal(24,6)`` and their counts to ``decimal(12,0)`` (division keeps 19
places). A ratio of two integers, or a salary sum over a count, is then never within the
remaining rounding error of a half unless it is exactly on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_COUNT = "decimal(18,0)"
_SUM = "decimal(24,6)"
_N = "decimal(12,0)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact_ratio(numer: str | Column, denom: str | Column, places: int = 2, scale: int = 100) -> Column:
    """``scale × numer / denom`` for integer columns, rounded to ``places`` as a double.

    Null when either side is null or ``denom`` is zero.
    """
    num = _c(numer).cast(_COUNT) * F.lit(scale).cast("decimal(3,0)")
    return F.round(F.try_divide(num, _c(denom).cast(_COUNT)), places).cast("double")


def share_of(share: float, count: str | Column) -> Column:
    """``share × count`` as a decimal, so that a count exactly at the limit compares as equal."""
    return F.lit(str(share)).cast("decimal(12,9)") * _c(count).cast(_COUNT)


def exact_pct(numer: str | Column, denom: str | Column, places: int = 2) -> Column:
    """Percentage ``100 × numer / denom`` of two counts, exact then rounded half away from zero."""
    return exact_ratio(numer, denom, places, 100)


def rounded_mean(total: str | Column, n: str | Column, places: int = 0) -> Column:
    """``total / n`` for a salary sum and its count, exact then rounded half away from zero.

    Returns a decimal; null when ``n`` is zero or null.
    """
    return F.round(F.try_divide(_c(total).cast(_SUM), _c(n).cast(_N)), places)


def whole_mean(total: str | Column, n: str | Column) -> Column:
    """Mean salary rounded to a whole number, as a bigint."""
    return rounded_mean(total, n, 0).cast("long")


def decimal_pct(numer: Column, denom: Column, places: int = 2) -> Column:
    """``100 × numer / denom`` for decimal operands, rounded half away from zero, as a double."""
    return F.round(F.try_divide(numer * F.lit(100).cast("decimal(3,0)"), denom), places).cast("double")
