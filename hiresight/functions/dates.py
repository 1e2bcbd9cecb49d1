"""Calendar helpers for the posting timestamp.

Timestamps carry no zone (``timestamp_ntz``), so casting to a date keeps the calendar day
as stored whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_of(ts: str | Column = "job_posted_date") -> Column:
    """Calendar date of a stored timestamp; null stays null."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col.cast("date")


def month_of(ts: str | Column = "job_posted_date") -> Column:
    """First day of the calendar month of a stored timestamp, as a date; null stays null."""
    return F.trunc(date_of(ts), "month")
