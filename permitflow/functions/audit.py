"""Audit and as-of values passed into a build as arguments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earliest mark a high-water filter falls back to when its target is empty.
EMPTY_MARK = "1900-01-01 00:00:00"


def audit_stamp(run_ts: str | dt.datetime | None = None) -> Column:
    """The run's audit time as timestamp_ntz; the session's local time if None."""
    if run_ts is None:
        return F.localtimestamp()
    if isinstance(run_ts, dt.datetime):
        run_ts = run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(run_ts)).cast("timestamp_ntz")


def as_of_date(as_of: str | dt.date | None = None) -> Column:
    """The as-of date of a report; the session's current date if None."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def mark_literal(mark: str | dt.datetime | None) -> Column:
    """A resolved high-water mark as a timestamp_ntz literal; NULL marks use EMPTY_MARK."""
    if mark is None:
        mark = EMPTY_MARK
    if isinstance(mark, dt.datetime):
        mark = mark.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(mark)).cast("timestamp_ntz")
