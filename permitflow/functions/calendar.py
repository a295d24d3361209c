"""Calendar expressions for the date dimension and period reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from permitflow.functions._col import as_col


def calendar_parts(day) -> dict[str, Column]:
    """Year, quarter, month and day of month as integers."""
    d = as_col(day)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "day_of_month": F.dayofmonth(d),
    }


def month_name(day) -> Column:
    """Three-letter English month name, e.g. Jan."""
    return F.date_format(as_col(day), "MMM")


def day_name(day) -> Column:
    """Three-letter English day name, e.g. Mon."""
    return F.date_format(as_col(day), "EEE")


def is_weekend(day) -> Column:
    """True on Saturday and Sunday (Spark numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(as_col(day)).isin(1, 7)


def period_start(day, unit: str) -> Column:
    """First day of the day's month or year, as a date."""
    if unit not in ("month", "year"):
        raise ValueError(f"unit must be 'month' or 'year', not {unit!r}")
    return F.trunc(as_col(day), unit)


def shift_years(day, n: int) -> Column:
    """The same day n years later (or earlier for negative n)."""
    return F.add_months(as_col(day), 12 * n)
