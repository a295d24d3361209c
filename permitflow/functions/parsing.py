"""Column expressions that turn delivered filing text into typed values.

Every rule here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python in the hot path. Each rule lives
in exactly one function so that a change of reading is a one-line change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from permitflow.functions._col import as_col

# Dates are delivered as month/day/four-digit year, one or two digits for the
# month and the day. Anything else (ISO dates, "N/A", empty text) is not a date.
US_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
US_DATE_PATTERN = "M/d/yyyy"

# A plain, optionally signed decimal number: no thousands separators, no
# exponent, no unit suffix.
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Cost is kept in whole dollars.
COST_TYPE = "decimal(38,0)"


def parse_us_date(text) -> Column:
    """Month/day/year text to a date; NULL unless it is a real calendar day.

    Leading and trailing spaces are ignored. `try_to_date` already returns
    NULL for impossible days such as 02/30; the shape test rejects text that
    the pattern parser would otherwise stretch (signed or five-digit years).
    """
    t = F.trim(as_col(text))
    return F.when(t.rlike(US_DATE_SHAPE), F.try_to_date(t, US_DATE_PATTERN))


def strip_currency(text) -> Column:
    """Remove every dollar sign and nothing else."""
    return F.replace(as_col(text), F.lit("$"), F.lit(""))


def parse_cost(text) -> Column:
    """Declared cost text to whole dollars, rounding halves away from zero.

    Every `$` is removed first. Text that is not a plain decimal number
    (thousands commas, `12.5K`, `TBD`, empty) gives NULL.
    """
    t = strip_currency(text)
    return F.when(t.rlike(DECIMAL_SHAPE), t.try_cast(COST_TYPE))


def is_decimal_text(text) -> Column:
    """True when the text reads as a plain decimal number."""
    return as_col(text).rlike(DECIMAL_SHAPE)


def cast_coordinates(text, strict: bool = True) -> Column:
    """Coordinate text to a 64-bit double.

    With `strict` (the default) a value that is not a number fails the job,
    the way a typed load does; otherwise it becomes NULL.
    """
    c = as_col(text)
    return c.cast("double") if strict else c.try_cast("double")
