"""Column expressions: parsing, business rules, calendar and keys."""

from permitflow.functions.calendar import (
    calendar_parts,
    day_name,
    is_weekend,
    month_name,
    period_start,
    shift_years,
)
from permitflow.functions.keys import job_type_key, location_key, surrogate_key
from permitflow.functions.parsing import (
    cast_coordinates,
    is_decimal_text,
    parse_cost,
    parse_us_date,
    strip_currency,
)
from permitflow.functions.rules import (
    at_risk,
    cost_bucket,
    count_true,
    count_true_or_zero,
    days_between,
    flag_int,
    job_type_description,
    mean_cost,
    percent,
    percent_true,
)

__all__ = [
    "at_risk",
    "calendar_parts",
    "cast_coordinates",
    "cost_bucket",
    "count_true",
    "count_true_or_zero",
    "day_name",
    "days_between",
    "flag_int",
    "is_decimal_text",
    "is_weekend",
    "job_type_description",
    "job_type_key",
    "location_key",
    "mean_cost",
    "month_name",
    "parse_cost",
    "parse_us_date",
    "percent",
    "percent_true",
    "period_start",
    "shift_years",
    "strip_currency",
    "surrogate_key",
]
