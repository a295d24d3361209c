"""Business rules of the filing model, each as one Column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from permitflow.functions._col import as_col

# Review days beyond which an active filing counts as at risk.
AT_RISK_DAYS = 180

# Cost tiers: label, sort order, lower bound (inclusive), upper bound
# (exclusive, NULL for the open top tier).
COST_TIERS = (
    ("<100K", 1, 0, 100000),
    ("100K-500K", 2, 100000, 500000),
    ("500K-2M", 3, 500000, 2000000),
    ("2M+", 4, 2000000, None),
)

# Work type codes and their descriptions; any other code, NULL included, is "Other".
JOB_TYPE_DESCRIPTIONS = (
    ("NB", "New Building"),
    ("A1", "Major Alteration"),
    ("A2", "Minor Alteration"),
    ("A3", "Minor Alteration"),
    ("DM", "Demolition"),
)
OTHER_JOB_TYPE = "Other"
JOB_TYPE_LABELS = ("New Building", "Major Alteration", "Minor Alteration", "Demolition", "Other")

# Lifecycle stages of the status lookup, in pipeline order.
STAGE_GROUPS = (
    "PRE_FILING",
    "IN_REVIEW",
    "APPROVED",
    "PERMIT_ISSUED",
    "COMPLETED",
    "DISAPPROVED",
    "SUSPENDED",
)

# The six status flags, in table order.
STATUS_FLAGS = (
    "is_active",
    "is_approved",
    "is_permit_issued",
    "is_completed",
    "is_disapproved",
    "is_suspended",
)


def days_between(start, end) -> Column:
    """Signed number of days from `start` to `end`; NULL if either is NULL."""
    return F.datediff(as_col(end), as_col(start))


def at_risk(is_active, days_in_review, threshold: int = AT_RISK_DAYS) -> Column:
    """Active and in review longer than the threshold; never NULL."""
    return F.coalesce(
        (as_col(is_active) == F.lit(True)) & (as_col(days_in_review) > F.lit(threshold)),
        F.lit(False),
    )


def cost_bucket(cost, null_bucket: str | None = None) -> Column:
    """Tier label for a cost.

    A NULL cost falls through every bound and lands in the top tier, as in the
    model it reproduces, unless `null_bucket` names another label.
    """
    c = as_col(cost)
    expr = None
    for label, _, _, upper in COST_TIERS:
        if upper is None:
            expr = expr.otherwise(F.lit(label))
        elif expr is None:
            expr = F.when(c < F.lit(upper), F.lit(label))
        else:
            expr = expr.when(c < F.lit(upper), F.lit(label))
    if null_bucket is not None:
        expr = F.when(c.isNull(), F.lit(null_bucket)).otherwise(expr)
    return expr


def job_type_description(code) -> Column:
    """Readable work type; exact, case-sensitive codes, else "Other"."""
    c = as_col(code)
    expr = None
    for k, label in JOB_TYPE_DESCRIPTIONS:
        expr = F.when(c == F.lit(k), F.lit(label)) if expr is None else expr.when(c == F.lit(k), F.lit(label))
    return expr.otherwise(F.lit(OTHER_JOB_TYPE))


def flag_int(flag) -> Column:
    """1 when the flag is true, 0 when false or NULL."""
    return F.when(as_col(flag), F.lit(1)).otherwise(F.lit(0))


def count_true(flag) -> Column:
    """Rows whose flag is true, as a bigint; NULL on empty input."""
    return F.sum(flag_int(flag)).cast("bigint")


def count_true_or_zero(flag) -> Column:
    """Rows whose flag is true, 0 on empty input."""
    return F.coalesce(count_true(flag), F.lit(0).cast("bigint"))


def percent_true(flag) -> Column:
    """Share of rows with the flag true, 0-100; a NULL flag counts as false."""
    return F.avg(flag_int(flag)) * F.lit(100.0)


def percent(numerator, denominator) -> Column:
    """100 * numerator / denominator as a double; NULL when the divisor is 0."""
    return F.try_divide(as_col(numerator).cast("double") * F.lit(100.0), as_col(denominator).cast("double"))


def mean_cost(cost) -> Column:
    """Exact sum of costs divided by their count, as a double."""
    c = as_col(cost)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))
