"""How long approval takes, counting filings that still wait for it.

Averages over approved filings leave out those still under review, so they
look shorter than waits really are. The Kaplan-Meier estimate uses both: at every
day on which approvals fall, the share still unapproved shrinks by the
approvals' part of the filings that were under review until then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permitflow.operators.build_sql import over_full_build

HORIZONS = (30, 90, 180, 365)
UNDER_REVIEW = ("PRE_FILING", "IN_REVIEW")


def review_times(reporting: DataFrame) -> DataFrame:
    """Reporting rows with their time in `days`, and whether it ends in an approval.

    Rows without a time or with a negative one are left out, and so are
    approved ones without an approval day, whose time isn't known.
    """
    approved = F.col("days_to_approval").isNotNull()
    unknown = ~approved & F.coalesce("is_approved", F.lit(False))
    timed = reporting.filter(~unknown).withColumns({"days": F.coalesce("days_to_approval", "days_in_review"), "approved": approved})
    return timed.filter(F.col("days") >= 0)


def approval_survival(reporting: DataFrame) -> DataFrame:
    """Per job type and day with approvals: filings under review until then, approvals, and the share left.

    Filings are first counted per type and day, so the windows see at most a
    row per day, however many filings there are.
    """
    per_day = review_times(reporting).groupBy("job_type_description", "days").agg(F.count("*").alias("ended"), F.count_if("approved").alias("approvals"))
    by_type = Window.partitionBy("job_type_description")
    at_risk = per_day.withColumn("under_review", F.sum("ended").over(by_type.orderBy(F.desc("days"))))
    left = F.product(1 - F.col("approvals") / F.col("under_review")).over(by_type.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.filter("approvals > 0").select("job_type_description", "days", "under_review", "approvals", (100 * left).alias("unapproved_pct"))


def approval_forecast(reporting: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Per borough, job type and horizon: filings under review, and how many should be approved by then.

    A filing that has waited `a` days is approved within `h` more with
    probability 1 - S(a + h) / S(a), where S is its type's share still
    unapproved. Filings are counted per wait first; each S is the curve's last value up to that day.
    """
    waits = review_times(reporting).filter(~F.col("approved") & F.col("stage_group").isin(*UNDER_REVIEW))
    waits = waits.groupBy("borough", "job_type_description", F.col("days").alias("wait")).agg(F.count("*").alias("filings"))
    ahead = F.explode(F.array(*[F.lit(h) for h in (0, *horizons)])).alias("ahead")
    asked = waits.select("*", ahead).withColumn("days", F.col("wait") + F.col("ahead"))
    curve = approval_survival(reporting).select("job_type_description", "days", (F.col("unapproved_pct") / 100).alias("share"))
    line = Window.partitionBy("job_type_description").orderBy("days", F.col("ahead").asc_nulls_first())
    read = asked.unionByName(curve, allowMissingColumns=True)
    read = read.withColumn("share", F.coalesce(F.last("share", ignorenulls=True).over(line), F.lit(1.0))).filter("ahead is not null")
    now = F.max(F.when(F.col("ahead") == 0, F.col("share"))).over(Window.partitionBy("borough", "job_type_description", "wait"))
    expected = F.col("filings") * (1 - F.col("share") / F.col("now"))
    return (
        read.withColumn("now", now)
        .filter("ahead > 0")
        .groupBy("borough", "job_type_description", F.col("ahead").alias("horizon_days"))
        .agg(F.sum("filings").alias("waiting"), F.sum(expected).alias("expected_approvals"))
    )


# Reference SQL (DuckDB, over job_filings and job_status_codes).
_TIMES_SQL = """, times AS (
    SELECT borough, job_type_description AS kind, stage_group, coalesce(days_to_approval, days_in_review) AS days,
        days_to_approval IS NOT NULL AS approved
    FROM reporting WHERE (days_to_approval IS NOT NULL OR is_approved IS DISTINCT FROM TRUE)
        AND coalesce(days_to_approval, days_in_review) >= 0),
approval_days AS (SELECT kind, days, count(*) AS approvals FROM times WHERE approved GROUP BY kind, days),
exposed AS (
    SELECT a.*, (SELECT count(*) FROM times t WHERE t.kind = a.kind AND t.days >= a.days) AS under_review FROM approval_days a),
curve AS (
    SELECT *, product(1 - approvals / under_review) OVER (PARTITION BY kind ORDER BY days) AS share FROM exposed)"""
APPROVAL_SURVIVAL_SQL = over_full_build(
    _TIMES_SQL + " SELECT kind AS job_type_description, days, under_review, approvals, 100 * share AS unapproved_pct FROM curve"
)
_SHARE_SQL = "coalesce((SELECT min(share) FROM curve c WHERE c.kind = t.kind AND c.days <= t.days{}), 1)"
APPROVAL_FORECAST_SQL = over_full_build(
    _TIMES_SQL
    + f""" SELECT borough, kind AS job_type_description, h AS horizon_days, count(*) AS waiting,
    sum(1 - {_SHARE_SQL.format(' + h')} / {_SHARE_SQL.format('')}) AS expected_approvals
FROM times t, (VALUES (30), (90), (180), (365)) ahead(h)
WHERE NOT approved AND stage_group IN ('PRE_FILING', 'IN_REVIEW') GROUP BY borough, kind, h"""
)
