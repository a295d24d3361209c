"""How the queue of filings that wait for approval grows and shrinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permitflow.functions.audit import as_of_date
from permitflow.operators.build_sql import AS_OF_SQL, over_full_build
from permitflow.operators.survival import UNDER_REVIEW

LONG_WAIT = 180


def waits(reporting: DataFrame) -> DataFrame:
    """Filings with the day their wait ends (`until`, null while they wait) and whether by approval.

    A filing leaves the queue when it is approved, or else with its latest action once its
    stage is past review. Those whose stage or end isn't known are left out.
    """
    approved = F.col("approval_date").isNotNull()
    waiting = F.col("stage_group").isin(*UNDER_REVIEW)
    until = F.when(approved, F.col("approval_date")).when(~waiting, F.col("latest_action_date"))
    timed = reporting.select("borough", "filing_date", until.alias("until"), approved.alias("approved"), (~approved & waiting).alias("open"))
    return timed.filter("filing_date is not null and (open or until >= filing_date)")


def review_backlog_trend(reporting: DataFrame, as_of=None) -> DataFrame:
    """Per borough and month: filings that join and leave the queue, and those in it on the month's last day.

    Each filing is turned into the few months in which it changes a count. These
    are summed first; running totals then go over one row per borough and month.
    """
    month = lambda day: F.trunc(day, "month")
    # The first month on whose last day the filing has waited for longer.
    late = month(F.date_add("filing_date", LONG_WAIT + 1))
    gone = month(F.col("until"))
    stays_late = F.col("open") | (gone > late)

    def event(when, at, what):
        return F.when(when, F.struct(at.alias("month"), F.lit(what).alias("what")))

    events = F.array_compact(
        F.array(
            event(F.lit(True), month(F.col("filing_date")), "filed"),
            event(~F.col("open") & F.col("approved"), gone, "approved"),
            event(~F.col("open") & ~F.col("approved"), gone, "closed"),
            event(stays_late, late, "late"),
            event(stays_late & ~F.col("open"), gone, "late_gone"),
        )
    )
    kinds = ("filed", "approved", "closed", "late", "late_gone")
    counted = waits(reporting).select("borough", F.explode(events).alias("e")).groupBy("borough", "e.month").agg(*(F.count_if(F.col("e.what") == k).alias(k) for k in kinds))
    last = month(as_of_date(as_of))
    begun = counted.groupBy("borough").agg(F.min("month").alias("first")).filter(F.col("first") <= last)
    empty = begun.select("borough", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"), *(F.lit(0).alias(k) for k in kinds))
    months = counted.unionByName(empty).groupBy("borough", "month").agg(*(F.sum(k).alias(k) for k in kinds)).filter(F.col("month") <= last)
    so_far = Window.partitionBy("borough").orderBy("month")
    return months.select(
        "borough",
        "month",
        "filed",
        "approved",
        "closed",
        F.sum(F.col("filed") - F.col("approved") - F.col("closed")).over(so_far).alias("waiting"),
        F.sum(F.col("late") - F.col("late_gone")).over(so_far).alias("waiting_over_180"),
    )


# Reference SQL (DuckDB, over job_filings and job_status_codes): every month's queue is counted anew.
REVIEW_BACKLOG_TREND_SQL = over_full_build(
    f""", queue AS (
    SELECT borough, filing_date, approval_date IS NOT NULL AS approved,
        CASE WHEN approval_date IS NOT NULL THEN approval_date
             WHEN stage_group IN ('PRE_FILING', 'IN_REVIEW') THEN DATE '9999-12-31' ELSE latest_action_date END AS until
    FROM reporting WHERE filing_date IS NOT NULL AND (approval_date IS NOT NULL OR stage_group IS NOT NULL)),
counted AS (SELECT * FROM queue WHERE until >= filing_date),
months AS (
    SELECT borough, unnest(generate_series(date_trunc('month', min(filing_date)), date_trunc('month', {AS_OF_SQL}), INTERVAL 1 MONTH))::DATE AS month
    FROM counted GROUP BY borough)
SELECT m.borough, m.month,
    count(*) FILTER (WHERE date_trunc('month', filing_date) = m.month) AS filed,
    count(*) FILTER (WHERE approved AND date_trunc('month', until) = m.month) AS approved,
    count(*) FILTER (WHERE NOT approved AND date_trunc('month', until) = m.month) AS closed,
    count(*) FILTER (WHERE filing_date <= last_day(m.month) AND until > last_day(m.month)) AS waiting,
    count(*) FILTER (WHERE filing_date < last_day(m.month) - 180 AND until > last_day(m.month)) AS waiting_over_180
FROM months m JOIN counted c ON c.borough IS NOT DISTINCT FROM m.borough GROUP BY m.borough, m.month"""
)
