"""Dashboard result sets, verified questions and period reports.

Each function maps the reporting table (and, where named, a dimension) to
a lazy DataFrame. Ties in a ranking are broken by the grouping key so the
order repeats from run to run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permitflow.functions.audit import as_of_date
from permitflow.functions.calendar import shift_years
from permitflow.functions.rules import count_true, count_true_or_zero, mean_cost, percent, percent_true
from permitflow.operators.build_sql import over_full_build

MAP_POINTS_LIMIT = 5000
LARGE_PROJECT_COST = 2000000
PENDING_DAYS = 180
QUICK_APPROVAL_DAYS = 90
TREND_YEARS = 2


def kpi_summary(reporting: DataFrame) -> DataFrame:
    """Headline numbers in one row."""
    return reporting.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        count_true("is_at_risk").alias("at_risk_jobs"),
        percent_true("is_at_risk").alias("at_risk_rate"),
        percent_true("is_approved").alias("approval_rate"),
        F.avg("days_in_review").alias("avg_days_in_review"),
        F.avg(F.when(F.col("is_approved"), F.col("days_to_approval"))).alias("avg_days_to_approval"),
        F.sum("initial_cost").alias("total_value"),
        mean_cost("initial_cost").alias("avg_value"),
    )


def stage_counts(reporting: DataFrame) -> DataFrame:
    """Rows per lifecycle stage, largest first; the NULL stage is its own row."""
    return (
        reporting.groupBy("stage_group")
        .agg(F.count(F.lit(1)).alias("job_count"))
        .orderBy(F.col("job_count").desc(), F.col("stage_group").asc_nulls_last())
    )


def borough_summary(reporting: DataFrame) -> DataFrame:
    """Jobs, at-risk jobs, review time and value per non-NULL borough."""
    return (
        reporting.filter(F.col("borough").isNotNull())
        .groupBy("borough")
        .agg(
            F.count(F.lit(1)).alias("total_jobs"),
            count_true_or_zero("is_at_risk").alias("at_risk_jobs"),
            F.avg("days_in_review").alias("avg_days_in_review"),
            F.sum("initial_cost").alias("total_value"),
        )
        .orderBy(F.col("total_jobs").desc(), F.col("borough"))
    )


def job_type_summary(reporting: DataFrame) -> DataFrame:
    """Jobs, review time and at-risk rate per job type description."""
    return (
        reporting.filter(F.col("job_type_description").isNotNull())
        .groupBy("job_type_description")
        .agg(
            F.count(F.lit(1)).alias("total_jobs"),
            F.avg("days_in_review").alias("avg_days_in_review"),
            percent_true("is_at_risk").alias("at_risk_rate"),
        )
        .orderBy(F.col("total_jobs").desc(), F.col("job_type_description"))
    )


def monthly_trend(reporting: DataFrame, as_of=None, years: int = TREND_YEARS) -> DataFrame:
    """Filings and review time per filing month from `as_of` minus two years on.

    The bound compares month starts with the shifted day, so the partial first
    month drops out; there is no upper bound and empty months do not appear.
    """
    since = shift_years(as_of_date(as_of), -years)
    return (
        reporting.filter(F.col("filing_month") >= since)
        .groupBy("filing_month")
        .agg(F.count(F.lit(1)).alias("jobs_filed"), F.avg("days_in_review").alias("avg_days_in_review"))
        .orderBy("filing_month")
    )


def map_points(reporting: DataFrame, n: int = MAP_POINTS_LIMIT) -> DataFrame:
    """Up to `n` geolocated jobs for the map.

    Ordered by job id before the limit so the same rows come back each run;
    Spark runs this as a distributed top-n, never sorting the whole table.
    """
    cols = ["job_id", "borough", "stage_group", "is_at_risk", "initial_cost", "latitude", "longitude"]
    return (
        reporting.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select(*cols)
        .orderBy(*[F.col(c).asc_nulls_last() for c in cols])
        .limit(n)
    )


def dashboard(reporting: DataFrame, as_of=None) -> dict[str, DataFrame]:
    """The six dashboard result sets over one reporting table."""
    return {
        "kpi_summary": kpi_summary(reporting),
        "stage_counts": stage_counts(reporting),
        "borough_summary": borough_summary(reporting),
        "job_type_summary": job_type_summary(reporting),
        "monthly_trend": monthly_trend(reporting, as_of),
        "map_points": map_points(reporting),
    }


def at_risk_by_borough(reporting: DataFrame) -> DataFrame:
    """At-risk rows per borough as delivered, NULL borough included, largest first."""
    return (
        reporting.filter(F.col("is_at_risk"))
        .groupBy("borough")
        .agg(F.count(F.lit(1)).alias("at_risk_jobs"))
        .orderBy(F.col("at_risk_jobs").desc(), F.col("borough").asc_nulls_last())
    )


def new_building_review_time(
    reporting: DataFrame, boroughs: Sequence[str] = ("BROOKLYN", "MANHATTAN")
) -> DataFrame:
    """Mean review days of New Building filings in the given boroughs (exact text)."""
    return (
        reporting.filter((F.col("job_type_description") == "New Building") & F.col("borough").isin(*boroughs))
        .groupBy("borough")
        .agg(F.avg("days_in_review").alias("avg_days_in_review"))
    )


def large_pending_projects(
    reporting: DataFrame, min_cost: int = LARGE_PROJECT_COST, min_days: int = PENDING_DAYS
) -> DataFrame:
    """Active jobs costing strictly more than `min_cost` and pending over `min_days`."""
    return (
        reporting.filter(
            (F.col("initial_cost") > F.lit(min_cost))
            & (F.col("is_active") == F.lit(True))
            & (F.col("days_in_review") > F.lit(min_days))
        )
        .select("job_id", "borough", "initial_cost", "days_in_review", "stage_group")
        .orderBy(F.col("days_in_review").desc(), F.col("job_id").asc_nulls_last())
    )


def approved_within_90_days(reporting: DataFrame, days: int = QUICK_APPROVAL_DAYS, bucket: str = "2M+") -> DataFrame:
    """Percentage of approved jobs in a cost tier approved within `days`.

    A NULL approval count stays in the denominator; a negative one passes.
    NULL when no job in the tier is approved.
    """
    quick = F.when(F.col("is_approved") & (F.col("days_to_approval") <= F.lit(days)), 1).otherwise(0)
    approved = F.when(F.col("is_approved"), 1).otherwise(0)
    return reporting.filter(F.col("cost_bucket") == F.lit(bucket)).agg(
        percent(F.sum(quick), F.sum(approved)).alias("pct_approved_within_90_days")
    )


def borough_month_scorecard(reporting: DataFrame) -> DataFrame:
    """Filings, rates, review time and value per borough and filing month."""
    return (
        reporting.groupBy("borough", "filing_month")
        .agg(
            F.count(F.lit(1)).alias("filings"),
            percent_true("is_at_risk").alias("at_risk_rate"),
            percent_true("is_approved").alias("approval_rate"),
            F.avg("days_in_review").alias("avg_days_in_review"),
            F.sum("initial_cost").alias("total_value"),
        )
        .orderBy(F.col("borough").asc_nulls_last(), F.col("filing_month").asc_nulls_last())
    )


def cost_bucket_summary(reporting: DataFrame, dim_cost_bucket: DataFrame) -> DataFrame:
    """Jobs, value, review time and risk per cost tier, all tiers shown, in tier order.

    The filings are aggregated to one row per tier first, and only that small
    result meets the tier dimension.
    """
    agg = reporting.groupBy("cost_bucket").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum("initial_cost").alias("total_value"),
        F.avg("days_in_review").alias("avg_days_in_review"),
        count_true("is_at_risk").alias("at_risk_jobs"),
    )
    tiers = dim_cost_bucket.select("cost_bucket", "sort_order")
    return (
        tiers.join(agg, "cost_bucket", "left")
        .select(
            "cost_bucket",
            "sort_order",
            F.coalesce("jobs", F.lit(0).cast("bigint")).alias("jobs"),
            "total_value",
            "avg_days_in_review",
            F.coalesce("at_risk_jobs", F.lit(0).cast("bigint")).alias("at_risk_jobs"),
        )
        .orderBy("sort_order")
    )


def weekday_filing_profile(reporting: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Filings and review time by the calendar's day of week of the filing date.

    Filings are first reduced to one row per filing date, so the calendar
    join sees at most one row per day however many filings there are.
    """
    per_day = (
        reporting.filter(F.col("filing_date").isNotNull())
        .groupBy("filing_date")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.sum("days_in_review").alias("review_sum"),
            F.count("days_in_review").alias("review_n"),
        )
    )
    cal = dim_date.select("date_key", "day_name", "is_weekend")
    return (
        per_day.join(cal, per_day["filing_date"] == cal["date_key"], "inner")
        .groupBy("day_name", "is_weekend")
        .agg(
            F.sum("jobs").alias("jobs"),
            F.try_divide(F.sum("review_sum").cast("double"), F.sum("review_n").cast("double")).alias(
                "avg_days_in_review"
            ),
        )
        .select("day_name", "is_weekend", F.col("jobs").cast("bigint").alias("jobs"), "avg_days_in_review")
        .orderBy("day_name")
    )


def approval_funnel_by_year(reporting: DataFrame) -> DataFrame:
    """Filings per filing year and how many reached each later stage."""
    return (
        reporting.groupBy("filing_year")
        .agg(
            F.count(F.lit(1)).alias("filed"),
            count_true_or_zero("is_approved").alias("approved"),
            count_true_or_zero("is_permit_issued").alias("permit_issued"),
            count_true_or_zero("is_completed").alias("completed"),
            count_true_or_zero("is_disapproved").alias("disapproved"),
            count_true_or_zero("is_suspended").alias("suspended"),
        )
        .orderBy(F.col("filing_year").asc_nulls_last())
    )


def stage_by_borough(reporting: DataFrame) -> DataFrame:
    """Each borough's jobs by stage, with the stage's share of the borough.

    The share is computed over the aggregated (borough, stage) rows, whose
    number is bounded by boroughs times stages, not by filings.
    """
    agg = reporting.groupBy("borough", "stage_group").agg(F.count(F.lit(1)).alias("jobs"))
    w = Window.partitionBy("borough")
    return agg.select(
        "borough",
        "stage_group",
        "jobs",
        (F.col("jobs").cast("double") * F.lit(100.0) / F.sum("jobs").over(w).cast("double")).alias("share_pct"),
    ).orderBy(F.col("borough").asc_nulls_last(), F.col("jobs").desc(), F.col("stage_group").asc_nulls_last())


def review_time_by_type_borough(reporting: DataFrame) -> DataFrame:
    """Review and approval times and risk per job type and borough."""
    return (
        reporting.groupBy("job_type_description", "borough")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.avg("days_in_review").alias("avg_days_in_review"),
            F.avg(F.when(F.col("is_approved"), F.col("days_to_approval"))).alias("avg_days_to_approval"),
            percent_true("is_at_risk").alias("at_risk_rate"),
        )
        .orderBy(F.col("job_type_description").asc_nulls_last(), F.col("borough").asc_nulls_last())
    )


# Review-time bands for aging reports: label and inclusive upper bound in days.
REVIEW_BANDS = (("0-90", 90), ("91-180", 180), ("181-365", 365))
OPEN_BAND = "over 365"


def review_band(days) -> F.Column:
    """Band of a review-day count; NULL and negative counts get their own labels."""
    d = F.col(days) if isinstance(days, str) else days
    expr = F.when(d.isNull(), F.lit("unknown")).when(d < 0, F.lit("negative"))
    for label, upper in REVIEW_BANDS:
        expr = expr.when(d <= upper, F.lit(label))
    return expr.otherwise(F.lit(OPEN_BAND))


def borough_stage_aging(reporting: DataFrame) -> DataFrame:
    """Active filings per borough, stage and review-time band, with the at-risk ones among them."""
    return (
        reporting.filter(F.col("is_active") == F.lit(True))
        .groupBy("borough", "stage_group", review_band("days_in_review").alias("review_band"))
        .agg(F.count(F.lit(1)).alias("jobs"), count_true_or_zero("is_at_risk").alias("at_risk_jobs"))
        .orderBy(F.col("borough").asc_nulls_last(), F.col("stage_group").asc_nulls_last(), "review_band")
    )


# Reference SQL (DuckDB, over job_filings and job_status_codes).
BOROUGH_MONTH_SCORECARD_SQL = over_full_build("""SELECT borough, filing_month, count(*) AS filings,
    avg(CASE WHEN is_at_risk THEN 1 ELSE 0 END) * 100.0 AS at_risk_rate,
    avg(CASE WHEN is_approved THEN 1 ELSE 0 END) * 100.0 AS approval_rate,
    avg(days_in_review) AS avg_days_in_review, sum(initial_cost) AS total_value
FROM reporting GROUP BY borough, filing_month""")
COST_BUCKET_SUMMARY_SQL = over_full_build("""SELECT b.cost_bucket, b.sort_order, count(r.cost_bucket) AS jobs,
    sum(r.initial_cost) AS total_value, avg(r.days_in_review) AS avg_days_in_review,
    count(*) FILTER (WHERE r.is_at_risk) AS at_risk_jobs
FROM dim_cost_bucket b LEFT JOIN reporting r ON r.cost_bucket = b.cost_bucket
GROUP BY b.cost_bucket, b.sort_order ORDER BY b.sort_order""")
WEEKDAY_FILING_PROFILE_SQL = over_full_build("""SELECT d.day_name, d.is_weekend, count(*) AS jobs, avg(r.days_in_review) AS avg_days_in_review
FROM reporting r JOIN dim_date d ON r.filing_date = d.date_key GROUP BY d.day_name, d.is_weekend""")
APPROVAL_FUNNEL_BY_YEAR_SQL = over_full_build("""SELECT filing_year, count(*) AS filed,
    count(*) FILTER (WHERE is_approved) AS approved, count(*) FILTER (WHERE is_permit_issued) AS permit_issued,
    count(*) FILTER (WHERE is_completed) AS completed, count(*) FILTER (WHERE is_disapproved) AS disapproved,
    count(*) FILTER (WHERE is_suspended) AS suspended
FROM reporting GROUP BY filing_year ORDER BY filing_year NULLS LAST""")
STAGE_BY_BOROUGH_SQL = over_full_build("""SELECT borough, stage_group, count(*) AS jobs,
    100.0 * count(*) / sum(count(*)) OVER (PARTITION BY borough) AS share_pct
FROM reporting GROUP BY borough, stage_group""")
REVIEW_TIME_BY_TYPE_BOROUGH_SQL = over_full_build("""SELECT job_type_description, borough, count(*) AS jobs,
    avg(days_in_review) AS avg_days_in_review,
    avg(CASE WHEN is_approved THEN days_to_approval END) AS avg_days_to_approval,
    avg(CASE WHEN is_at_risk THEN 1 ELSE 0 END) * 100.0 AS at_risk_rate
FROM reporting GROUP BY job_type_description, borough""")
MAP_POINTS_CANDIDATES_SQL = over_full_build("""SELECT job_id, borough, stage_group, is_at_risk, initial_cost, latitude, longitude
FROM reporting WHERE latitude IS NOT NULL AND longitude IS NOT NULL""")
BOROUGH_STAGE_AGING_SQL = over_full_build("""SELECT borough, stage_group,
    CASE WHEN days_in_review IS NULL THEN 'unknown' WHEN days_in_review < 0 THEN 'negative'
         WHEN days_in_review <= 90 THEN '0-90' WHEN days_in_review <= 180 THEN '91-180'
         WHEN days_in_review <= 365 THEN '181-365' ELSE 'over 365' END AS review_band,
    count(*) AS jobs, count(*) FILTER (WHERE is_at_risk) AS at_risk_jobs
FROM reporting WHERE is_active = TRUE GROUP BY 1, 2, 3""")
