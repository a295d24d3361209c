"""Semantic model over the reporting table: dimensions, metrics and synonyms.

A request names metrics and dimensions by their name or any synonym and is
answered with one `filter().groupBy().agg().orderBy()` plan. Unknown names
raise instead of returning an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.functions.rules import count_true, mean_cost, percent_true
from permitflow.operators.build_sql import over_full_build


@dataclass(frozen=True)
class Dimension:
    name: str
    kind: str
    synonyms: tuple[str, ...] = ()


@dataclass(frozen=True)
class Metric:
    name: str
    build: Callable[[], Column]
    description: str
    synonyms: tuple[str, ...] = ()


# Dimensions of the reporting table with the synonyms users ask by.
DIMENSIONS = (
    Dimension("job_id", "text"),
    Dimension("borough", "text", ("boro", "location", "area")),
    Dimension("job_type_code", "text"),
    Dimension("job_type_description", "text", ("type of work", "project type", "work type")),
    Dimension("building_type", "text"),
    Dimension("proposed_occupancy", "text"),
    Dimension("cost_bucket", "text", ("project size", "cost category", "budget tier")),
    Dimension("job_status_code", "text"),
    Dimension("status_description", "text", ("current status", "job state")),
    Dimension("stage_group", "text", ("lifecycle stage", "pipeline stage", "phase")),
    Dimension("is_active", "boolean"),
    Dimension("is_approved", "boolean", ("approved",)),
    Dimension("is_permit_issued", "boolean", ("permit issued", "permitted")),
    Dimension("is_completed", "boolean", ("completed", "finished", "done")),
    Dimension("is_disapproved", "boolean", ("rejected", "disapproved")),
    Dimension("is_suspended", "boolean", ("suspended", "on hold")),
    Dimension("is_at_risk", "boolean", ("at risk", "stuck", "delayed", "stalled")),
    Dimension("filing_date", "time", ("filed on", "submission date")),
    Dimension("latest_action_date", "time"),
    Dimension("approval_date", "time"),
    Dimension("filing_month", "time"),
    Dimension("filing_year", "time"),
)

# Facts (measures) that filters and orders may also name.
FACTS = (
    Dimension("initial_cost", "fact", ("cost", "project value", "budget", "estimated cost")),
    Dimension("days_in_review", "fact", ("review time", "time in review", "age of job")),
    Dimension("days_to_approval", "fact", ("time to approval", "approval time")),
)

METRICS = (
    Metric(
        "total_jobs",
        lambda: F.count("job_id"),
        "Number of job ids.",
        ("number of jobs", "job count", "total filings"),
    ),
    Metric(
        "total_job_value",
        lambda: F.sum("initial_cost"),
        "Sum of declared cost in whole dollars.",
        ("total pipeline value", "total project value", "total cost"),
    ),
    Metric(
        "avg_job_value",
        lambda: mean_cost("initial_cost"),
        "Mean declared cost.",
        ("average project cost", "average budget"),
    ),
    Metric(
        "avg_days_in_review",
        lambda: F.avg("days_in_review"),
        "Mean review days.",
        ("average review time",),
    ),
    Metric(
        "avg_days_to_approval",
        lambda: F.avg("days_to_approval"),
        "Mean approval days over every row that has one.",
        ("average approval time", "average time to permit"),
    ),
    Metric(
        "at_risk_count",
        lambda: count_true("is_at_risk"),
        "Number of at-risk jobs.",
        ("at risk jobs", "stalled jobs", "delayed projects"),
    ),
    Metric(
        "at_risk_rate",
        lambda: percent_true("is_at_risk"),
        "Percentage of rows at risk, 0-100.",
        ("at risk percentage", "delay rate"),
    ),
    Metric(
        "approval_rate",
        lambda: percent_true("is_approved"),
        "Percentage of rows approved or beyond, 0-100.",
        ("approval percentage",),
    ),
)


def _index(items) -> dict[str, object]:
    out: dict[str, object] = {}
    for it in items:
        for name in (it.name, *it.synonyms):
            out[name.lower()] = it
    return out


_METRIC_INDEX = _index(METRICS)
_COLUMN_INDEX = _index(DIMENSIONS + FACTS)


def resolve_metric(name: str) -> Metric:
    m = _METRIC_INDEX.get(name.strip().lower())
    if m is None:
        raise KeyError(f"unknown metric {name!r}")
    return m


def resolve_dimension(name: str) -> Dimension:
    d = _COLUMN_INDEX.get(name.strip().lower())
    if d is None or d.kind == "fact":
        raise KeyError(f"unknown dimension {name!r}")
    return d


def resolve_column(name: str) -> str:
    d = _COLUMN_INDEX.get(name.strip().lower())
    if d is None:
        raise KeyError(f"unknown column {name!r}")
    return d.name


def metric_query(
    reporting: DataFrame,
    metrics: Sequence[str],
    dimensions: Sequence[str] = (),
    where: Column | None = None,
    order_by: Sequence[tuple[str, bool]] = (),
    limit: int | None = None,
) -> DataFrame:
    """Chosen metrics by chosen dimensions, with a filter and an order.

    `order_by` holds (name, descending) pairs naming a metric or dimension.
    Names and synonyms are resolved before any plan is built.
    """
    ms = [resolve_metric(m) for m in metrics]
    ds = [resolve_dimension(d).name for d in dimensions]
    names = {m.name for m in ms} | set(ds)
    orders = []
    for name, desc in order_by:
        key = name if name in names else None
        if key is None:
            try:
                key = resolve_metric(name).name
            except KeyError:
                key = resolve_dimension(name).name
        if key not in names:
            raise KeyError(f"order column {name!r} is not in the request")
        orders.append(F.col(key).desc_nulls_last() if desc else F.col(key).asc_nulls_last())
    df = reporting if where is None else reporting.filter(where)
    aggs = [m.build().alias(m.name) for m in ms]
    out = df.groupBy(*ds).agg(*aggs) if ds else df.agg(*aggs)
    if orders:
        out = out.orderBy(*orders, *[F.col(d).asc_nulls_last() for d in ds])
    if limit is not None:
        out = out.limit(limit)
    return out


def metric_by(reporting: DataFrame, metric: str, dimensions: Sequence[str] = ("borough",)) -> DataFrame:
    """One metric per group of the given dimensions."""
    return metric_query(reporting, [metric], dimensions)


def adhoc_sql(
    spark: SparkSession, reporting: DataFrame, statement: str, view_name: str = "reporting"
) -> DataFrame:
    """Run a caller-supplied Spark SQL statement over the reporting table.

    The table is registered as a temporary view under `view_name`.
    """
    reporting.createOrReplaceTempView(view_name)
    return spark.sql(statement)


# Reference SQL (DuckDB, over job_filings and job_status_codes): each metric by borough.
METRIC_TOTAL_JOBS_SQL = over_full_build(
    "SELECT borough, count(job_id) AS total_jobs FROM reporting GROUP BY borough"
)
METRIC_TOTAL_JOB_VALUE_SQL = over_full_build(
    "SELECT borough, sum(initial_cost) AS total_job_value FROM reporting GROUP BY borough"
)
METRIC_AVG_JOB_VALUE_SQL = over_full_build(
    "SELECT borough, CAST(sum(initial_cost) AS DOUBLE) / nullif(count(initial_cost), 0) AS avg_job_value FROM reporting GROUP BY borough"
)
METRIC_AVG_DAYS_IN_REVIEW_SQL = over_full_build(
    "SELECT borough, avg(days_in_review) AS avg_days_in_review FROM reporting GROUP BY borough"
)
METRIC_AVG_DAYS_TO_APPROVAL_SQL = over_full_build(
    "SELECT borough, avg(days_to_approval) AS avg_days_to_approval FROM reporting GROUP BY borough"
)
METRIC_AT_RISK_COUNT_SQL = over_full_build(
    "SELECT borough, CAST(sum(CASE WHEN is_at_risk THEN 1 ELSE 0 END) AS BIGINT) AS at_risk_count FROM reporting GROUP BY borough"
)
METRIC_AT_RISK_RATE_SQL = over_full_build(
    "SELECT borough, avg(CASE WHEN is_at_risk THEN 1 ELSE 0 END) * 100.0 AS at_risk_rate FROM reporting GROUP BY borough"
)
METRIC_APPROVAL_RATE_SQL = over_full_build(
    "SELECT borough, avg(CASE WHEN is_approved THEN 1 ELSE 0 END) * 100.0 AS approval_rate FROM reporting GROUP BY borough"
)
METRIC_QUERY_SQL = over_full_build("""SELECT job_type_description, filing_year, count(job_id) AS total_jobs,
    avg(CASE WHEN is_at_risk THEN 1 ELSE 0 END) * 100.0 AS at_risk_rate,
    avg(days_to_approval) AS avg_days_to_approval
FROM reporting WHERE is_active = TRUE GROUP BY job_type_description, filing_year ORDER BY total_jobs DESC""")
