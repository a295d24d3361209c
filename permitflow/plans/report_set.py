"""All dashboard and question reports from one stored reporting table.

The eight reports that are counts and averages are read from it in a single scan: grouping
sets work out every figure for all rows together, and by stage, borough, job type
and month. What is left are a few hundred rows, from which each report takes its own.
An empty table has no figures, so its reports have no rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitflow.functions.audit import as_of_date
from permitflow.functions.calendar import shift_years
from permitflow.functions.rules import count_true, count_true_or_zero, mean_cost, percent, percent_true
from permitflow.operators.reports import QUICK_APPROVAL_DAYS, TREND_YEARS, large_pending_projects, map_points
from permitflow.plans.warehouse import Warehouse

KEYS = ("stage_group", "borough", "job_type_description", "filing_month")


@dataclass(frozen=True)
class Report:
    """A report's key (None: one row over everything), its figures, and which of its groups are shown."""

    key: str | None
    figures: Mapping[str, Column]
    shown: Column | None = None
    # Groups are shown only if they have a row of this kind.
    rows: Column | None = None


def report_set(as_of=None) -> dict[str, Report]:
    """The reports and their figures."""
    jobs, review = F.count(F.lit(1)), F.avg("days_in_review")
    new_building = F.col("job_type_description") == "New Building"
    top_tier = (F.col("cost_bucket") == "2M+") & F.col("is_approved")
    return {
        "kpi_summary": Report(
            None,
            {
                "total_jobs": jobs,
                "at_risk_jobs": count_true("is_at_risk"),
                "at_risk_rate": percent_true("is_at_risk"),
                "approval_rate": percent_true("is_approved"),
                "avg_days_in_review": review,
                "avg_days_to_approval": F.avg(F.when(F.col("is_approved"), F.col("days_to_approval"))),
                "total_value": F.sum("initial_cost"),
                "avg_value": mean_cost("initial_cost"),
            },
        ),
        "stage_counts": Report("stage_group", {"job_count": jobs}),
        "borough_summary": Report(
            "borough",
            {"total_jobs": jobs, "at_risk_jobs": count_true_or_zero("is_at_risk"), "avg_days_in_review": review, "total_value": F.sum("initial_cost")},
            shown=F.col("borough").isNotNull(),
        ),
        "job_type_summary": Report(
            "job_type_description",
            {"total_jobs": jobs, "avg_days_in_review": review, "at_risk_rate": percent_true("is_at_risk")},
            shown=F.col("job_type_description").isNotNull(),
        ),
        "monthly_trend": Report(
            "filing_month", {"jobs_filed": jobs, "avg_days_in_review": review}, shown=F.col("filing_month") >= shift_years(as_of_date(as_of), -TREND_YEARS)
        ),
        "at_risk_by_borough": Report("borough", {"at_risk_jobs": count_true("is_at_risk")}, rows=F.col("is_at_risk")),
        "new_building_review_time": Report(
            "borough",
            {"avg_days_in_review": F.avg(F.when(new_building, F.col("days_in_review")))},
            shown=F.col("borough").isin("BROOKLYN", "MANHATTAN"),
            rows=new_building,
        ),
        "approved_within_90_days": Report(
            None, {"pct_approved_within_90_days": percent(F.count_if(top_tier & (F.col("days_to_approval") <= QUICK_APPROVAL_DAYS)), F.count_if(top_tier))}
        ),
    }


def all_figures(reporting: DataFrame, reports: Mapping[str, Report]) -> DataFrame:
    """Every report's figures for every group, in one scan; `by` names the column that a row is grouped by."""
    figures = [figure.alias(f"{name}.{measure}") for name, report in reports.items() for measure, figure in report.figures.items()]
    rows = [F.count_if(report.rows).alias(f"{name}.rows") for name, report in reports.items() if report.rows is not None]
    by = F.coalesce(*[F.when(F.grouping(key) == 0, F.lit(key)) for key in KEYS], F.lit("all")).alias("by")
    return reporting.groupingSets([(), *((key,) for key in KEYS)], *KEYS).agg(by, *figures, *rows)


def one_report(figures: DataFrame, name: str, report: Report) -> DataFrame:
    """A report with its own column names, taken from the figures of all."""
    rows = figures.filter(F.col("by") == (report.key or "all"))
    if report.rows is not None:
        rows = rows.filter(F.col(f"`{name}.rows`") > 0)
    if report.shown is not None:
        rows = rows.filter(report.shown)
    return rows.select(*([report.key] if report.key else []), *[F.col(f"`{name}.{measure}`").alias(measure) for measure in report.figures])


def stored_report_set(wh: Warehouse, reporting: DataFrame, as_of=None) -> dict[str, DataFrame]:
    """Write the reports over `reporting`, a stored table, each as a table of its own; return them as written."""
    reports = report_set(as_of)
    figures = wh.read(wh.write(all_figures(reporting, reports), "figures"))
    frames = {name: one_report(figures, name, report) for name, report in reports.items()}
    frames |= {"map_points": map_points(reporting), "large_pending_projects": large_pending_projects(reporting)}
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        written = {name: pool.submit(wh.write, df, name) for name, df in frames.items()}
        return {name: wh.read(path.result()) for name, path in written.items()}


def as_figures(written: Mapping[str, DataFrame], as_of=None) -> DataFrame:
    """The counted reports as one table: report, group_value, measure and value."""
    parts = []
    for name, report in report_set(as_of).items():
        values = [F.struct(F.lit(measure).alias("measure"), F.col(measure).cast("double").alias("value")) for measure in report.figures]
        group = F.col(report.key) if report.key else F.lit(None)
        parts.append(written[name].select(F.lit(name).alias("report"), group.cast("string").alias("group_value"), F.inline(F.array(*values))))
    return reduce(DataFrame.unionByName, parts)
