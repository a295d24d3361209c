"""Runnable jobs: each reads the input tables of a folder and returns a DataFrame.

Every job takes `(spark, folder)`, where `folder` holds the raw filings
(`job_filings.parquet`), the status lookup (`job_status_codes.parquet`) and,
for CSV ingest, the export files (`filing_csv_files.parquet`). Jobs that
write tables write them under the session's shared folder (see
`permitflow.session.shared_root`), each run into a folder of its own.
The audit time and as-of date come from the session (see
`permitflow.session.run_settings`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.operators import approx, backlog, history, metrics, models, quality, reports, survival, tax_lots
from permitflow.operators import dims as dims_ops
from permitflow.operators import map_layers as layers
from permitflow.operators.enrich import enrich_filings as enrich_rows
from permitflow.operators.fact import fact_filings as fact_rows_full
from permitflow.operators.fact import latest_enriched
from permitflow.operators.merge import high_water_filter as above_mark
from permitflow.operators.merge import high_water_mark, latest_per_key, merge_upsert as upsert, version_order
from permitflow.operators.reporting import reporting_from_latest
from permitflow.operators.reporting import reporting_table as star_reporting
from permitflow.operators.staging import stage_filings as stage_rows
from permitflow.plans import monthly_fact, report_set
from permitflow.plans.build import BuildState, delivery_runs, full_build as build_all, incremental_run, replay
from permitflow.plans.check_history import check_history as history_of_checks
from permitflow.plans.warehouse import Warehouse
from permitflow.session import fresh_folder, run_settings
from permitflow.sources.schemas import STAGED_COLUMNS
from permitflow.sources import csv_files
from permitflow.sources.tables import read_csv_files, read_filings, read_status_codes, run_date


# ---------------------------------------------------------------- inputs


def raw_filings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw filings of the folder, with the declared schema."""
    return read_filings(spark, folder)


def status_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's status lookup."""
    return read_status_codes(spark, folder)


def staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows over all raw filings (full build)."""
    return stage_rows(raw_filings(spark, folder), run_settings(spark).run_ts)


def enriched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows over all staged rows (full build)."""
    return enrich_rows(staged_rows(spark, folder), status_lookup(spark, folder), run_settings(spark).run_ts)


def full_build_reporting(spark: SparkSession, folder: str) -> DataFrame:
    """Full-build reporting rows as one lazy plan (no star joins needed)."""
    return reporting_from_latest(latest_enriched(enriched_rows(spark, folder)))


def full_build_marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Full-build dimensions and fact as lazy plans over the raw table."""
    s = run_settings(spark)
    enriched = enriched_rows(spark, folder)
    return {
        "dim_date": dims_ops.dim_date(spark, s.as_of),
        "dim_location": dims_ops.dim_location(enriched, s.run_ts),
        "dim_job_type": dims_ops.dim_job_type(enriched, s.run_ts),
        "dim_cost_bucket": dims_ops.dim_cost_bucket(spark),
        "dim_job_status": dims_ops.dim_job_status(status_lookup(spark, folder)),
        "fact_filings": fact_rows_full(enriched),
    }


def last_delivery_split(spark: SparkSession, folder: str):
    """Raw rows before the last delivery, and the last delivery's date."""
    raw = raw_filings(spark, folder)
    runs = [d for d in delivery_runs(raw) if d is not None]
    last = runs[-1]
    rd = run_date("dobrundate")
    earlier = raw.filter(~F.coalesce(rd == F.lit(last), F.lit(False)))
    return raw, earlier, last


# ---------------------------------------------------------------- builds


def full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write every layer in one full run; return the reporting table."""
    wh = Warehouse(spark, fresh_folder(spark, "full_build"))
    state = build_all(spark, raw_filings(spark, folder), status_lookup(spark, folder), wh, run_settings(spark))
    return state.table("reporting")


def replayed_states(spark: SparkSession, folder: str, name: str, tables=None, history=()) -> list[BuildState]:
    """Replay every delivery into a new warehouse folder; the state after each run.

    Of tables that each run rewrites, only those named in `history` keep their earlier versions.
    """
    wh = Warehouse(spark, fresh_folder(spark, name))
    kw = {} if tables is None else {"tables": tables}
    return replay(spark, raw_filings(spark, folder), status_lookup(spark, folder), wh, run_settings(spark), history=history, **kw)


def incremental_build_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivery in run order (full, then incremental); return the last reporting table."""
    return replayed_states(spark, folder, "replay")[-1].table("reporting")


def monthly_fact_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every delivery into a fact stored by filing month; return what each merge did to each month."""
    runs = replayed_states(spark, folder, "monthly_fact_runs", tables=("staging", "enriched"))
    wh = Warehouse(spark, fresh_folder(spark, "monthly_fact"))
    table = monthly_fact.merge_runs(wh, [(r.run_key, wh.read(r.state["enriched"][-1]["path"])) for r in runs])
    dates = F.array(*[F.to_date(F.lit(r.run_key), "yyyyMMdd") for r in runs])
    history = monthly_fact.merge_history(wh, table)
    return history.select(dates[F.col("merge")].alias("run_date"), *history.columns[1:])


def last_run(spark: SparkSession, folder: str, table: str) -> BuildState:
    """A full build over all deliveries but the last, then one incremental run over all rows.

    Both write `table` and the layers it is made from, no others.
    """
    s = run_settings(spark)
    raw, earlier, last = last_delivery_split(spark, folder)
    lookup = status_lookup(spark, folder)
    wh = Warehouse(spark, fresh_folder(spark, f"{table}_increment"))
    prior = build_all(spark, earlier, lookup, wh, s, seq=0, run_key="prior", tables=(table,))
    return incremental_run(spark, prior, raw, lookup, s, seq=1, run_key=last.strftime("%Y%m%d"), tables=(table,))


def stage_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the last delivery's incremental run appended to staging."""
    run = last_run(spark, folder, "staging")
    return run.wh.read(run.state["staging"][-1]["path"])


def enrich_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the last delivery's incremental run appended to the enriched table."""
    run = last_run(spark, folder, "enriched")
    return run.wh.read(run.state["enriched"][-1]["path"])


def dim_location_increment(spark: SparkSession, folder: str) -> DataFrame:
    """The location dimension after the last delivery's merge."""
    run = last_run(spark, folder, "dim_location")
    return run.table("dim_location")


def dim_job_type_increment(spark: SparkSession, folder: str) -> DataFrame:
    """The job-type dimension after the last delivery's merge."""
    run = last_run(spark, folder, "dim_job_type")
    return run.table("dim_job_type")


def fact_increment(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after the last delivery's upsert."""
    run = last_run(spark, folder, "fact")
    return run.table("fact")


def high_water_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows strictly above the greatest load time of all deliveries but the last."""
    raw, earlier, _ = last_delivery_split(spark, folder)
    return above_mark(raw, high_water_mark(earlier, default=None))


def latest_version_per_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest staged version of each non-NULL filing id."""
    staged = staged_rows(spark, folder)
    return latest_per_key(staged, "job_id", version_order(STAGED_COLUMNS, "job_id"), keep_null_keys=False)


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Latest versions of the last delivery merged into those of the earlier ones."""
    s = run_settings(spark)
    raw, earlier, last = last_delivery_split(spark, folder)
    rd = run_date("dobrundate")
    order = version_order(STAGED_COLUMNS, "job_id")
    target = latest_per_key(stage_rows(earlier, s.run_ts), "job_id", order, keep_null_keys=False)
    batch = latest_per_key(stage_rows(raw.filter(rd == F.lit(last)), s.run_ts), "job_id", order, keep_null_keys=False)
    return upsert(target, batch, "job_id")


def replay_full_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Filings whose fact row differs between the incremental replay and a full build."""
    replayed = replayed_states(spark, folder, "reconcile", tables=("staging", "enriched", "fact"))[-1].table("fact")
    full = fact_rows_full(enriched_rows(spark, folder))
    compared = (
        "job_status_code",
        "stage_group",
        "latest_action_date",
        "approval_date",
        "initial_cost",
        "days_in_review",
        "days_to_approval",
    )
    a = full.filter(F.col("job_id").isNotNull()).select(
        "job_id", F.lit(True).alias("in_full"), *[F.col(c).alias(f"f_{c}") for c in compared]
    )
    b = replayed.filter(F.col("job_id").isNotNull()).select(
        "job_id", F.lit(True).alias("in_replay"), *[F.col(c).alias(f"r_{c}") for c in compared]
    )
    j = a.join(b, "job_id", "full_outer")
    same = reduce(lambda x, y: x & y, [F.col(f"f_{c}").eqNullSafe(F.col(f"r_{c}")) for c in compared])
    in_full = F.coalesce("in_full", F.lit(False))
    in_replay = F.coalesce("in_replay", F.lit(False))
    return j.filter(~(in_full & in_replay & same)).select(
        "job_id",
        in_full.alias("in_full"),
        in_replay.alias("in_replay"),
        F.col("f_job_status_code").alias("full_status"),
        F.col("r_job_status_code").alias("replay_status"),
    )


def run_snapshots_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """At-risk jobs per borough in the reporting table each replayed run leaves."""
    states = replayed_states(spark, folder, "snapshots", history=("reporting",))
    parts = [
        st.table("reporting")
        .filter(F.col("is_at_risk"))
        .select(F.to_date(F.lit(st.run_key), "yyyyMMdd").alias("run_date"), "borough")
        for st in states
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("run_date", "borough")
        .agg(F.count(F.lit(1)).alias("at_risk_jobs"))
    )


# ---------------------------------------------------------------- layers


def stage_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows, one per raw row."""
    return staged_rows(spark, folder)


def enrich_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows, one per staged row."""
    return enriched_rows(spark, folder)


def dim_job_status(spark: SparkSession, folder: str) -> DataFrame:
    """The status lookup as the status dimension."""
    return dims_ops.dim_job_status(status_lookup(spark, folder))


def dim_cost_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """The four cost tiers with order and bounds."""
    return dims_ops.dim_cost_bucket(spark)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar from 2000-01-01 to one year past the as-of date."""
    return dims_ops.dim_date(spark, run_settings(spark).as_of)


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """The location dimension of a full build: one row per address-and-coordinates tuple."""
    return dims_ops.dim_location(enriched_rows(spark, folder), run_settings(spark).run_ts)


def dim_job_type(spark: SparkSession, folder: str) -> DataFrame:
    """The job-type dimension of a full build: one row per type, building and occupancy tuple."""
    return dims_ops.dim_job_type(enriched_rows(spark, folder), run_settings(spark).run_ts)


def fact_filings(spark: SparkSession, folder: str) -> DataFrame:
    """The fact of a full build: the latest version of each filing, plus NULL-id rows."""
    return fact_rows_full(enriched_rows(spark, folder))


def reporting_table(spark: SparkSession, folder: str) -> DataFrame:
    """The fact joined to its dimensions, as the star schema defines it."""
    m = full_build_marts(spark, folder)
    return star_reporting(m["fact_filings"], m["dim_location"], m["dim_job_type"], m["dim_job_status"])


# ---------------------------------------------------------------- dashboard and questions


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's headline numbers in one row."""
    return reports.kpi_summary(full_build_reporting(spark, folder))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Filings per lifecycle stage, largest first."""
    return reports.stage_counts(full_build_reporting(spark, folder))


def borough_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs, at-risk jobs, review time and value per borough, largest first."""
    return reports.borough_summary(full_build_reporting(spark, folder))


def job_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs, review time and at-risk rate per work type, largest first."""
    return reports.job_type_summary(full_build_reporting(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Filings and review time per filing month over the last two years."""
    return reports.monthly_trend(full_build_reporting(spark, folder), run_settings(spark).as_of)


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 5000 geolocated jobs for the map."""
    return reports.map_points(full_build_reporting(spark, folder))


def map_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Every geolocated job, summed up in map cells at three zoom levels."""
    return layers.map_layers(full_build_reporting(spark, folder))


def dashboard_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the six dashboard result sets over one stored reporting table.

    The reporting rows are written once and all six sets read that copy, as
    a dashboard does; the sets are handed back as one table with the set's
    name and each row as JSON.
    """
    wh = Warehouse(spark, fresh_folder(spark, "dashboard"))
    rep = wh.read(wh.write(full_build_reporting(spark, folder), "reporting"))
    sets = reports.dashboard(rep, run_settings(spark).as_of)
    parts = [
        df.select(F.lit(name).alias("result_set"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in sets.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def stored_report_set(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the reporting table once, write all ten reports from it, and return the figures of eight."""
    wh = Warehouse(spark, fresh_folder(spark, "report_set"))
    settings = run_settings(spark)
    state = build_all(spark, raw_filings(spark, folder), status_lookup(spark, folder), wh, settings)
    return report_set.as_figures(report_set.stored_report_set(wh, state.table("reporting"), settings.as_of), settings.as_of)


def minimum_slice_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Which borough has the most at-risk jobs, straight from the raw filings."""
    return reports.at_risk_by_borough(latest_enriched(enriched_rows(spark, folder)))


def at_risk_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Which borough has the most at-risk jobs."""
    return reports.at_risk_by_borough(full_build_reporting(spark, folder))


def new_building_review_time(spark: SparkSession, folder: str) -> DataFrame:
    """Average review time of new buildings in Brooklyn and Manhattan."""
    return reports.new_building_review_time(full_build_reporting(spark, folder))


def large_pending_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Active projects over two million dollars pending more than six months."""
    return reports.large_pending_projects(full_build_reporting(spark, folder))


def approved_within_90_days(spark: SparkSession, folder: str) -> DataFrame:
    """Share of approved large jobs approved within 90 days."""
    return reports.approved_within_90_days(full_build_reporting(spark, folder))


def borough_stage_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Active filings per borough, stage and review-time band."""
    return reports.borough_stage_aging(full_build_reporting(spark, folder))


def borough_month_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Filings, rates, review time and value per borough and filing month."""
    return reports.borough_month_scorecard(full_build_reporting(spark, folder))


def cost_bucket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs, value, review time and risk per cost tier, all tiers shown."""
    return reports.cost_bucket_summary(full_build_reporting(spark, folder), dims_ops.dim_cost_bucket(spark))


def weekday_filing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Filings and review time by day of week of the filing date."""
    return reports.weekday_filing_profile(full_build_reporting(spark, folder), dims_ops.dim_date(spark, run_settings(spark).as_of))


def approval_funnel_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Filings per filing year and how many reached each later stage."""
    return reports.approval_funnel_by_year(full_build_reporting(spark, folder))


def stage_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Each borough's jobs by stage with the stage's share."""
    return reports.stage_by_borough(full_build_reporting(spark, folder))


def review_time_by_type_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Review and approval times and risk by work type and borough."""
    return reports.review_time_by_type_borough(full_build_reporting(spark, folder))


# ---------------------------------------------------------------- semantic metrics


def metric_total_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Semantic metric total_jobs by borough."""
    return metrics.metric_by(full_build_reporting(spark, folder), "total_jobs")


def metric_total_job_value(spark: SparkSession, folder: str) -> DataFrame:
    """Semantic metric total_job_value by borough."""
    return metrics.metric_by(full_build_reporting(spark, folder), "total_job_value")


def metric_avg_job_value(spark: SparkSession, folder: str) -> DataFrame:
    """Semantic metric avg_job_value by borough."""
    return metrics.metric_by(full_build_reporting(spark, folder), "avg_job_value")


def metric_avg_days_in_review(spark: SparkSession, folder: str) -> DataFrame:
    """Semantic metric avg_days_in_review by borough."""
    return metrics.metric_by(full_build_reporting(spark, folder), "avg_days_in_review")


def metric_avg_days_to_approval(spark: SparkSession, folder: str) -> DataFrame:
    """Semantic metric avg_days_to_approval by borough."""
    return metrics.metric_by(full_build_reporting(spark, folder), "avg_days_to_approval")


def metric_at_risk_count(spark: SparkSession, folder: str) -> DataFrame:
    """Semantic metric at_risk_count by borough."""
    return metrics.metric_by(full_build_reporting(spark, folder), "at_risk_count")


def metric_at_risk_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Semantic metric at_risk_rate by borough."""
    return metrics.metric_by(full_build_reporting(spark, folder), "at_risk_rate")


def metric_approval_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Semantic metric approval_rate by borough."""
    return metrics.metric_by(full_build_reporting(spark, folder), "approval_rate")


def metric_query(spark: SparkSession, folder: str) -> DataFrame:
    """Total jobs, at-risk rate and approval days of active jobs by type and filing year."""
    return metrics.metric_query(
        full_build_reporting(spark, folder),
        metrics=["total_jobs", "at_risk_rate", "avg_days_to_approval"],
        dimensions=["job_type_description", "filing_year"],
        where=F.col("is_active") == F.lit(True),
        order_by=[("total_jobs", True)],
    )


COSTLIEST_WORK_SQL = """
SELECT job_type_description, cost_bucket, count(*) AS filings, max(initial_cost) AS highest_cost
FROM reporting
GROUP BY job_type_description, cost_bucket
"""


def adhoc_sql(spark: SparkSession, folder: str) -> DataFrame:
    """A supplied SQL statement (here the highest cost per work type and cost tier) over the reporting table."""
    return metrics.adhoc_sql(spark, full_build_reporting(spark, folder), COSTLIEST_WORK_SQL)


# ---------------------------------------------------------------- data quality


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared check on the full-build star schema, written as a table."""
    wh = Warehouse(spark, fresh_folder(spark, "quality_report"))
    marts = ("dim_location", "dim_job_type", "dim_job_status", "dim_date", "dim_cost_bucket", "fact")
    state = build_all(spark, raw_filings(spark, folder), status_lookup(spark, folder), wh, run_settings(spark), tables=marts)
    return wh.read(wh.write(quality.quality_report(state.marts()), "quality_report"))


def checks_per_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared check on the tables each delivery's load leaves, with the change since the one before."""
    marts = ("dim_location", "dim_job_type", "dim_job_status", "dim_date", "dim_cost_bucket", "staging", "enriched", "fact")
    runs = replayed_states(spark, folder, "checked_runs", tables=marts, history=marts)
    wh = Warehouse(spark, fresh_folder(spark, "check_history"))
    found = history_of_checks(wh, [r.marts() for r in runs])
    dates = F.array(*[F.to_date(F.lit(r.run_key), "yyyyMMdd") for r in runs])
    return found.select(dates[F.col("run")].alias("run_date"), *found.columns[1:])


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Values that repeat in the columns declared unique."""
    return quality.all_unique_checks(full_build_marts(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the columns declared not null."""
    return quality.all_not_null_checks(full_build_marts(spark, folder))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the allowed work-type labels and stages."""
    return quality.all_accepted_values_checks(full_build_marts(spark, folder))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Fact foreign keys with no parent row."""
    return quality.all_relationship_checks(full_build_marts(spark, folder))


def check_approval_within_review(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows approved after their latest action."""
    return quality.check_approval_within_review(full_build_marts(spark, folder)["fact_filings"])


def raw_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per parsed raw column: values delivered and values that do not parse."""
    return history.raw_parse_failures(raw_filings(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records delivered more than once with identical content."""
    return history.duplicate_deliveries(raw_filings(spark, folder))


def unknown_status_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw status codes the lookup does not know, with counts."""
    return history.unknown_status_codes(raw_filings(spark, folder), status_lookup(spark, folder))


# ---------------------------------------------------------------- history


def job_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each filing's delivery history: versions, runs, first and last load and status."""
    return history.job_version_history(staged_rows(spark, folder))


def stage_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between stages from one delivered version of a filing to the next."""
    return history.stage_transition_counts(enriched_rows(spark, folder))


def status_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 status history, written as a table keyed by job id and start."""
    wh = Warehouse(spark, fresh_folder(spark, "status_history"))
    hist = history.status_history_scd2(enriched_rows(spark, folder))
    return wh.read(wh.write(hist.sortWithinPartitions("job_id", "valid_from"), "status_history"))


def filing_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that changed from one delivered version of a filing to the next, written as a table."""
    wh = Warehouse(spark, fresh_folder(spark, "change_log"))
    return wh.read(wh.write(history.filing_change_log(staged_rows(spark, folder)), "change_log"))


def stage_duration_trend(spark: SparkSession, folder: str) -> DataFrame:
    """How long filings stay in each stage, and how many go on to approval, by month of entry."""
    return history.stage_duration_trend(enriched_rows(spark, folder))


def job_number_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The filings under each job number, rolled up."""
    return history.job_number_rollup(latest_version_per_job(spark, folder), status_lookup(spark, folder))


def top_tax_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Tax lots with the most filings, ties at the cut of twenty kept."""
    return history.top_tax_lots(staged_rows(spark, folder))


def tax_lot_address_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Tax lots delivered under more than one address or coordinate spelling."""
    return history.tax_lot_address_variants(staged_rows(spark, folder))


def tax_lot_register(spark: SparkSession, folder: str) -> DataFrame:
    """One record per real tax lot, whatever the spellings it is delivered in."""
    return tax_lots.tax_lot_register(latest_enriched(enriched_rows(spark, folder)))


def site_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Filings of a tax lot that run at the same time, as one building project."""
    return tax_lots.site_projects(latest_enriched(enriched_rows(spark, folder)))


# ---------------------------------------------------------------- approval times


def approval_survival_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Share of filings still unapproved after any number of days, by job type."""
    return survival.approval_survival(full_build_reporting(spark, folder))


def approval_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Filings under review that should be approved within 30, 90, 180 and 365 days."""
    return survival.approval_forecast(full_build_reporting(spark, folder))


def review_backlog_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Filings that wait for approval, and those that join and leave the queue, by borough and month."""
    return backlog.review_backlog_trend(full_build_reporting(spark, folder), run_settings(spark).as_of)


# ---------------------------------------------------------------- estimates


def approx_review_days_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile review days per borough."""
    return approx.approx_review_days_percentiles(full_build_reporting(spark, folder))


def approx_cost_percentiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated cost quartiles and 99th percentile per work type."""
    return approx.approx_cost_percentiles_by_type(full_build_reporting(spark, folder))


def approx_distinct_tax_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tax lots and filings per borough."""
    return approx.approx_distinct_tax_lots(staged_rows(spark, folder))


# ---------------------------------------------------------------- CSV


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the CSV export files into raw filing rows with a load time.

    Accepted rows are appended to a raw filings table and malformed records
    to a quarantine table; the accepted rows are returned.
    """
    wh = Warehouse(spark, fresh_folder(spark, "csv_ingest"))
    got = csv_files.ingest_csv_bodies(read_csv_files(spark, folder), run_settings(spark).run_ts)
    raw_path = wh.new_path("job_filings")
    got.accepted.write.mode("append").parquet(raw_path)
    got.quarantined.write.mode("append").parquet(wh.new_path("quarantine"))
    return spark.read.parquet(raw_path)


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the raw filings as capped gzip CSV parts and read them back."""
    path = fresh_folder(spark, "csv_export")
    csv_files.export_csv_parts(raw_filings(spark, folder), path)
    return csv_files.read_csv_parts(spark, path)


# ---------------------------------------------------------------- models


def _stored_reporting(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Full-build reporting rows, written once for a job that reads them many times."""
    wh = Warehouse(spark, fresh_folder(spark, name))
    return wh.read(wh.write(full_build_reporting(spark, folder), "reporting"))


def approval_days_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit approval days on the full-build reporting rows, save the model, score pending filings."""
    rep = _stored_reporting(spark, folder, "approval_rows")
    model = models.fit_approval_days(rep)
    model.save(fresh_folder(spark, "approval_days_model"))
    return models.score_approval_days(model, rep)


def disapproval_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit rejection on decided filings, save the model, score filings still in review."""
    rep = _stored_reporting(spark, folder, "disapproval_rows")
    model = models.fit_disapproval(rep)
    model.save(fresh_folder(spark, "disapproval_model"))
    return models.score_disapproval(model, rep)
