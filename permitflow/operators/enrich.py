"""Enrichment: status meaning, schedule measures, risk flag and cost tier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.functions.audit import audit_stamp, mark_literal
from permitflow.operators.build_sql import over_full_build, over_last_run
from permitflow.functions.rules import STATUS_FLAGS, at_risk, cost_bucket, days_between
from permitflow.sources.schemas import ENRICHED_COLUMNS


def status_lookup_join(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join of staged rows to the status lookup on the exact code.

    No trimming or case folding: an unknown, NULL or malformed code keeps its
    row with NULL description, stage and flags. The join carries no hint:
    Spark broadcasts the lookup because its measured size is under
    `spark.sql.autoBroadcastJoinThreshold` (checked from file statistics at
    planning and from real sizes under adaptive execution), so the filings
    are never shuffled for it; a lookup past that bound gets a shuffle join.
    """
    lk = lookup.select(
        F.col("status_code").alias("_status_code"),
        "status_description",
        "stage_group",
        *STATUS_FLAGS,
    )
    return staged.join(lk, staged["job_status_code"] == lk["_status_code"], "left").drop("_status_code")


def enrich_filings(staged: DataFrame, lookup: DataFrame, run_ts=None, null_bucket: str | None = None) -> DataFrame:
    """Enriched rows, one per staged row, in the enriched column order."""
    j = status_lookup_join(staged, lookup)
    days_in_review = days_between("filing_date", "latest_action_date")
    return j.select(
        "job_id",
        "job_type_code",
        "job_status_code",
        "borough",
        "house_number",
        "street_name",
        "block",
        "lot",
        "latitude",
        "longitude",
        "filing_date",
        "latest_action_date",
        "approval_date",
        "initial_cost",
        "building_type",
        "existing_occupancy",
        "proposed_occupancy",
        "status_description",
        "stage_group",
        *STATUS_FLAGS,
        days_in_review.alias("days_in_review"),
        days_between("filing_date", "approval_date").alias("days_to_approval"),
        at_risk("is_active", days_in_review).alias("is_at_risk"),
        cost_bucket("initial_cost", null_bucket).alias("cost_bucket"),
        "load_timestamp",
        audit_stamp(run_ts).alias("update_timestamp"),
    )


def valid_schedule(keep_pending: bool = False):
    """Both day counts present and not negative.

    A NULL count fails, so versions without an approval date are dropped,
    unless `keep_pending` lets a NULL approval count through.
    """
    review_ok = F.col("days_in_review") >= 0
    approval_ok = F.col("days_to_approval") >= 0
    if keep_pending:
        approval_ok = approval_ok | F.col("days_to_approval").isNull()
    return F.coalesce(review_ok & approval_ok, F.lit(False))


def enrich_increment(
    staging: DataFrame, lookup: DataFrame, mark, run_ts=None, keep_pending: bool = False
) -> DataFrame:
    """Rows an incremental run appends to the enriched table.

    Staging rows strictly above the resolved enriched mark, enriched, keeping
    only versions whose review and approval day counts are both >= 0.
    Repeats stay.
    """
    above = staging.filter(F.col("load_timestamp") > mark_literal(mark))
    return enrich_filings(above, lookup, run_ts).filter(valid_schedule(keep_pending)).select(*ENRICHED_COLUMNS)


# Reference SQL (DuckDB, over job_filings and job_status_codes).
ENRICH_FILINGS_SQL = over_full_build("SELECT * FROM enriched")
ENRICH_INCREMENT_SQL = over_last_run("SELECT * FROM inc_enriched")
