"""Staging: rename and type the raw filing columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.functions.audit import audit_stamp, mark_literal
from permitflow.operators.build_sql import over_full_build, over_last_run
from permitflow.functions.parsing import cast_coordinates, parse_cost, parse_us_date


def stage_filings(raw: DataFrame, run_ts=None, strict_coordinates: bool = True) -> DataFrame:
    """One staged row per raw row; text kept as delivered.

    `job_id` comes from `job_s1_no`; the raw status code becomes
    `job_status_code` and the delivered wording `job_status`. Dates and cost
    are parsed tolerantly (NULL on failure), coordinates strictly, and the run
    date is kept as text.
    """
    return raw.select(
        F.col("job_s1_no").alias("job_id"),
        F.col("job_no").alias("job_number"),
        F.col("job_type").alias("job_type_code"),
        F.col("job_status").alias("job_status_code"),
        F.col("job_status_descrp").alias("job_status"),
        F.col("borough"),
        F.col("house_no").alias("house_number"),
        F.col("street_name"),
        F.col("block"),
        F.col("lot"),
        cast_coordinates("latitude", strict_coordinates).alias("latitude"),
        cast_coordinates("longitude", strict_coordinates).alias("longitude"),
        parse_us_date("pre_filing_date").alias("filing_date"),
        parse_us_date("latest_action_date").alias("latest_action_date"),
        parse_us_date("approved").alias("approval_date"),
        parse_cost("initial_cost").alias("initial_cost"),
        F.col("building_type"),
        F.col("existing_occupancy"),
        F.col("proposed_occupancy"),
        F.col("dobrundate").alias("dob_run_date"),
        F.col("load_timestamp"),
        audit_stamp(run_ts).alias("update_timestamp"),
    )


def stage_increment(raw: DataFrame, mark, run_ts=None, strict_coordinates: bool = True) -> DataFrame:
    """Rows an incremental run appends to staging.

    Keeps raw rows whose load time is strictly above the resolved staging
    mark and whose filing id is present. Rows at or below the mark (late
    copies keeping an old load time) and rows with no load time are skipped.
    The mark must be a literal resolved before the append, so that writing
    the batch cannot change the batch.
    """
    return (
        raw.filter(F.col("load_timestamp") > mark_literal(mark))
        .filter(F.col("job_s1_no").isNotNull())
        .transform(lambda df: stage_filings(df, run_ts, strict_coordinates))
    )


# Reference SQL (DuckDB, over job_filings and job_status_codes).
STAGE_FILINGS_SQL = over_full_build("SELECT * FROM staged")
STAGE_INCREMENT_SQL = over_last_run("SELECT * FROM inc_staged")
