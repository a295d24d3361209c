"""The flattened reporting table the dashboard and metrics read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.functions.calendar import period_start
from permitflow.operators.build_sql import ENRICHED_ORDER, over_full_build, over_replay
from permitflow.sources.schemas import REPORTING_COLUMNS


def reporting_from_latest(latest_enriched: DataFrame) -> DataFrame:
    """Reporting rows of a full build, taken from each filing's latest enriched row.

    In a full build the dimensions are grouped from the same enriched rows
    the fact keeps, so every fact key finds the dimension row holding that
    row's own values, and the status description is the one enrichment
    already looked up. Projecting those values gives exactly the rows of
    `reporting_table` without its two shuffle joins.
    """
    from permitflow.functions.rules import job_type_description

    return latest_enriched.select(
        *[
            period_start("filing_date", "month").alias("filing_month")
            if c == "filing_month"
            else period_start("filing_date", "year").alias("filing_year")
            if c == "filing_year"
            else job_type_description("job_type_code").alias("job_type_description")
            if c == "job_type_description"
            else F.col(c)
            for c in REPORTING_COLUMNS
        ]
    )


def reporting_table(
    fact: DataFrame, dim_location: DataFrame, dim_job_type: DataFrame, dim_job_status: DataFrame
) -> DataFrame:
    """Fact left-joined to location, job type and status description.

    Stage and flags come from the fact; only the description comes from the
    status dimension. No join is hinted: Spark broadcasts a dimension only
    while its measured size is under `spark.sql.autoBroadcastJoinThreshold`.
    The location dimension grows with the data, so past that bound it gets a
    sort-merge join, and adaptive execution splits the partition of a lot
    that carries a large share of the filings.
    """
    loc = dim_location.select(
        F.col("location_key").alias("_lk"),
        "borough",
        "latitude",
        "longitude",
    )
    jt = dim_job_type.select(
        F.col("job_type_key").alias("_jk"),
        "job_type_code",
        "job_type_description",
        "building_type",
        "existing_occupancy",
        "proposed_occupancy",
    )
    st = dim_job_status.select(F.col("status_code").alias("_sc"), "status_description")
    j = (
        fact.join(loc, fact["location_key"] == loc["_lk"], "left")
        .join(jt, fact["job_type_key"] == jt["_jk"], "left")
        .join(st, fact["job_status_code"] == st["_sc"], "left")
    )
    return j.select(
        *[
            period_start("filing_date", "month").alias("filing_month")
            if c == "filing_month"
            else period_start("filing_date", "year").alias("filing_year")
            if c == "filing_year"
            else F.col(c)
            for c in REPORTING_COLUMNS
        ]
    )


# Reference SQL (DuckDB, over job_filings and job_status_codes).
REPORTING_TABLE_SQL = over_full_build("SELECT * FROM reporting")
FULL_BUILD_SQL = REPORTING_TABLE_SQL
INCREMENTAL_BUILD_REPLAY_SQL = over_replay("SELECT * FROM r_reporting")
REPLAY_FULL_RECONCILIATION_SQL = over_replay("""SELECT coalesce(f.job_id, r.job_id) AS job_id,
    f.job_id IS NOT NULL AS in_full, r.job_id IS NOT NULL AS in_replay,
    f.job_status_code AS full_status, r.job_status_code AS replay_status
FROM (SELECT * FROM fact_filings WHERE job_id IS NOT NULL) f
FULL OUTER JOIN (SELECT * FROM r_fact WHERE job_id IS NOT NULL) r ON f.job_id = r.job_id
WHERE f.job_id IS NULL OR r.job_id IS NULL OR NOT (
    f.job_status_code IS NOT DISTINCT FROM r.job_status_code AND f.stage_group IS NOT DISTINCT FROM r.stage_group
    AND f.latest_action_date IS NOT DISTINCT FROM r.latest_action_date
    AND f.approval_date IS NOT DISTINCT FROM r.approval_date AND f.initial_cost IS NOT DISTINCT FROM r.initial_cost
    AND f.days_in_review IS NOT DISTINCT FROM r.days_in_review
    AND f.days_to_approval IS NOT DISTINCT FROM r.days_to_approval)""")
# After run n the fact holds the latest version among rows loaded by runs
# 1..n, and a row's borough in reporting is its own (a location missing from
# the dimension has a NULL borough anyway).
RUN_SNAPSHOTS_AT_RISK_SQL = over_replay(f""", snap AS (
    SELECT rr.run_no AS upto, e.* FROM runs rr JOIN r_enriched e ON e.run_no <= rr.run_no),
latest_snap AS (
    (SELECT upto, job_id, borough, is_at_risk FROM snap WHERE job_id IS NOT NULL
     QUALIFY row_number() OVER (PARTITION BY upto, job_id ORDER BY {ENRICHED_ORDER}) = 1)
    UNION ALL (SELECT upto, job_id, borough, is_at_risk FROM snap WHERE job_id IS NULL))
SELECT CAST(strptime(runs.dobrundate, '%m/%d/%Y') AS DATE) AS run_date, borough, count(*) AS at_risk_jobs
FROM latest_snap JOIN runs ON runs.run_no = latest_snap.upto
WHERE is_at_risk GROUP BY 1, 2""")
