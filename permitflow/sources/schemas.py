"""Declared schemas of the two inputs: raw filings and the status lookup."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw filing columns as delivered, in delivery order. All are text but the
# loader's own load time.
RAW_TEXT_COLUMNS = (
    "job_s1_no",
    "job_no",
    "job_type",
    "job_status",
    "job_status_descrp",
    "borough",
    "house_no",
    "street_name",
    "block",
    "lot",
    "latitude",
    "longitude",
    "pre_filing_date",
    "latest_action_date",
    "approved",
    "initial_cost",
    "building_type",
    "existing_occupancy",
    "proposed_occupancy",
    "dobrundate",
)
RAW_COLUMNS = RAW_TEXT_COLUMNS + ("load_timestamp",)

RAW_FILINGS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("load_timestamp", T.TimestampNTZType(), True)]
)

CSV_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS])

STATUS_CODES_SCHEMA = T.StructType(
    [
        T.StructField("status_code", T.StringType(), True),
        T.StructField("status_description", T.StringType(), True),
        T.StructField("stage_group", T.StringType(), True),
        T.StructField("is_active", T.BooleanType(), True),
        T.StructField("is_approved", T.BooleanType(), True),
        T.StructField("is_permit_issued", T.BooleanType(), True),
        T.StructField("is_completed", T.BooleanType(), True),
        T.StructField("is_disapproved", T.BooleanType(), True),
        T.StructField("is_suspended", T.BooleanType(), True),
    ]
)

STAGED_COLUMNS = (
    "job_id",
    "job_number",
    "job_type_code",
    "job_status_code",
    "job_status",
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
    "dob_run_date",
    "load_timestamp",
    "update_timestamp",
)

ENRICHED_COLUMNS = (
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
    "is_active",
    "is_approved",
    "is_permit_issued",
    "is_completed",
    "is_disapproved",
    "is_suspended",
    "days_in_review",
    "days_to_approval",
    "is_at_risk",
    "cost_bucket",
    "load_timestamp",
    "update_timestamp",
)

FACT_COLUMNS = (
    "job_id",
    "location_key",
    "job_type_key",
    "cost_bucket",
    "job_status_code",
    "filing_date",
    "latest_action_date",
    "approval_date",
    "initial_cost",
    "days_in_review",
    "days_to_approval",
    "is_active",
    "is_approved",
    "is_permit_issued",
    "is_completed",
    "is_disapproved",
    "is_suspended",
    "is_at_risk",
    "stage_group",
    "load_timestamp",
)

REPORTING_COLUMNS = (
    "job_id",
    "filing_date",
    "latest_action_date",
    "approval_date",
    "filing_month",
    "filing_year",
    "initial_cost",
    "cost_bucket",
    "days_in_review",
    "days_to_approval",
    "job_status_code",
    "status_description",
    "stage_group",
    "is_active",
    "is_approved",
    "is_permit_issued",
    "is_completed",
    "is_disapproved",
    "is_suspended",
    "is_at_risk",
    "borough",
    "latitude",
    "longitude",
    "job_type_code",
    "job_type_description",
    "building_type",
    "existing_occupancy",
    "proposed_occupancy",
)
