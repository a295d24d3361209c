"""Parsing and business rules on hand-computed edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from permitflow.functions import (
    at_risk,
    cost_bucket,
    job_type_description,
    parse_cost,
    parse_us_date,
    surrogate_key,
)
from permitflow.operators.dims import dim_cost_bucket, dim_date
from permitflow.operators.enrich import enrich_filings, valid_schedule
from permitflow.operators.staging import stage_filings
from permitflow.sources.tables import read_status_codes
from rows import raw_frame, raw_row


def test_dates(spark):
    cases = {
        "01/31/2020": dt.date(2020, 1, 31),
        "1/5/2020": dt.date(2020, 1, 5),
        " 11/08/2023  ": dt.date(2023, 11, 8),
        "02/30/2021": None,
        "2021-03-04": None,
        "N/A": None,
        "": None,
        "1/5/20": None,
        "01/01/-2020": None,
        "01/01/20201": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", parse_us_date("s").alias("d")).collect()}
    assert got == cases


def test_costs_and_buckets(spark):
    cases = {
        "$99999.49": (99999, "<100K"),
        "$99999.50": (100000, "100K-500K"),
        "$500000.00": (500000, "500K-2M"),
        "$2000000.00": (2000000, "2M+"),
        "$-5": (-5, "<100K"),
        "$1,250.00": (None, "2M+"),
        "": (None, "2M+"),
        None: (None, "2M+"),
        "$12.5K": (None, "2M+"),
        "TBD": (None, "2M+"),
        "1e5": (None, "2M+"),
        "17000.00": (17000, "<100K"),
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse_cost("s").alias("c"))
    got = {r["s"]: (None if r["c"] is None else int(r["c"]), r["b"]) for r in df.select("s", "c", cost_bucket("c").alias("b")).collect()}
    assert got == cases
    nb = df.select(cost_bucket("c", null_bucket="unknown").alias("b")).filter(F.col("c").isNull()).distinct().collect()
    assert [r["b"] for r in nb] == ["unknown"]


def test_job_type_labels(spark):
    cases = {"NB": "New Building", "A1": "Major Alteration", "A2": "Minor Alteration", "A3": "Minor Alteration",
             "DM": "Demolition", "a2": "Other", "A2 ": "Other", "SG": "Other", None: "Other"}
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r["c"]: r["d"] for r in df.select("c", job_type_description("c").alias("d")).collect()}
    assert got == cases


def test_surrogate_key_marks_nulls(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "x string, y string")
    keys = [r["k"] for r in df.select(surrogate_key("x", "y").alias("k")).collect()]
    assert keys[0] == keys[2] and keys[0] != keys[1]
    assert all(len(k) == 32 for k in keys)


def test_at_risk_is_never_null(spark):
    df = spark.createDataFrame([(True, 181), (True, 180), (None, 400), (False, 400), (True, None)], "a boolean, d int")
    assert [r["r"] for r in df.select(at_risk("a", "d").alias("r")).collect()] == [True, False, False, False, False]


def test_edge_case_rows(spark):
    # Worked cases: filing date 01/01/2020 unless stated.
    rows = [
        raw_row(job_s1_no="1", job_status="H", latest_action_date="06/29/2020"),
        raw_row(job_s1_no="2", job_status="H", latest_action_date="06/30/2020"),
        raw_row(job_s1_no="3", job_status="R", latest_action_date="06/30/2020", approved="03/31/2020"),
        raw_row(job_s1_no="4", job_status="X", latest_action_date="06/30/2020", approved="04/01/2020"),
        raw_row(job_s1_no="5", job_status="Z", latest_action_date="06/30/2020", approved="01/01/2020"),
        raw_row(job_s1_no="6", job_status="P", latest_action_date="12/31/2019", approved="01/11/2020"),
        raw_row(job_s1_no="7", job_status="P", pre_filing_date="02/30/2020", latest_action_date="06/30/2020", approved="03/31/2020"),
    ]
    lookup = read_status_codes(spark)
    e = enrich_filings(stage_filings(raw_frame(spark, rows), "2001-08-15 00:00:00"), lookup, "2001-08-15 00:00:00")
    got = {
        r["job_id"]: (r["days_in_review"], r["days_to_approval"], r["is_at_risk"], r["kept"], r["stage_group"])
        for r in e.select("*", valid_schedule().alias("kept")).collect()
    }
    assert got == {
        "1": (180, None, False, False, "IN_REVIEW"),
        "2": (181, None, True, False, "IN_REVIEW"),
        "3": (181, 90, True, True, "PERMIT_ISSUED"),
        "4": (181, 91, False, True, "COMPLETED"),
        "5": (181, 0, False, True, None),
        "6": (-1, 10, False, False, "APPROVED"),
        "7": (None, None, False, False, "APPROVED"),
    }


def test_static_dimensions(spark):
    cal = dim_date(spark, "2024-06-30")
    assert cal.count() == 9312
    first = cal.orderBy("date_key").first()
    assert first["date_key"] == dt.date(2000, 1, 1) and first["day_name"] == "Sat" and first["is_weekend"]
    last = cal.orderBy(F.col("date_key").desc()).first()
    assert last["date_key"] == dt.date(2025, 6, 29) and last["month_name"] == "Jun"
    tiers = [tuple(r) for r in dim_cost_bucket(spark).orderBy("sort_order").collect()]
    assert tiers == [("<100K", 1, 0, 100000), ("100K-500K", 2, 100000, 500000), ("500K-2M", 3, 500000, 2000000), ("2M+", 4, 2000000, None)]
    assert Decimal(1) == 1
