"""Dashboard and verified questions on a few filings, with results worked out by hand and in their order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from permitflow.functions.keys import surrogate_key
from permitflow.operators import reports

SCHEMA = """job_id string, borough string, stage_group string, job_type_description string, cost_bucket string, initial_cost long,
    days_in_review int, days_to_approval int, is_at_risk boolean, is_approved boolean, is_active boolean, filing_month string"""
ROWS = [
    ("1", "BRONX", "IN_REVIEW", "New Building", "2M+", 3000000, 400, None, True, False, True, "2024-05-01"),
    ("2", "BRONX", "APPROVED", "Other", "2M+", 2000000, 200, 90, True, True, True, "2024-05-01"),
    ("3", "BROOKLYN", "COMPLETED", "New Building", "2M+", None, 100, 91, False, True, False, "2022-07-01"),
    ("4", "BROOKLYN", "IN_REVIEW", "New Building", "<100K", 10, 50, None, False, False, True, "2022-06-01"),
    ("5", None, None, None, "2M+", 5000000, 500, None, True, None, True, None),
    ("6", "QUEENS", "IN_REVIEW", "Other", "2M+", 4000000, 400, None, True, False, True, "2024-06-01"),
]


@pytest.fixture(scope="module")
def reporting(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("filing_month", F.col("filing_month").cast("date"))


def rows(df):
    return [tuple(float(v) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_dashboard(reporting):
    assert rows(reports.kpi_summary(reporting)) == [(6, 4, pytest.approx(400 / 6), pytest.approx(200 / 6), 275.0, 90.5, 14000010, pytest.approx(2800002.0))]
    assert rows(reports.stage_counts(reporting)) == [("IN_REVIEW", 3), ("APPROVED", 1), ("COMPLETED", 1), (None, 1)]
    assert rows(reports.borough_summary(reporting)) == [("BRONX", 2, 2, 300.0, 5000000), ("BROOKLYN", 2, 0, 75.0, 10), ("QUEENS", 1, 1, 400.0, 4000000)]
    assert rows(reports.job_type_summary(reporting)) == [("New Building", 3, pytest.approx(550 / 3), pytest.approx(100 / 3)), ("Other", 2, 300.0, 100.0)]
    trend = [(str(m), n, d) for m, n, d in rows(reports.monthly_trend(reporting, "2024-06-30"))]
    assert trend == [("2022-07-01", 1, 100.0), ("2024-05-01", 2, 300.0), ("2024-06-01", 1, 400.0)]


def test_questions(reporting):
    assert rows(reports.at_risk_by_borough(reporting)) == [("BRONX", 2), ("QUEENS", 1), (None, 1)]
    assert rows(reports.new_building_review_time(reporting)) == [("BROOKLYN", 75.0)]
    assert [r[0] for r in rows(reports.large_pending_projects(reporting))] == ["5", "1", "6"]
    assert rows(reports.approved_within_90_days(reporting)) == [(50.0,)]
    assert rows(reports.approved_within_90_days(reporting.limit(0))) == [(None,)]


def test_keys_of_different_parts_differ(spark):
    parts = [("37-11", "A ST"), ("37", "11-A ST"), (None, "n"), ("n", None), ("", None), (None, None), (None, "")]
    keys = spark.createDataFrame(parts, "a string, b string").select(surrogate_key("a", "b")).distinct().count()
    assert keys == len(parts)
