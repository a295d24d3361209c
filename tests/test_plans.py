"""Physical plans: no Python in the hot path, sized broadcasts, map-side limits, pruned scans."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from permitflow import jobs
from permitflow.plans.build import delivery_texts, one_delivery
from permitflow.sources.tables import run_date

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_JOBS = [
    "stage_filings",
    "enrich_filings",
    "dim_location",
    "dim_job_type",
    "fact_filings",
    "reporting_table",
    "kpi_summary",
    "borough_month_scorecard",
    "weekday_filing_profile",
    "metric_query",
    "job_version_history",
    "stage_transition_counts",
    "raw_parse_failures",
    "check_relationships",
    "approx_review_days_percentiles",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plan(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(n in plan for n in PYTHON_NODES), plan


def test_lookup_is_broadcast_and_latest_version_limits_map_side(spark, data_dir):
    df = jobs.kpi_summary(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan


def test_dimension_scan_reads_only_its_columns(spark, data_dir):
    df = jobs.dim_job_type(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for c in ("job_type", "building_type", "existing_occupancy", "proposed_occupancy", "load_timestamp"):
        assert c in scan
    for c in ("street_name", "initial_cost", "pre_filing_date"):
        assert c not in scan


def test_one_delivery_is_read_by_a_pushed_filter(spark, data_dir):
    raw = jobs.raw_filings(spark, os.path.join(data_dir, "sf0.001"))
    day, texts = list(delivery_texts(raw).items())[-1]
    delivery = one_delivery(raw, day, texts)
    assert re.search(r"PushedFilters: \[[^]]*\(dobrundate,", _plan(delivery))
    assert delivery.count() == raw.filter(run_date("dobrundate") == F.lit(day)).count() > 0


def test_repeated_contents_are_counted_with_one_narrow_shuffle(spark, data_dir):
    plan = _plan(jobs.duplicate_deliveries(spark, os.path.join(data_dir, "sf0.001")))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1 and "street_name" not in exchanges[0], plan


@pytest.mark.parametrize("name", ["latest_version_per_job", "fact_filings"])
def test_input_files_are_not_sorted_whole_to_find_latest_versions(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    before_shuffle = plan[plan.index("Exchange hashpartitioning(job_id"):]
    assert "WindowGroupLimit" in plan
    assert "Sort" not in before_shuffle and "WindowGroupLimit" not in before_shuffle, plan
