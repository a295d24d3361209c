"""Reports from one stored table against each report on its own."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from permitflow import jobs
from permitflow.operators import reports
from permitflow.plans.report_set import as_figures, stored_report_set
from permitflow.plans.warehouse import Warehouse

AS_OF = "2024-06-30"


def separately(reporting):
    found = reports.dashboard(reporting, AS_OF)
    for report in (reports.at_risk_by_borough, reports.new_building_review_time, reports.approved_within_90_days, reports.large_pending_projects):
        found[report.__name__] = report(reporting)
    return found


def rounded(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_equals_separate_reports(spark, data_dir, scratch):
    wh = Warehouse(spark, scratch)
    reporting = wh.read(wh.write(jobs.full_build_reporting(spark, os.path.join(data_dir, "odd")), "reporting"))
    written = stored_report_set(wh, reporting, AS_OF)
    want = separately(reporting)
    assert set(written) == set(want)
    for name, df in want.items():
        assert rounded(written[name].select(*df.columns)) == rounded(df), name
    figures = as_figures(written, AS_OF)
    assert figures.filter("report = 'stage_counts' and group_value is null").count() == 1
    assert figures.count() == sum(len(df.columns[df.columns[0] in ("stage_group", "borough", "job_type_description", "filing_month") :]) * df.count() for name, df in want.items() if name not in ("map_points", "large_pending_projects"))


def test_empty_table(spark, data_dir, scratch):
    wh = Warehouse(spark, scratch)
    empty = jobs.full_build_reporting(spark, os.path.join(data_dir, "odd")).filter(F.lit(False))
    written = stored_report_set(wh, wh.read(wh.write(empty, "reporting")), AS_OF)
    assert all(df.isEmpty() for df in written.values())
