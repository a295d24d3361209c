"""Properties of the loads on made-up rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from permitflow.operators.dims import dim_job_status, dim_job_type, dim_location
from permitflow.operators.enrich import enrich_filings
from permitflow.operators.fact import fact_filings, latest_enriched
from permitflow.operators.reporting import reporting_from_latest, reporting_table
from permitflow.operators.staging import stage_filings
from permitflow.plans.build import replay
from permitflow.plans.warehouse import Warehouse
from permitflow.session import RunSettings
from permitflow.sources.tables import read_status_codes
from rows import raw_frame, raw_row

RUNS = ["08/02/2001", "08/16/2001", "08/30/2001"]
FACT_VIEW = ["job_id", "job_status_code", "latest_action_date", "approval_date", "initial_cost", "days_in_review"]


def _clean_rows():
    rows = []
    for i, run in enumerate(RUNS):
        load = dt.datetime(2001, 8, 3 + 14 * i, 3, 15)
        for j in range(6):
            rows.append(
                raw_row(
                    job_s1_no=f"{i}-{j}",
                    job_status="PRXJ"[j % 4],
                    dobrundate=run,
                    load_timestamp=load,
                    borough=["QUEENS", "BRONX"][j % 2],
                    latest_action_date=f"0{3 + j % 5}/01/2020",
                    approved="02/01/2020",
                    initial_cost=f"${1000 * (j + 1)}.00",
                )
            )
    return rows


def _rows(df):
    return sorted(map(tuple, df.select(*FACT_VIEW).collect()), key=repr)


def test_clean_incremental_loads_equal_a_full_build(spark, scratch):
    raw = raw_frame(spark, _clean_rows())
    lookup = read_status_codes(spark)
    replayed = replay(spark, raw, lookup, Warehouse(spark, scratch), RunSettings())[-1]
    full = fact_filings(enrich_filings(stage_filings(raw, RunSettings().run_ts), lookup, RunSettings().run_ts))
    assert _rows(replayed.table("fact")) == _rows(full)
    assert replayed.table("reporting").count() == replayed.table("fact").count()


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["1", "2", "3", None]), st.integers(0, 3), st.sampled_from(["H", "R", "X", "Z", None])), min_size=1, max_size=12))
def test_flat_reporting_equals_star_joins(spark, versions):
    rows = [
        raw_row(job_s1_no=k, job_status=s, load_timestamp=dt.datetime(2001, 8, 3 + d), house_no=str(d))
        for k, d, s in versions
    ]
    lookup = read_status_codes(spark)
    e = enrich_filings(stage_filings(raw_frame(spark, rows), "2001-08-15 00:00:00"), lookup, "2001-08-15 00:00:00")
    star = reporting_table(fact_filings(e), dim_location(e), dim_job_type(e), dim_job_status(lookup))
    flat = reporting_from_latest(latest_enriched(e))
    assert sorted(map(tuple, star.collect()), key=repr) == sorted(map(tuple, flat.collect()), key=repr)
