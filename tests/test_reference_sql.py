"""Each job against its reference SQL in DuckDB, on the small sample and the odd rows.

The odd folder repeats rows and keys and carries extra NULLs; both folders
hold the raw filings and the status lookup.
"""

from __future__ import annotations

import os

import pytest

import compare as C
from permitflow import jobs
from permitflow.operators import  fact, map_layers
from permitflow.streaming import deliveries

STREAM_SQL = {
    "stream_stage_filings": deliveries.STREAM_STAGE_FILINGS_SQL,
    "stream_fact_upsert": deliveries.STREAM_FACT_UPSERT_SQL,
    "stream_delivery_monitor": deliveries.STREAM_DELIVERY_MONITOR_SQL,
    "stream_at_risk_first_seen": deliveries.STREAM_AT_RISK_FIRST_SEEN_SQL,
    "stream_stage_counts": deliveries.STREAM_STAGE_COUNTS_SQL,
}


def _check(spark, folder, job, sql):
    con = C.duck(folder)
    cols, want = C.sql_rows(con, sql)
    got = C.spark_rows(job(spark, folder), cols)
    assert got == want, C.diff(got, want)


def test_stream_sql_states_the_batch_results(spark, data_dir):
    """Streamed stage counts end where a full build does, and every filing in the streamed fact was staged."""
    folder = os.path.join(data_dir, "odd")
    con = C.duck(folder)
    cols, counts = C.sql_rows(con, deliveries.STREAM_STAGE_COUNTS_SQL)
    assert counts == C.spark_rows(jobs.stage_counts(spark, folder), cols)
    (staged, staged_rows), (fact, fact_rows) = (C.sql_rows(con, sql) for sql in (deliveries.STREAM_STAGE_FILINGS_SQL, deliveries.STREAM_FACT_UPSERT_SQL))
    ids = {r[staged.index("job_id")] for r in staged_rows}
    assert fact_rows and {r[fact.index("job_id")] for r in fact_rows} <= ids
