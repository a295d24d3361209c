"""Streams over landed deliveries of several files: one batch per delivery, restarts, replays."""

from __future__ import annotations

import datetime as dt
import os

from permitflow.operators.enrich import enrich_filings
from permitflow.operators.staging import stage_filings
from permitflow.plans.build import replay
from permitflow.plans.warehouse import Warehouse
from permitflow.session import RunSettings
from permitflow.sources.tables import read_status_codes
from permitflow.streaming import deliveries as S
from rows import raw_frame, raw_row

RUNS = ["08/02/2001", "08/16/2001", "08/30/2001"]


def _rows():
    out = []
    for i, run in enumerate(RUNS):
        load = dt.datetime(2001, 8, 3 + 14 * i, 3, 15)
        for j in range(4):
            out.append(
                raw_row(
                    job_s1_no=str(j + 2 * i),
                    job_status="P" if (i + j) % 2 else "H",
                    dobrundate=run,
                    load_timestamp=load,
                    latest_action_date="03/01/2020",
                    approved="02/01/2020" if (i + j) % 2 else None,
                )
            )
        out.append(raw_row(job_s1_no="late", dobrundate=run, load_timestamp=dt.datetime(2001, 8, 3, 3, 15)))
        out.append(raw_row(job_s1_no=None, dobrundate=run, load_timestamp=load))
    return out


def _land(spark, rows, landing, run, order):
    """A delivery of three files."""
    path = os.path.join(landing, f"delivery-{order}")
    raw_frame(spark, [r for r in rows if r[19] == run]).repartition(3).write.parquet(path)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 3
    S.announce(spark, landing, path)


def test_stream_resumes_after_stop_and_matches_replay(spark, scratch):
    rows = _rows()
    lookup = read_status_codes(spark)
    settings = RunSettings()
    landing = os.path.join(scratch, "landing")
    state = os.path.join(scratch, "state")
    ckpt = os.path.join(scratch, "ckpt")
    _land(spark, rows, landing, RUNS[0], 0)
    _land(spark, rows, landing, RUNS[1], 1)
    first = S.fact_upserter(spark, Warehouse(spark, state), lookup, settings)
    S.run_available(S.delivery_stream(spark, landing), first, ckpt)
    assert [r["seq"] for r in Warehouse(spark, state).runs()] == [0, 1]
    # A new delivery arrives after the stop; a new handler resumes from the checkpoint.
    _land(spark, rows, landing, RUNS[2], 2)
    second = S.fact_upserter(spark, Warehouse(spark, state), lookup, settings)
    S.run_available(S.delivery_stream(spark, landing), second, ckpt)
    assert [r["seq"] for r in Warehouse(spark, state).runs()] == [0, 1, 2]
    # Running a committed batch again changes nothing.
    before = second.last_state()
    second(raw_frame(spark, rows[:2]), 1)
    assert second.last_state() == before
    streamed = second.table("fact")
    replayed = replay(spark, raw_frame(spark, rows), lookup, Warehouse(spark, os.path.join(scratch, "r")), settings)[-1]
    key = ["job_id", "job_status_code", "load_timestamp", "days_to_approval"]
    assert sorted(map(tuple, streamed.select(*key).collect()), key=repr) == sorted(
        map(tuple, replayed.table("fact").select(*key).collect()), key=repr
    )


def test_monitor_counts_late_and_resent_rows(spark, scratch):
    rows = _rows()
    landing = os.path.join(scratch, "landing")
    for i, run in enumerate(RUNS):
        _land(spark, rows, landing, run, i)
    h = S.DeliveryMonitor(spark, Warehouse(spark, os.path.join(scratch, "state")))
    S.run_available(S.delivery_stream(spark, landing), h, os.path.join(scratch, "ckpt"))
    got = {r["run_date"]: r for r in h.table().collect()}
    assert sorted(got) == [dt.date(2001, 8, 2), dt.date(2001, 8, 16), dt.date(2001, 8, 30)]
    first, second = got[dt.date(2001, 8, 2)], got[dt.date(2001, 8, 16)]
    assert first["rows"] == 6 and first["null_ids"] == 1 and first["late_rows"] == 0
    # The "late" row keeps an old load time in every later run, and repeats the same content.
    assert second["late_rows"] == 1 and second["resent_rows"] == 1


def test_streams_stage_and_alert_like_the_replay(spark, scratch):
    rows, lookup, settings = _rows(), read_status_codes(spark), RunSettings()
    landing = os.path.join(scratch, "landing")
    for i, run in enumerate(RUNS):
        _land(spark, rows, landing, run, i)

    def streamed(name, make):
        handler = make(Warehouse(spark, os.path.join(scratch, name)))
        S.run_available(S.delivery_stream(spark, landing), handler, os.path.join(scratch, f"{name}-ckpt"))
        return handler

    staged = streamed("staging", lambda wh: S.StagingLoader(spark, wh, lookup, settings)).table("staging")
    # The first delivery whole; of the later ones four rows each, without the late row and the one without an id.
    assert staged.groupBy("dob_run_date").count().orderBy("dob_run_date").collect() == [(RUNS[0], 6), (RUNS[1], 4), (RUNS[2], 4)]
    replayed = replay(spark, raw_frame(spark, rows), lookup, Warehouse(spark, os.path.join(scratch, "r")), settings, tables=("staging",))[-1]
    assert sorted(map(repr, staged.collect())) == sorted(map(repr, replayed.table("staging").collect()))

    risky = {}
    for run in RUNS:
        raw = raw_frame(spark, [r for r in rows if r[19] == run])
        found = enrich_filings(stage_filings(raw, settings.run_ts), lookup, settings.run_ts).filter("job_id is not null and is_at_risk")
        for r in found.collect():
            risky.setdefault(r["job_id"], run)
    alerts = streamed("alerts", lambda wh: S.AtRiskAlerts(spark, wh, lookup, settings)).table()
    assert {r["job_id"]: r["first_run"].strftime("%m/%d/%Y") for r in alerts.collect()} == risky
    assert risky

    counts = streamed("counts", lambda wh: S.StageCounts(spark, wh, lookup, settings)).table()
    ids = {r[0] for r in rows}
    assert sum(r["job_count"] for r in counts.collect()) == len(ids - {None}) + sum(r[0] is None for r in rows)


def test_streams_keep_and_look_up_little(spark, scratch):
    rows, lookup, settings = _rows(), read_status_codes(spark), RunSettings()
    landing = os.path.join(scratch, "landing")
    for i, run in enumerate(RUNS):
        _land(spark, rows, landing, run, i)
    monitor = S.DeliveryMonitor(spark, Warehouse(spark, os.path.join(scratch, "monitor")))
    S.run_available(S.delivery_stream(spark, landing), monitor, os.path.join(scratch, "monitor-ckpt"))
    # Of each later delivery, only the row with an old load time can repeat an earlier one.
    assert spark.read.parquet(os.path.join(scratch, "monitor", "tables", "late_contents", "*")).count() == len(RUNS) - 1

    counts = S.StageCounts(spark, Warehouse(spark, os.path.join(scratch, "counts")), lookup, settings)
    S.run_available(S.delivery_stream(spark, landing), counts, os.path.join(scratch, "counts-ckpt"))
    current, = os.listdir(os.path.join(scratch, "counts", "tables", "current_versions"))
    kept = spark.read.parquet(os.path.join(scratch, "counts", "tables", "current_versions", current))
    assert kept.columns == ["job_id", "version"] and kept.count() == len({r[0] for r in rows} - {None})
