"""Incremental loads: marks, merges, replays, resume and schema change."""

from __future__ import annotations

import datetime as dt
import os

from permitflow.operators.merge import latest_per_key, merge_upsert, sync_schema
from permitflow.plans import build
from permitflow.plans.build import ALL_TABLES, replay
from permitflow.plans.warehouse import Warehouse
from permitflow.session import RunSettings
from permitflow.sources.tables import read_status_codes
from rows import raw_frame, raw_row

T1 = dt.datetime(2001, 8, 3, 3, 15)
T2 = dt.datetime(2001, 8, 17, 3, 15)
RUN1 = "08/02/2001"
RUN2 = "08/16/2001"


def two_batches(spark):
    ok = {"latest_action_date": "03/01/2020", "approved": "02/01/2020"}
    rows = [
        raw_row(job_s1_no="1", job_status="H", dobrundate=RUN1, load_timestamp=T1, latest_action_date="03/01/2020"),
        raw_row(job_s1_no="2", job_status="P", dobrundate=RUN1, load_timestamp=T1, **ok),
        raw_row(job_s1_no="1", job_status="P", dobrundate=RUN2, load_timestamp=T2, **ok),
        raw_row(job_s1_no="3", job_status="H", dobrundate=RUN2, load_timestamp=T2, latest_action_date="03/01/2020"),
        raw_row(job_s1_no="4", job_status="P", dobrundate=RUN2, load_timestamp=T2, borough=None, **ok),
        raw_row(job_s1_no="5", job_status="P", dobrundate=RUN2, load_timestamp=T1, **ok),
        raw_row(job_s1_no=None, job_status="P", dobrundate=RUN2, load_timestamp=T2, **ok),
    ]
    return raw_frame(spark, rows)


def test_replay_keeps_only_the_versions_asked_for(spark, scratch):
    wh = Warehouse(spark, scratch)
    first, last = replay(spark, two_batches(spark), read_status_codes(spark), wh, RunSettings(), history=("reporting",))
    gone = [name for name in ALL_TABLES if name in first.state and not os.path.exists(_folder(first, name))]
    assert sorted(gone) == ["dim_job_type", "dim_location", "fact"]
    assert first.table("reporting").count() == 2
    assert all(os.path.exists(_folder(last, name)) for name in ALL_TABLES)


def test_large_tables_are_not_written_anew_by_small_runs(spark, scratch, monkeypatch):
    def delivered(day, ids, status):
        common = {"approved": "03/01/2020", "dobrundate": f"08/{day:02d}/2001", "load_timestamp": dt.datetime(2001, 8, day)}
        return [raw_row(job_s1_no=i, house_no=f"{i}-{status}", job_status=status, **common) for i in ids]

    first = delivered(2, [*map(str, range(40)), None], "H")
    later = delivered(3, ["1", "2", "new"], "P") + delivered(4, ["2", "newer"], "X")
    raw, lookup = raw_frame(spark, first + later), read_status_codes(spark)
    whole = replay(spark, raw, lookup, Warehouse(spark, scratch + "/whole"), RunSettings())[-1]

    monkeypatch.setattr(build, "LARGE", 0)
    monkeypatch.setattr(build, "BUCKETS", 2)
    monkeypatch.setattr(Warehouse, "size", lambda wh, path: wh.spark.read.parquet(path).count())
    wh = Warehouse(spark, scratch + "/apart")
    states = replay(spark, raw, lookup, wh, RunSettings(), history=())
    assert len({s.state["fact"]["path"] for s in states}) == 1
    changed = states[-1].changes("fact").collect()
    assert sorted((r["job_id"], r["job_status_code"]) for r in changed) == [("1", "P"), ("2", "X"), ("new", "P"), ("newer", "X")]
    assert len(os.listdir(os.path.join(scratch, "apart", "tables", "fact"))) == 2  # the base and its latest changes
    reopened = build.BuildState(Warehouse(spark, scratch + "/apart"), states[-1].state)
    for name in ("fact", "dim_location", "reporting"):
        expected = sorted(map(repr, whole.table(name).collect()))
        assert sorted(map(repr, states[-1].table(name).collect())) == expected
        assert sorted(map(repr, reopened.table(name).collect())) == expected


def _folder(state, name):
    entry = state.state[name]
    return entry[-1]["path"] if isinstance(entry, list) else entry["path"]


def test_resume_after_stop_matches_uninterrupted(spark, scratch):
    raw = two_batches(spark)
    lookup = read_status_codes(spark)
    stopped = Warehouse(spark, scratch + "/a")
    replay(spark, raw, lookup, stopped, RunSettings(), stop_after=1)
    assert len(stopped.runs()) == 1
    resumed = replay(spark, raw, lookup, stopped, RunSettings())[-1].table("reporting")
    straight = replay(spark, raw, lookup, Warehouse(spark, scratch + "/b"), RunSettings())[-1].table("reporting")
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, straight.collect()))


def test_latest_per_key_keeps_null_keys_apart(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 2, None), ("a", 2, "y"), (None, 5, "n1"), (None, 5, "n1"), ("b", None, "z")],
        "k string, load_timestamp int, v string",
    )
    got = sorted(
        (tuple(r) for r in latest_per_key(df, "k", ["load_timestamp", "v"]).collect()), key=repr
    )
    assert got == sorted([("a", 2, "y"), ("b", None, "z"), (None, 5, "n1"), (None, 5, "n1")], key=repr)
    assert latest_per_key(df, "k", ["load_timestamp", "v"], keep_null_keys=False).count() == 2


def test_merge_upsert_replaces_whole_rows(spark):
    target = spark.createDataFrame([("1", "old", 1), ("2", "keep", 2), (None, "null", 3)], "job_id string, s string, n int")
    batch = spark.createDataFrame([("1", "new", None), ("9", "ins", 9)], "job_id string, s string, n int")
    got = sorted((tuple(r) for r in merge_upsert(target, batch, "job_id").collect()), key=repr)
    assert got == sorted([("1", "new", None), ("2", "keep", 2), (None, "null", 3), ("9", "ins", 9)], key=repr)


def test_sync_schema_follows_batch(spark):
    target = spark.createDataFrame([("1", 1, "b1"), ("2", 2, "b2")], "job_id string, a int, b string")
    batch = spark.createDataFrame([("2", 20, "c2")], "job_id string, a long, c string")
    aligned = sync_schema(target, batch)
    assert aligned.dtypes == [("job_id", "string"), ("a", "bigint"), ("c", "string")]
    merged = {r["job_id"]: (r["a"], r["c"]) for r in merge_upsert(aligned, batch, "job_id").collect()}
    assert merged == {"1": (1, None), "2": (20, "c2")}
