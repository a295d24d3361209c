"""Estimates against exact answers, and results whose rows are open by design."""

from __future__ import annotations

import math
import os

import compare as C
from permitflow import jobs
from permitflow.operators.reports import MAP_POINTS_CANDIDATES_SQL


def _rank_ok(values, q, est) -> bool:
    n = len(values)
    if n == 0:
        return est is None
    k = math.ceil(q * n)
    tol = max(1, int(0.01 * n))
    return any(values[i - 1] == est for i in range(max(1, k - tol), min(n, k + tol) + 1))


def test_review_day_percentiles_within_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    exact: dict = {}
    for r in jobs.full_build_reporting(spark, folder).select("borough", "days_in_review").collect():
        exact.setdefault(r["borough"], [])
        if r["days_in_review"] is not None:
            exact[r["borough"]].append(r["days_in_review"])
    got = {r["borough"]: r for r in jobs.approx_review_days_percentiles(spark, folder).collect()}
    assert set(got) == set(exact)
    for b, vals in exact.items():
        vals.sort()
        assert got[b]["n"] == len(vals)
        assert _rank_ok(vals, 0.5, got[b]["p50_days"]) and _rank_ok(vals, 0.9, got[b]["p90_days"])


def test_cost_percentiles_within_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    exact: dict = {}
    for r in jobs.full_build_reporting(spark, folder).select("job_type_description", "initial_cost").collect():
        exact.setdefault(r["job_type_description"], [])
        if r["initial_cost"] is not None:
            exact[r["job_type_description"]].append(r["initial_cost"])
    got = {r["job_type_description"]: r for r in jobs.approx_cost_percentiles_by_type(spark, folder).collect()}
    for t, vals in exact.items():
        vals.sort()
        assert got[t]["n"] == len(vals)
        for col, q in (("p25_cost", 0.25), ("p50_cost", 0.5), ("p75_cost", 0.75), ("p99_cost", 0.99)):
            assert _rank_ok(vals, q, got[t][col]), (t, col)


def test_distinct_tax_lots_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    lots: dict = {}
    ids: dict = {}
    for r in jobs.staged_rows(spark, folder).select("borough", "block", "lot", "job_id").collect():
        lots.setdefault(r["borough"], set()).add((r["block"], r["lot"]))
        ids.setdefault(r["borough"], set())
        if r["job_id"] is not None:
            ids[r["borough"]].add(r["job_id"])
    got = {r["borough"]: r for r in jobs.approx_distinct_tax_lots(spark, folder).collect()}
    for b in lots:
        for est, exact in ((got[b]["tax_lots"], len(lots[b])), (got[b]["jobs"], len(ids[b]))):
            if exact < 20:
                assert est == exact
            else:
                assert abs(est - exact) <= round(0.05 * exact)


def test_map_points_are_distinct_candidates_up_to_the_cap(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    cols, cands = C.sql_rows(C.duck(folder), MAP_POINTS_CANDIDATES_SQL)
    got = C.spark_rows(jobs.map_points(spark, folder), cols)
    assert len(got) == min(5000, len(cands))
    from collections import Counter

    assert not (Counter(got) - Counter(cands))


def test_dashboard_load_hands_back_six_sets(spark, data_dir):
    out = jobs.dashboard_load(spark, os.path.join(data_dir, "sf0.001"))
    names = {r["result_set"] for r in out.select("result_set").distinct().collect()}
    assert names == {"kpi_summary", "stage_counts", "borough_summary", "job_type_summary", "monthly_trend", "map_points"}
