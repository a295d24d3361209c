"""Tax lots, projects, map cells and the change log on worked rows (all made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from permitflow.operators.history import filing_change_log, stage_duration_trend
from permitflow.operators.map_layers import map_layers
from permitflow.operators.staging import stage_filings
from permitflow.operators.tax_lots import site_projects, tax_lot_register
from rows import raw_frame, raw_row

FILING = """borough string, block string, lot string, house_number string, street_name string, latitude double, longitude double,
    is_active boolean, is_completed boolean, is_at_risk boolean, initial_cost decimal(38,0), filing_date date, latest_action_date date"""


def filing(borough="QUEENS", block="00012", lot="00003", house="1", street="ELM", lat=40.0, lon=-73.0, cost=5, since=1, until=2, active=True):
    days = [None if d is None else dt.date(2020, 1, 1) + dt.timedelta(d) for d in (since, until)]
    return (borough, block, lot, house, street, lat, lon, active, False, None, None if cost is None else Decimal(cost), *days)


def test_spellings_are_one_lot(spark):
    rows = [filing(), filing(borough=" Queens ", block="12", lot=" 3"), filing(block="0012", cost=None, active=None), filing(block="123456"), filing(lot=None)]
    got = {r.block: r for r in tax_lot_register(spark.createDataFrame(rows, FILING)).collect()}
    assert set(got) == {"00012", "123456"}
    one = got["00012"]
    assert (one.borough, one.lot, one.jobs, one.active_jobs, one.at_risk_jobs, one.total_cost) == ("QUEENS", "00003", 3, 2, 0, 10)


def test_usual_address_and_position(spark):
    rows = [filing(house="2", lat=None), filing(house="1", street="OAK"), filing(house="1", street="FIR", lat=41.0), filing(house=None, street="YEW"), filing(house=None, street="YEW")]
    (lot,) = tax_lot_register(spark.createDataFrame(rows, FILING)).collect()
    assert (lot.house_number, lot.street_name) == ("1", "FIR")  # three pairs tie, incomplete ones don't count
    assert (lot.latitude, lot.longitude) == (40.0, -73.0)
    (bare,) = tax_lot_register(spark.createDataFrame([filing(house=None, lat=None, cost=None, since=None)], FILING)).collect()
    assert (bare.house_number, bare.street_name, bare.latitude, bare.longitude, bare.total_cost, bare.first_filing_date) == (None,) * 6


def test_projects_share_days(spark):
    spans = [(1, 5), (5, 6), (2, 3), (7, 7), (9, 20), (10, 11), (20, 21), (8, 4), (30, None)]
    got = site_projects(spark.createDataFrame([filing(since=a, until=b) for a, b in spans], FILING)).orderBy("project_start").collect()
    first = dt.date(2020, 1, 1)
    assert [((r.project_start - first).days, (r.project_end - first).days, r.filings, r.total_cost) for r in got] == [(1, 6, 3, 15), (7, 7, 1, 5), (9, 21, 3, 15)]


def test_map_cells(spark):
    rows = [(40.7, -74.001234, "APPROVED", True, Decimal(7)), (40.7, -74.01, None, False, None), (40.699999, -74.01, None, None, None), (None, 1.0, None, True, None)]
    table = spark.createDataFrame(rows, "latitude double, longitude double, stage_group string, is_at_risk boolean, initial_cost decimal(38,0)")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in map_layers(table).collect()}
    d = Decimal
    assert got[2, d("40.700"), d("-74.010"), "APPROVED"] == (1, 1, 7)
    assert got[2, d("40.700"), d("-74.010"), None] == (1, 0, None)
    assert got[2, d("40.690"), d("-74.010"), None] == (1, 0, None)
    assert got[3, d("40.700"), d("-74.002"), "APPROVED"] == (1, 1, 7)
    assert got[1, d("40.600"), d("-74.100"), None] == (1, 0, None)
    assert {level: sum(v[0] for k, v in got.items() if k[0] == level) for level in (1, 2, 3)} == {1: 3, 2: 3, 3: 3}


def versions(spark, *changes):
    """One filing delivered once per day, each time with other values."""
    return raw_frame(spark, [raw_row(load_timestamp=dt.datetime(2001, 8, 1 + i), **c) for i, c in enumerate(changes)])


def test_changed_values_are_logged(spark):
    raw = versions(spark, {}, {}, {"initial_cost": "$2,000", "latitude": "40.5", "approved": "03/01/2020"}, {"initial_cost": "2000", "latitude": "40.5000001"})
    log = filing_change_log(stage_filings(raw.union(raw), "2024-07-01 00:00:00"))
    got = sorted((r.changed_at.day, r.column_name, r.old_value, r.new_value) for r in log.collect())
    assert got == [
        (3, "approval_date", None, "2020-03-01"),
        (3, "initial_cost", "125000", None),
        (3, "latitude", "40.712345", "40.500000"),
        (4, "approval_date", "2020-03-01", None),
        (4, "initial_cost", None, "2000"),
    ]


def test_stays_in_stages(spark):
    stages = {"1": ["IN_REVIEW", "IN_REVIEW", "APPROVED"], "2": ["IN_REVIEW", "SUSPENDED"], "4": ["SUSPENDED", "COMPLETED"], "3": [None, "IN_REVIEW"]}
    rows = [(job, dt.datetime(2024, 1, 1 + 4 * i * int(job), 23), stage, "x") for job, path in stages.items() for i, stage in enumerate(path)]
    table = spark.createDataFrame(rows, "job_id string, load_timestamp timestamp_ntz, stage_group string, job_status_code string")
    got = {r.stage_group: tuple(r)[2:] for r in stage_duration_trend(table.union(table)).collect()}
    assert got["IN_REVIEW"] == (3, 1, 1, 8.0, 8.0)
    assert got["SUSPENDED"] == (2, 1, 1, 16.0, 16.0)
    assert got["APPROVED"] == (1, 1, 0, None, None) and got[None] == (1, 0, 0, 12.0, 12.0)
