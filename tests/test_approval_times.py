"""Approval estimates and the review queue on worked rows (all made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from permitflow.operators.backlog import review_backlog_trend
from permitflow.operators.survival import approval_forecast, approval_survival

SCHEMA = "job_type_description string, borough string, stage_group string, is_approved boolean, days_in_review int, days_to_approval int"


def rows(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def waits(days, stage="IN_REVIEW", kind="Demolition", borough="QUEENS"):
    return (kind, borough, stage, False, days, None)


def approved(days, kind="Demolition"):
    return (kind, "QUEENS", "APPROVED", True, 500, days)


def test_waiting_filings_keep_the_share_up(spark):
    # Of five filings two are approved on day 10 and one on day 30; one waits since day 20, one since day 40.
    table = rows(spark, approved(10), approved(10), waits(20), approved(30), waits(40))
    got = [tuple(r)[1:] for r in approval_survival(table).orderBy("days").collect()]
    assert got == [(10, 5, 2, pytest.approx(60)), (30, 2, 1, pytest.approx(30))]


def test_share_is_zero_once_all_are_approved(spark):
    table = rows(spark, approved(3), approved(7), approved(7), waits(7, kind="Other"), approved(0, kind="Other"))
    got = {tuple(r)[:2]: r.unapproved_pct for r in approval_survival(table).collect()}
    assert got["Demolition", 7] == 0.0 and got["Other", 0] == pytest.approx(50)


def test_times_that_are_unknown_or_negative_do_not_count(spark):
    unknown = ("Demolition", "QUEENS", "APPROVED", True, 50, None)
    table = rows(spark, approved(10), approved(-1), waits(-5), waits(None), unknown, waits(10))
    assert [tuple(r)[1:4] for r in approval_survival(table).collect()] == [(10, 2, 1)]
    assert approval_survival(rows(spark, waits(1))).collect() == []


def test_forecast_uses_the_share_at_the_wait_so_far(spark):
    # Left after day 10: 3 of 4, after day 50: 1 of 2 of these.
    table = rows(spark, approved(10), waits(20), approved(50), waits(60), waits(70, stage="SUSPENDED"), waits(5, kind="New Building"))
    got = {(r.job_type_description, r.horizon_days): (r.waiting, r.expected_approvals) for r in approval_forecast(table).collect()}
    assert got["Demolition", 30] == (2, pytest.approx(1 - 2 / 3))  # only the one at day 20 reaches day 50
    assert got["Demolition", 365] == got["Demolition", 30]
    assert got["New Building", 90] == (1, 0.0)


def test_queue_month_by_month(spark):
    day = lambda text: dt.date.fromisoformat(text)
    table = spark.createDataFrame(
        [
            ("A", day("2024-01-31"), day("2024-02-01"), "APPROVED", None),
            ("A", day("2024-01-05"), None, "SUSPENDED", day("2024-03-31")),
            ("A", day("2024-01-01"), None, "IN_REVIEW", None),
            ("A", day("2024-01-01"), None, None, day("2024-01-02")),  # no stage
            ("A", day("2024-05-01"), day("2024-04-01"), "APPROVED", None),  # approved before it was filed
            (None, day("2024-06-30"), None, "PRE_FILING", None),
            ("late", day("2024-07-01"), None, "PRE_FILING", None),
        ],
        "borough string, filing_date date, approval_date date, stage_group string, latest_action_date date",
    )
    got = {(r.borough, r.month.month): tuple(r)[2:] for r in review_backlog_trend(table, "2024-06-30").collect()}
    assert got == {
        ("A", 1): (3, 0, 0, 3, 0),
        ("A", 2): (0, 1, 0, 2, 0),
        ("A", 3): (0, 0, 1, 1, 0),
        ("A", 4): (0, 0, 0, 1, 0),
        ("A", 5): (0, 0, 0, 1, 0),
        ("A", 6): (0, 0, 0, 1, 1),
        (None, 6): (1, 0, 0, 1, 0),
    }
