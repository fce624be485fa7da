"""Sliding windows of a sender's transactions."""

from __future__ import annotations

import datetime as dt

from ledgerloom.streaming.transactions import velocity_windows

EVENTS = "sender_account_id long, timestamp timestamp_ntz, transaction_amount double"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_velocity_windows_reach_over_midnight(spark):
    night = dt.datetime(2024, 3, 1, 23, 55, 30)
    times = [night + dt.timedelta(minutes=2 * k) for k in range(5)]  # 23:55:30 to 00:03:30
    events = spark.createDataFrame([(1, t, 10.0) for t in times] + [(2, t, 1.0) for t in times[:4]] + [(1, None, 1.0)], EVENTS)
    got = sorted(tuple(r) for r in velocity_windows(events, 5).collect())
    first = dt.datetime(2024, 3, 1, 23, 54)
    assert got == [(1, first + dt.timedelta(minutes=k), 5, 50.0, dt.date(2024, 3, 1)) for k in range(2)]


def test_transactions_are_dealt_out_before_they_are_repeated_per_window(spark):
    events = spark.createDataFrame([(1, dt.datetime(2024, 3, 1), 1.0)], EVENTS)
    plan = _plan(velocity_windows(events))
    assert plan[: plan.index("Exchange")].count("HashAggregate") == 2
