"""Instalments, slow-network spells and sender sketches against brute force."""

from __future__ import annotations

import datetime as dt
import os
from bisect import bisect_right

from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.operators.intervals import latest_before, merged_spells
from ledgerloom.plans import periods as P


def test_latest_mark_before_each_row_of_a_busy_key(spark):
    marks = [(key, day) for key in (1, 2) for day in range(5, 1000, 37)]
    rows = [(1, n % 1100) for n in range(5000)] + [(3, 4), (2, 3), (2, 5), (2, None)]
    got = latest_before(
        spark.createDataFrame(rows, "key int, at int"), spark.createDataFrame(marks, "key int, at int"), "key", "at", "mark"
    )

    def latest(key, at):
        days = [day for k, day in marks if k == key]
        place = bisect_right(days, at) if at is not None else 0
        return days[place - 1] if place else None

    found = sorted(((r.key, r.at, r.mark and r.mark.at) for r in got.collect()), key=str)
    assert found == sorted(((key, at, latest(key, at)) for key, at in rows), key=str)


def test_spells_that_touch_are_one(spark):
    start, half = dt.datetime(1969, 12, 31, 23, 50), dt.timedelta(minutes=30)
    minutes = [0, 0, 29, 59, 90, 200, 230, 261]
    events = spark.createDataFrame([("a", start + dt.timedelta(minutes=m)) for m in minutes], "slice string, at timestamp_ntz")
    got = [((r.started_at - start).seconds // 60, (r.ended_at - start).seconds // 60)
           for r in merged_spells(events, "slice", "at", half).orderBy("started_at").collect()]
    assert got == [(0, 89), (90, 120), (200, 260), (261, 291)]


def test_no_time_join_runs_as_a_nested_loop(spark, small):
    for job in (jobs.loan_due_date_payments, jobs.network_incident_impact):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan
        assert "CartesianProduct" not in plan


def test_sketches_answer_any_period_within_a_tenth(spark, data_root, scratch):
    location = os.path.join(data_root, "sf0.01")
    path = os.path.join(scratch, "sketches")
    rolling = {r.day: r for r in jobs.active_senders_any_period(spark, location, path).collect()}
    tx = spark.read.parquet(os.path.join(location, "raw_transactions.parquet"))
    active: dict[dt.date, set] = {}
    for day, sender in tx.select(F.to_date("timestamp"), "sender_account_id").distinct().collect():
        active.setdefault(day, set()).add(sender)
    assert set(rolling) == {min(active) + dt.timedelta(days=n) for n in range((max(active) - min(active)).days + 1)}

    def near(estimate, first, last):
        exact = len(set().union(*[active.get(first + dt.timedelta(days=n), set()) for n in range((last - first).days + 1)]))
        return abs(estimate - exact) <= max(1, exact / 10)

    for day, row in rolling.items():
        assert near(row.senders_7_days, day - dt.timedelta(days=6), day)
        assert near(row.senders_30_days, day - dt.timedelta(days=29), day)
    march = (dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    asked = spark.createDataFrame([("March", *march), ("before", dt.date(2020, 1, 1), dt.date(2020, 1, 2))], "name string, first date, last date")
    got = {r.name: r.senders for r in P.senders_of(spark.read.parquet(path), asked).collect()}
    assert near(got["March"], *march)
    assert got["before"] == 0
