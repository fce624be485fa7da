"""Returns of streamed transfers against brute force, with late rows and stops.

The transactions are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.sources.schemas import RAW_SCHEMAS
from ledgerloom.streaming import returns

START = dt.datetime(2024, 1, 31, 22)
WAIT = dt.timedelta(days=3)


class Stopped(Exception):
    pass


def transaction(number: int, sender: int | None, receiver: int | None, minute: int | None, status: str = "Completed") -> dict:
    at = None if minute is None else START + dt.timedelta(minutes=minute)
    return {"id": number, "sender_account_id": sender, "receiver_account_id": receiver, "timestamp": at,
            "transaction_amount": float(number), "transaction_status": status}


@pytest.fixture(scope="module")
def deliveries() -> list[list[dict]]:
    """Four files: a busy pair of accounts, ties, the limit of 30 days, and rows that come late or twice."""
    draw = random.Random(5)
    busy = [transaction(n, *draw.choice([(1, 2), (2, 1)]), draw.randrange(3000)) for n in range(300)]
    spread = [transaction(n, draw.randrange(3, 8), draw.randrange(3, 8), draw.randrange(80 * 1440)) for n in range(300, 700)]
    limit = 720 * 60
    special = [
        transaction(700, 10, 11, 0), transaction(701, 11, 10, limit), transaction(702, 12, 13, 0), transaction(703, 13, 12, limit + 1),
        transaction(704, 14, 15, 5), transaction(705, 15, 14, 5), transaction(707, 15, 14, 9), transaction(706, 15, 14, 9),
        transaction(708, 16, 16, 1), transaction(709, 16, None, 1), transaction(710, None, 16, 2), transaction(711, 17, 16, None),
        transaction(712, 16, 17, 3), transaction(713, 17, 16, 4, "Failed"),
    ]
    rows = busy + spread + special
    draw.shuffle(rows)
    files = [rows[n::4] for n in range(4)]
    files[3] += files[0][:40]
    return files


def expected(files: list[list[dict]]) -> list[tuple]:
    rows = list({r["id"]: r for file in files for r in file}.values())
    moved = [r for r in rows if r["transaction_status"] == "Completed" and r["sender_account_id"] is not None
             and r["receiver_account_id"] not in (None, r["sender_account_id"])]
    result = []
    for one in moved:
        back = [(r["timestamp"], r["id"]) for r in moved
                if (r["sender_account_id"], r["receiver_account_id"]) == (one["receiver_account_id"], one["sender_account_id"])
                and one["timestamp"] and r["timestamp"] and dt.timedelta(0) < r["timestamp"] - one["timestamp"] <= dt.timedelta(hours=720)]
        at, number = min(back, default=(None, None))
        result.append((one["id"], number, at, None if number is None else float(number)))
    return sorted(result)


@pytest.fixture()
def feed(spark, deliveries, scratch):
    """Adds the next file of the feed, so that micro-batches come in a known order."""
    schema, source = RAW_SCHEMAS["raw_transactions"], os.path.join(scratch, "feed")

    def deliver(file: int) -> str:
        rows = [tuple(r.get(name) for name in schema.names) for r in deliveries[file]]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        return source

    return deliver


def follow(spark, source: str, folder: str) -> None:
    returns.follow_transfers(spark, source, f"{folder}/store", f"{folder}/pairs", f"{folder}/checkpoint", WAIT)


def result(spark, folder: str) -> list[tuple]:
    rows = returns.transfer_returns(spark, f"{folder}/store", f"{folder}/pairs").collect()
    return sorted((r.id, r.return_id, r.returned_at, r.amount_back) for r in rows)


def test_result_after_every_delivery_and_report_of_late_rows(spark, deliveries, feed, scratch):
    late, seen = [], None
    for n, file in enumerate(deliveries):
        follow(spark, feed(n), scratch)
        assert result(spark, scratch) == expected(deliveries[: n + 1])
        moved = {number for number, *_ in expected([file])}
        times = {r["id"]: r["timestamp"] for r in file if r["id"] in moved and r["timestamp"]}
        late += [(n, number) for number, at in times.items() if seen and at < seen - WAIT]
        seen = max([*times.values(), *([seen] if seen else [])])
    reported = returns.late_transfers(spark, f"{scratch}/checkpoint").collect()
    assert late
    assert sorted((r.micro_batch, r.id) for r in reported) == sorted(late)


@pytest.mark.parametrize(("step", "after"), [("_report_late", True), ("_append_new", True), ("write_table", False), ("remove_staging", False)])
def test_a_stream_stopped_anywhere_goes_on(spark, deliveries, feed, scratch, monkeypatch, step, after):
    follow(spark, feed(0), scratch)
    original = getattr(returns, step)

    def stopping(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise Stopped

    source = feed(1)
    monkeypatch.setattr(returns, step, stopping)
    with pytest.raises(Exception, match="Stopped"):
        follow(spark, source, scratch)
    monkeypatch.setattr(returns, step, original)
    follow(spark, source, scratch)
    follow(spark, feed(2), scratch)
    assert result(spark, scratch) == expected(deliveries[:3])


def test_a_micro_batch_reads_its_source_once(spark, deliveries, feed, scratch, monkeypatch):
    read, original = spark.sparkContext.accumulator(0), returns.transfers_between_accounts

    def counted(_):
        read.add(1)
        return True

    monkeypatch.setattr(returns, "transfers_between_accounts", lambda batch: original(batch.filter(F.udf(counted, "boolean")("id"))))
    follow(spark, feed(0), scratch)
    assert 0 < read.value <= len(deliveries[0])
    assert result(spark, scratch) == expected(deliveries[:1])


def test_returns_are_looked_for_between_touched_pairs_with_transfers_both_ways(spark):
    stored = spark.createDataFrame(
        [(1, 1, 2), (2, 2, 1), (3, 1, 2), (4, 3, 4), (5, 3, 4), (6, 5, 6), (7, 6, 5), (8, 2, 3)],
        "id long, sender_account_id long, receiver_account_id long",
    )
    touched = stored.filter("id IN (1, 4, 8)")  # money between 5 and 6 moved before
    assert sorted(r.id for r in returns.between_two_way_pairs(stored, touched).collect()) == [1, 2, 3]


def test_a_feed_without_transfers_gives_an_empty_result(spark, scratch):
    schema = RAW_SCHEMAS["raw_transactions"]
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/feed")
    follow(spark, f"{scratch}/feed", scratch)
    assert result(spark, scratch) == []
    assert returns.late_transfers(spark, f"{scratch}/checkpoint").count() == 0
