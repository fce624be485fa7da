"""Jobs stopped between their writes end with the result of an unbroken run."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import graph
from ledgerloom.plans import analyst
from ledgerloom.plans.models import Models
from ledgerloom.sources.raw import RawTables
from ledgerloom.streaming import transactions as stream


def test_aggregates_are_refreshed_when_a_stopped_batch_runs_again(spark, small, scratch):
    source, store, target = (os.path.join(scratch, n) for n in ("in", "events", "daily"))
    raw = spark.read.parquet(os.path.join(small, "raw_transactions.parquet")).limit(400)
    raw.write.parquet(source)
    # The first run stopped right after it had stored the events.
    events = raw.withColumn(stream.EVENT_DAY, F.to_date("timestamp"))
    events.dropDuplicates(["id"]).write.partitionBy(stream.EVENT_DAY).parquet(store)
    stream.maintain_aggregates(
        spark, source, store, os.path.join(scratch, "checkpoint"), {target: ("day", stream.account_daily_activity, 0)}
    )
    got = spark.read.parquet(target).agg(F.sum("transactions")).first()[0]
    assert got == raw.select("id").distinct().count()


def test_too_few_rounds_raise_instead_of_unfinished_ranks(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "node long")
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3)], "src long, dst long")
    with pytest.raises(RuntimeError):
        graph.pagerank(nodes, edges, max_iterations=2)


def test_a_day_with_only_null_amounts_changes_nothing(spark):
    day = dt.date(2024, 1, 1)
    rows = [(1, day, "Completed", "Inflow", None, 0), (1, day + dt.timedelta(1), "Completed", "Outflow", 5.0, 0)]
    fct = spark.createDataFrame(rows, "sender_account_key long, transaction_date date, transaction_status string, "
                                      "transaction_direction string, transaction_amount double, is_fraud int")
    accounts = spark.createDataFrame([(1, 10.0)], "account_pk long, balance double")
    got = analyst.account_running_balance(fct, accounts).orderBy("transaction_date").collect()
    assert [(r.net_daily_change, r.running_net) for r in got] == [(0.0, 0.0), (-5.0, -5.0)]


def test_filters_of_detail_facts_reach_the_scan(spark, small):
    models = Models(RawTables(spark, small), as_of="2024-12-31")
    plan = models.fct_fraud_events._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(fraud_flag,true)" in plan
    plan = models.fct_loan_payments._jdf.queryExecution().executedPlan().toString()
    assert "In(transaction_type" in plan


# Loads stopped between their writes ---------------------------------------------------------

class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def loads(spark, small):
    """A first load, and a batch that covers several days and takes the only row of one of them."""
    raw = RawTables(spark, small)
    recent = F.col("timestamp") >= F.lit(dt.datetime(2024, 12, 10))
    first = raw.transactions.filter(recent)
    lone = dt.datetime(2023, 5, 5)
    moved = first.orderBy("id").limit(1).withColumn("timestamp", F.lit(lone).cast("timestamp_ntz"))
    key = moved.first().id
    first = first.filter(F.col("id") != key).unionByName(moved)
    batch = raw.transactions_delta.filter(recent).unionByName(moved.withColumn("timestamp", F.lit(dt.datetime(2025, 1, 9)).cast("timestamp_ntz")))
    return first, batch


def stored_rows(spark, target):
    return sorted(map(str, spark.read.parquet(target).collect()))
