"""The event store drops repeated ids without shuffling stored ones, also after a stop."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.sources.bucketed_keys import BucketedKeys, without_known
from ledgerloom.streaming import transactions as stream


def batch_of(spark, ids):
    return spark.createDataFrame([(k, f"2024-01-{k % 5 + 1:02d}") for k in ids], "id long, day string").withColumn("day", F.to_date("day"))


def append(spark, ids, store):
    rows = stream._append_new(batch_of(spark, ids), store, "id", "day")
    new = sorted(r.id for r in rows.collect()) if rows is not None else []
    stream.remove_staging(spark, f"{store}.batch")
    return new


def test_repeated_ids_are_dropped_within_and_between_batches(spark, scratch):
    store = os.path.join(scratch, "events")
    assert append(spark, [1, 2, 2, 3], store) == [1, 2, 3]
    assert append(spark, [3, 4, 1], store) == [4]
    assert append(spark, [3, 4, 1], store) == []
    assert sorted(r.id for r in spark.read.parquet(store).collect()) == [1, 2, 3, 4]


def test_only_the_batch_is_shuffled_to_the_stored_keys(spark, scratch):
    rows = batch_of(spark, range(100))
    keys = BucketedKeys(spark, os.path.join(scratch, "keys"), rows.schema["id"])
    keys.create()
    keys.add(rows)
    with keys.opened() as (name, buckets):
        plan = without_known(batch_of(spark, [5, 500]), spark.table(name), "id")._jdf.queryExecution().executedPlan().toString()
        assert spark.table(name).count() == 100
    batch_side, key_side = plan.split("FileScan parquet")[0], plan.split("SelectedBucketsCount")[1:]
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Exchange" in batch_side
    assert key_side[0].startswith(f": {buckets} out of {buckets}")


def test_rows_stored_without_their_keys_are_known_after_a_stop(spark, scratch, monkeypatch):
    store = os.path.join(scratch, "events")
    append(spark, [1, 2], store)

    def stopped(self, rows):
        raise RuntimeError("stopped")

    monkeypatch.setattr(BucketedKeys, "add", stopped)
    with pytest.raises(RuntimeError):
        stream._append_new(batch_of(spark, [2, 3, 4]), store, "id", "day")
    monkeypatch.undo()
    assert append(spark, [2, 3, 4], store) == []
    assert append(spark, [4, 5], store) == [5]
    assert sorted(r.id for r in spark.read.parquet(store).collect()) == [1, 2, 3, 4, 5]
