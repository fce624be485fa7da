"""Versions of transactions over several deliveries."""

from __future__ import annotations

from ledgerloom.plans.monitoring import new_versions


def test_a_delivery_adds_only_the_versions_it_starts(spark):
    schema = "id long, status string, amount double"
    history = new_versions(None, spark.createDataFrame([(1, "a", 1.0), (1, "a", 1.0), (2, None, 2.0), (3, "c", None)], schema), 1)
    second = spark.createDataFrame([(1, "b", 1.0), (2, None, 2.0), (3, None, None), (4, "d", 4.0)], schema)
    added = new_versions(history, second, 2)
    assert sorted(map(tuple, added.select("id", "version", "valid_from").collect())) == [(1, 2, 2), (3, 2, 2), (4, 1, 2)]
    assert new_versions(history.unionByName(added), second, 2).count() == 0
