"""The distributed generators: schemas, determinism, rules, keys and weights."""

from __future__ import annotations

from pyspark.sql import functions as F
from ledgerloom.plans import generate as GEN
from ledgerloom.sources.schemas import RAW_SCHEMAS


def _small(spark, partitions):
    return GEN.generate_all(spark, transactions=20000, seed=7, partitions=partitions, device_events=3000)


def _simple(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def test_schemas_match_declarations(spark):
    for name, df in _small(spark, 4).items():
        assert _simple(df.schema) == _simple(RAW_SCHEMAS[name]), name


def test_same_rows_for_any_partition_count(spark):
    a, b = _small(spark, 3), _small(spark, 11)
    for name in a:
        assert a[name].exceptAll(b[name]).count() == 0 and b[name].exceptAll(a[name]).count() == 0, name


def test_weights_and_fraud_override(spark):
    tx = _small(spark, 8)["raw_transactions"]
    n = tx.count()
    shares = {r.transaction_type: r["count"] / n for r in tx.groupBy("transaction_type").count().collect()}
    assert abs(shares["Transfer"] - 0.20) < 0.02 and abs(shares["Direct Debit"] - 0.05) < 0.01
    fraud = tx.agg(F.avg(F.col("fraud_flag").cast("double"))).first()[0]
    assert 0.035 < fraud < 0.06
    failed_share = tx.filter("fraud_flag").agg(F.avg((F.col("transaction_status") == "Failed").cast("double"))).first()[0]
    assert 0.6 < failed_share < 0.8
    cash = tx.filter(F.col("transaction_type").isin("Deposit", "Withdrawal", "ATM Withdrawal"))
    assert cash.filter(F.col("receiver_account_id").isNotNull()).count() == 0


def test_shares_of_generated_labels_follow_the_stated_weights(spark, small):
    from ledgerloom import jobs

    rows = jobs.generated_tables_check(spark, small).collect()
    assert rows and all(r.rule_violations == 0 for r in rows)
    for r in rows:
        e = r.expected_percent
        assert abs(r.observed_percent - e) <= 5 * (e * (100 - e) / r.measured_rows) ** 0.5 + 100 / r.measured_rows
