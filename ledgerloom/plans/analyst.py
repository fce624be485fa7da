"""Analyst queries and operational reports built on the warehouse models."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import MONEY, count_when, exact_mean, exact_sum, pct, r2
from ..operators.dedupe import distinct_by_key
from ..operators.joins import hot_keys, salted_join
from .facts import completed_daily_flows

# Payments that one task orders by amount.
BAND_ROWS = 200_000
# Accounts whose months one task sums up.
SENDERS_PER_TASK = 20_000


def top_fraud_customers(fraud_report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` High Risk fraud customers with the largest fraud amount."""
    return (
        fraud_report.filter(F.col("fraud_risk_level") == "High Risk")
        .orderBy(F.desc("total_fraud_amount"), F.asc("customer_id"))
        .limit(k)
        .select("customer_id", "full_name", "total_fraud_attempts", "total_fraud_amount",
                "fraud_risk_level", "recommended_action")
    )


def lifecycle_distribution(segmentation: DataFrame) -> DataFrame:
    """Customers and mean 30-day volume per lifecycle segment, largest first."""
    return (
        segmentation.groupBy("customer_lifecycle_segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            r2(exact_mean(F.col("last_30d_volume"))).alias("avg_monthly_volume"),
        )
        .orderBy(F.desc("customer_count"), F.asc("customer_lifecycle_segment"))
    )


def credit_watchlist(credit_risk: DataFrame) -> DataFrame:
    """High and Medium-High credit risk customers, highest debt ratio first (NULLs first)."""
    return (
        credit_risk.filter(F.col("overall_risk_level").isin("High Risk", "Medium-High Risk"))
        .select("customer_key", "full_name", "credit_score", "total_loans", "debt_to_income_ratio",
                "overall_risk_level", "credit_recommendation")
        .orderBy(F.col("debt_to_income_ratio").desc_nulls_first(), F.asc("customer_key"))
    )


def weekday_profile(trends: DataFrame) -> DataFrame:
    """Transactions, mean daily volume and mean daily fraud rate per weekday name."""
    return (
        trends.groupBy("day_name")
        .agg(
            F.sum("total_transactions").cast("long").alias("total_txns"),
            r2(exact_mean(F.col("total_volume"))).alias("avg_volume"),
            r2(exact_mean(F.col("fraud_rate_percent"))).alias("avg_fraud_rate"),
        )
        .orderBy(F.desc("total_txns"), F.asc("day_name"))
    )


def top_branches(performance: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` branches with the largest deposits."""
    return (
        performance.orderBy(F.desc("total_deposits"), F.asc("branch_key"))
        .limit(k)
        .select("branch_key", "branch_name", "city", "total_customers", "total_deposits", "performance_tier")
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored row count of each named table, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def branch_daily_cash_flow(fct: DataFrame, stg_accounts: DataFrame) -> DataFrame:
    """Completed inflow, outflow and net per sender's branch and day."""
    flows = completed_daily_flows(fct)
    branch_of = stg_accounts.select(F.col("account_pk").alias("sender_account_key"), "branch_id")
    joined = flows.join(branch_of, "sender_account_key", "inner")
    agg = joined.groupBy("branch_id", "transaction_date").agg(
        F.sum("inflow").alias("_in"),
        F.sum("outflow").alias("_out"),
        F.sum("transaction_count").alias("transactions"),
        F.count_distinct("sender_account_key").alias("senders"),
    )
    return agg.select(
        "branch_id", "transaction_date",
        F.col("_in").cast("double").alias("inflow"),
        F.col("_out").cast("double").alias("outflow"),
        (F.col("_in") - F.col("_out")).cast("double").alias("net"),
        F.col("transactions").cast("long").alias("transactions"),
        "senders",
    )


def transaction_volume_rollup(fct: DataFrame) -> DataFrame:
    """Counts and volume by month, type and channel with every subtotal (a cube).

    ``grouping_level`` is a bitmask of the rolled-up columns: 4 month,
    2 type, 1 device category. Transactions are first aggregated at the
    finest grain (month, type, channel); the cube then expands those partial
    rows, not every transaction, into its eight grouping sets.
    """
    finest = fct.groupBy(
        F.date_format("transaction_date", "yyyy-MM").alias("month"), "transaction_type", "device_category"
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("transaction_amount").cast(MONEY)).alias("_vol"),
        F.sum("is_fraud").alias("_fraud"),
    )
    return finest.cube("month", "transaction_type", "device_category").agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("_n").cast("long").alias("transactions"),
        F.sum("_vol").cast("double").alias("volume"),
        F.sum("_fraud").cast("long").alias("fraud_transactions"),
    ).select("month", "transaction_type", "device_category", "grouping_level", "transactions",
             "volume", "fraud_transactions")


def customer_monthly_activity(fct: DataFrame, stg_accounts: DataFrame) -> DataFrame:
    """Each owner's sending per calendar month, with a running count of active months.

    The number of tasks follows the number of accounts, so that the months of their
    senders fit in memory. An account counts once for its owner even if it is listed twice.
    """
    spark = fct.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), stg_accounts.count() // SENDERS_PER_TASK)
    amount = F.col("transaction_amount").cast(MONEY)
    sent = fct.select(
        "sender_account_key", F.trunc("transaction_date", "month").alias("month"), "transaction_amount",
        (F.col("transaction_status") == "Completed").alias("_completed"), "is_fraud",
    )
    per_sender = sent.repartition(tasks, "sender_account_key", "month").groupBy("sender_account_key", "month").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(amount).alias("_vol"),
        F.sum(F.when(F.col("_completed"), amount)).alias("_done"),
        F.sum("is_fraud").alias("_fraud"),
    )
    same = Window.partitionBy("sender_account_key", "customer_id").orderBy("sender_account_key")
    owners = (
        stg_accounts.select(F.col("account_pk").alias("sender_account_key"), "customer_id")
        .repartition(tasks, "sender_account_key")
        .withColumn("_first", (F.row_number().over(same) == 1).cast("int"))
    )
    monthly = per_sender.join(owners, "sender_account_key", "inner").groupBy("customer_id", "month").agg(
        F.sum("_n").alias("transactions"),
        F.sum("_vol").cast("double").alias("volume"),
        F.coalesce(F.sum("_done"), F.lit(0).cast(MONEY)).cast("double").alias("completed_volume"),
        F.sum("_fraud").cast("long").alias("fraud_transactions"),
        F.sum("_first").alias("accounts_used"),
    )
    w = Window.partitionBy("customer_id").orderBy("month")
    return monthly.select(
        "customer_id", "month", F.col("transactions").cast("long").alias("transactions"), "volume",
        "completed_volume", "fraud_transactions", "accounts_used",
        F.row_number().over(w).cast("int").alias("months_active_so_far"),
    )


def device_event_summary(device_events: DataFrame) -> DataFrame:
    """Events and distinct devices per country, manufacturer and event type."""
    events = distinct_by_key(device_events, "id")
    return events.groupBy("country", "manufacturer", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("device_id").alias("devices"),
        F.min("event_ts").alias("first_event"),
        F.max("event_ts").alias("last_event"),
    )


def fraud_by_channel_segment(fct: DataFrame, stg_accounts: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Fraud rate by the owner's customer segment and the device category."""
    per_sender = fct.groupBy("sender_account_key", "device_category").agg(
        F.count(F.lit(1)).alias("_n"),
        count_when(F.col("fraud_flag")).alias("_fraud"),
        F.sum(F.when(F.col("fraud_flag"), F.col("transaction_amount").cast(MONEY))).alias("_amount"),
    )
    owners = stg_accounts.select(F.col("account_pk").alias("sender_account_key"), F.col("customer_id").alias("_owner"))
    segments = stg_customers.select(F.col("customer_pk").alias("_owner"), "customer_segment")
    joined = per_sender.join(owners, "sender_account_key", "inner").join(segments, "_owner", "inner")
    agg = joined.groupBy("customer_segment", "device_category").agg(
        F.sum("_n").alias("transactions"),
        F.sum("_fraud").alias("fraud_transactions"),
        F.sum("_amount").cast("double").alias("fraud_amount"),
    )
    return agg.select(
        "customer_segment", "device_category",
        F.col("transactions").cast("long").alias("transactions"),
        F.col("fraud_transactions").cast("long").alias("fraud_transactions"),
        F.coalesce(F.col("fraud_amount"), F.lit(0.0)).alias("fraud_amount"),
        pct(F.col("fraud_transactions"), F.col("transactions")).alias("fraud_rate_percent"),
    )


def account_running_balance(fct: DataFrame, stg_accounts: DataFrame) -> DataFrame:
    """Running net completed cash flow per account over its active days.

    The window is partitioned by account and holds at most one row per
    distinct date of that account, however many transactions it sent.
    """
    flows = completed_daily_flows(fct)
    accounts = stg_accounts.select(F.col("account_pk").alias("sender_account_key"), F.col("balance").alias("start_balance"))
    joined = flows.join(accounts, "sender_account_key", "inner")
    # A day whose only amounts are NULL has no known flow and changes nothing.
    zero = F.lit(0).cast(MONEY)
    net = F.coalesce("inflow", zero) - F.coalesce("outflow", zero)
    w = Window.partitionBy("sender_account_key").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        F.col("sender_account_key").alias("account_key"), "transaction_date",
        net.cast("double").alias("net_daily_change"),
        F.sum(net).over(w).cast("double").alias("running_net"),
        "start_balance",
    )


def payments_reaching(payments: DataFrame, thresholds: DataFrame, band_rows: int = BAND_ROWS) -> DataFrame:
    """``account_id, value, reached``: how many payments of the account are at least ``value``.

    Payments of equal amount count as one row with their number. Amounts are cut into
    bands that hold about ``band_rows`` of all payments each, so that the many
    payments of one account are ordered by several tasks; bands above are added as sums.
    """
    amounts = payments.filter(F.col("payment_amount").isNotNull()).groupBy(
        "account_id", F.col("payment_amount").alias("value")
    ).agg(F.count(F.lit(1)).alias("n"))
    asked = thresholds.filter(F.col("value").isNotNull()).select("account_id", "value", F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked"))
    values = amounts.withColumn("asked", F.lit(False)).unionByName(asked).groupBy("account_id", "value").agg(
        F.sum("n").alias("n"), F.max("asked").alias("asked")
    )
    bands = max(payments.count() // band_rows, 1)
    cuts = payments.approxQuantile("payment_amount", [k / bands for k in range(1, bands)], 0.1 / bands) if bands > 1 else []
    splits = [-math.inf, *sorted({c for c in cuts if math.isfinite(c)}), math.inf]
    banded = values.withColumn("band", F.lit(0.0))
    if len(splits) > 2:
        banded = Bucketizer(splits=splits, inputCol="value", outputCol="band", handleInvalid="keep").transform(values)
    down = Window.partitionBy("account_id", "band").orderBy(F.desc("value"))
    above = Window.partitionBy("account_id").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    within = banded.withColumn("within", F.sum("n").over(down.rowsBetween(Window.unboundedPreceding, 0))).filter("asked")
    higher = banded.groupBy("account_id", "band").agg(F.sum("n").alias("n")).select(
        "account_id", "band", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("higher")
    )
    return within.join(higher, ["account_id", "band"]).select("account_id", "value", (F.col("within") + F.col("higher")).alias("reached"))


def loan_payment_compliance(loans: DataFrame, payments: DataFrame, band_rows: int = BAND_ROWS) -> DataFrame:
    """Per loan: payment rows by status, total paid and the latest payment date.

    These are sums over the loan payment fact, which pairs each loan with every
    payment of its account. The pairs aren't built: a loan's payments on time are those
    that reach its monthly payment, and all else is the same for every loan of an account.
    """
    amount = F.col("payment_amount")
    per_account = payments.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_rows"), count_when(amount > 0).alias("_paid"),
        F.sum(amount.cast(MONEY)).alias("_total"), F.max("transaction_date").alias("_last"),
    )
    reached = payments_reaching(payments, loans.select("account_id", F.col("monthly_payment").alias("value")), band_rows)
    on_time = F.coalesce("reached", F.lit(0))
    partial = F.greatest(F.coalesce("_paid", F.lit(0)) - on_time, F.lit(0))
    # A loan without any payment has one row, which counts as missed.
    rows = F.coalesce("_rows", F.lit(1))
    per_loan = (
        loans.join(per_account, "account_id", "left")
        .join(reached.withColumnRenamed("value", "monthly_payment"), ["account_id", "monthly_payment"], "left")
        .select("*", rows.alias("_n"), on_time.alias("_on_time"), partial.alias("_partial"))
    )
    return per_loan.groupBy("loan_key").agg(
        F.first("customer_id", ignorenulls=True).alias("customer_id"),
        F.sum("_n").alias("payment_rows"),
        F.sum("_on_time").alias("on_time_count"),
        F.sum("_partial").alias("partial_count"),
        F.sum(F.col("_n") - F.col("_on_time") - F.col("_partial")).alias("missed_count"),
        F.coalesce(F.sum("_total").cast("double"), F.lit(0.0)).alias("total_paid"),
        F.first("monthly_payment", ignorenulls=True).alias("scheduled_payment"),
        F.max("_last").alias("last_payment_date"),
    )


def late_transaction_report(base: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows an incremental load would skip: not newer than the stored maximum.

    The maximum is a one-row aggregate joined by broadcast.
    """
    high = base.agg(F.max("timestamp").alias("_max"))
    stored = distinct_by_key(base.select("id", "transaction_status"), "id").select(
        "id", F.col("transaction_status").alias("_stored_status"), F.lit(True).alias("_loaded")
    )
    late = distinct_by_key(batch.select("id", "transaction_id", "timestamp", "transaction_status"), "id")
    late = late.crossJoin(F.broadcast(high)).filter(F.col("timestamp") <= F.col("_max"))
    joined = late.join(stored, "id", "left")
    loaded = F.coalesce(F.col("_loaded"), F.lit(False))
    return joined.select(
        "id", "transaction_id", "timestamp",
        F.datediff(F.to_date("_max"), F.to_date("timestamp")).alias("days_late"),
        loaded.alias("already_loaded"),
        (loaded & ~F.col("transaction_status").eqNullSafe(F.col("_stored_status"))).alias("status_changed"),
    )


VALID_STATUSES = ["Completed", "Pending", "Failed", "Cancelled"]
VALID_TYPES = [
    "Transfer", "Deposit", "Withdrawal", "Payment", "ATM Withdrawal", "Online Purchase",
    "Bill Payment", "Mobile Payment", "Wire Transfer", "Direct Debit",
]


def quarantine_reasons(raw_tx: DataFrame, raw_accounts: DataFrame) -> DataFrame:
    """Raw transactions (one row per id) with the first failing check, or NULL."""
    tx = distinct_by_key(raw_tx, "id")
    known = raw_accounts.select(F.col("id").alias("sender_account_id"), F.lit(True).alias("_known")).distinct()
    hot = hot_keys(raw_tx.select("sender_account_id"), "sender_account_id")
    joined = salted_join(tx, known, "sender_account_id", "id", "left", hot=hot)
    status, tx_type = F.col("transaction_status"), F.col("transaction_type")
    reason = (
        F.when(F.col("transaction_amount").isNull(), F.lit("null_amount"))
        .when(F.col("fraud_flag").isNull(), F.lit("null_fraud_flag"))
        .when(status.isNull() | ~status.isin(*VALID_STATUSES), F.lit("bad_status"))
        .when(tx_type.isNull() | ~tx_type.isin(*VALID_TYPES), F.lit("bad_type"))
        .when(F.col("_known").isNull(), F.lit("unknown_sender"))
    )
    return joined.withColumn("quarantine_reason", reason).drop("_known")
