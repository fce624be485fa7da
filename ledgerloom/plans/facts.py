"""Fact models.

Fraud events keep one row per transaction and come from a salted join: the few
accounts holding a large share of the transactions are spread over many tasks.
Loan payments and card transactions pair all loans or cards of an account with its
transactions, so accounts are spread by their number of pairs (see ``operators.joins``).
Grouped facts aggregate per sender before they meet the account table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (
    MONEY, as_date, as_run_ts, date_key, first_match, flag, pct, r2, ts_lit,
)
from ..operators.joins import pair_join, salted_join
from .staging import DEVICE_CATEGORIES

PAYMENT_TYPES = ["Payment", "Bill Payment", "Direct Debit"]
CARD_CHANNELS = ["POS", "Web", "Mobile"]
# Accounts that one task expands over the calendar of the daily balance.
ACCOUNTS_PER_TASK = 5000


def _ts(as_of, run_ts):
    return ts_lit(as_run_ts(run_ts, as_date(as_of)))


def fct_transactions(stg_tx: DataFrame, as_of=None, run_ts=None) -> DataFrame:
    """One row per transaction with a ``yyyyMMdd`` date key and 0/1 indicators.

    The PIN is dropped here; no mart carries it.
    """
    status, device = F.col("transaction_status"), F.col("device_category")
    return stg_tx.select(
        F.col("transaction_pk").alias("transaction_key"),
        "transaction_id",
        F.col("sender_account_id").alias("sender_account_key"),
        F.col("receiver_account_id").alias("receiver_account_key"),
        date_key(F.col("transaction_date")).alias("date_key"),
        "transaction_timestamp", "transaction_date", "transaction_hour", "day_of_week",
        "is_weekend", "time_of_day", "transaction_amount", "transaction_type",
        "transaction_direction", "transaction_size", "transaction_status", "fraud_flag",
        "geolocation", "latitude", "longitude", "device_used", "device_category",
        "network_slice_id", "latency_ms", "latency_quality", "slice_bandwidth_mbps",
        flag(status == "Completed").alias("is_successful"),
        flag(status == "Failed").alias("is_failed"),
        flag(F.col("fraud_flag")).alias("is_fraud"),
        flag(device == "Mobile").alias("is_mobile_transaction"),
        flag(device.isin("ATM", "Branch")).alias("is_physical_transaction"),
        flag(F.col("transaction_amount") >= 10000).alias("is_high_value"),
        _ts(as_of, run_ts).alias("dw_loaded_at"),
    )


def fraud_indicator(amount, status, latency, is_weekend, hour):
    return first_match(
        [
            (amount >= 10000, "High Amount"),
            (status == "Failed", "Transaction Failed"),
            (latency > 300, "High Latency"),
            (is_weekend & (hour < 6), "Unusual Time"),
        ],
        "Other",
    )


def fraud_action(status):
    return first_match([(status == "Failed", "Blocked"), (status == "Completed", "Completed - Investigate")], "Under Review")


def fct_fraud_events(
    fct: DataFrame, stg_accounts: DataFrame, stg_customers: DataFrame, as_of=None, run_ts=None,
    hot_senders: DataFrame | None = None,
) -> DataFrame:
    """Flagged transactions whose sender account and its owner exist, with a reason and action.

    The flag is an input; nothing is detected here. Accounts are joined to
    their owners first (no transaction skew there), then the flagged
    transactions meet that owner table in one salted join.
    """
    flagged = fct.filter(F.col("fraud_flag"))
    owners = stg_accounts.select(F.col("account_pk").alias("sender_account_key"), F.col("customer_id")).join(
        stg_customers.select(
            F.col("customer_pk").alias("customer_id"), "customer_segment", "risk_profile", "credit_score"
        ),
        "customer_id",
        "inner",
    )
    hot = None if hot_senders is None else hot_senders.withColumnRenamed("sender_account_id", "sender_account_key")
    joined = salted_join(flagged, owners, "sender_account_key", "transaction_key", hot=hot)
    return joined.select(
        "transaction_key", "transaction_id", "sender_account_key", "date_key", "transaction_timestamp",
        "transaction_amount", "transaction_type", "transaction_status", "device_category",
        "geolocation", "network_slice_id", "latency_ms", "customer_id", "customer_segment",
        "risk_profile", "credit_score",
        fraud_indicator(
            F.col("transaction_amount"), F.col("transaction_status"), F.col("latency_ms"),
            F.col("is_weekend"), F.col("transaction_hour"),
        ).alias("fraud_indicator"),
        fraud_action(F.col("transaction_status")).alias("fraud_action_taken"),
        _ts(as_of, run_ts).alias("dw_created_at"),
    )


def fct_customer_daily_summary(fct: DataFrame, stg_accounts: DataFrame, stg_customers: DataFrame, as_of=None, run_ts=None) -> DataFrame:
    """Per owner and day: distinct sender accounts, counts, volume, indicator sums,
    distinct channels, mean latency and rates.

    Transactions are first reduced to (sender, day) partial rows, so the join to
    accounts moves one small row per group rather than every transaction of a busy
    account. Each channel is one bit of a number, so that channels are counted
    without a copy of the rows for them.
    """
    places = [(F.col("device_category") == name, F.lit(1 << k)) for k, name in enumerate(DEVICE_CATEGORIES)]
    partial = fct.groupBy("sender_account_key", "transaction_date").agg(
        F.bit_or(F.coalesce(*[F.when(*place) for place in places])).alias("_devices"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("transaction_amount").cast(MONEY)).alias("_vol"),
        F.sum("is_fraud").alias("_fraud"),
        F.sum("is_successful").alias("_ok"),
        F.sum("is_failed").alias("_failed"),
        F.sum(F.col("latency_ms").cast("long")).alias("_lat_sum"),
        F.count("latency_ms").alias("_lat_n"),
    )
    owners = stg_accounts.select(F.col("account_pk").alias("sender_account_key"), F.col("customer_id").alias("customer_key"))
    known = stg_customers.select(F.col("customer_pk").alias("customer_key"))
    owned = partial.join(owners, "sender_account_key", "inner").join(known, "customer_key", "left_semi")
    daily = owned.groupBy("customer_key", "transaction_date").agg(
        F.count_distinct("sender_account_key").alias("active_accounts"),
        F.sum("_n").alias("total_transactions"),
        F.sum("_vol").cast("double").alias("total_transaction_volume"),
        F.sum("_fraud").alias("fraud_transactions"),
        F.sum("_ok").alias("successful_transactions"),
        F.sum("_failed").alias("failed_transactions"),
        F.coalesce(F.bit_count(F.bit_or("_devices")), F.lit(0)).cast("long").alias("unique_device_types"),
        F.sum("_lat_sum").alias("_lat_sum"),
        F.sum("_lat_n").alias("_lat_n"),
    )
    return daily.select(
        "customer_key",
        date_key(F.col("transaction_date")).alias("date_key"),
        "transaction_date", "active_accounts", "total_transactions", "total_transaction_volume",
        F.col("fraud_transactions").cast("long").alias("fraud_transactions"),
        F.col("successful_transactions").cast("long").alias("successful_transactions"),
        F.col("failed_transactions").cast("long").alias("failed_transactions"),
        "unique_device_types",
        r2(F.try_divide(F.col("_lat_sum").cast("double"), F.col("_lat_n").cast("double"))).alias("avg_latency_ms"),
        pct(F.col("fraud_transactions"), F.col("total_transactions")).alias("fraud_rate_percent"),
        pct(F.col("successful_transactions"), F.col("total_transactions")).alias("success_rate_percent"),
        _ts(as_of, run_ts).alias("dw_created_at"),
    )


def completed_daily_flows(fct: DataFrame) -> DataFrame:
    """Completed transactions per sender and day: inflow, outflow, count, fraud.

    Sums stay fixed-point so the net is exact.
    """
    amount = F.col("transaction_amount").cast(MONEY)
    direction = F.col("transaction_direction")
    zero = F.lit(0).cast(MONEY)
    return (
        fct.filter(F.col("transaction_status") == "Completed")
        .groupBy("sender_account_key", "transaction_date")
        .agg(
            F.sum(F.when(direction == "Inflow", amount).otherwise(zero)).alias("inflow"),
            F.sum(F.when(direction == "Outflow", amount).otherwise(zero)).alias("outflow"),
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("is_fraud").cast("long").alias("fraud_count"),
        )
    )


def calendar_tasks(accounts: DataFrame) -> int:
    """Number of tasks that expand ``accounts`` over the calendar.

    Each account becomes one row per date, hundreds of times the input, which
    adaptive execution does not foresee. So the number follows that of the accounts.
    """
    return max(accounts.sparkSession.sparkContext.defaultParallelism, accounts.count() // ACCOUNTS_PER_TASK)


def fct_daily_account_balance(
    fct: DataFrame, stg_accounts: DataFrame, corrected: bool = False, as_of=None, run_ts=None,
    dates: DataFrame | None = None, tasks: int | None = None,
) -> DataFrame:
    """Daily completed cash flow on the grid of every account and every
    transaction date (any status).

    By default the dates are taken from the flow side of the grid's left
    join, the model's established definition: idle cells carry NULL dates
    and zero measures and repeat once per idle date. With ``corrected`` the dates come from
    the grid, so every (account, date) cell is distinct.

    The grid is never built by a join. Each account's active days (at most one
    entry per distinct date) are gathered into an array next to the account.
    The idle days are added to it from the one-row broadcast list of all dates
    (or, for the NULL-dated rows, as many blank entries as the account has idle
    dates), and the array is expanded. The list of dates is bounded by the
    calendar, and the transactions are read and freed from repeats once.

    ``fct`` may hold completed transactions only if ``dates`` gives all dates.
    ``tasks`` may pass the result of :func:`calendar_tasks`.
    """
    flows = completed_daily_flows(fct)
    accounts = stg_accounts.select("account_pk", "account_type", "balance")
    zero = F.lit(0).cast(MONEY)
    # A day whose only amounts are NULL sums to NULL; such cells report 0.
    inflow, outflow = F.coalesce("inflow", zero), F.coalesce("outflow", zero)

    def cell(day, money_in, money_out, net, transactions, frauds):
        return F.struct(
            day.cast("date").alias("transaction_date"), money_in.cast("double").alias("daily_inflow"),
            money_out.cast("double").alias("daily_outflow"), net.cast("double").alias("net_daily_change"),
            transactions.cast("long").alias("transaction_count"), frauds.cast("long").alias("fraud_count"),
        )

    def idle_cell(day):
        return cell(day, *[F.lit(0)] * 5)

    used = cell(F.col("transaction_date"), inflow, outflow, inflow - outflow, F.col("transaction_count"), F.col("fraud_count"))
    # ``dates`` may come from a one-column scan of the raw rows (copies share
    # their date), which spares a second de-duplication of the transactions.
    day_source = dates if dates is not None else fct.select("transaction_date")
    dates = day_source.distinct().agg(F.collect_list("transaction_date").alias("_dates"))
    tasks = tasks or calendar_tasks(accounts)
    # Accounts and their days are dealt out once, for the list of days, the join and the expansion.
    days = flows.select(F.col("sender_account_key").alias("account_pk"), used.alias("_day")).repartition(tasks, "account_pk")
    active_days = days.groupBy("account_pk").agg(F.collect_list("_day").alias("_active"))
    per_account = accounts.repartition(tasks, "account_pk").join(active_days, "account_pk", "left").crossJoin(F.broadcast(dates))
    active = F.coalesce("_active", F.array().cast(active_days.schema["_active"].dataType))
    known = F.transform(active, lambda day: day["transaction_date"])
    if corrected:
        idle = F.transform(F.array_except("_dates", known), idle_cell)
    else:
        idle = F.array_repeat(idle_cell(F.lit(None)), F.size("_dates") - F.size(F.array_intersect(known, F.col("_dates"))))
    cells = per_account.select("account_pk", "account_type", "balance", F.inline(F.concat(active, idle)))
    return cells.select(
        F.col("account_pk").alias("account_key"), date_key(F.col("transaction_date")).alias("date_key"),
        "transaction_date", "account_type", F.col("balance").alias("current_balance"),
        "daily_inflow", "daily_outflow", "net_daily_change", "transaction_count", "fraud_count",
        _ts(as_of, run_ts).alias("dw_created_at"),
    )


def payment_status(paid, scheduled):
    return first_match([(paid >= scheduled, "On Time"), (paid > 0, "Partial Payment")], "Missed Payment")


def loans_and_payments(dim_loans: DataFrame, stg_accounts: DataFrame, fct: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The loans of known accounts, and the payments sent from any account; they meet on ``account_id``."""
    loans = dim_loans.join(
        stg_accounts.select(F.col("account_pk").alias("account_id")), "account_id", "left_semi"
    ).select("loan_key", "customer_id", "account_id", "monthly_payment", "outstanding_balance")
    payments = fct.filter(F.col("transaction_type").isin(*PAYMENT_TYPES)).select(
        F.col("sender_account_key").alias("account_id"), "transaction_key", "date_key",
        "transaction_date", F.col("transaction_amount").alias("payment_amount"), "transaction_status",
    )
    return loans, payments


def fct_loan_payments(
    dim_loans: DataFrame, stg_accounts: DataFrame, fct: DataFrame, as_of=None, run_ts=None,
    sent: DataFrame | None = None,
) -> DataFrame:
    """Each loan matched to payment-type transactions sent from its account.

    Written as an inner join, whose large accounts can be spread over tasks, plus
    the loans with no payment at all. ``sent`` may give the number of ``_rows`` per
    ``account_id``, for sizing only.
    """
    loans, payments = loans_and_payments(dim_loans, stg_accounts, fct)
    matched = pair_join(payments, loans, "account_id", "transaction_key", sent)
    unpaid = loans.join(payments.select("account_id").distinct(), "account_id", "left_anti").select(
        "account_id", F.lit(None).cast("long").alias("transaction_key"),
        F.lit(None).cast("int").alias("date_key"), F.lit(None).cast("date").alias("transaction_date"),
        F.lit(None).cast("double").alias("payment_amount"), F.lit(None).cast("string").alias("transaction_status"),
        "loan_key", "customer_id", "monthly_payment", "outstanding_balance",
    )
    rows = matched.unionByName(unpaid)
    paid, scheduled = F.col("payment_amount"), F.col("monthly_payment")
    return rows.select(
        "loan_key", "customer_id", "transaction_key", "date_key", "transaction_date",
        "payment_amount",
        scheduled.alias("scheduled_payment"),
        (paid - scheduled).alias("payment_variance"),
        payment_status(paid, scheduled).alias("payment_status"),
        F.col("outstanding_balance").alias("balance_after_payment"),
        "transaction_status",
        _ts(as_of, run_ts).alias("dw_created_at"),
    )


def fct_card_transactions(
    dim_cards: DataFrame, stg_accounts: DataFrame, fct: DataFrame, as_of=None, run_ts=None,
    sent: DataFrame | None = None,
) -> DataFrame:
    """Each card joined to the POS, web and mobile transactions its account sent.

    A transaction repeats for every card on the account. ``sent`` is as in :func:`fct_loan_payments`.
    """
    cards = dim_cards.join(
        stg_accounts.select(F.col("account_pk").alias("account_id")), "account_id", "left_semi"
    ).select("card_key", "account_id", "customer_id", "card_type", "card_network")
    tx = fct.filter(F.col("device_category").isin(*CARD_CHANNELS)).select(
        F.col("sender_account_key").alias("account_id"), "transaction_key", "date_key",
        "transaction_date", "transaction_amount", "transaction_type", "transaction_status",
        "device_category", "fraud_flag", "geolocation",
    )
    return pair_join(tx, cards, "account_id", "transaction_key", sent).select(
        "card_key", "customer_id", "card_type", "card_network", "transaction_key", "date_key",
        "transaction_date", "transaction_amount", "transaction_type", "transaction_status",
        "device_category", "fraud_flag", "geolocation",
        _ts(as_of, run_ts).alias("dw_created_at"),
    )
