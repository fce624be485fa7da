"""Jobs that place transactions in periods: loan instalments, spells of slow
network, and any run of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import MONEY, as_date, date_lit
from ..operators.dedupe import distinct_by_key
from ..operators.intervals import latest_before, merged_spells, within_spells
from ..sources.store import write_table
from .facts import PAYMENT_TYPES, payment_status

CENTS = "decimal(24,2)"
LONGEST_MONTH = dt.timedelta(days=31)


def loan_due_date_payments(
    loans: DataFrame, accounts: DataFrame, transactions: DataFrame,
    first: dt.date | str = "2024-01-01", last: dt.date | str = "2024-12-31",
) -> DataFrame:
    """What was paid for each instalment due from ``first`` to ``last``.

    A payment sent from a loan's account belongs to the loan's latest due date
    on or before its day, and to none if it comes before the first one. Payments
    are summed per account and day before they meet the account's loans, so a
    busy account brings no more rows than there are days.
    """
    first, last = as_date(first), as_date(last)
    open_loans = loans.join(accounts.select(F.col("id").alias("account_id")), "account_id", "left_semi").select(
        F.col("id").alias("loan_key"), "account_id", "monthly_payment", F.to_date("start_date").alias("_start"), "term_months"
    )
    # The due dates just outside the period take the payments that are theirs.
    months = F.filter(F.sequence(F.lit(1), F.greatest("term_months", F.lit(1))), lambda n: (
        (n <= F.col("term_months"))
        & F.add_months("_start", n).between(date_lit(first - LONGEST_MONTH), date_lit(last + LONGEST_MONTH))
    ))
    due = open_loans.select("loan_key", "monthly_payment", "_start", F.explode(months).alias("instalment")).select(
        "loan_key", F.add_months("_start", F.col("instalment")).alias("day"), "instalment", "monthly_payment"
    )
    payments = transactions.filter(F.col("transaction_type").isin(*PAYMENT_TYPES)).select(
        "id", F.col("sender_account_id").alias("account_id"), F.to_date("timestamp").alias("day"), "transaction_amount"
    )
    daily = distinct_by_key(payments, "id").groupBy("account_id", "day").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(F.col("transaction_amount").cast(MONEY)).alias("paid")
    )
    matched = latest_before(daily.join(open_loans.select("loan_key", "account_id"), "account_id"), due, "loan_key", "day", "due")
    sums = matched.filter(F.col("due").isNotNull()).groupBy("loan_key", F.col("due.instalment").alias("instalment")).agg(
        F.sum("payments").alias("payments"), F.sum("paid").alias("paid"), F.min("day").alias("first_payment_date")
    )
    paid = F.coalesce("paid", F.lit(0).cast(MONEY))
    return due.filter(F.col("day").between(date_lit(first), date_lit(last))).join(sums, ["loan_key", "instalment"], "left").select(
        "loan_key", F.col("day").alias("due_date"), "instalment", F.col("monthly_payment").alias("scheduled_payment"),
        F.coalesce("payments", F.lit(0)).alias("payments"), paid.cast("double").alias("paid"), "first_payment_date",
        payment_status(paid.cast(CENTS), F.col("monthly_payment").cast(CENTS)).alias("payment_status"),
    )


def network_incident_impact(
    transactions: DataFrame, accounts: DataFrame, slow_ms: int = 300, lasts: dt.timedelta = dt.timedelta(minutes=30)
) -> DataFrame:
    """Each spell of slow network per slice and what it hit.

    A transaction slower than ``slow_ms`` makes its slice slow for the time
    ``lasts``. Hit transactions are summed per incident and sender before
    owners are looked up, so a busy account counts as one row.
    """
    rows = distinct_by_key(transactions.select(
        "id", "network_slice_id", "timestamp", "latency_ms", "transaction_status", "transaction_amount", "sender_account_id"
    ), "id")
    slow = F.col("latency_ms") > slow_ms
    # Repeated deliveries don't change a spell.
    spells = merged_spells(transactions.filter(slow), "network_slice_id", "timestamp", lasts)
    incident = ["network_slice_id", "started_at", "ended_at"]
    failed = F.col("transaction_status") == "Failed"
    senders = within_spells(rows, spells, "network_slice_id", "timestamp", lasts).groupBy(*incident, "sender_account_id").agg(
        F.count_if(slow).alias("slow"), F.count(F.lit(1)).alias("all"), F.count_if(failed).alias("failed"),
        F.sum(F.when(failed, F.col("transaction_amount").cast(MONEY))).alias("amount"),
    )
    owners = accounts.select(F.col("id").alias("sender_account_id"), "customer_id")
    per_owner = senders.join(owners, "sender_account_id", "left").groupBy(*incident, "customer_id").agg(
        *[F.sum(c).alias(c) for c in ("slow", "all", "failed", "amount")], F.count(F.lit(1)).alias("accounts")
    )
    return per_owner.groupBy(*incident).agg(
        F.sum("slow").alias("slow_transactions"), F.sum("all").alias("transactions"), F.sum("failed").alias("failed_transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("failed_amount"),
        F.sum("accounts").alias("affected_accounts"), F.count("customer_id").alias("affected_customers"),
    )


# Distinct senders of any period -------------------------------------------------------------

SKETCH_SIZE = 13  # 2^13 registers: a standard error of about 1.1%, in at most 8 KB a day


def store_sender_sketches(transactions: DataFrame, path: str) -> None:
    """Store one sketch of the sending accounts per day, as ``day, senders``."""
    days = transactions.groupBy(F.to_date("timestamp").alias("day"))
    write_table(days.agg(F.hll_sketch_agg("sender_account_id", SKETCH_SIZE).alias("senders")), path)


def senders_of(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (a ``name``, ``first`` and ``last`` day) with the estimated number of
    distinct ``senders`` in each, from the daily ``sketches`` alone."""
    days = periods.select("name", F.explode(F.sequence("first", "last")).alias("day"))
    merged = days.join(sketches, "day").groupBy("name").agg(F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("senders"))
    return periods.join(merged, "name", "left").withColumn("senders", F.coalesce("senders", F.lit(0)).cast("long"))


def rolling_senders(sketches: DataFrame, lengths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """``day`` and ``senders_<n>_days`` for each day from the first to the last one stored."""
    ends = sketches.agg(F.min("day").alias("_from"), F.max("day").alias("_to")).filter("_from IS NOT NULL")
    days = ends.select(F.explode(F.sequence("_from", "_to")).alias("day"))
    periods = days.withColumn("length", F.explode(F.array(*map(F.lit, lengths)))).select(
        F.struct("day", "length").alias("name"), F.date_sub("day", F.col("length") - 1).alias("first"), F.col("day").alias("last")
    )
    found = senders_of(sketches, periods)
    return found.groupBy(F.col("name.day").alias("day")).agg(
        *[F.max(F.when(F.col("name.length") == n, F.col("senders"))).alias(f"senders_{n}_days") for n in lengths]
    )

