"""Transfers in the stream, each followed until its receiver sends money back.

Every micro-batch stores its transfers and then looks for returns between the
account pairs it touches, on the stored days within reach of its own. A pair of
transfer and return is stored as soon as it is found. A late transfer may be an
earlier return than the one found before, so a transfer can have several stored
pairs; the earliest counts, whatever the order of arrival.

The stream waits ``wait`` behind the latest transfer of the micro-batches before.
Later rows still count, but open days that the stream had left; they are stored
apart as well, to be reported. A join of two streams by Spark's own watermarks
would drop them, and would give out every combination of two busy accounts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.intervals import next_after, time_bin
from ..sources.store import read_table, remove_staging, table_exists, write_table
from .transactions import EVENT_DAY, _append_new, read_transaction_stream, run_available

MAX_RETURN = dt.timedelta(hours=720)
HOUR = dt.timedelta(hours=1)
ACCOUNTS = ["sender_account_id", "receiver_account_id"]
TRANSFER = f"id long, sender_account_id long, receiver_account_id long, at timestamp_ntz, transaction_amount double, {EVENT_DAY} date"
PAIR = "id long, return_id long, returned_at timestamp_ntz, amount_back double"


def transfers_between_accounts(transactions: DataFrame) -> DataFrame:
    """Completed transactions from one account to another, in the columns needed here."""
    moved = transactions.filter("transaction_status = 'Completed' AND receiver_account_id != sender_account_id")
    return moved.select("id", *ACCOUNTS, F.col("timestamp").alias("at"), "transaction_amount", F.to_date("timestamp").alias(EVENT_DAY))


def first_returns(transfers: DataFrame) -> DataFrame:
    """``id, is_new, back`` of the transfers that money came back for in time.

    ``back`` is the earliest later transfer the other way: its ``at, return_id,
    amount_back, is_new``. It is looked for in the transfer's own hour, and then
    among the first transfers of the later hours, so that one task never orders
    more than an hour of two busy accounts, or one row for each of their hours.
    """
    moved = transfers.withColumn("hour", time_bin(F.col("at"), HOUR))
    returns = moved.select(*ACCOUNTS, "hour", "at", F.col("id").alias("return_id"), F.col("transaction_amount").alias("amount_back"), "is_new")
    sender, receiver = ACCOUNTS
    awaiting = moved.select("id", F.col(receiver).alias(sender), F.col(sender).alias(receiver), "hour", "at", "is_new")
    soon = next_after(awaiting, returns, [*ACCOUNTS, "hour"], "at", "soon")
    hourly = returns.groupBy(*ACCOUNTS, "hour").agg(F.min(F.struct("at", "return_id", "amount_back", "is_new")).alias("first"))
    later = next_after(awaiting.select(*ACCOUNTS, "hour").distinct(), hourly, ACCOUNTS, "hour", "later")
    found = soon.join(later, [*ACCOUNTS, "hour"]).withColumn("back", F.coalesce("soon", "later.first"))
    return found.filter(F.col("back.at") <= F.col("at") + F.lit(MAX_RETURN)).select("id", "is_new", "back")


def between_two_way_pairs(transfers: DataFrame, touched: DataFrame) -> DataFrame:
    """The ``transfers`` of those pairs of accounts that sent money both ways and occur in ``touched``.

    No other pair can have a new return, and most accounts are only ever paid by another.
    """
    sender, receiver = ACCOUNTS
    pair = [F.least(*ACCOUNTS).alias("low"), F.greatest(*ACCOUNTS).alias("high")]
    ways = transfers.groupBy(*pair).agg(F.min(sender).alias("first"), F.max(sender).alias("last")).filter("first != last")
    pairs = ways.join(touched.select(*pair).distinct(), ["low", "high"], "left_semi")
    both_ways = pairs.select(F.inline(F.array(
        F.struct(F.col("low").alias(sender), F.col("high").alias(receiver)), F.struct(F.col("high").alias(sender), F.col("low").alias(receiver))
    )))
    return transfers.join(both_ways, ACCOUNTS, "left_semi")


def _report_late(transfers: DataFrame, latest: dt.datetime | None, checkpoint: str, batch_id: int, wait: dt.timedelta) -> None:
    """Store the rows of a micro-batch, whose last time is ``latest``, that are later than the stream waits.

    The latest time seen is handed from one micro-batch to the next, so one that
    runs again after a stop waits as long as before and writes the same rows.
    """
    spark, seen = transfers.sparkSession, None
    if batch_id:
        seen = read_table(spark, f"{checkpoint}.latest/{batch_id - 1}").first()[0]
    if seen is not None:
        waited = F.lit(seen - wait).cast("timestamp_ntz")
        late = transfers.filter(F.col("at") < waited).withColumn("waited_until", waited)
        write_table(late, f"{checkpoint}.late/micro_batch={batch_id}")
    times = [t for t in (seen, latest) if t is not None]
    write_table(spark.createDataFrame([(max(times, default=None),)], "latest timestamp_ntz"), f"{checkpoint}.latest/{batch_id}")


def late_transfers(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Transfers that came later than the stream with this ``checkpoint`` waits, repeated
    deliveries included, with the time it had ``waited_until`` and their ``micro_batch``."""
    schema = f"{TRANSFER}, waited_until timestamp_ntz, micro_batch long"
    path = f"{checkpoint}.late"
    return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)


def follow_transfers(
    spark: SparkSession, source: str, store: str, pairs: str, checkpoint: str, wait: dt.timedelta = dt.timedelta(days=7),
    max_files_per_trigger: int | None = None, every: str | None = None,
):
    """Store the stream's transfers in ``store`` and the returns found in ``pairs``.

    A repeated id counts once. :func:`transfer_returns` gives the result so far,
    :func:`late_transfers` the rows that came later than ``wait``.
    """

    staged, near = f"{store.rstrip('/')}.transfers", f"{store.rstrip('/')}.near"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The steps below read the micro-batch's few columns again and again, but its source once.
        write_table(transfers_between_accounts(batch), staged)
        rows = read_table(spark, staged, TRANSFER)
        latest = {day: at for day, at in rows.groupBy(EVENT_DAY).agg(F.max("at")).collect() if day}  # one entry a day
        _report_late(rows, max(latest.values(), default=None), checkpoint, batch_id, wait)
        _append_new(rows, store, "id", EVENT_DAY)
        # As the micro-batch may run again after a stop, all its rows count as new, stored ones included.
        if latest:
            reach = {day + dt.timedelta(days=n) for day in latest for n in range(-MAX_RETURN.days, MAX_RETURN.days + 1)}
            stored = spark.read.schema(TRANSFER).parquet(store).filter(F.col(EVENT_DAY).isin(*reach))
            new = rows.select("id").distinct().withColumn("is_new", F.lit(True))
            write_table(between_two_way_pairs(stored, rows).join(new, "id", "left"), near)
            found = first_returns(read_table(spark, near, f"{TRANSFER}, is_new boolean")).filter("is_new OR back.is_new")
            write_table(found.select("id", "back.return_id", F.col("back.at").alias("returned_at"), "back.amount_back"), pairs, mode="append")
            remove_staging(spark, near)
        remove_staging(spark, staged)
        remove_staging(spark, f"{store.rstrip('/')}.batch")

    stream = read_transaction_stream(spark, source, max_files_per_trigger)
    return run_available(stream, checkpoint, handle, every=every)


def transfer_returns(spark: SparkSession, store: str, pairs: str) -> DataFrame:
    """One row per stored transfer with its return; NULL where no money came back so far."""

    def stored(path: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)

    earliest = stored(pairs, PAIR).groupBy("id").agg(F.min(F.struct("returned_at", "return_id", "amount_back")).alias("back"))
    return stored(store, TRANSFER).join(earliest, "id", "left").select(
        "id", *ACCOUNTS, "transaction_amount", "back.return_id", "back.returned_at", "back.amount_back"
    )
