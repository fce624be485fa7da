"""Structured Streaming jobs over the transaction feed.

Design
------
A transaction feed can deliver a row twice, long after the first delivery,
and rows can arrive weeks after their event time. Results must count every
late row and each id once. Watermark-based streaming state would either drop
late rows or keep every id in state forever, so these jobs keep their state
in tables instead, maintained by ``foreachBatch``:

* **Event store.** Each micro-batch keeps one row per id, drops ids already
  stored and appends the rest to a date-partitioned table. Stored ids are kept
  in buckets as well, so that an anti join shuffles the micro-batch alone.
  Parquet appends commit atomically per job, so a replayed micro-batch finds
  its rows already stored and adds nothing.
* **Maintained aggregates.** After the append, every aggregate whose input
  days were touched is recomputed from the event store for those days only
  and those day partitions are replaced. Recomputing from stored rows makes
  each micro-batch idempotent, and the work per batch is bounded by the days
  it touches, not by the history.

Checkpoints live under the folder the caller passes, normally inside the
shared ``spark.checkpoint.dir``; a stopped query restarts from there. Each
job drains what is available and returns, or, given ``every`` (a trigger
interval), keeps running and returns the running query.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import MONEY
from ..sources.bucketed_keys import BucketedKeys
from ..sources.schemas import RAW_SCHEMAS
from ..sources.store import is_complete, overwrite_partitions, read_table, remove_staging, table_exists, write_table

EVENT_DAY = "event_day"


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a single file becomes a glob matching only it."""
    if os.path.isdir(path) or any(ch in path for ch in "*?["):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_transaction_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw transaction feed at ``path`` as a stream with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS["raw_transactions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def _append_new(batch: DataFrame, store: str, key: str, partition_by: str, repeats: bool = True) -> DataFrame | None:
    """Append rows of ``batch`` whose key is not stored yet; return the appended rows.

    Without ``repeats``, the batch already has one row per key.

    The returned rows are read from a staging folder next to the store, which
    the caller removes with :func:`remove_staging` once it is done with them.
    Stored keys are also kept in buckets, and only the batch is shuffled to them.
    A staging folder left by a stopped run tells that rows may be stored without
    their keys; these are then added first.
    """
    spark, staging = batch.sparkSession, f"{store.rstrip('/')}.batch"
    keys = BucketedKeys(spark, f"{store.rstrip('/')}.keys", batch.schema[key])
    complete = keys.exists() and not is_complete(spark, staging)
    keys.create()
    if not complete and table_exists(spark, store):
        missing = f"{store.rstrip('/')}.missing-keys"
        keys.write_unknown(read_table(spark, store).select(key), missing)
        keys.add(read_table(spark, missing))
        remove_staging(spark, missing)
    keys.write_unknown(batch.dropDuplicates([key]) if repeats else batch, staging)
    fresh = read_table(spark, staging)
    if fresh.limit(1).count() == 0:
        remove_staging(spark, staging)
        return None
    write_table(fresh, store, partition_by=partition_by, mode="append")
    keys.add(fresh)
    return fresh


def run_available(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], name: str | None = None,
    every: str | None = None,
):
    """Run the stream through ``handler``.

    By default everything available now is processed in micro-batches and
    the call returns when done. With ``every`` (such as ``"1 minute"``) the
    query keeps running on that processing-time trigger and is returned to
    the caller, who stops it; either way it resumes from ``checkpoint``.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    if every:
        return query
    query.awaitTermination()
    return None


# Ingest into the transaction fact ---------------------------------------------------------

def ingest_transactions(
    spark: SparkSession, source: str, sink: str, checkpoint: str, run_ts: dt.datetime, every: str | None = None
):
    """Stream raw transactions into the date-partitioned transaction fact.

    The first delivery of each id is kept; later deliveries of an id already
    in the sink are dropped whatever their timestamps; late rows are kept.
    Restarting from ``checkpoint`` resumes where the last run stopped.
    """
    from ..plans import facts as FX
    from ..plans import staging as S

    as_of = run_ts.date()

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Repeats are removed from the raw rows, which are smaller than those of the fact.
        rows = FX.fct_transactions(S.stg_transactions(batch, as_of=as_of, run_ts=run_ts), as_of=as_of, run_ts=run_ts)
        _append_new(rows, sink, "transaction_key", "transaction_date", repeats=False)
        remove_staging(spark, f"{sink.rstrip('/')}.batch")

    return run_available(read_transaction_stream(spark, source), checkpoint, handle, every=every)


def stream_fraud_events(
    spark: SparkSession, source: str, accounts: DataFrame, customers: DataFrame, sink: str, checkpoint: str,
    run_ts: dt.datetime, every: str | None = None,
):
    """Append flagged transactions, enriched with the sender's owner, as they arrive.

    Accounts and customers are static tables joined to the stream; one row
    per transaction id is kept (the first delivery).
    """
    from ..plans import facts as FX
    from ..plans import staging as S

    as_of = run_ts.date()
    stg_acc = S.stg_accounts(accounts, as_of=as_of)
    stg_cust = S.stg_customers(customers, as_of=as_of)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fct = FX.fct_transactions(S.stage_transaction_rows(batch.filter(F.col("fraud_flag")), as_of=as_of, run_ts=run_ts),
                                  as_of=as_of, run_ts=run_ts)
        events = FX.fct_fraud_events(fct, stg_acc, stg_cust, as_of=as_of, run_ts=run_ts)
        events = events.withColumn("transaction_date", F.to_date("transaction_timestamp"))
        _append_new(events, sink, "transaction_key", "transaction_date")
        remove_staging(spark, f"{sink.rstrip('/')}.batch")

    return run_available(read_transaction_stream(spark, source), checkpoint, handle, every=every)


# Maintained day-partitioned aggregates ------------------------------------------------------

Aggregate = Callable[[DataFrame], DataFrame]


def maintain_aggregates(
    spark: SparkSession, source: str, store: str, checkpoint: str, aggregates: dict[str, tuple[str, Aggregate, int]],
    every: str | None = None,
):
    """Keep day-partitioned aggregate tables current from the transaction stream.

    ``aggregates`` maps a target folder to ``(day column, function, spill days)``.
    The function turns event-store rows into aggregate rows carrying the day
    column. ``spill days`` is for windows that start before midnight and end
    after it: a row of day ``d`` can then change aggregate days ``d - spill``
    to ``d``, and aggregate day ``D`` reads rows of days ``D`` to ``D + spill``.

    A stopped micro-batch runs again from the start. Its rows may be stored by
    then, so the days to refresh are those of the whole micro-batch, not only
    those of newly stored rows.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(EVENT_DAY, F.to_date("timestamp"))
        _append_new(rows, store, "id", EVENT_DAY)
        if not table_exists(spark, store):
            return
        events = read_table(spark, store)
        touched = [r[0] for r in rows.select(EVENT_DAY).distinct().collect()]  # dates only
        if not touched:
            return
        fresh = spark.createDataFrame([(day,) for day in touched], f"{EVENT_DAY} date")
        for target, (day_col, fn, spill) in aggregates.items():
            days = fresh.select(F.explode(F.sequence(F.date_sub(EVENT_DAY, spill), F.col(EVENT_DAY))).alias(day_col)).distinct()
            reach = days.select(F.explode(F.sequence(F.col(day_col), F.date_add(day_col, spill))).alias(EVENT_DAY)).distinct()
            source_rows = events.join(F.broadcast(reach), EVENT_DAY, "left_semi")
            recomputed = fn(source_rows).join(F.broadcast(days), day_col, "left_semi")
            staging = f"{target.rstrip('/')}.batch"
            write_table(recomputed, staging)
            refreshed = read_table(spark, staging)
            if table_exists(spark, target):
                (refreshed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy(day_col).parquet(target))
            else:
                write_table(refreshed, target, partition_by=day_col)
            remove_staging(spark, staging)
        remove_staging(spark, f"{store.rstrip('/')}.batch")

    return run_available(read_transaction_stream(spark, source), checkpoint, handle, every=every)


def aggregate_schema(spark: SparkSession, fn: Aggregate, day_col: str):
    """Stored schema of an aggregate table: its columns with the day column last."""
    from pyspark.sql import types as T

    fields = list(RAW_SCHEMAS["raw_transactions"].fields) + [T.StructField(EVENT_DAY, T.DateType(), True)]
    out = fn(spark.createDataFrame([], T.StructType(fields))).schema
    ordered = [f for f in out.fields if f.name != day_col] + [f for f in out.fields if f.name == day_col]
    return T.StructType(ordered)


def account_daily_activity(events: DataFrame) -> DataFrame:
    """Per sender and event-time day: transactions, volume and fraud count."""
    return events.groupBy("sender_account_id", F.col(EVENT_DAY).alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("transaction_amount").cast(MONEY)).cast("double").alias("volume"),
        F.count(F.when(F.col("fraud_flag"), F.lit(1))).alias("fraud_transactions"),
    )


def slice_latency_windows(events: DataFrame) -> DataFrame:
    """Hourly tumbling windows per network slice: count, mean and max latency, poor count."""
    w = F.window("timestamp", "1 hour")
    agg = events.groupBy(w.alias("w"), "network_slice_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.count(F.when(F.col("latency_ms") >= 200, F.lit(1))).alias("poor_count"),
    )
    return agg.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"), "network_slice_id", "transactions",
        "avg_latency_ms", "max_latency_ms", "poor_count",
        F.to_date(F.col("w.start")).alias("window_day"),
    )


def velocity_windows(events: DataFrame, min_transactions: int = 5) -> DataFrame:
    """Ten-minute windows sliding every minute per sender, kept when they hold
    at least ``min_transactions`` transactions.

    A transaction falls into ten windows. Transactions are therefore dealt out by
    sender and the day a window starts before they are repeated per window; those
    just after midnight go to both days. Senders with fewer transactions than
    that on a day have no such window and are left out first.
    """
    stamp = F.col("timestamp")
    minute = stamp - F.make_dt_interval(secs=F.expr("extract(SECOND FROM timestamp)"))
    starts = F.array(*[minute - F.expr(f"INTERVAL {k} MINUTES") for k in range(10)])
    days = F.array_distinct(F.array(F.to_date(stamp - F.expr("INTERVAL 10 MINUTES")), F.to_date(stamp)))
    dealt = events.select(
        "sender_account_id", "timestamp", "transaction_amount", F.explode(days).alias("window_day")
    ).repartition("sender_account_id", "window_day")
    sent = F.count(F.lit(1)).over(Window.partitionBy("sender_account_id", "window_day"))
    windows = dealt.withColumn("_sent", sent).filter(F.col("_sent") >= min_transactions).select(
        "sender_account_id", "window_day", "transaction_amount", F.explode(starts).alias("window_start")
    ).filter(F.to_date("window_start") == F.col("window_day"))
    return windows.groupBy("sender_account_id", "window_day", "window_start").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("transaction_amount").cast(MONEY)).cast("double").alias("volume"),
    ).filter(F.col("transactions") >= min_transactions).select(
        "sender_account_id", "window_start", "transactions", "volume", "window_day"
    )


# Maintained activity sessions ---------------------------------------------------------------

SESSION_DAY = "session_day"


def maintain_sessions(
    spark: SparkSession, source: str, store: str, sessions: str, checkpoint: str, gap_minutes: int = 30,
    every: str | None = None,
):
    """Keep per-account activity sessions current from the transaction stream.

    The sessions table is partitioned by the day a session starts. For each
    micro-batch only the accounts it touches are re-sessionized, and only
    over the span of their new rows widened to every stored session that
    could merge with them (one within the gap of the span). Stored sessions
    are maximal, so no other session can join. The day partitions that span
    covers are rewritten; everything else stays. The result equals
    sessionizing all rows at once, with late rows anywhere in the past.
    """
    from ..operators.sessions import sessionize
    from ..sources.store import clear_partitions

    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # As the micro-batch may run again after a stop, its whole span counts, stored rows included.
        fresh = batch.withColumn(EVENT_DAY, F.to_date("timestamp"))
        _append_new(fresh, store, "id", EVENT_DAY)
        if not table_exists(spark, store):
            return
        events = read_table(spark, store)
        spans = fresh.groupBy("sender_account_id").agg(F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi"))
        have_sessions = table_exists(spark, sessions)
        if have_sessions:
            stored = read_table(spark, sessions)
            near = stored.join(spans, "sender_account_id").filter(
                (F.col("session_end") >= F.col("_lo") - gap) & (F.col("session_start") <= F.col("_hi") + gap)
            ).select("sender_account_id", F.col("session_start").alias("_lo"), F.col("session_end").alias("_hi"))
            spans = spans.unionByName(near).groupBy("sender_account_id").agg(
                F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi")
            )
        staging_spans = f"{sessions.rstrip('/')}.spans"
        write_table(spans, staging_spans)
        spans = read_table(spark, staging_spans)
        days = spans.select(F.explode(F.sequence(F.to_date("_lo"), F.to_date("_hi"))).alias(SESSION_DAY)).distinct()
        rows = (
            events.join(F.broadcast(days.withColumnRenamed(SESSION_DAY, EVENT_DAY)), EVENT_DAY, "left_semi")
            .join(spans, "sender_account_id")
            .filter(F.col("timestamp").between(F.col("_lo"), F.col("_hi")))
            .drop("_lo", "_hi")
        )
        recomputed = sessionize(rows, gap_minutes=gap_minutes).withColumn(SESSION_DAY, F.to_date("session_start"))
        if have_sessions:
            kept = (
                read_table(spark, sessions)
                .join(F.broadcast(days), SESSION_DAY, "left_semi")
                .join(spans, "sender_account_id", "left")
                .filter(F.col("_lo").isNull() | ~F.col("session_start").between(F.col("_lo"), F.col("_hi")))
                .drop("_lo", "_hi")
            )
            rewrite = kept.unionByName(recomputed)
        else:
            rewrite = recomputed
        staging = f"{sessions.rstrip('/')}.batch"
        write_table(rewrite, staging)
        staged = read_table(spark, staging)
        if have_sessions:
            overwrite_partitions(staged.hint("rebalance", SESSION_DAY), sessions, SESSION_DAY)
            emptied = [r[0].isoformat() for r in days.join(staged.select(SESSION_DAY).distinct(), SESSION_DAY, "left_anti").collect()]
            clear_partitions(spark, sessions, read_table(spark, staging).schema, SESSION_DAY, emptied)
        else:
            write_table(staged, sessions, partition_by=SESSION_DAY)
        remove_staging(spark, staging)
        remove_staging(spark, staging_spans)
        remove_staging(spark, f"{store.rstrip('/')}.batch")

    return run_available(read_transaction_stream(spark, source), checkpoint, handle, every=every)
