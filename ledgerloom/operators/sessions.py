"""Activity sessions: consecutive events of a key at most a gap apart.

A single window over each key's whole history would put a very active
account into one task. Sessionization here runs in two stages instead:

1. Events are split into (key, hour) buckets and sessionized inside each
   bucket with ``lag`` over a window partitioned by key and bucket. A bucket
   holds one hour of one key.
2. The bucket-local sessions of a key are stitched: a local session starts a
   new session when it begins more than the gap after the previous one
   ended. A key has at most a few local sessions per hour, so this window is
   bounded by the time span covered, not by the number of events.

Device sets are carried as small distinct arrays and merged at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import MONEY


def sessionize(
    events: DataFrame,
    key: str = "sender_account_id",
    ts: str = "timestamp",
    gap_minutes: int = 30,
    bucket: str = "hour",
) -> DataFrame:
    """One row per session: key, session_start, session_end, transactions, volume, devices."""
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    rows = events.select(
        key, ts, "id", "transaction_amount", "device_used", F.date_trunc(bucket, F.col(ts)).alias("_bucket")
    )
    local_w = Window.partitionBy(key, "_bucket").orderBy(ts, "id")
    prev = F.lag(ts).over(local_w)
    starts = rows.withColumn("_new", F.when(prev.isNull() | (F.col(ts) > prev + gap), 1).otherwise(0))
    numbered = starts.withColumn(
        "_local", F.sum("_new").over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    local = numbered.groupBy(key, "_bucket", "_local").agg(
        F.min(ts).alias("_start"),
        F.max(ts).alias("_end"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("transaction_amount").cast(MONEY)).alias("_vol"),
        F.collect_set("device_used").alias("_devices"),
    )
    stitch_w = Window.partitionBy(key).orderBy("_start", "_bucket", "_local")
    prev_end = F.max("_end").over(stitch_w.rowsBetween(Window.unboundedPreceding, -1))
    stitched = local.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("_start") > prev_end + gap), 1).otherwise(0)
    ).withColumn("_session", F.sum("_new").over(stitch_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return stitched.groupBy(key, "_session").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_n").alias("transactions"),
        F.sum("_vol").cast("double").alias("volume"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_devices")))).cast("long").alias("devices"),
    ).drop("_session")
