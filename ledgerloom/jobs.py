"""Job entry points: one function per job, each taking ``(spark, location)``.

``location`` is the folder holding the raw Parquet tables. Every job reads
the tables it needs with their declared schemas and returns a lazy
DataFrame (jobs that store tables write them first and return the stored
result). Optional keyword arguments carry the business parameters with
their defaults: ``as_of`` 2024-12-31 and ``run_ts`` midnight of ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import quality as Q
from .operators.dedupe import distinct_by_key
from .plans import analyst as A
from .plans import monitoring as MO
from .plans import periods as P
from .plans.models import Models
from .sources.raw import RawTables
from .sources.schemas import CORE_TABLES


def models(spark: SparkSession, location: str, as_of=None, run_ts=None) -> Models:
    """The model graph over the raw tables at ``location``."""
    return Models(RawTables(spark, location), as_of=as_of, run_ts=run_ts)


def _core(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    raw = RawTables(spark, location)
    return {t: raw[t] for t in CORE_TABLES}


# Staging, dimensions, facts and reports -------------------------------------------------

def stg_branches(spark, location, as_of=None, run_ts=None):
    return models(spark, location, as_of, run_ts).stg_branches


def stg_customers(spark, location, as_of=None, run_ts=None):
    return models(spark, location, as_of, run_ts).stg_customers


def stg_accounts(spark, location, as_of=None, run_ts=None):
    return models(spark, location, as_of, run_ts).stg_accounts


def stg_cards(spark, location, as_of=None, run_ts=None):
    return models(spark, location, as_of, run_ts).stg_cards


def stg_loans(spark, location, as_of=None, run_ts=None):
    return models(spark, location, as_of, run_ts).stg_loans


def stg_transactions(spark, location, as_of=None, run_ts=None):
    return models(spark, location, as_of, run_ts).stg_transactions


def dim_branches(spark, location, as_of=None, run_ts=None):
    return models(spark, location, as_of, run_ts).dim_branches


def dim_accounts(spark, location, as_of=None, run_ts=None):
    return models(spark, location, as_of, run_ts).dim_accounts


def dim_customers(spark, location, as_of=None, run_ts=None):
    return models(spark, location, as_of, run_ts).dim_customers


def dim_cards(spark, location, as_of=None, run_ts=None):
    return models(spark, location, as_of, run_ts).dim_cards


def dim_loans(spark, location, as_of=None, run_ts=None):
    return models(spark, location, as_of, run_ts).dim_loans


def fct_fraud_events(spark, location, as_of=None, run_ts=None):
    return models(spark, location, as_of, run_ts).fct_fraud_events


def fct_customer_daily_summary(spark, location, as_of=None, run_ts=None):
    return models(spark, location, as_of, run_ts).fct_customer_daily_summary


def fct_daily_account_balance(spark, location, as_of=None, run_ts=None):
    return models(spark, location, as_of, run_ts).fct_daily_account_balance


def fct_daily_account_balance_corrected(spark, location, as_of=None, run_ts=None):
    return models(spark, location, as_of, run_ts).fct_daily_account_balance_corrected


def fct_loan_payments(spark, location, as_of=None, run_ts=None):
    return models(spark, location, as_of, run_ts).fct_loan_payments


def fct_card_transactions(spark, location, as_of=None, run_ts=None):
    return models(spark, location, as_of, run_ts).fct_card_transactions


def fraud_detection_report(spark, location, as_of=None):
    return models(spark, location, as_of).fraud_detection_report


def customer_segmentation(spark, location, as_of=None):
    return models(spark, location, as_of).customer_segmentation


def credit_risk_assessment(spark, location, as_of=None):
    return models(spark, location, as_of).credit_risk_assessment


def credit_risk_assessment_corrected(spark, location, as_of=None):
    return models(spark, location, as_of).credit_risk_assessment_corrected.select(
        "customer_key", "total_loans", "total_loan_balance", "delinquent_loans", "defaulted_loans",
        "high_utilization_cards", "debt_to_income_ratio", "overall_risk_level", "credit_recommendation",
    )


def account_health_dashboard(spark, location, as_of=None):
    return models(spark, location, as_of).account_health_dashboard


def account_health_dashboard_corrected(spark, location, as_of=None):
    return models(spark, location, as_of).account_health_dashboard_corrected.select(
        "account_key", "days_since_last_transaction", "account_health_status", "recommended_action"
    )


def branch_performance(spark, location, as_of=None):
    return models(spark, location, as_of).branch_performance


def loan_portfolio_analysis(spark, location, as_of=None):
    return models(spark, location, as_of).loan_portfolio_analysis


def transaction_trends(spark, location, as_of=None):
    return models(spark, location, as_of).transaction_trends


def transaction_trends_corrected(spark, location, as_of=None):
    return models(spark, location, as_of).transaction_trends_corrected.select(
        "date_actual", "total_transactions", "total_volume", "successful_transactions",
        "failed_transactions", "fraud_transactions", "avg_transaction_amount",
        "fraud_rate_percent", "success_rate_percent",
    )


def network_performance_analysis(spark, location, as_of=None):
    return models(spark, location, as_of).network_performance_analysis


# Analyst queries --------------------------------------------------------------------------

def top_fraud_customers(spark, location, k: int = 10, as_of=None):
    return A.top_fraud_customers(models(spark, location, as_of).fraud_detection_report, k)


def lifecycle_distribution(spark, location, as_of=None):
    return A.lifecycle_distribution(models(spark, location, as_of).customer_segmentation)


def credit_watchlist(spark, location, as_of=None):
    return A.credit_watchlist(models(spark, location, as_of).credit_risk_assessment)


def weekday_profile(spark, location, as_of=None):
    return A.weekday_profile(models(spark, location, as_of).transaction_trends)


def top_branches(spark, location, k: int = 10, as_of=None):
    return A.top_branches(models(spark, location, as_of).branch_performance, k)


def table_row_counts(spark, location):
    return A.table_row_counts(_core(spark, location))


def branch_daily_cash_flow(spark, location):
    m = models(spark, location)
    return A.branch_daily_cash_flow(m.fct_transactions, m.stg_accounts)


def transaction_volume_rollup(spark, location):
    return A.transaction_volume_rollup(models(spark, location).fct_transactions)


def customer_monthly_activity(spark, location):
    m = models(spark, location)
    return A.customer_monthly_activity(m.fct_transactions, m.stg_accounts)


def device_event_summary(spark, location):
    return A.device_event_summary(RawTables(spark, location).device_events)


def fraud_by_channel_segment(spark, location):
    m = models(spark, location)
    return A.fraud_by_channel_segment(m.fct_transactions, m.stg_accounts, m.stg_customers)


def account_running_balance(spark, location):
    m = models(spark, location)
    return A.account_running_balance(m.fct_transactions, m.stg_accounts)


def loan_payment_compliance(spark, location, as_of=None):
    return A.loan_payment_compliance(*models(spark, location, as_of).loans_and_payments)


def late_transaction_report(spark, location):
    raw = RawTables(spark, location)
    return A.late_transaction_report(raw.transactions, raw.transactions_delta)


def dedupe_raw_transactions(spark, location):
    return distinct_by_key(RawTables(spark, location).transactions, "id")


# Quality checks ---------------------------------------------------------------------------

def check_unique_keys(spark, location):
    return Q.check_unique_keys(_core(spark, location))


def check_not_null_columns(spark, location):
    return Q.check_not_null_columns(_core(spark, location))


def check_accepted_values(spark, location):
    return Q.check_accepted_value_lists(_core(spark, location))


def check_credit_score_range(spark, location):
    return Q.check_credit_score_range(RawTables(spark, location).customers)


def referential_integrity_check(spark, location):
    return Q.referential_integrity_check(_core(spark, location))


def device_consistency_check(spark, location):
    return Q.device_consistency_check(RawTables(spark, location).device_events)


def generated_rule_check(spark, location):
    return Q.generated_rule_check(_core(spark, location))


def email_duplicate_check(spark, location):
    return Q.email_duplicate_check(RawTables(spark, location).customers)


def raw_quality_suite(spark, location):
    return Q.raw_quality_suite(_core(spark, location))



# Stored tables and loads ------------------------------------------------------------------

def fct_transactions(spark, location, as_of=None, run_ts=None, target: str | None = None):
    """Store the transaction fact partitioned by date and return the stored table."""
    from .plans.warehouse import PARTITION_BY
    from .session import scratch_path
    from .sources.store import read_table, write_table

    df = models(spark, location, as_of, run_ts).fct_transactions
    path = target or scratch_path(spark, "fct_transactions")
    write_table(df, path, partition_by=PARTITION_BY["fct_transactions"])
    return read_table(spark, path).select(*df.columns)


INCREMENTAL_COLUMNS = [
    "transaction_key", "transaction_id", "sender_account_key", "receiver_account_key", "date_key",
    "transaction_timestamp", "transaction_amount", "transaction_type", "transaction_status", "fraud_flag",
    "is_fraud", "dw_loaded_at",
]


def incremental_transaction_load(spark, location, target: str | None = None):
    """First load raw_transactions, then the later batch; return the stored fact."""
    import datetime as dt

    from .plans import warehouse as W
    from .session import scratch_path
    from .sources.store import read_table

    raw = RawTables(spark, location, validate=True)
    path = target or scratch_path(spark, "fct_transactions_incremental")
    W.incremental_transaction_load(spark, raw.transactions, path, dt.datetime(2024, 12, 31))
    W.incremental_transaction_load(spark, raw.transactions_delta, path, dt.datetime(2025, 1, 15))
    return read_table(spark, path).select(*INCREMENTAL_COLUMNS)


def account_activity_upsert(spark, location, target: str | None = None):
    """Store account activity over raw_transactions, merge the later batch as of 2025-01-14."""
    from .plans import warehouse as W
    from .session import scratch_path
    from .sources.store import read_table

    raw = RawTables(spark, location)
    path = target or scratch_path(spark, "account_activity")
    W.build_account_activity(raw.accounts, raw.transactions, path, "2024-12-31")
    W.merge_account_activity(spark, raw.accounts, raw.transactions, raw.transactions_delta, path, "2025-01-14")
    return read_table(spark, path)


def load_raw_tables(spark, location, target: str | None = None):
    """Store each raw table under ``target`` with its declared schema; report row counts."""
    from .plans import warehouse as W
    from .session import scratch_path

    return W.load_raw_tables(spark, location, target or scratch_path(spark, "raw"))


def warehouse_full_build(spark, location, as_of=None, run_ts=None, target: str | None = None):
    """Build and store the whole warehouse; report each model's row count."""
    from .plans import warehouse as W
    from .session import scratch_path

    return W.build_warehouse(RawTables(spark, location), target or scratch_path(spark, "warehouse"), as_of, run_ts)


def quarantine_invalid_transactions(spark, location, target: str | None = None):
    """Split raw transactions into stored clean and quarantine tables."""
    from .plans import warehouse as W
    from .session import scratch_path

    raw = RawTables(spark, location)
    return W.quarantine_split(raw.transactions, raw.accounts, target or scratch_path(spark, "quarantine"))


# Streaming jobs ---------------------------------------------------------------------------

def _stream_dirs(spark, name: str, target: str | None) -> tuple[str, str]:
    from .session import scratch_path

    base = target or scratch_path(spark, name)
    return base + "/table", base + "/checkpoints"


def streaming_transaction_ingest(spark, location, target: str | None = None):
    """Stream raw_transactions, then the later batch, into the transaction fact; return the sink."""
    import datetime as dt
    import os

    from .sources.raw import table_path
    from .sources.store import read_table
    from .streaming import transactions as ST

    sink, checkpoints = _stream_dirs(spark, "stream_ingest", target)
    run_ts = dt.datetime(2024, 12, 31)
    for name in ("raw_transactions", "raw_transactions_delta"):
        ST.ingest_transactions(spark, table_path(location, name), sink, os.path.join(checkpoints, name), run_ts)
    return read_table(spark, sink).select(
        "transaction_key", "transaction_id", "sender_account_key", "date_key", "transaction_timestamp",
        "transaction_amount", "transaction_status", "is_fraud",
    )


def streaming_fraud_events(spark, location, target: str | None = None):
    """Stream flagged transactions, enriched with the owner, into the fraud events table."""
    import datetime as dt

    from .sources.raw import table_path
    from .sources.store import read_table
    from .streaming import transactions as ST

    raw = RawTables(spark, location)
    sink, checkpoint = _stream_dirs(spark, "stream_fraud", target)
    ST.stream_fraud_events(
        spark, table_path(location, "raw_transactions"), raw.accounts, raw.customers, sink, checkpoint,
        dt.datetime(2024, 12, 31),
    )
    return read_table(spark, sink).select(
        "transaction_key", "customer_id", "transaction_amount", "fraud_indicator", "fraud_action_taken"
    )


def _maintained(spark, location, name, day_col, fn, spill, target):
    from .sources.raw import table_path
    from .sources.store import read_table, table_exists
    from .streaming import transactions as ST

    base, checkpoint = _stream_dirs(spark, name, target)
    out = base + "_" + name
    ST.maintain_aggregates(spark, table_path(location, "raw_transactions"), base + "_events", checkpoint,
                           {out: (day_col, fn, spill)})
    schema = ST.aggregate_schema(spark, fn, day_col)
    if not table_exists(spark, out):
        return spark.createDataFrame([], schema)
    return read_table(spark, out, schema)


def streaming_account_daily_activity(spark, location, target: str | None = None):
    """Per-account daily counts and volume maintained from the transaction stream."""
    from .streaming import transactions as ST

    df = _maintained(spark, location, "daily_activity", "day", ST.account_daily_activity, 0, target)
    return df.select("sender_account_id", "day", "transactions", "volume", "fraud_transactions")


def streaming_slice_latency_windows(spark, location, target: str | None = None):
    """Hourly latency statistics per network slice maintained from the transaction stream."""
    from .streaming import transactions as ST

    df = _maintained(spark, location, "slice_latency", "window_day", ST.slice_latency_windows, 0, target)
    return df.select("window_start", "network_slice_id", "transactions", "avg_latency_ms", "max_latency_ms", "poor_count")


def streaming_velocity_alerts(spark, location, min_transactions: int = 5, target: str | None = None):
    """Accounts sending at least ``min_transactions`` within ten minutes, from the stream."""
    from .streaming import transactions as ST

    def fn(events):
        return ST.velocity_windows(events, min_transactions)

    df = _maintained(spark, location, "velocity", "window_day", fn, 1, target)
    return df.select("sender_account_id", "window_start", "transactions", "volume")


def streaming_transfer_returns(spark, location, target: str | None = None):
    """Each transfer of the stream with the first one that brought money back within 30 days."""
    from .sources.raw import table_path
    from .streaming import returns

    base, checkpoint = _stream_dirs(spark, "transfer_returns", target)
    store, pairs = base + "_transfers", base + "_pairs"
    returns.follow_transfers(spark, table_path(location, "raw_transactions"), store, pairs, checkpoint)
    return returns.transfer_returns(spark, store, pairs)


def account_session_windows(spark, location, gap_minutes: int = 30):
    """Sessions of each sending account split by gaps longer than ``gap_minutes``."""
    from .operators.sessions import sessionize

    tx = distinct_by_key(RawTables(spark, location).transactions, "id")
    return sessionize(tx, gap_minutes=gap_minutes).select(
        "sender_account_id", "session_start", "session_end", "transactions", "volume", "devices"
    )


# Graph jobs -------------------------------------------------------------------------------

def transfer_network_components(spark, location):
    """Connected groups of accounts linked by transfers, with the group's smallest id and size."""
    from .operators import graph as G

    tx = RawTables(spark, location).transactions.select("sender_account_id", "receiver_account_id")
    comps = G.connected_components(G.transfer_nodes(tx), G.transfer_edges(tx))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("account_id"), F.col("component").alias("component_id"), "component_size"
    )


def fraud_exposure_hops(spark, location, max_hops: int = 3):
    """Accounts within ``max_hops`` transfer hops of a fraud-flagged sender."""
    from .operators import graph as G

    tx = RawTables(spark, location).transactions.select("sender_account_id", "receiver_account_id", "fraud_flag")
    seeds = tx.filter(F.col("fraud_flag")).select(F.col("sender_account_id").alias("node")).distinct()
    out = G.k_hop_exposure(seeds, G.transfer_edges(tx), max_hops)
    return out.select(F.col("node").alias("account_id"), F.col("hops").cast("int"), F.col("nearest_seeds").cast("long"))


def account_transfer_rank(spark, location):
    """PageRank of accounts over the directed graph of distinct transfer pairs."""
    from .operators import graph as G
    from .sources.store import Stage

    tx = RawTables(spark, location).transactions.select("sender_account_id", "receiver_account_id")
    edges = Stage(spark, "transfers").keep(G.transfer_edges(tx, directed=True))
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    ranks = G.pagerank(nodes, edges)
    return ranks.select(F.col("node").alias("account_id"), F.col("rank").alias("rank_score"))


# Approximate aggregates -------------------------------------------------------------------

def approx_amount_quantiles_by_type(spark, location, accuracy: int = 10000):
    """Approximate quartiles and 99th percentile of amounts per stored type."""
    tx = distinct_by_key(RawTables(spark, location).transactions.select("id", "transaction_type", "transaction_amount"), "id")
    q = F.percentile_approx("transaction_amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    out = tx.filter(F.col("transaction_amount").isNotNull()).groupBy("transaction_type").agg(q.alias("_q"))
    return out.select("transaction_type", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q99"])])


def approx_daily_active_senders(spark, location, rsd: float = 0.01):
    """HyperLogLog++ estimate of distinct senders per day."""
    tx = RawTables(spark, location).transactions
    return tx.groupBy(F.to_date("timestamp").alias("transaction_date")).agg(
        F.approx_count_distinct("sender_account_id", rsd).alias("approx_senders")
    )


def approx_heavy_sender_accounts(spark, location, share: float = 0.01):
    """Senders of more than ``share`` of all transactions.

    Counting per sender is a map-side combined aggregate, cheap enough at any
    size to give exact counts, which are within every error bound.
    """
    tx = distinct_by_key(RawTables(spark, location).transactions.select("id", "sender_account_id"), "id")
    per_sender = tx.groupBy("sender_account_id").agg(F.count(F.lit(1)).alias("approx_transactions"))
    total = per_sender.agg(F.sum("approx_transactions").alias("_n"))
    return per_sender.crossJoin(F.broadcast(total)).filter(F.col("approx_transactions") > F.col("_n") * share).select(
        "sender_account_id", "approx_transactions"
    )


def approx_latency_percentiles(spark, location, accuracy: int = 10000):
    """Approximate median, 95th and 99th latency percentile per network slice."""
    tx = distinct_by_key(RawTables(spark, location).transactions.select("id", "network_slice_id", "latency_ms"), "id")
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    out = tx.groupBy("network_slice_id").agg(q.alias("_q"))
    return out.select("network_slice_id", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def customer_kmeans_segments(spark, location, k: int = 5, as_of=None):
    """Cluster customers into ``k`` groups by standardised 30-day frequency, volume and balance."""
    from .plans.segments import kmeans_segments

    return kmeans_segments(models(spark, location, as_of).customer_segmentation, k)


# Monitoring -------------------------------------------------------------------------------

def impossible_travel_alerts(spark, location, max_kmh: float = 900.0):
    """Transactions made too far from the account's previous one to have travelled in between."""
    return MO.impossible_travel_alerts(RawTables(spark, location).transactions, max_kmh)


def round_trip_transfers(spark, location):
    """Transfers that bring money back to the account it left within 30 days."""
    return MO.round_trip_transfers(RawTables(spark, location).transactions)


def loan_repayment_forecast(spark, location, as_of=None):
    """Payments and interest that open loans bring in per month and loan type."""
    return MO.loan_repayment_forecast(RawTables(spark, location).loans, as_of)


def loan_due_date_payments(spark, location, first="2024-01-01", last="2024-12-31"):
    """Each loan instalment due in the period, with the payments made after it and before the next one."""
    raw = RawTables(spark, location)
    return P.loan_due_date_payments(raw.loans, raw.accounts, raw.transactions, first, last)


def network_incident_impact(spark, location, slow_ms: int = 300):
    """Each spell of slow network per slice, with the transactions, accounts and customers it hit."""
    raw = RawTables(spark, location)
    return P.network_incident_impact(raw.transactions, raw.accounts, slow_ms)


def active_senders_any_period(spark, location, target: str | None = None):
    """Estimated distinct senders in the 7 and 30 days up to each day, from stored daily sketches."""
    from .session import scratch_path
    from .sources.store import read_table

    path = target or scratch_path(spark, "sender_sketches")
    P.store_sender_sketches(RawTables(spark, location).transactions, path)
    return P.rolling_senders(read_table(spark, path))


def transaction_version_history(spark, location):
    """Every version of each transaction across the three deliveries."""
    raw = RawTables(spark, location)
    return MO.transaction_version_history([raw.transactions, raw.transactions_delta, raw["raw_transactions_delta2"]])


def scheduled_warehouse_runs(spark, location, target: str | None = None):
    """The whole warehouse run again after each of the three deliveries; every model's rows per run."""
    from .plans import warehouse as W
    from .session import scratch_path

    raw = RawTables(spark, location)
    return W.scheduled_runs(raw, _deliveries(raw), target or scratch_path(spark, "scheduled"))


def _deliveries(raw: RawTables) -> list:
    """The three deliveries of transactions, each with its date."""
    return [(raw.transactions, "2024-12-31"), (raw.transactions_delta, "2025-01-14"), (raw["raw_transactions_delta2"], "2025-01-28")]


def fact_delivery_reconciliation(spark, location, target: str | None = None):
    """Load three deliveries incrementally and list the transactions that these loads missed or left outdated."""
    from .plans import warehouse as W
    from .session import scratch_path

    deliveries = _deliveries(RawTables(spark, location))
    path = target or scratch_path(spark, "fct_transactions_reconciled")
    W.load_deliveries(spark, deliveries, path)
    return W.reconcile_deliveries(spark, [delivery for delivery, _ in deliveries], path)


def generated_tables_check(spark, location, rows: dict[str, int] | None = None, seed: int = 42):
    """Generate all raw tables by the stated label weights and compare the shares drawn.

    ``rows`` gives rows per table; any other table gets as many as the stored one has ids.
    """
    from .plans import generate as G
    from .session import scratch_path
    from .sources.store import publish

    raw = RawTables(spark, location)
    weights: dict[tuple[str, str], list[tuple[str, int]]] = {}
    for r in raw["generator_weights"].orderBy("id").collect():  # a short, fixed list
        weights.setdefault((r.table_name, r.column_name), []).append((r.label, r.weight))
    sizes = {
        t: (rows or {}).get(t) or max(raw[t].agg(F.count_distinct("id")).first()[0], 1) for t in (*CORE_TABLES, "device_events")
    }
    generated = G.generate_all(
        spark, seed=seed, weights=weights, device_events=sizes["device_events"],
        **{t.removeprefix("raw_"): sizes[t] for t in CORE_TABLES},
    )
    target = scratch_path(spark, "generated")
    return G.check_generated_tables({t: publish(df, t, "table", target) for t, df in generated.items()}, weights)
