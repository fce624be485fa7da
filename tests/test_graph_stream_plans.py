"""Graph jobs against brute force, approximate jobs against exact answers,
streaming restarts, and physical-plan properties.

Small graphs and rows below are made up for the tests.
"""

from __future__ import annotations

import collections
import datetime as dt
import os
import re

import duckdb
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.operators import graph as G
from ledgerloom.operators.sessions import sessionize
from ledgerloom.sources.schemas import RAW_SCHEMAS
from ledgerloom.sources.store import read_table
from ledgerloom.streaming import transactions as ST


def _tx(spark, pairs):
    rows = [(s, r, f) for s, r, f in pairs]
    return spark.createDataFrame(rows, "sender_account_id long, receiver_account_id long, fraud_flag boolean")


def test_components_on_chain_and_islands(spark):
    # A long chain 10-11-...-30 needs many label hops; 50 only pays cash.
    pairs = [(i, i + 1, False) for i in range(10, 30)] + [(40, 41, False), (41, 40, False), (50, None, False), (7, 7, False)]
    tx = _tx(spark, pairs)
    comps = {r.node: r.component for r in G.connected_components(G.transfer_nodes(tx), G.transfer_edges(tx)).collect()}
    assert all(comps[i] == 10 for i in range(10, 31))
    assert comps[40] == comps[41] == 40 and comps[50] == 50 and comps[7] == 7


def test_hops_count_nearest_seeds(spark):
    # Seeds 1 and 5 are both two hops from 3; 4 is one hop from 5.
    pairs = [(1, 2, True), (2, 3, False), (3, 4, False), (4, 5, False), (5, 99, True), (6, 7, False)]
    tx = _tx(spark, pairs)
    seeds = tx.filter("fraud_flag").select(F.col("sender_account_id").alias("node")).distinct()
    got = {r.node: (r.hops, r.nearest_seeds) for r in G.k_hop_exposure(seeds, G.transfer_edges(tx), 3).collect()}
    assert got[1] == (0, 1) and got[2] == (1, 1) and got[3] == (2, 2) and got[4] == (1, 1)
    assert 6 not in got and got[99] == (1, 1)


def test_hops_share_the_seeds_of_a_hub(spark, monkeypatch):
    # Hub 500 has 40 seeds and 60 further neighbours, some of which also hear from 501 and lead on.
    from ledgerloom.sources.store import Stage

    pairs = [(i, 500, True) for i in range(40)] + [(i, 501, True) for i in range(35, 45)]
    pairs += [(500, 600 + i, False) for i in range(60)] + [(501, 600 + i, False) for i in range(0, 60, 3)]
    pairs += [(600 + i, 700 + i // 2, False) for i in range(60)] + [(700, 800, False)]
    stored, keep = [], Stage.keep

    def counted(self, df):
        out = keep(self, df)
        stored.append(out.count())
        return out

    monkeypatch.setattr(Stage, "keep", counted)
    tx = _tx(spark, pairs)
    seeds = tx.filter("fraud_flag").select(F.col("sender_account_id").alias("node")).distinct()
    got = {r.node: (r.hops, r.nearest_seeds) for r in G.k_hop_exposure(seeds, G.transfer_edges(tx), 3).collect()}
    links = collections.defaultdict(set)
    for a, b, _ in pairs:
        links[a].add(b)
        links[b].add(a)
    level = {i: {i} for i in range(45)}
    expected = {n: (0, 1) for n in level}
    for hop in (1, 2, 3):
        nearest = collections.defaultdict(set)
        for node, found in level.items():
            for other in links[node] - expected.keys():
                nearest[other] |= found
        level = nearest
        expected |= {n: (hop, len(found)) for n, found in level.items()}
    assert got == expected
    # Listing the hub's seeds for each of its neighbours would take over 2,400 rows.
    assert max(stored) < 1500


def test_pagerank_sums_to_one_and_matches_power_iteration(spark):
    pairs = [(1, 2, False), (2, 3, False), (3, 1, False), (3, 4, False)]
    tx = _tx(spark, pairs)
    edges = G.transfer_edges(tx, directed=True)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    got = {r.node: r.rank for r in G.pagerank(nodes, edges).collect()}
    out = {1: [2], 2: [3], 3: [1, 4], 4: []}
    r = {n: 0.25 for n in out}
    for _ in range(500):
        dm = sum(r[n] for n in out if not out[n])
        new = {n: 0.15 / 4 + 0.85 * dm / 4 for n in out}
        for n, ts in out.items():
            for t in ts:
                new[t] += 0.85 * r[n] / len(ts)
        r = new
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[n] - r[n]) / r[n] < 1e-7 for n in out)


def test_rounds_of_pagerank_leave_the_edges_in_their_buckets(spark, monkeypatch):
    plans, keep = [], G.Stage.keep

    def noted(stage, df):
        if stage.name == "ranks":
            plans.append(_plan(df))
        return keep(stage, df)

    monkeypatch.setattr(G.Stage, "keep", noted)
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "src long, dst long")
    nodes = spark.createDataFrame([(1,), (2,), (3,), (4,)], "node long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for ranks too large to be sent to every task
    try:
        G.pagerank(nodes, edges)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) > 2 and all("Bucketed: true" in plan for plan in plans[1:])


def test_approximate_jobs_within_bounds(spark, small):
    con = duckdb.connect()
    path = os.path.join(small, "raw_transactions.parquet")
    exact_days = dict(con.execute(
        f"SELECT CAST(timestamp AS DATE), count(DISTINCT sender_account_id) FROM '{path}' GROUP BY 1").fetchall())
    for r in jobs.approx_daily_active_senders(spark, small).collect():
        assert abs(r.approx_senders - exact_days[r.transaction_date]) <= 0.15 * exact_days[r.transaction_date]
    amounts = collections.defaultdict(list)
    for t, a in con.execute(
        f"SELECT transaction_type, transaction_amount FROM (SELECT DISTINCT * FROM '{path}') "
        "WHERE transaction_amount IS NOT NULL"
    ).fetchall():
        amounts[t].append(a)
    for r in jobs.approx_amount_quantiles_by_type(spark, small).collect():
        values = sorted(amounts[r.transaction_type])
        n = len(values)
        for q, v in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)]:
            assert v in values
            ranks = [i for i, x in enumerate(values) if x == v]
            target = q * n
            assert min(abs(i - target) for i in ranks) <= 0.01 * n + 1
    heavy = {r.sender_account_id for r in jobs.approx_heavy_sender_accounts(spark, small).collect()}
    counts = dict(con.execute(f"SELECT sender_account_id, count(*) FROM (SELECT DISTINCT * FROM '{path}') GROUP BY 1").fetchall())
    total = sum(counts.values())
    assert {k for k, c in counts.items() if c > 0.01 * total} <= heavy
    assert all(counts[k] >= 0.005 * total for k in heavy)


def test_sessions_split_on_gaps(spark):
    schema = RAW_SCHEMAS["raw_transactions"]
    names = [f.name for f in schema.fields]

    def row(i, sender, when, device):
        d = dict(id=i, sender_account_id=sender, timestamp=dt.datetime.fromisoformat(when), transaction_amount=1.0,
                 device_used=device)
        return tuple(d.get(n) for n in names)

    # Account 1: 23:50 and 00:15 join across midnight and hour buckets; 01:00 starts anew.
    tx = spark.createDataFrame([
        row(1, 1, "2024-03-01 23:50:00", "ATM"), row(2, 1, "2024-03-02 00:15:00", "POS Terminal"),
        row(3, 1, "2024-03-02 00:45:00", "ATM"), row(4, 1, "2024-03-02 01:16:00", "ATM"),
        row(5, 2, "2024-03-02 00:00:00", "ATM"),
    ], schema)
    got = sorted((r.sender_account_id, r.session_start.isoformat(), r.transactions, r.devices)
                 for r in sessionize(tx).collect())
    assert got == [(1, "2024-03-01T23:50:00", 3, 2), (1, "2024-03-02T01:16:00", 1, 1), (2, "2024-03-02T00:00:00", 1, 1)]


def test_streaming_ingest_restarts_without_duplicates(spark, small, scratch):
    sink, ck = scratch + "/sink", scratch + "/ck"
    source = os.path.join(small, "raw_transactions.parquet")
    run_ts = dt.datetime(2024, 12, 31)
    ST.ingest_transactions(spark, source, sink, ck, run_ts)
    first = read_table(spark, sink).count()
    ST.ingest_transactions(spark, source, sink, ck, run_ts)          # restart: nothing new
    ST.ingest_transactions(spark, source, sink, scratch + "/ck2", run_ts)  # replay from scratch: all dropped
    stored = read_table(spark, sink)
    assert stored.count() == first == stored.select("transaction_key").distinct().count()
    ids = spark.read.parquet(source).select("id").distinct().count()
    assert first == ids


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune(spark, small):
    for name in ["fraud_detection_report", "fct_customer_daily_summary", "credit_risk_assessment", "transaction_trends"]:
        plan = _plan(getattr(jobs, name)(spark, small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = _plan(jobs.network_performance_analysis(spark, small))
    assert "pin_code" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_daily_balance_never_shuffles_the_grid(spark, small):
    plan = _plan(jobs.fct_daily_account_balance(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" in plan


def test_daily_balance_expands_accounts_where_their_days_were_joined(spark, small):
    plan = _plan(jobs.fct_daily_account_balance_corrected(spark, small))
    expanded = plan[plan.index("BroadcastNestedLoopJoin"):]
    assert "Exchange" not in expanded[:expanded.index("LeftOuter")]


def test_daily_balance_shuffles_transactions_once_for_repeats_and_daily_sums(spark, small):
    plan = _plan(jobs.fct_daily_account_balance(spark, small))
    dealt = re.findall(r"Exchange hashpartitioning\((?:id|transaction_pk|sender_account_\w+)#.*", plan)
    assert len(dealt) == 1 and "transaction_date" in dealt[0]


def test_kmeans_is_a_local_optimum(spark, small):
    import numpy as np

    seg = {r.customer_key: (r.last_30d_transactions, r.last_30d_volume, r.total_balance_across_accounts)
           for r in jobs.customer_segmentation(spark, small).collect()}
    got = {r.customer_key: r.cluster for r in jobs.customer_kmeans_segments(spark, small).collect()}
    keys = sorted(seg)
    x = np.array([seg[k] for k in keys], float)
    sd = x.std(0)
    z = np.where(sd > 0, (x - x.mean(0)) / np.where(sd > 0, sd, 1), 0)
    lab = np.array([got[k] for k in keys])
    used = sorted(set(lab))
    cents = {c: z[lab == c].mean(0) for c in used}
    dist = np.stack([((z - cents[c]) ** 2).sum(1) for c in used], 1)
    assert (np.array(used)[dist.argmin(1)] == lab).all()


def test_salted_join_equals_plain_join(spark):
    from ledgerloom.operators.joins import hot_keys, salted_join

    # Key 1 holds most rows; key 3 has no partner; one key is NULL.
    large = spark.createDataFrame(
        [(i, 1 if i < 80 else (2 if i < 95 else 3)) for i in range(100)] + [(100, None)], "row long, k long"
    )
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (4, "d")], "k long, v string")
    assert [r.k for r in hot_keys(large, "k", 50).collect()] == [1]
    for how in ("inner", "left"):
        plain = sorted(tuple(r) for r in large.join(small, "k", how).select("row", "k", "v").collect())
        salted = sorted(tuple(r) for r in salted_join(large, small, "k", "row", how, task_rows=10)
                        .select("row", "k", "v").collect())
        assert plain == salted, how


def test_pair_join_spreads_pairs_and_equals_plain_join(spark):
    from ledgerloom.operators.joins import pair_join

    # Key 1 makes most pairs, from few rows; key 3 has no partner; one key is NULL, one partner comes twice.
    rows = spark.createDataFrame([(i, 1 if i < 80 else (2 if i < 95 else 3)) for i in range(100)] + [(100, None)], "row long, k long")
    partners = spark.createDataFrame([(1, f"v{i}") for i in range(50)] + [(2, "c"), (2, "c"), (4, "d"), (None, "e")], "k long, v string")
    plain = sorted(tuple(r) for r in rows.join(partners, "k").select("row", "k", "v").collect())
    paired = pair_join(rows, partners, "k", "row", task_pairs=100, list_size=7)
    assert sorted(tuple(r) for r in paired.select("row", "k", "v").collect()) == plain
    sizes = [r["count"] for r in paired.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 10 and max(sizes) < len(plain) / 4


def test_pair_join_holds_one_list_of_partners_at_a_time(spark):
    from ledgerloom.operators.joins import pair_join

    rows = spark.range(200).select(F.col("id").alias("row"), F.lit(1).alias("k"))
    partners = spark.range(40).select(F.lit(1).alias("k"), F.col("id").alias("partner"))
    paired = pair_join(rows, partners, "k", "row", list_size=10)
    assert paired.distinct().count() == paired.count() == 200 * 40
    plan = paired._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    # A merge join holds all pairs of the left row it is at: a row of the large side, with one of the lists.
    assert "row#" in plan.left().output().mkString() and "_list#" in plan.right().output().mkString()
    assert "_part#" in plan.condition().toString()


def test_monthly_activity_takes_more_tasks_for_more_accounts(spark, monkeypatch):
    from ledgerloom.plans import analyst

    monkeypatch.setattr(analyst, "SENDERS_PER_TASK", 1)
    day = dt.date(2024, 3, 5)
    fct = spark.createDataFrame(
        [(k, day, 10.0, "Completed" if k < 9 else "Failed", 0) for k in range(30)] + [(0, dt.date(2024, 4, 1), 5.0, "Failed", 1)],
        "sender_account_key long, transaction_date date, transaction_amount double, transaction_status string, is_fraud int",
    )
    # Account 0 is listed twice, so its amounts count twice, but it is one account.
    accounts = spark.createDataFrame([(k, 7) for k in range(29)] + [(0, 7)], "account_pk long, customer_id long")
    activity = analyst.customer_monthly_activity(fct, accounts)
    assert re.search(r"hashpartitioning\(sender_account_key#\d+L, month#\d+, 30\)", _plan(activity))
    assert [tuple(r)[2:] for r in activity.orderBy("month").collect()] == [(30, 300.0, 100.0, 0, 29, 1), (2, 10.0, 0.0, 2, 1, 2)]


def test_thirty_day_window_reaches_the_scan(spark, small):
    plan = _plan(jobs.branch_performance(spark, small))
    assert "GreaterThanOrEqual(timestamp" in plan


def test_streamed_sessions_equal_batch_sessions(spark, small, scratch):
    from ledgerloom.operators.dedupe import distinct_by_key

    base = os.path.join(small, "raw_transactions.parquet")
    delta = os.path.join(small, "raw_transactions_delta.parquet")
    store, sessions = scratch + "/events", scratch + "/sessions"
    ST.maintain_sessions(spark, base, store, sessions, scratch + "/ck1")
    ST.maintain_sessions(spark, delta, store, sessions, scratch + "/ck2")  # later batch with late rows
    streamed = sorted(tuple(r) for r in read_table(spark, sessions).select(
        "sender_account_id", "session_start", "session_end", "transactions", "volume", "devices").collect())
    first = distinct_by_key(spark.read.parquet(base), "id")
    later = distinct_by_key(spark.read.parquet(delta), "id").join(first.select("id"), "id", "left_anti")
    batch = sorted(tuple(r) for r in sessionize(first.unionByName(later)).select(
        "sender_account_id", "session_start", "session_end", "transactions", "volume", "devices").collect())
    assert streamed == batch
