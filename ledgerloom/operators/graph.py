"""Graph jobs on the transfer network, as iterated DataFrame joins.

Nodes are accounts and edges come from transactions with a receiver. Each
iteration is a join of the current node state with the edge list plus an
aggregation, and its result is stored in the shared checkpoint
folder so lineage stays short and a lost executor only recomputes one
iteration. The driver only reads one number per iteration (how much
changed) to decide when to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..sources.store import Stage, in_buckets
from .joins import hot_keys, pair_join, salted_join, salts, with_salt

# Edges that one task joins with ranks.
BUCKET_EDGES = 1_000_000


def transfer_edges(transactions: DataFrame, directed: bool = False) -> DataFrame:
    """Distinct ``(src, dst)`` account pairs of transactions with a receiver other
    than the sender; both directions when undirected."""
    pairs = transactions.filter(
        F.col("receiver_account_id").isNotNull() & (F.col("receiver_account_id") != F.col("sender_account_id"))
    ).select(F.col("sender_account_id").alias("src"), F.col("receiver_account_id").alias("dst"))
    if not directed:
        pairs = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return pairs.distinct()


def transfer_nodes(transactions: DataFrame) -> DataFrame:
    """Every account appearing as sender or non-NULL receiver."""
    senders = transactions.select(F.col("sender_account_id").alias("node"))
    receivers = transactions.filter(F.col("receiver_account_id").isNotNull()).select(
        F.col("receiver_account_id").alias("node")
    )
    return senders.unionByName(receivers).filter(F.col("node").isNotNull()).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component`` where the component is the smallest node id reachable.

    Edges are rewritten until they form stars around each component's
    smallest node. The large-star step ties every larger neighbour of a node
    to the smallest one, the small-star step does so for the node and its
    smaller neighbours. Both keep components whole, and the rounds needed grow
    with the logarithm of the component's size. A node's smallest neighbour is
    a map-side combined minimum that is joined back, so adaptive execution can
    split the rows of a hub. The loop ends only when a round changes no edge.
    """
    stage = Stage(nodes.sparkSession, "components")
    links = stage.keep(
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other"))
        .distinct()
    )
    state = _edge_state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        smallest = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        larger = (
            both.join(smallest, "node")
            .filter((F.col("other") > F.col("node")) & (F.col("other") != F.col("m")))
            .select(F.col("other").alias("node"), F.col("m").alias("other"))
            .distinct()
        )
        smallest = larger.groupBy("node").agg(F.min("other").alias("m"))
        smaller = (
            larger.join(smallest, "node")
            .filter(F.col("other") != F.col("m"))
            .select(F.col("other").alias("node"), F.col("m").alias("other"))
        )
        links = stage.keep(smaller.unionByName(smallest.withColumnRenamed("m", "other")).distinct())
        before, state = state, _edge_state(links)
        if state == before:
            break
    return nodes.join(links, "node", "left").select("node", F.coalesce("other", "node").alias("component"))


def _edge_state(links: DataFrame) -> tuple:
    """Number of edges and a sum over their hashes: equal only for equal edge sets."""
    hashed = F.xxhash64("node", "other").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def k_hop_exposure(seeds: DataFrame, edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """Nodes within ``max_hops`` of any seed: ``node, hops, nearest_seeds``.

    Breadth-first by level. A node's nearest seeds are those of all its neighbours
    on the level before. A hub passes the same, possibly many, seeds to each of its
    neighbours, so seeds are held in groups that nodes share: a node takes the largest
    group among its neighbours and counts only the seeds of the others that this one
    lacks. It gets a group of its own only if there are such seeds and it has
    neighbours that no level has reached yet.
    """
    spark = seeds.sparkSession
    start = seeds.select("node").distinct()
    found, open_edges, latest = Stage(spark, "reached"), Stage(spark, "edges"), Stage(spark, "frontier")
    given_groups, additions, stored_groups = Stage(spark, "given"), Stage(spark, "additions"), Stage(spark, "groups")
    reached = found.keep(start.select("node", F.lit(0).alias("hops"), F.lit(1).cast("long").alias("nearest_seeds")))
    frontier = latest.keep(start.select("node", F.col("node").alias("group"), F.lit(1).cast("long").alias("size")))
    groups = stored_groups.keep(start.select(F.col("node").alias("group"), F.col("node").alias("seed")))
    ahead = edges.select(F.col("src").alias("node"), "dst")
    for hop in range(1, max_hops + 1):
        ahead = open_edges.keep(ahead.join(reached.select(F.col("node").alias("dst")), "dst", "left_anti").select("node", "dst"))
        if hop > 1:
            frontier, groups = _passed_on(level, added, groups, ahead, latest, stored_groups)
        given = given_groups.keep(
            salted_join(ahead, frontier, "node", "dst").select(F.col("dst").alias("node"), "group", "size").distinct()
        )
        largest = given.groupBy("node").agg(F.max(F.struct("size", "group")).alias("_most")).select(
            "node", F.col("_most.group").alias("largest"), F.col("_most.size").alias("_size")
        )
        others = given.join(largest, "node").filter(F.col("group") != F.col("largest")).select("node", "group", "largest")
        added = additions.keep(
            pair_join(others, groups, "group", "node").select("node", "largest", "seed").distinct()
            .join(groups.select(F.col("group").alias("largest"), "seed"), ["largest", "seed"], "left_anti")
            .select("node", "seed")
        )
        counts = added.groupBy("node").agg(F.count(F.lit(1)).alias("_added"))
        extra = F.coalesce("_added", F.lit(0))
        level = largest.join(counts, "node", "left").select(
            "node", "largest", (extra > 0).alias("has_more"), (F.col("_size") + extra).alias("size")
        )
        reached = found.keep(
            reached.unionByName(level.select("node", F.lit(hop).alias("hops"), F.col("size").alias("nearest_seeds")))
        )
    return reached


def _passed_on(
    level: DataFrame, added: DataFrame, groups: DataFrame, ahead: DataFrame, latest: Stage, stored_groups: Stage
) -> tuple[DataFrame, DataFrame]:
    """The nodes of ``level`` that still have neighbours to reach, with their groups of seeds."""
    onward = level.join(ahead.select("node"), "node", "left_semi")
    group = F.when(F.col("has_more"), F.col("node")).otherwise(F.col("largest")).alias("group")
    frontier = latest.keep(onward.select("node", group, "size", "largest", "has_more"))
    own = frontier.filter("has_more").select("node", F.col("largest").alias("group"))
    grown = pair_join(own, groups, "group", "node").select(F.col("node").alias("group"), "seed").unionByName(
        added.join(own, "node", "left_semi").select(F.col("node").alias("group"), "seed")
    )
    shared = groups.join(frontier.filter("not has_more").select("group"), "group", "left_semi")
    return frontier.select("node", "group", "size"), stored_groups.keep(shared.unionByName(grown))


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iterations: int = 500
) -> DataFrame:
    """``node, rank`` by PageRank with uniform teleport; dangling nodes spread
    their rank uniformly. Iterates until the largest change is below ``tol`` and
    raises an error if ``max_iterations`` rounds don't suffice.

    A node passes the same share of its rank along each of its edges. The edges are
    stored in buckets by source once, so a round shuffles only the ranks and what
    each target receives, summed up per bucket before. The edges of a hub are spread
    over several buckets.
    """
    spark = nodes.sparkSession
    out = Stage(spark, "out-degrees").keep(edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg")))
    hubs = Stage(spark, "hubs").keep(hot_keys(edges, "src"))
    n_edges = out.agg(F.coalesce(F.sum("deg"), F.lit(0))).first()[0]
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_edges // BUCKET_EDGES)
    latest = Stage(spark, "ranks")
    sources = out.join(F.broadcast(hubs), "src", "left").select(
        F.col("src").alias("node"), (F.lit(1.0) / F.col("deg")).alias("part"), F.col("_buckets").alias("buckets")
    )
    ranks = latest.keep(nodes.join(sources, "node", "left").select("node", "part", "buckets", F.lit(1.0).alias("rank")))
    n = ranks.count()
    if n == 0:
        return ranks.select("node", "rank")
    ranks = ranks.withColumn("rank", F.lit(1.0 / n))
    salted = with_salt(edges.select("src", "dst"), F.broadcast(hubs), "src", "dst")
    with in_buckets(salted, "edges", ["src", "_salt"], buckets) as links:
        for _ in range(max_iterations):
            dangling = ranks.filter(F.col("part").isNull()).agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("dm"))
            shares = ranks.filter(F.col("part").isNotNull()).select(
                F.col("node").alias("src"), (F.col("rank") * F.col("part")).alias("share"),
                F.explode(salts(F.col("buckets"))).alias("_salt"),
            )
            received = links.join(shares, ["src", "_salt"]).groupBy(F.col("dst").alias("node")).agg(F.sum("share").alias("c"))
            rank = F.lit((1.0 - damping) / n) + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.col("dm") / n)
            change = Observation()
            # Each round reads the previous ranks three times, so the plan would
            # grow geometrically without a cut; every round is stored.
            ranks = latest.keep(
                ranks.withColumnRenamed("rank", "old").join(received, "node", "left").crossJoin(F.broadcast(dangling))
                .withColumn("rank", rank)
                .observe(change, F.max(F.abs(F.col("rank") - F.col("old"))).alias("delta"))
                .select("node", "part", "buckets", "rank")
            )
            delta = change.get["delta"]
            if delta is None or delta < tol:
                break
        else:
            raise RuntimeError(f"ranks still change by {delta} after {max_iterations} rounds")
    return ranks.select("node", "rank")
