"""Hash trees over a corpus, and checking documents against them.

The documents of each source are the leaves of a tree in which every three
neighbours share a parent; the sources' roots are the leaves of one more tree.
Each stored row is a node three levels above others and holds all hashes under
it, level by level. Checking a document is a recursive query that climbs from
row to row, appends the hashes beside its path to the proof and folds its own
hash with them up to the root.

Millions of climbs end at the same few nodes. So documents are dealt to blocks
of ``BLOCK`` neighbours, and a node over several blocks has a row for each: no
row meets more than ``BLOCK`` climbs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.store import Stage, read_table, write_table

FANOUT = 3
SPAN = FANOUT**3  # nodes under a stored row, on the level where a climb meets it
BLOCK = SPAN**2
RUN = 32 * FANOUT  # bytes of the hashes that share a parent
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

# First to last block under a row; ``last`` is the source's last block.
BLOCKS_UNDER = f"""
    CASE WHEN hop = 1 THEN array(node DIV {SPAN})
         ELSE sequence(node * CAST(pow({SPAN}, hop - 2) AS BIGINT),
                       least(last, (node + 1) * CAST(pow({SPAN}, hop - 2) AS BIGINT) - 1)) END
"""

# ``at`` is the climb's place among the hashes of a level, ``beside`` the hashes passed.
BEFORE = f"substring(hashes, 32 * (done.at - done.at % {FANOUT}) + 1, 32 * (done.at % {FANOUT}))"
AFTER = f"substring(hashes, 32 * done.at + 33, 32 * ({FANOUT - 1} - done.at % {FANOUT}))"
CLIMB = f"""
WITH RECURSIVE climb (tree, block, start, hop, node, folded, beside) AS (
    SELECT tree, start DIV {BLOCK}, start, 0, start, folded, CAST('' AS BINARY) FROM {{leaves}}
    UNION ALL
    SELECT tree, block, start, hop, node, passed.folded, passed.beside
    FROM (
        SELECT c.tree, c.block, c.start, p.hop, p.node, aggregate(
            p.levels,
            named_struct('at', CAST(coalesce(p.own, c.node % {SPAN}) AS INT), 'folded', c.folded, 'beside', CAST('' AS BINARY)),
            (done, hashes) -> named_struct(
                'at', CAST(done.at DIV {FANOUT} AS INT),
                'folded', unhex(sha2(lower(hex(concat({BEFORE}, done.folded, {AFTER}))), 256)),
                'beside', concat(done.beside, {BEFORE}, {AFTER})
            )
        ) AS passed
        FROM climb c JOIN {{parents}} p
          ON p.tree = c.tree AND p.block = c.block AND p.hop = c.hop + 1 AND p.node = c.node DIV {SPAN}
    )
)
SELECT tree, start, hop, folded, beside FROM climb
"""


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def as_hex(hashes: Column) -> Column:
    return F.lower(F.hex(hashes))


def leaf_hash(**changed: Column) -> Column:
    """Hash of a document's fields, each with its length in bytes before it;
    ``changed`` gives another value of a field."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    told = [F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values]
    return digest(F.concat(*[F.coalesce(v, F.lit("-")) for v in told]))


def _numbered(rows: DataFrame, group: str, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` stored with a column ``place``, and ``group, shard, shift, size``.

    Within a group and a shard (``place`` over 2^33), ``place + shift`` numbers
    the rows in ``order`` from 0 over the whole group. All rows are sorted at
    once by ranges, so that a large group is spread over many tasks.
    """
    path = scratch_path(rows.sparkSession, "numbered")
    ranked = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    write_table(ranked.withColumn("place", F.monotonically_increasing_id()), path)
    stored = read_table(rows.sparkSession, path)
    parts = stored.groupBy(group, F.shiftright("place", 33).alias("shard")).agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n")
    )
    before = Window.partitionBy(group).orderBy("shard")  # one row per shard
    shift = F.sum("n").over(before) - F.col("n") - F.col("first")
    size = F.sum("n").over(Window.partitionBy(group))
    return stored, parts.select(group, "shard", shift.alias("shift"), size.alias("size"))


def _above(hashes: str) -> Column:
    """The hashes of the level above those in column ``hashes``."""
    runs = F.sequence(F.lit(0), F.expr(f"CAST((octet_length({hashes}) - 1) DIV {RUN} AS INT)"))
    return F.aggregate(runs, F.lit(b""), lambda done, k: F.concat(done, digest(as_hex(F.substring(hashes, k * RUN + 1, F.lit(RUN))))))


def _grow(nodes: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The rows above ``tree, node, hash, size``, where ``size`` counts the tree's nodes,
    as ``tree, hop, node, levels``; and ``tree, depth, hash`` of each root, in hops."""
    spark, path, hop = nodes.sparkSession, scratch_path(nodes.sparkSession, name), 0
    schema = "tree long, node long, levels array<binary>, hash binary, size long, hop int"
    nodes = nodes.select("tree", "node", "hash", "size")
    while True:
        hop += 1
        under = F.array_sort(F.collect_list(F.struct("node", "hash")))
        rows = nodes.groupBy("tree", F.expr(f"node DIV {SPAN}").alias("node"), "size").agg(under.alias("under"))
        rows = rows.withColumn("level0", F.aggregate("under", F.lit(b""), lambda done, child: F.concat(done, child["hash"])))
        for k in range(3):
            rows = rows.withColumn(f"level{k + 1}", _above(f"level{k}"))
        # A tree ends at the level where it has one node.
        levels = sum((F.col("size") > FANOUT**k).cast("int") for k in range(3))
        every = F.array(*[f"level{k}" for k in range(4)])
        rows = rows.select("tree", "node", F.slice(every, F.lit(1), levels).alias("levels"), F.get(every, levels).alias("hash"), "size")
        write_table(rows, f"{path}/hop={hop}")
        built = spark.read.schema(schema).parquet(path)
        latest = built.filter((F.col("hop") == hop) & (F.col("size") > 1))
        if latest.isEmpty():
            roots = built.filter("size = 1").select("tree", (F.col("hop") - 1).alias("depth"), "hash")
            return built.filter("size > 1").select("tree", "hop", "node", "levels"), roots
        nodes = latest.select("tree", "node", "hash", F.expr(f"(size + {SPAN - 1}) DIV {SPAN}").alias("size"))


def verify_documents(documents: DataFrame, received: str = "text") -> DataFrame:
    """Build the tree of ``documents`` and check each text as ``received``.

    ``received`` names the column with the text to check; all other fields and
    the tree come from the documents themselves. Returns, per row, ``doc_id,
    leaf, subroot, root, proof, folded_root, verified``: hashes in lower-case
    hex, with ``proof`` the hashes beside the path from the leaf to the root,
    level by level and from left to right, as 32 bytes each.

    Leaves of a source stand in the order of ``doc_id``, NULL first; rows that
    repeat one are ordered by their hash. Documents without a source form the
    first source. No documents give no rows.
    """
    spark = documents.sparkSession
    # Sorts like the source itself, with NULL before the empty text.
    source = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    hashed = documents.select(
        source.alias("name"), F.col("doc_id").cast("long").alias("doc_id"), leaf_hash().alias("leaf"),
        leaf_hash(text=F.col(received)).alias("folded"),
    )
    stored, shards = _numbered(hashed, "name", ["doc_id", "leaf"])

    names = shards.groupBy("name").agg(F.max("size").alias("size")).withColumn("all", F.lit(0))
    listed, places = _numbered(names, "all", ["name"])
    trees = listed.join(places.withColumnRenamed("size", "trees"), F.shiftright("place", 33) == F.col("shard")).select(
        "name", (F.col("place") + F.col("shift")).alias("tree"), "trees"
    )
    leaves = Stage(spark, "leaves").keep(
        stored.withColumn("shard", F.shiftright("place", 33)).join(shards.join(trees, "name"), ["name", "shard"]).select(
            "tree", (F.col("place") + F.col("shift")).alias("start"), "size", "trees", "doc_id", "leaf", "folded"
        )
    )

    parents, subroots = _grow(leaves.select("tree", F.col("start").alias("node"), F.col("leaf").alias("hash"), "size"), "source-levels")
    sizes = leaves.groupBy("tree").agg(F.max("size").alias("size"), F.max("trees").alias("trees"))
    subroots = subroots.join(sizes, "tree")
    tops, root = _grow(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("node"), "hash", F.col("trees").alias("size")), "top-levels")
    sources = subroots.select("tree", "depth", F.col("hash").alias("subroot"), F.expr(f"(size - 1) DIV {BLOCK}").alias("last"))
    sources = sources.crossJoin(F.broadcast(root.select(F.col("hash").alias("root"), F.col("depth").alias("above"))))  # one row
    sources = Stage(spark, "sources").keep(sources)

    # A row for each block under a node: first the nodes within a source, then those over all of it.
    inner = parents.join(sources.select("tree", "last"), "tree").select(
        "tree", F.explode(F.expr(BLOCKS_UNDER)).alias("block"), "hop", "node", "levels", F.lit(None).cast("long").alias("own")
    )
    over = (
        sources.withColumn("step", F.explode(F.expr("filter(sequence(0, above), step -> step > 0)")))
        .withColumn("own", F.expr(f"tree DIV CAST(pow({SPAN}, step - 1) AS BIGINT)"))
        .withColumn("top", F.expr(f"own DIV {SPAN}"))
        .join(tops.select(F.col("hop").alias("step"), F.col("node").alias("top"), "levels"), ["step", "top"])
    )
    over = over.select(
        "tree", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("block"), (F.col("depth") + F.col("step")).alias("hop"),
        F.lit(0).cast("long").alias("node"), "levels", (F.col("own") % SPAN).alias("own"),
    )
    placed = Stage(spark, "parents").keep(inner.unionByName(over))

    limit = spark.conf.get(ROW_LIMIT, None)
    spark.conf.set(ROW_LIMIT, "-1")  # every document climbs
    try:
        climbs = spark.sql(CLIMB, leaves=leaves.select("tree", "start", "folded"), parents=placed)
        passed = F.array_sort(F.collect_list(F.struct("hop", "beside")))
        ends = climbs.groupBy("tree", "start").agg(passed.alias("passed"), F.max_by("folded", "hop").alias("folded"))
        proof = F.aggregate("passed", F.lit(b""), lambda done, step: F.concat(done, step["beside"]))
        ended = Stage(spark, "climbed").keep(ends.select("tree", "start", "folded", proof.alias("proof")))
    finally:
        spark.conf.unset(ROW_LIMIT) if limit is None else spark.conf.set(ROW_LIMIT, limit)
    climbed = leaves.select("tree", "start", "doc_id", "leaf").join(ended, ["tree", "start"])
    return climbed.join(sources.select("tree", "subroot", "root"), "tree").select(
        "doc_id", as_hex(F.col("leaf")).alias("leaf"), as_hex(F.col("subroot")).alias("subroot"),
        as_hex(F.col("root")).alias("root"), "proof", as_hex(F.col("folded")).alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )
