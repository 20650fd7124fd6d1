"""A Merkle manifest of a dataset: prove that a document is the one that was recorded.

Each document becomes a leaf, a digest of its fields. Within a group, every run of
``FAN`` consecutive nodes becomes the digest of the run, level by level, until one node is left:
the group's root. The groups' roots give the root of the dataset in the same way.

The built levels are kept as links: rows that lead from a node to the one ``STRIDE`` levels above, with the
digests that stand beside the way there. A recursive query then climbs from each record
to the root: it adds the digests beside and folds the digest of the record as it is now.
Whoever holds the root can so tell an unchanged record from one that was changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from shopflow.llm.ordering import numbered
from shopflow.session import settled

#: Consecutive nodes that one node above stands for, levels that one link leads up, and nodes below such a link's end.
FAN, STRIDE = 3, 3
BELOW = FAN ** STRIDE
#: Added to the levels of nodes above the groups' roots, so that they differ from those below.
ABOVE = 1000

LINK = "level int, node long, up_level int, up_node long, beside array<struct<before:binary,after:binary>>"
#: The digest at the end of a link, from that at its start, and all digests beside it.
FOLD = "aggregate({beside}, {start}, (d, s) -> unhex(sha2(concat(lower(hex(s.before)), lower(hex(d)), lower(hex(s.after))), 256)))"
PASSED = "aggregate({beside}, X'', (p, s) -> concat(p, s.before, s.after))"

CLIMB = f"""
WITH RECURSIVE climb (row_id, step, up_level, up_node, folded, passed) AS (
    SELECT row_id, 0, up_level, up_node, folded, passed FROM {{leaves}}
    UNION ALL
    SELECT c.row_id, c.step + 1, n.up_level, n.up_node,
           {FOLD.format(beside="n.beside", start="c.folded")}, {PASSED.format(beside="n.beside")}
    FROM climb c JOIN {{links}} n ON n.level = c.up_level AND n.node = c.up_node
)
SELECT row_id, step, folded, passed FROM climb LIMIT ALL
"""


def record_digest(fields: list[str]) -> Column:
    """The digest of a record: each field as ``-`` if null, else its UTF-8 length, a colon and its value."""
    texts = [F.col(f).cast("string") for f in fields]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def verified(records: DataFrame, fields: list[str], now: dict[str, str], group: str, key: str) -> DataFrame:
    """Check what records are now against a manifest of what they were.

    ``fields`` make up a record, and ``now`` names the columns with the present values of fields that may have
    changed. Groups stand by ``group``, records by ``key`` and digest, nulls first. Returns
    ``group`` and ``key``, ``leaf`` (digest of the record in the manifest), ``subroot`` (of its group), ``root``,
    ``proof`` (all digests beside the way up, from below and from left to right), ``folded_root`` (what the present record
    and the proof give) and ``intact`` (whether that is ``root``). Digests are binary.

    Repeated records are leaves of their own. No records give no rows. Other columns are ignored.
    """
    digests = records.select(F.col(group).alias("tree"), F.col(key).alias("key"), record_digest(fields).alias("leaf"),
                             record_digest([now.get(f, f) for f in fields]).alias("found"))
    leaves = settled(numbered(settled(digests), "tree", ["key"], ["leaf", "found"]))
    start = leaves.select("tree", "place", F.col("size").alias("nodes"), F.lit(0).alias("level"), F.col("row_id").alias("node"), F.col("leaf").alias("digest"))
    links, subroots = _built(start, 0)
    upper = numbered(subroots.select(F.lit(0).alias("all"), "tree", "level", "node", "digest"), "all", ["tree"])
    above, roots = _built(upper.select(F.col("all").alias("tree"), "place", F.col("size").alias("nodes"), "level", "node", "digest"), ABOVE)
    none = records.sparkSession.createDataFrame([], LINK)
    links = reduce(DataFrame.unionByName, [*links, *above], none)

    # A leaf's own link is looked up once; the recursion needs only the nodes above.
    own = links.where("level = 0").select(F.col("node").alias("row_id"), "up_level", "up_node", "beside")
    first = settled(leaves.select("row_id", "found").join(own, "row_id", "left").select(
        "row_id", "up_level", "up_node",
        F.when(F.col("beside").isNull(), F.col("found")).otherwise(F.expr(FOLD.format(beside="beside", start="found"))).alias("folded"),
        F.when(F.col("beside").isNull(), F.lit(b"")).otherwise(F.expr(PASSED.format(beside="beside"))).alias("passed")))
    session = records.sparkSession
    # Dealt out once by what every step looks them up by.
    dealt = settled(links.where("level > 0").repartition(int(session.conf.get("spark.sql.shuffle.partitions")), "level", "node"))
    steps = session.sql(CLIMB, leaves=first, links=dealt)
    climbed = steps.groupBy("row_id").agg(
        F.max_by("folded", "step").alias("folded_root"),
        F.array_sort(F.collect_list(F.struct("step", "passed"))).alias("passed"))
    proof = F.aggregate("passed", F.lit(b""), lambda before, s: F.concat(before, s["passed"]))
    named = subroots.select(F.col("tree").alias("_tree"), F.col("digest").alias("subroot"))
    root = roots.select(F.col("digest").alias("root"))
    return (leaves.join(climbed, "row_id").join(named, F.col("tree").eqNullSafe(F.col("_tree"))).join(F.broadcast(root))
            .select(F.col("tree").alias(group), F.col("key").alias(key), "leaf", "subroot", "root", proof.alias("proof"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("intact")))


def _built(nodes: DataFrame, offset: int) -> tuple[list[DataFrame], DataFrame]:
    """Links of all nodes below the root of each ``tree``, and the roots.

    ``nodes`` are the lowest ones: ``tree``, ``place`` in it, ``nodes`` (how many it has), ``level`` and ``node`` (which
    name the node) and ``digest``.
    """
    links, roots, level = [], [nodes.where("nodes = 1")], offset
    left = nodes.agg(F.max("nodes")).first()[0] or 0
    while left > 1:
        level, left = level + 1, -(-left // BELOW)
        runs = (nodes.where("nodes > 1").groupBy("tree", F.expr(f"place div {BELOW}").alias("place"), "nodes")
                .agg(F.array_sort(F.collect_list(F.struct(F.col("place").alias("at"), "level", "node", "digest"))).alias("run"))
                .withColumn("level0", F.transform("run", lambda n: n["digest"])))
        for k in range(STRIDE):
            # A tree is complete as soon as one node is left.
            runs = runs.withColumn(f"level{k + 1}", F.when(F.col("nodes") > FAN ** k, _above(f"level{k}")))
        top = F.coalesce(*[F.col(f"level{k}") for k in range(STRIDE, 0, -1)])[0]
        runs = settled(runs.select("tree", "place", F.expr(f"(nodes + {BELOW - 1}) div {BELOW}").alias("nodes"), F.lit(level).alias("level"),
                                   F.col("run")[0]["node"].alias("node"), top.alias("digest"), "run", *[f"level{k}" for k in range(STRIDE + 1)]))
        beside = F.array_compact(F.array(*[F.when(F.col(f"level{k + 1}").isNotNull(), _beside(f"level{k}", F.expr(f"n div {FAN ** k}"))) for k in range(STRIDE)]))
        links.append(runs.select(F.col("level").alias("up_level"), F.col("node").alias("up_node"), F.posexplode("run").alias("n", "child"), *[f"level{k}" for k in range(STRIDE + 1)])
                     .select("child.level", "child.node", "up_level", "up_node", beside.alias("beside")))
        nodes = runs.select("tree", "place", "nodes", "level", "node", "digest")
        roots.append(nodes.where("nodes = 1"))
    return links, settled(reduce(DataFrame.unionByName, roots))


def _above(digests: str) -> Column:
    """The digests of each run of ``FAN``, taken over their hexadecimal text."""
    return F.expr(f"""transform(sequence(0, (size({digests}) - 1) div {FAN}), i ->
                      unhex(sha2(array_join(transform(slice({digests}, {FAN} * i + 1, {FAN}), d -> lower(hex(d))), ''), 256)))""")


def _beside(digests: str, at: Column) -> Column:
    """The digests before and after that at ``at`` in its run."""
    joined = lambda some: F.aggregate(some, F.lit(b""), lambda a, b: F.concat(a, b))
    within = (at % FAN).cast("int")
    return F.struct(joined(F.slice(digests, (at - within + 1).cast("int"), within)).alias("before"),
                    joined(F.slice(digests, (at + 2).cast("int"), F.lit(FAN - 1) - within)).alias("after"))
