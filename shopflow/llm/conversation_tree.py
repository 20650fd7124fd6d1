"""What conversations share: a tree of all their openings.

A node is a distinct sequence of first turns; conversations that start with it are its members.
A turn counts as the same if role and text are. Each conversation is laid out in blocks of ``WIDTH`` columns that
hold the ids of its turns by position, and one ``ROLLUP`` over these columns counts the
members of all openings together. Longer conversations go on in further blocks, which are
grouped by the node at which the block before ended.

A node belongs to its smallest member. From some depth on a conversation owns all its nodes; the turns
before are those that it shares with smaller ones. So sums over a whole subtree follow from
one number for each conversation, in a second ``ROLLUP``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shopflow.llm.ordering import numbered
from shopflow.session import settled

#: Turns of a block.
WIDTH = 8
#: Bytes of a turn's id: a digest, then the number of its code points.
DIGEST, LENGTH = 16, 4
#: Conversation ids that are written out in one go.
LISTED = 50_000

TURNS = [f"t{n}" for n in range(WIDTH)]

#: Openings within each block, with the smallest member and the length of the longest one.
OWNERS = f"""
SELECT block, start, {", ".join(TURNS)}, {WIDTH} - bit_count(grouping_id()) AS filled,
       min(shared) AS shared, min(conv_id) AS conv_id, max(length) AS longest
FROM {{blocks}}
GROUP BY block, start, ROLLUP({", ".join(TURNS)})
"""

#: The same openings with their members counted and what these share with smaller conversations.
OPENINGS = f"""
SELECT block, start, {", ".join(TURNS)}, {WIDTH} - bit_count(grouping_id()) AS filled,
       min(shared) AS shared, min(struct(conv_id, taken)) AS owner, count(*) AS n_convs, sum(taken) AS taken, sum(leaves) AS n_leaves
FROM {{blocks}}
GROUP BY block, start, ROLLUP({", ".join(TURNS)})
"""


def turn_ids(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order: ``conv_id``, ``length`` (number of turns), ``place`` (from 0) and ``turn_id``.

    Turns stand by ``turn``, then role and text; nulls come first, and a null role or text counts as
    empty. Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    digest = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    turn_id = F.unhex(F.concat(F.substring(digest, 1, 2 * DIGEST), F.lpad(F.hex(F.char_length("text")), 2 * LENGTH, "0")))
    return numbered(rows, "conv_id", ["turn"], ["role", "text"]).select("conv_id", F.col("size").alias("length"), "place", turn_id.alias("turn_id"))


def openings(turns: DataFrame) -> DataFrame:
    """One row for each distinct opening of conversations, from the empty one on.

    ``turns`` is what ``turn_ids`` returns; a conversation without turns is a row with a null ``place``. Returns
    ``conv_id`` (the smallest member), ``depth`` (number of turns), ``parent_conv_id`` (the smallest member of the
    opening that is one turn shorter; null for the empty one), ``n_convs`` (members), ``n_children`` (openings that
    are one turn longer), ``n_leaves`` (openings under it, itself included, that none continues),
    ``saved_tokens`` (code points that are spared if every opening under it is kept once) and ``ends_sha256`` (digest of the
    ids, in ascending order and joined by commas, of the members that end here). No conversations give no rows.
    One task reads the blocks of a conversation one after the other, but holds only one of them.
    """
    blocks = settled(_blocks(turns))
    session = turns.sparkSession
    owners = _named(session.sql(OWNERS, blocks=blocks))
    # What a conversation has before its first own node it shares with smaller ones. A copy has no node of its own.
    owned = owners.groupBy("conv_id").agg(F.min("before").alias("own_from"), F.max((F.col("longest") == F.col("depth")).cast("int")).alias("leaves"))
    path = F.concat("start", *[F.coalesce(t, F.lit(b"")) for t in TURNS])
    ends = settled(blocks.where(F.col("length") <= (F.col("block") + 1) * WIDTH).select("conv_id", _digest(path).alias("node"), (F.col("shared") + _code_points(F.lit(WIDTH))).alias("whole")))
    known = ends.join(owned, "conv_id", "left").select("conv_id", F.coalesce("own_from", "whole").alias("taken"), F.coalesce("leaves", F.lit(0)).alias("leaves"))
    nodes = settled(_named(session.sql(OPENINGS, blocks=blocks.join(known, "conv_id"))).select(
        "node", "parent", "depth", F.col("owner.conv_id").alias("conv_id"), "n_convs", "n_leaves",
        (F.col("taken") - F.col("owner.taken") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens")))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(children, "node", "left").join(_ends_digests(ends), "node", "left").join(above, "parent", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))


def _digest(value: Column) -> Column:
    return F.unhex(F.substring(F.sha2(value, 256), 1, 2 * DIGEST))


def _code_points(count: Column) -> Column:
    """Code points of the first ``count`` turns of a block."""
    known = F.slice(F.array(*TURNS), F.lit(1), F.greatest(count, F.lit(0)))
    points = lambda t: F.coalesce(F.conv(F.hex(F.substring(t, DIGEST + 1, LENGTH)), 16, 10).cast("long"), F.lit(0))
    return F.aggregate(known, F.lit(0).cast("long"), lambda total, t: total + points(t))


def _named(grouped: DataFrame) -> DataFrame:
    """Give the openings of a ``ROLLUP`` their ``node``, ``parent``, ``depth`` and ``before`` (code points before the last turn).

    Groups that reach beyond the end of a conversation are no openings, and the empty start of a later block is the
    node at which the block before ended; both are left out.
    """
    path = F.concat("start", *[F.coalesce(t, F.lit(b"")) for t in TURNS])
    shorter = F.expr(f"substring(path, 1, length(path) - {DIGEST + LENGTH})")
    return (grouped.where(F.when(F.col("filled") == 0, F.col("block") == 0).otherwise(F.get(F.array(*TURNS), F.col("filled") - 1).isNotNull()))
            .withColumn("path", path)
            .withColumns({
                "node": _digest(F.col("path")),
                "parent": F.when((F.col("filled") == 1) & (F.col("block") > 0), F.col("start")).when(F.col("filled") > 0, _digest(shorter)),
                "depth": F.col("block") * WIDTH + F.col("filled"),
                "before": F.col("shared") + _code_points(F.col("filled") - 1)}))


def _blocks(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in blocks: ``conv_id``, ``length``, ``block``, ``start``, ``shared`` and the turns.

    ``start`` names the node at which the block before ended, and ``shared`` counts the code points up to there.
    """
    gathered = (turns.groupBy("conv_id", "length", F.coalesce(F.expr(f"place div {WIDTH}"), F.lit(0)).alias("block"))
                .agg(F.array_sort(F.collect_list(F.struct("place", "turn_id"))).alias("turns"))
                .select("conv_id", "length", "block", F.lit(b"").alias("start"), F.lit(0).cast("long").alias("shared"),
                        *[F.get("turns", F.lit(n))["turn_id"].alias(t) for n, t in enumerate(TURNS)]))
    gathered = settled(gathered)
    long = gathered.where(F.col("length") > WIDTH).repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return gathered.where(F.col("length") <= WIDTH).unionByName(long.mapInArrow(_chained, gathered.schema))


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill in ``start`` and ``shared`` of blocks that come in order; only the current conversation's are held."""
    current, node, points = None, b"", 0
    for batch in batches:
        starts, shared = [], []
        for conv_id, *turns in zip(batch["conv_id"].to_pylist(), *[batch[t].to_pylist() for t in TURNS]):
            if conv_id != current:
                current, node, points = conv_id, b"", 0
            starts.append(node)
            shared.append(points)
            turns = [t for t in turns if t is not None]
            node = hashlib.sha256(node + b"".join(turns)).digest()[:DIGEST]
            points += sum(int.from_bytes(t[DIGEST:]) for t in turns)
        yield pa.RecordBatch.from_arrays(
            [pa.array(starts, pa.binary()) if c == "start" else pa.array(shared, pa.int64()) if c == "shared" else batch[c] for c in batch.schema.names],
            batch.schema.names)


def _ends_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` for each ``node`` at which conversations end.

    Tasks first write out stretches of ids, so that the one which digests a node with very many
    reads a few long texts, one after the other.
    """
    ordered = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    listed = ordered.mapInArrow(_listed, f"node binary, first {ends.schema['conv_id'].dataType.simpleString()}, ids binary")
    return listed.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digested, "node binary, ends_sha256 string")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, ids = batch["node"].to_pylist(), batch["conv_id"].to_pylist()
        cuts = [i for i in range(len(nodes)) if i == 0 or nodes[i] != nodes[i - 1] or i % LISTED == 0]
        yield pa.RecordBatch.from_arrays(
            [pa.array([nodes[i] for i in cuts], pa.binary()), batch["conv_id"].take(pa.array(cuts, pa.int64())),
             pa.array([",".join(map(str, ids[i:end])).encode() for i, end in zip(cuts, [*cuts[1:], len(ids)])], pa.binary())], ["node", "first", "ids"])


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, hashlib.sha256()
    for batch in batches:
        nodes, digests = [], []
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if node == current:
                digest.update(b",")
            else:
                if current is not None:
                    nodes.append(current)
                    digests.append(digest.hexdigest())
                current, digest = node, hashlib.sha256()
            digest.update(ids)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])
