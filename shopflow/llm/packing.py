"""Pack tokenised documents into as few training sequences as possible.

Documents longer than a sequence are cut into full pieces and one shorter first
piece; every other document stays whole. The shorter pieces are packed by a grouping
genetic algorithm. They are dealt into blocks of bounded size, and several islands
evolve packings of each block apart from each other. After each epoch the best packing
of an island moves on to the next one.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shopflow.llm.byte_pairs import encoded
from shopflow.llm.columnar import slices
from shopflow.session import settled


@dataclass(frozen=True)
class Evolution:
    """How packings evolve: pieces of a block, islands, packings of an island, epochs and crossovers in each."""

    block: int = 4096
    islands: int = 2
    population: int = 4
    epochs: int = 2
    crossovers: int = 12


def packed(docs: DataFrame, vocabulary_file: str, length: int = 2048, closing_id: int = 0,
           evolution: Evolution = Evolution()) -> DataFrame:
    """Place every document's tokens, followed by ``closing_id``, in sequences of ``length`` tokens.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit numbers), ``sequence_id`` and ``offset`` (gapless from 0 in each sequence).
    A null text counts as empty and is packed as its closing id. Repeated rows are packed
    each on its own. A table without rows gives no rows; other columns are ignored.
    """
    pieces = settled(token_pieces(docs, vocabulary_file, length, closing_id).withColumn("item", F.monotonically_increasing_id()))
    short = pieces.where(F.col("length") < length)
    blocks = max(1, math.ceil(short.count() / evolution.block))
    placed = evolved(short.select("item", "length"), blocks, length, evolution)
    return pieces.join(placed, "item", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.coalesce("sequence_id", -1 - F.col("item")).alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).cast("long").alias("offset"))


def token_pieces(docs: DataFrame, vocabulary_file: str, length: int, closing_id: int) -> DataFrame:
    """The pieces of each document, without their place."""
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids, starts = encoded(part.column("text"), definition)
                rows, column = [], []
                for i in range(part.num_rows):
                    own = np.append(ids[starts[i]:starts[i + 1]], closing_id).astype("<u4")
                    ends = range(len(own) % length or length, len(own) + 1, length)
                    for n, end in enumerate(ends):
                        start = ends[n - 1] if n else 0
                        rows.append((n, start, end - start, zlib.crc32(own[start:end])))
                        column.append(i)
                numbers = np.array(rows, np.int64).reshape(-1, 4)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(column, pa.int64())), pa.array(numbers[:, 0].astype(np.int32)),
                     *(pa.array(numbers[:, k]) for k in (1, 2, 3))], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def evolved(items: DataFrame, blocks: int, capacity: int, evolution: Evolution) -> DataFrame:
    """``item``, ``sequence_id`` and ``offset`` for rows of ``item`` and ``length``."""
    state = "block int, island int, items array<long>, sizes array<int>, population array<array<int>>"
    dealt = (items.groupBy(F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int").alias("block"))
             .agg(F.sort_array(F.collect_list(F.struct(F.col("length").cast("int").alias("size"), "item")), asc=False).alias("own"))
             .select("block", F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1))).alias("island"),
                     F.col("own.item").alias("items"), F.col("own.size").alias("sizes"),
                     F.array().cast("array<array<int>>").alias("population")))

    def evolve(frames: Iterator[pd.DataFrame], epoch: int) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["population"] = [
                _epoch(np.asarray(sizes), [np.asarray(p) for p in population], capacity, evolution, [block, island, epoch])
                for block, island, sizes, population in zip(frame["block"], frame["island"], frame["sizes"], frame["population"])]
            yield frame

    for epoch in range(evolution.epochs):
        dealt = settled(dealt.repartition("block", "island").mapInPandas(lambda frames, epoch=epoch: evolve(frames, epoch), state))
        # The best packing comes first and moves on to the next island.
        guests = dealt.select("block", ((F.col("island") + 1) % evolution.islands).alias("island"), F.col("population")[0].alias("guest"))
        dealt = dealt.join(guests, ["block", "island"]).select(
            "block", "island", "items", "sizes", F.concat("population", F.array("guest")).alias("population"))

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                sizes = np.asarray(row.sizes)
                best = min((np.asarray(p) for p in row.population), key=lambda p: _cost(p, sizes, capacity))
                order = np.argsort(best, kind="stable")
                before = np.cumsum(sizes[order]) - sizes[order]
                opens = np.r_[True, best[order][1:] != best[order][:-1]]
                yield pd.DataFrame({"item": np.asarray(row.items)[order], "sequence_id": (row.block << 32) + best[order].astype(np.int64),
                                    "offset": before - np.maximum.accumulate(np.where(opens, before, 0))})

    # All islands of a block have the same items in the same order.
    whole = dealt.groupBy("block").agg(F.first("items").alias("items"), F.first("sizes").alias("sizes"),
                                       F.flatten(F.collect_list("population")).alias("population"))
    return whole.mapInPandas(placed, "item long, sequence_id long, offset long")


def _cost(bins: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[int, float]:
    """Number of sequences, then how evenly they are filled: full ones beside nearly empty ones are better."""
    fill = np.bincount(bins, sizes)
    fill = fill[fill > 0]
    return len(fill), -float(np.square(fill / capacity).sum())


def best_fit(sizes: np.ndarray, order: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Put the items of ``order`` into the fullest sequences that have room; -1 in ``bins`` marks items without one."""
    bins = bins.copy()
    kept = bins >= 0
    fill = np.bincount(bins[kept], sizes[kept]).astype(np.int64) if kept.any() else np.zeros(0, np.int64)
    wide = len(fill) + len(order) + 1
    room = sorted(((capacity - fill) * wide + np.arange(len(fill)))[fill > 0].tolist())
    fresh = len(fill)
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        at = bisect_left(room, size * wide)
        if at < len(room):
            left, target = divmod(room.pop(at), wide)
        else:
            left, target, fresh = capacity, fresh, fresh + 1
        bins[item] = target
        if left > size:
            insort(room, (left - size) * wide + target)
    return bins


def crossed(giver: np.ndarray, taker: np.ndarray, sizes: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """Put well-filled sequences of one packing into another, whole.

    Sequences of the other that share an item with them are dissolved, and their
    remaining items go where they fit best.
    """
    fill = np.bincount(giver, sizes)
    full = np.flatnonzero(fill >= np.quantile(fill[fill > 0], 0.5))
    chosen = np.zeros(len(fill), bool)
    chosen[rng.choice(full, max(1, len(full) // 4), replace=False)] = True
    given = chosen[giver]
    dissolved = np.zeros(taker.max() + 1, bool)
    dissolved[taker[given]] = True
    child = np.where(given, giver + taker.max() + 1, np.where(dissolved[taker], -1, taker))
    kept = child >= 0
    child[kept] = np.unique(child[kept], return_inverse=True)[1]
    return best_fit(sizes, np.flatnonzero(~kept), child, capacity)


def _epoch(sizes: np.ndarray, population: list[np.ndarray], capacity: int, evolution: Evolution, seed: list[int]) -> list[np.ndarray]:
    """Evolve one island's packings of a block, best first; ``sizes`` fall from first to last."""
    rng, none = np.random.default_rng(seed), np.full(len(sizes), -1)
    least = math.ceil(int(sizes.sum()) / capacity)
    if not population:
        population = [best_fit(sizes, np.arange(len(sizes)), none, capacity)]
        while len(population) < evolution.population:
            blurred = np.argsort(-sizes * rng.uniform(0.8, 1.0, len(sizes)), kind="stable")
            population.append(best_fit(sizes, blurred, none, capacity))
    ranked = sorted(((_cost(p, sizes, capacity), n, p) for n, p in enumerate(population)), key=lambda x: x[:2])
    for n in range(len(population), len(population) + evolution.crossovers):
        if ranked[0][0][0] == least or len(sizes) < 3:
            break
        one, other = rng.choice(len(ranked), 2, replace=False)
        child = crossed(ranked[one][2], ranked[other][2], sizes, capacity, rng)
        ranked = sorted([*ranked, (_cost(child, sizes, capacity), n, child)], key=lambda x: x[:2])[:evolution.population]
    return [p.astype(np.int32) for _, _, p in ranked[:evolution.population]]
