"""Cut a corpus into a fixed number of shards of nearly equal size.

Documents with equal texts form one group that is never split. The groups stand
in the order of a hash of their text, and the shards are contiguous runs of that
order. The capacity is the smallest with which so many shards suffice: a binary
search, each step checked greedily.

The search runs on a bounded summary. The hash range is cut into buckets, and
only their sizes reach the driver. A bucket of several groups may first be cut
anywhere, which can only make the capacity smaller. The buckets in which cuts
fall are then measured more finely, until every cut falls between two groups:
that capacity is feasible and no smaller one is.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopflow.session import settled

#: Buckets of the first pass; finer passes stay below it as well.
BUCKETS = 1 << 14
#: Stretches of a shard in which rows are numbered at once.
STRETCHES = 4096
_KEYS = 1 << 63


@dataclass(frozen=True)
class Bucket:
    """Groups with keys from ``first`` to ``last`` and their total size."""

    first: int
    last: int
    size: int


def shards(docs: DataFrame, count: int = 16) -> DataFrame:
    """Each document's shard and its place in the shard.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` (0 to ``count - 1``) and ``slot`` (from 0 without gaps). A null text
    has no bytes and shares a group with the empty text. Repeated rows are kept,
    each with a slot of its own. A table without rows gives no rows; with fewer
    groups than shards, some shards stay empty. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = settled(docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 1).alias("group_key"),
    ))
    cuts = minimax_cuts(rows.select(F.col("group_key").alias("key"), "size"), count)
    shard = reduce(lambda a, b: a + b, [(F.col("group_key") >= c).cast("int") for c in cuts], F.lit(0))
    return numbered(rows.select("doc_id", "size", "text_crc32", shard.alias("shard")))


def minimax_cuts(sized: DataFrame, count: int) -> list[int]:
    """First keys of all shards but the first, for rows of ``key`` (0 to 2^63 - 1) and ``size``.

    Rows of one key stay together, and the largest shard is as small as it can be.
    """
    buckets = _measured(sized, [(0, _KEYS - 1)])
    while True:
        ends = list(accumulate(b.size for b in buckets))
        capacity = _least_capacity(buckets, ends, count)
        places = _cuts(buckets, ends, capacity, count)
        cut = [bisect_right(ends, place) for place in places]
        split = {i for i, place in zip(cut, places) if place > ends[i] - buckets[i].size}
        if not split:
            return [buckets[i].first for i in _evened(buckets, ends, capacity, count)]
        near = sorted(i for i in {j for i in split for j in (i - 1, i, i + 1)}
                      if 0 <= i < len(buckets) and buckets[i].first < buckets[i].last)
        finer = _measured(sized, [(buckets[i].first, buckets[i].last) for i in near])
        buckets = sorted([b for i, b in enumerate(buckets) if i not in near] + finer, key=lambda b: b.first)


def _measured(sized: DataFrame, ranges: list[tuple[int, int]]) -> list[Bucket]:
    """Sizes of the groups in each range of keys, in up to ``BUCKETS`` buckets altogether."""
    key, bucket = F.col("key"), F.lit(None)
    each = max(2, BUCKETS // len(ranges))
    for n, (first, last) in enumerate(ranges):
        width = (last - first) // each + 1
        bucket = F.when(key.between(first, last), F.expr(f"(key - {first}L) div {width}L") + F.lit(n * each)).otherwise(bucket)
    grouped = (sized.withColumn("bucket", bucket).where("bucket is not null").groupBy("bucket")
               .agg(F.min("key").alias("first"), F.max("key").alias("last"), F.sum("size").alias("size")))
    return sorted((Bucket(r["first"], r["last"], r["size"]) for r in grouped.collect()), key=lambda b: b.first)


def _least_capacity(buckets: list[Bucket], ends: list[int], count: int) -> int:
    """The smallest capacity with which ``count`` shards hold everything."""
    low, high = 0, ends[-1] if ends else 0
    while low < high:
        middle = (low + high) // 2
        if _cuts(buckets, ends, middle, count) is None:
            low = middle + 1
        else:
            high = middle
    return low


def _cuts(buckets: list[Bucket], ends: list[int], capacity: int, count: int, at: int = 0, whole: bool = False) -> list[int] | None:
    """Sizes before each cut if every shard is filled in turn; None if ``count`` shards are too few.

    A bucket of several groups may be cut anywhere unless ``whole`` is set, a single group nowhere.
    """
    total, places = ends[-1] if ends else 0, []
    while total - at > capacity:
        place = at + capacity
        i = bisect_right(ends, place)
        if whole or buckets[i].first == buckets[i].last:
            place = ends[i] - buckets[i].size
        places.append(place)
        if place <= at or len(places) == count:
            return None
        at = place
    return places


def _evened(buckets: list[Bucket], ends: list[int], capacity: int, count: int) -> list[int]:
    """First buckets of all shards but the first, no shard above the capacity.

    Filling each shard in turn would leave the last one short. Each cut goes as near
    to an even share of the rest as the capacity allows.
    """
    at, firsts = 0, []
    for left in range(count, 1, -1):
        filled = _cuts(buckets, ends, capacity, left, at, whole=True)
        share = at + (ends[-1] - at) / left if ends else 0
        i = bisect_right(ends, share)
        near = sorted((end for end in (ends[i - 1] if i else 0, ends[i]) if at < end <= at + capacity),
                      key=lambda end: abs(end - share)) if i < len(ends) else []
        fits = [end for end in near if end < ends[-1] and _cuts(buckets, ends, capacity, left - 1, end, whole=True) is not None]
        if not fits and not filled:
            break
        at = fits[0] if fits else filled[0]
        firsts.append(bisect_right(ends, at))
    return firsts


def numbered(placed: DataFrame) -> DataFrame:
    """Add ``slot``: the place of each row in its ``shard``, from 0 without gaps.

    A shard is numbered in stretches, each row's stretch following from its
    ``doc_id``. The table of offsets has at most ``STRETCHES`` rows for a shard.
    """
    stretched = placed.withColumn("stretch", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(STRETCHES)))
    before = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (stretched.groupBy("shard", "stretch").agg(F.count("*").alias("rows"))
               .select("shard", "stretch", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "stretch").orderBy("doc_id", "size", "text_crc32")
    return (stretched.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets), ["shard", "stretch"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).alias("slot")))
