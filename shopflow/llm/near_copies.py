"""Find groups of documents with nearly the same text by Order MinHash.

Each sketch of a text samples the two smallest of its shingles under a hash of its own
and keeps them in text order; repeats of a shingle are told apart by their number.
So texts agree in a sketch the likelier the fewer edits lie between them. Texts with a common
sketch form a bucket. Each text is first compared, by a banded alignment of their words, with the one that opens
most of its buckets, and what is alike is linked. Texts that are still in different groups are then compared with
the first of each bucket and the one before them in it. Then all pairs of a bucket that are still in different groups
are compared, except those whose word counts alone rule it out. Groups are the connected
components of the links.

Equal texts count as one text until the end, so copies cost no comparisons. Texts without
a common sketch stay where they are; only the others are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shopflow.llm.columnar import Words, mixed, plain_words, shingles, slices, word_hashes
from shopflow.session import fresh_path, settled

#: Words of a shingle, and sketches of a text. Edits spread over a text leave few long shingles whole: of texts with just
#: the share ``ALIKE`` in common, these find over 99 % if words were replaced and about 90 % if words were only added.
WIDTH, SKETCHES = 3, 60
#: Least share of words that two texts have in common, in the same order.
ALIKE = 0.8
#: Counters of a text's profile, and texts of a bucket that are compared in one go.
COUNTERS, BLOCK = 256, 2048
#: Links that a task follows at least, before their number calls for more tasks.
LINKS_A_TASK = 10_000
#: Bits that tell at most which texts may belong to a set.
MARKS = 1 << 24


def order_sketches(words: Words, width: int = WIDTH, count: int = SKETCHES) -> np.ndarray:
    """Sketches of each text, one column each.

    A text with one shingle has it alone in each sketch; rows of texts without words mean nothing.
    """
    hashes, starts = shingles(words, width)
    rows = np.flatnonzero(np.diff(starts))
    found = np.zeros((len(starts) - 1, count), np.uint64)
    if not len(rows):
        return found
    first, counts = starts[rows], np.diff(starts)[rows]
    owner = np.repeat(np.arange(len(rows)), counts)
    with np.errstate(over="ignore"):
        order = np.lexsort((hashes, owner))
        opens = np.r_[True, (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])]
        place = np.arange(len(order))
        times = np.empty(len(order), np.uint64)
        times[order] = place - np.maximum.accumulate(np.where(opens, place, 0))
        labelled = mixed(hashes + times * np.uint64(0xD6E8FEB86659FD93))
        for n in range(count):
            drawn = mixed(labelled ^ np.uint64((n + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
            one = _smallest(drawn, first, counts)
            drawn[one] = np.iinfo(np.uint64).max
            other = np.where(counts > 1, _smallest(drawn, first, counts), one)
            early, late = labelled[np.minimum(one, other)], labelled[np.maximum(one, other)]
            found[rows, n] = mixed(early * np.uint64(0x9E3779B97F4A7C15) + late + np.uint64(n))
    return found


def _smallest(values: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Where the smallest value of each text stands."""
    least = np.repeat(np.minimum.reduceat(values, first), counts)
    at = np.flatnonzero(values == least)
    return at[np.searchsorted(at, first)]


def alike(one: np.ndarray, other: np.ndarray, least: float = ALIKE) -> bool:
    """Whether an alignment of two word sequences has at least this share of words in common.

    With ``d`` words that only one of them has, the share is ``1 - d / (len(one) + len(other))``. No word
    can stand further from its partner than the band that so many words allow. All places of
    ``one`` are bits of one number, so a word of ``other`` takes a few operations on that number.
    """
    total = len(one) + len(other)
    most = int(total * (1 - least) + 1e-9)
    if abs(len(one) - len(other)) > most:
        return False
    values, at = np.unique(np.concatenate([one, other]), return_inverse=True)
    excess = np.bincount(at[:len(one)], minlength=len(values)) - np.bincount(at[len(one):], minlength=len(values))
    if np.abs(excess).sum() > most:
        return False
    places = {}
    for i, word in enumerate(one.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    whole, band = (1 << len(one)) - 1, (1 << 2 * most + 1) - 1
    # A zero bit says that the common sequence grows by the word at this place.
    open_ = whole
    for i, word in enumerate(other.tolist()):
        hits = open_ & places.get(word, 0) & (band << i >> most)
        if hits:
            open_ = (open_ + hits | open_ - hits) & whole
    return total - 2 * (len(one) - open_.bit_count()) <= most


def groups(docs: DataFrame, least: float = ALIKE) -> DataFrame:
    """The group of each document: ``doc_id``, ``group_id`` and ``links``.

    ``group_id`` is the smallest ``doc_id`` of all documents with nearly the same text, and
    ``links`` the number of other texts that links join to a document's text, directly or through others. A null text
    counts as empty; texts without words are alike only if equal. Repeated rows stay. Rows
    without a ``doc_id`` are returned with the group of their text.
    """
    members = _members(docs, least)
    named = members.groupBy("label").agg(F.min("doc_id").alias("group_id"))
    return members.join(named, "label").select("doc_id", "group_id", "links")


def one_of_each(docs: DataFrame, least: float = ALIKE) -> DataFrame:
    """One document of each group, that with the smallest ``doc_id``, with all its columns."""
    members = settled(_members(docs, least).select("doc_id", "text_key", "label"))
    named = members.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("kept"), F.count("*").alias("rows"))
    kept = named.select(F.col("kept.doc_id").alias("_kept_id"), F.col("kept.text_key").alias("_kept_key"))
    several = members.join(named.where("rows > 1"), "label").select("text_key")
    keyed = _marked(docs.withColumn("_text_key", _text_key()), several, "_text_key")
    joined = keyed.where("_marked").join(kept, (F.col("_text_key") == F.col("_kept_key")) & F.col("doc_id").eqNullSafe(F.col("_kept_id")))
    return keyed.where("not _marked").select(*docs.columns).unionByName(joined.dropDuplicates(["_kept_key"]).select(*docs.columns))


def _marked(rows: DataFrame, keys: DataFrame, column: str = "text_key") -> DataFrame:
    """``rows`` with ``_marked``: true if ``column`` is a ``text_key`` of ``keys``, and false for most others.

    Every task gets the same table of at most ``MARKS`` bits, so this shuffles no row of ``rows``.
    """
    place = lambda key: F.pmod(F.xxhash64(key), F.lit(MARKS))
    bits = (keys.select(place("text_key").alias("place")).groupBy(F.expr("place div 64").alias("_part"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("_bits")))
    placed = rows.withColumn("_place", place(column)).withColumn("_part", F.expr("_place div 64"))
    return (placed.join(F.broadcast(bits), "_part", "left").withColumn("_marked", F.expr("coalesce(getbit(_bits, cast(_place % 64 as int)) = 1, false)"))
            .drop("_part", "_place", "_bits"))


def _text_key():
    return F.unhex(F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary")))


def _members(docs: DataFrame, least: float) -> DataFrame:
    """``doc_id``, ``text_key``, ``label`` (shared by a group) and ``links`` of each row."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = settled(docs.select("doc_id", "text").mapInArrow(_sketched, f"doc_id {kind}, text_key binary, sketches array<long>"))
    sketches = rows.select("text_key", "sketches").mapInArrow(_once, "text_key binary, sketches array<long>").select("text_key", F.explode("sketches").alias("sketch"))
    shared = settled(sketches.repartition("sketch").mapInArrow(_shared, "sketch long, one binary, previous binary, text_key binary"))
    candidates = _marked(docs.select(_text_key().alias("text_key"), "text"), shared).where("_marked").drop("_marked")
    texts = settled(candidates.mapInArrow(_once, candidates.schema).dropDuplicates(["text_key"]))
    firsts = F.array_distinct(F.array("one", "previous"))
    pairs = settled(shared.where("text_key != one").select(F.explode(firsts).alias("one"), F.col("text_key").alias("other"))
                    .groupBy("one", "other").agg(F.count("*").alias("common")))
    # Most texts are linked by their likeliest pair, so few others need their texts.
    likeliest = settled(pairs.groupBy("other").agg(F.min(F.struct((-F.col("common")).alias("rarity"), "one")).alias("best")).select("best.one", "other"))
    labels = components(settled(_verified(likeliest, texts, least)))
    labels = _joined(labels, settled(_verified(_between(pairs, labels).join(likeliest, ["one", "other"], "left_anti"), texts, least)))
    apart = _apart(shared, labels, texts, least)
    late = _marked(texts, apart.select(F.explode(F.array("one", "other")).alias("text_key"))).where("_marked")
    labels = _joined(labels, settled(_verified(apart.join(pairs, ["one", "other"], "left_anti"), late, least)))
    known = labels.join(labels.groupBy("label").agg((F.count("*") - 1).alias("links")), "label")
    return rows.drop("sketches").join(known, "text_key", "left").select(
        "doc_id", "text_key", F.coalesce("label", "text_key").alias("label"), F.coalesce("links", F.lit(0)).alias("links"))


def _once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a task without those whose ``text_key`` an earlier one has."""
    seen = set()
    for batch in batches:
        new = [not (key in seen or seen.add(key)) for key in batch.column("text_key").to_pylist()]
        yield batch.filter(pa.array(new, pa.bool_()))


def _between(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs whose texts have different labels."""
    for side in ("one", "other"):
        pairs = pairs.join(labels.select(F.col("text_key").alias(side), F.col("label").alias(f"{side}_label")), side, "left")
    return pairs.where("coalesce(one_label, one) != coalesce(other_label, other)").select("one", "other")


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after more links between texts."""
    if links.isEmpty():
        return labels
    return components(links.unionByName(labels.where("text_key != label").select(F.col("label").alias("one"), F.col("text_key").alias("other"))))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sketches that several texts have, each with all its texts, which may come repeatedly.

    Beside each text stand the smallest ``text_key`` of the sketch as ``one`` and the next smaller one as ``previous``.
    """
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    sketch, keys = table["sketch"].to_numpy(), table["text_key"].combine_chunks()
    leading, trailing = _halves(keys)
    order = np.lexsort((trailing, leading, sketch))
    order = order[np.r_[True, np.any([c[order][1:] != c[order][:-1] for c in (sketch, leading, trailing)], axis=0)]]
    opens = np.flatnonzero(np.r_[True, sketch[order][1:] != sketch[order][:-1]])
    sizes = np.diff(np.r_[opens, len(order)])
    some = np.repeat(sizes > 1, sizes)
    yield from pa.table({"sketch": sketch[order][some], "one": keys.take(pa.array(np.repeat(order[opens], sizes)[some])),
                         "previous": keys.take(pa.array(np.r_[order[:1], order[:-1]][some])),
                         "text_key": keys.take(pa.array(order[some]))}).to_batches(max_chunksize=1 << 16)


def _halves(keys: pa.Array) -> np.ndarray:
    """The first eight bytes of each key as a number, and the last eight."""
    return np.frombuffer(b"".join(keys.to_pylist()), ">u8").reshape(-1, 2).T.astype(np.uint64)


def _apart(shared: DataFrame, labels: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Pairs of texts with a common sketch and different labels that may be alike by their word counts.

    Each pair is returned once, by the first sketch that both have. Two texts of a sketch need no look, as they were compared as a pair. Sketches with very many texts are
    dealt out as pairs of blocks, so that no task has all of them.
    """
    labelled = shared.join(labels, "text_key", "left").select("sketch", "text_key", F.coalesce("label", "text_key").alias("label"))
    several = (labelled.groupBy("sketch").agg(F.count("*").alias("members"), F.min("label").alias("first"), F.max("label").alias("last"))
               .where("members > 2 and first != last").select("sketch", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")))
    unsettled = settled(labelled.join(several, "sketch"))
    own_sketches = unsettled.groupBy("text_key").agg(F.sort_array(F.collect_list("sketch")).alias("sketches"))
    profiles = (_marked(texts, unsettled).where("_marked").select("text_key", "text")
                .mapInArrow(_profiled, "text_key binary, words long, profile binary").join(own_sketches, "text_key"))
    own = F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int")
    dealt = (unsettled.withColumn("own", own).withColumn("beside", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("sketch", F.least("own", "beside").alias("low"), F.greatest("own", "beside").alias("high"), "text_key", "label"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        place = [table[c].to_numpy() for c in ("words", "high", "low", "sketch")]
        order = np.lexsort(place)
        words, *place = (c[order] for c in place)
        keys = table["text_key"].combine_chunks().take(pa.array(order))
        label = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()[order]
        profile = np.frombuffer(b"".join(table["profile"].to_pylist()), np.uint8).reshape(-1, COUNTERS)[order]
        lists = table["sketches"].combine_chunks().take(pa.array(order))
        starts = lists.offsets.to_numpy()
        # One row for each text; shorter ones repeat their last sketch.
        sketches = lists.values.to_numpy()[np.minimum(starts[:-1, None] + np.arange(np.diff(starts).max()), starts[1:, None] - 1)]
        sketch = place[-1]
        changes = np.any([c[1:] != c[:-1] for c in place], axis=0)
        ends = np.repeat(cuts := np.r_[np.flatnonzero(changes) + 1, len(order)], np.diff(np.r_[0, cuts]))
        for i in range(len(order)):
            # Texts of a block are sorted by length; beyond this one they are too long.
            end = i + 1 + np.searchsorted(words[i + 1:ends[i]], words[i] * (2 - least) / least + 1e-6, "right")
            others = i + 1 + np.flatnonzero(label[i + 1:end] != label[i])
            apart = (np.maximum(profile[others], profile[i]) - np.minimum(profile[others], profile[i])).sum(axis=1, dtype=np.int64)
            others = others[apart <= (words[others] + words[i]) * (1 - least) + 1e-6]
            if len(others):
                common = np.isin(sketches[others], sketches[i])
                others = others[sketches[others, common.argmax(axis=1)] == sketch[i]]
            if len(others):
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(np.full(len(others), i))), keys.take(pa.array(others))], ["one", "other"])

    found = dealt.join(profiles, "text_key").repartition("sketch", "low", "high").mapInArrow(compare, "one binary, other binary")
    return settled(found.select(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")))


def _profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words of each text, and how many of them fall to each of ``COUNTERS`` hash values, 255 at most.

    The differences of two profiles add up to no more than the words that only one of the texts has.
    """
    for batch in batches:
        for part in slices(batch):
            words = plain_words(part.column("text"))
            value = (word_hashes(words.distinct) % np.uint64(COUNTERS)).astype(np.int64)[words.codes] if len(words.codes) else np.zeros(0, np.int64)
            counts = np.bincount(words.owners * COUNTERS + value, minlength=part.num_rows * COUNTERS).reshape(-1, COUNTERS)
            yield pa.RecordBatch.from_arrays([part.column("text_key"), pa.array(np.diff(words.starts)),
                                              pa.array([c.tobytes() for c in np.minimum(counts, 255).astype(np.uint8)], pa.binary())],
                                             ["text_key", "words", "profile"])


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = plain_words(part.column("text"))
            found = order_sketches(words).view(np.int64)
            some = np.diff(words.starts) > 0
            starts = np.r_[0, np.cumsum(some * found.shape[1])].astype(np.int32)
            keys = [hashlib.md5((text or "").encode()).digest() for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(keys, pa.binary()),
                                              pa.ListArray.from_arrays(starts, found[some].ravel())], ["doc_id", "text_key", "sketches"])


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs whose texts are alike."""
    both = (pairs.join(texts.select(F.col("text_key").alias("one"), F.col("text").alias("one_text")), "one")
            .join(texts.select(F.col("text_key").alias("other"), F.col("text").alias("other_text")), "other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "one_text"):
                words = plain_words(pa.concat_arrays([part.column("one_text"), part.column("other_text")]))
                own = [words.codes[a:b] for a, b in zip(words.starts, words.starts[1:])]
                same = pa.array([alike(a, b, least) for a, b in zip(own, own[part.num_rows:])], pa.bool_())
                yield part.select(["one", "other"]).filter(same)

    return both.select("one", "other", "one_text", "other_text").mapInArrow(compare, "one binary, other binary")


def _stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once and read back.

    Unlike a checkpoint, a file carries no conditions that the planner derived. Over many rounds those would
    multiply until planning takes longer than the work.
    """
    path = fresh_path(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``text_key`` and ``label`` of all texts in ``links``; texts joined by links share a label.

    In each round every text points to the smallest key among its neighbours and itself. Pointers are
    followed to their ends, twice as far each time, and the links move there. At least half of the
    linked texts drop out of a round, so the rounds grow with the logarithm of their number.

    Every task writes files in each round, so few links start in few tasks.
    """
    edges = links.coalesce(1 + links.count() // LINKS_A_TASK)
    labels = _stored(edges.select(F.explode(F.array("one", "other")).alias("text_key")).distinct().withColumn("label", F.col("text_key")))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("other").alias("one"), F.col("one").alias("other")))
        smaller = _stored(both.groupBy("one").agg(F.min("other").alias("next")).select(F.col("one").alias("key"), F.least("one", "next").alias("next")))
        moved = True
        while moved:
            ahead = smaller.select(F.col("key").alias("next"), F.col("next").alias("end"))
            doubled = _stored(smaller.join(ahead, "next").select("key", F.col("end").alias("next"), (F.col("next") != F.col("end")).alias("moved")))
            smaller, moved = doubled.select("key", "next"), not doubled.where("moved").isEmpty()
        labels = _stored(labels.join(smaller, labels["label"] == smaller["key"], "left")
                         .select("text_key", F.coalesce("next", "label").alias("label")))
        for side, rest in (("one", "other"), ("other", "one")):
            edges = edges.join(smaller, edges[side] == smaller["key"]).select(F.col("next").alias(side), rest)
        edges = _stored(edges.where("one != other").select(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")).distinct())
    return labels
