"""Language identification by character models with interpolated Kneser-Ney smoothing.

Each language has a model of the letters of a word given up to four letters before them.
Its n-grams are kept as sorted arrays of hashes with their probabilities. A text goes to the
language with the lowest cross-entropy per letter, unless even that is far above what
texts of the language have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from shopflow.llm.columnar import Words, coded, mixed, slices, sums, without_empty
from shopflow.session import settled

ORDER = 5
#: N-grams a language keeps at most, the most frequent ones; it bounds the size of a model.
CAPACITY = 1 << 19
#: Letters of usual text that are thought to precede each text when it is judged for rejection.
PRIOR_LETTERS = 50
_LETTERS = 1 << 12
UNKNOWN = "und"


def letter_words(texts: pa.Array) -> Words:
    """Lower-case words of letters and marks; null counts as empty."""
    return without_empty(coded(pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM]+")))


def grams(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each letter and end of each word with the four letters before it, and where the word's rows start.

    A line feed stands for the edges of a word.
    """
    if not len(distinct):
        return np.zeros((0, ORDER), np.uint32), np.zeros(1, np.int64)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(distinct)], distinct), "\n")[0].as_py() + "\n"
    letters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero(letters == 10)
    starts = np.r_[0, ends + 1]
    place = np.arange(len(letters)) - np.repeat(starts[:-1], np.diff(starts))
    columns = [np.where(place >= k, np.r_[np.full(k, 10, np.uint32), letters][:len(letters)], 10) for k in range(ORDER - 1, -1, -1)]
    return np.stack(columns, axis=1).astype(np.uint32), starts


def hashed(letters: np.ndarray) -> np.ndarray:
    """Hash of each row of letters; rows of different lengths have different hashes."""
    total = np.full(len(letters), letters.shape[1], np.uint64)
    with np.errstate(over="ignore"):
        for column in letters.T:
            total = (total ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed(total)


class LetterModel:
    """Interpolated Kneser-Ney estimates from counts of n-grams of the highest order."""

    def __init__(self, letters: np.ndarray, counts: np.ndarray):
        levels = [(letters, counts.astype(np.float64))]
        for _ in range(ORDER - 1):
            # Lower orders count in how many contexts an n-gram continues.
            shorter = levels[-1][0][:, 1:]
            _, first, times = np.unique(hashed(shorter), return_index=True, return_counts=True)
            levels.append((shorter[first], times.astype(np.float64)))
        self.grams: list[tuple[np.ndarray, np.ndarray]] = []
        self.contexts: list[tuple[np.ndarray, np.ndarray]] = []
        for own, times in reversed(levels):
            once, twice = (times == 1).sum(), (times == 2).sum()
            discount = min(max(once / (once + 2 * twice) if once else 0.5, 0.1), 0.9)
            keys, at = np.unique(hashed(own[:, :-1]), return_inverse=True)
            total, kinds = np.bincount(at, times), np.bincount(at)
            rest = discount * kinds / total
            lower = self.probabilities(own[:, 1:]) if self.grams else np.full(len(own), 1 / _LETTERS)
            chance = np.maximum(times - discount, 0) / total[at] + rest[at] * lower
            hashes = hashed(own)
            order = np.argsort(hashes)
            self.grams.append((hashes[order], chance[order].astype(np.float32)))
            self.contexts.append((keys, rest.astype(np.float32)))

    def probabilities(self, letters: np.ndarray) -> np.ndarray:
        """Probability of the last letter of each row given those before it."""
        chance, weight, open_ = np.zeros(len(letters)), np.ones(len(letters)), np.arange(len(letters))
        for n in range(min(letters.shape[1], len(self.grams)), 0, -1):
            own = letters[open_, letters.shape[1] - n:]
            found, value = _looked_up(self.grams[n - 1], hashed(own))
            chance[open_[found]] = weight[open_[found]] * value[found]
            open_, own = open_[~found], own[~found]
            known, rest = _looked_up(self.contexts[n - 1], hashed(own[:, :-1]))
            weight[open_[known]] *= rest[known]
        chance[open_] = weight[open_] / _LETTERS
        return chance


def _looked_up(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, values = table
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return keys[at] == hashes, values[at]


@dataclass
class LanguageModels:
    languages: list[str]
    models: list[LetterModel]
    usual: np.ndarray
    limits: np.ndarray

    def entropies(self, texts: pa.Array, only: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Bits per letter of each text in each language or ``only`` in one, and its number of letters and word ends."""
        models = self.models if only is None else [self.models[only]]
        words = letter_words(texts)
        letters, starts = grams(words.distinct)
        _, first, at = np.unique(hashed(letters), return_index=True, return_inverse=True)
        counts = sums(np.diff(starts)[words.codes], words.starts)
        bits = [sums(sums(-np.log2(m.probabilities(letters[first]))[at], starts)[words.codes], words.starts) for m in models]
        return np.stack(bits, axis=1).reshape(len(texts), len(models)) / np.maximum(counts, 1)[:, None], counts

    def identified(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, confidence (0 to 1) and acceptance of each text."""
        if not self.models:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts), bool)
        bits, counts = self.entropies(texts)
        best = bits.argmin(axis=1)
        lowest = bits[np.arange(len(bits)), best]
        score = 1 / np.exp2(-(bits - lowest[:, None]) * np.minimum(counts, PRIOR_LETTERS)[:, None]).sum(axis=1)
        judged = (lowest * counts + self.usual[best] * PRIOR_LETTERS) / (counts + PRIOR_LETTERS)
        some = counts > 0
        return (np.where(some, np.array(self.languages, object)[best], UNKNOWN), np.where(some, score, 0.0),
                some & (judged <= self.limits[best]))


def gram_counts(docs: DataFrame) -> DataFrame:
    """How often each language has each n-gram of the highest order: ``lang``, ``gram``, ``times``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, langs = letter_words(part.column("text")), part.column("lang").dictionary_encode()
                letters, starts = grams(words.distinct)
                _, first, at = np.unique(hashed(letters), return_index=True, return_inverse=True)
                text = letters[first].astype("<u4").tobytes().decode("utf-32-le")
                names = np.array([text[i:i + ORDER] for i in range(0, len(text), ORDER)], object)
                of = langs.indices.to_numpy()[words.owners]
                for n, lang in enumerate(langs.dictionary.to_pylist()):
                    times = np.bincount(words.codes[of == n], minlength=len(words.distinct))
                    times = np.bincount(at, np.repeat(times, np.diff(starts)), len(first)).astype(np.int64)
                    some = times > 0
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * int(some.sum()), pa.string()), pa.array(names[some], pa.string()),
                                                      pa.array(times[some])], ["lang", "gram", "times"])

    return (docs.where("lang is not null and text is not null").select("lang", "text")
            .mapInArrow(count, "lang string, gram string, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times")))


def trained(docs: DataFrame, capacity: int = CAPACITY) -> LanguageModels:
    """Learn a model for each ``lang`` from all the rows of ``docs`` that have one.

    Every text is counted, and the cross-entropy of every text calibrates what its language
    rejects. The driver receives at most ``capacity`` n-grams of a language.
    """
    ranked = Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
    counts = gram_counts(docs).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= capacity).drop("rank").toArrow()
    languages, models = sorted(pc.unique(counts["lang"]).to_pylist()), []
    for lang in languages:
        # An Arrow table, as rows of Python objects would take many times the memory.
        own = counts.filter(pc.equal(counts["lang"], lang)).sort_by("gram").combine_chunks()
        letters = np.frombuffer("".join(own["gram"].to_pylist()).encode("utf-32-le"), np.uint32).reshape(-1, ORDER)
        models.append(LetterModel(letters, own["times"].to_numpy()))
    found = LanguageModels(languages, models, np.zeros(len(models)), np.full(len(models), np.inf))
    return _calibrated(found, docs)


def _calibrated(found: LanguageModels, docs: DataFrame) -> LanguageModels:
    """Set what is usual in each language and the limit beyond which a text is rejected, from all texts of it."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                for lang in pc.unique(part.column("lang")).to_pylist():
                    texts = part.column("text").filter(pc.equal(part.column("lang"), lang))
                    bits, letters = found.entropies(texts, found.languages.index(lang))
                    some = letters > 0
                    # Whole thousandths of a bit, as their sum does not depend on the order of rows.
                    total = np.rint(bits[:, 0] * letters * 1000).astype(np.int64)[some]
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(total), pa.string()), pa.array(total), pa.array(letters[some].astype(np.int64))],
                                                     ["lang", "total", "letters"])

    if not found.models:
        return found
    known = docs.where(F.col("lang").isin(found.languages) & F.col("text").isNotNull()).select("lang", "text")
    measured = settled(known.mapInArrow(measure, "lang string, total long, letters long"))
    usual = measured.groupBy("lang").agg((F.sum("total") / F.sum("letters") / 1000).alias("usual"))
    judged = (F.col("total") / 1000 + F.col("usual") * PRIOR_LETTERS) / (F.col("letters") + PRIOR_LETTERS)
    # Rounded, all texts of a language have few different values, which Spark counts before it shuffles them.
    limits = measured.join(F.broadcast(usual), "lang").groupBy("lang", "usual").agg(F.percentile(F.round(judged, 3), 0.999).alias("most"))
    for lang, average, most in limits.collect():
        # One bit beyond nearly all texts: another language or noise lies well above it.
        n = found.languages.index(lang)
        found.usual[n], found.limits[n] = average, most + 1.0
    return found


def identified(docs: DataFrame, found: LanguageModels) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` of every text.

    A text that is null or has no letter is ``und`` with a score of 0 and not accepted. Only
    the text counts; other columns are ignored and repeated rows stay.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                lang, score, accepted = found.identified(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(lang, pa.string()), pa.array(score), pa.array(accepted)],
                                                 ["doc_id", "lang_pred", "score", "accepted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def accepted_only(docs: DataFrame, found: LanguageModels) -> DataFrame:
    """The documents whose language is identified and accepted, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(found.identified(part.column("text"))[2]))

    return docs.mapInArrow(keep, docs.schema)
