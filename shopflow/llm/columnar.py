"""Helpers for text work on Arrow batches.

Texts of one batch are cut into words by Arrow, each distinct word gets a code,
and everything that depends on a word alone is computed once for each distinct
word. What follows then works on arrays of codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer single text forms a slice of its own.
SLICE_BYTES = 2 << 20


@dataclass
class Words:
    """Words of several texts: text ``i`` has the codes ``codes[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @property
    def owners(self) -> np.ndarray:
        """The text to which each word belongs."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of a batch that hold about ``SLICE_BYTES`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def coded(lists: pa.ListArray) -> Words:
    """Codes for lists of words without nulls."""
    encoded = lists.flatten().dictionary_encode()
    starts = lists.offsets.to_numpy().astype(np.int64)
    return Words(starts - starts[0], encoded.indices.to_numpy(), encoded.dictionary)


def plain_words(texts: pa.Array) -> Words:
    """Lower-case runs of letters, marks and digits; null counts as an empty text."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    return without_empty(coded(pc.split_pattern_regex(lower, r"[^\pL\pM\pN]+")))


def without_empty(words: Words) -> Words:
    """The same words without empty ones."""
    full = pc.not_equal(words.distinct, "").to_numpy(zero_copy_only=False)
    if full.all():
        return words
    kept = full[words.codes]
    before = np.concatenate([[0], np.cumsum(kept)])
    return Words(before[words.starts], words.codes[kept], words.distinct)


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word that is the same in every process."""
    from pandas.util import hash_array

    return hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over their range (the finaliser of SplitMix64)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` words in a row, and where those of each text start.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    hashes = word_hashes(words.distinct)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    lengths = np.diff(words.starts)
    counts = np.where(lengths >= width, lengths - width + 1, np.minimum(lengths, 1))
    starts = np.concatenate([[0], np.cumsum(counts)])
    first = ragged(words.starts[:-1], counts)
    size = np.repeat(np.minimum(lengths, width), counts)
    total = np.zeros(len(first), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):
            inside = k < size
            word = hashes[np.where(inside, first + k, first)] if len(first) else total
            total = np.where(inside, total * np.uint64(0x9E3779B97F4A7C15) + word, total)
    return mixed(total), starts


def ragged(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...`` with ``counts[i]`` numbers for each ``i``, in a row."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(first - before, counts)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values[starts[i]:starts[i + 1]]`` for each ``i``."""
    before = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return before[starts[1:]] - before[starts[:-1]]
