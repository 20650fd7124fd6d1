"""Exact token counts at every prefix of a text.

Byte-pair encoding has a useful property: a sequence of tokens is the encoding of
its text exactly if each two neighbours are the encoding of theirs. So the last token
of every prefix follows from the last tokens of shorter prefixes, and one pass over
a piece gives the count at each of its prefixes. Questions about truncation and
budgets need no further encoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopflow.llm.byte_pairs import Vocabulary, chunks, vocabulary
from shopflow.llm.columnar import slices, sums


#: Pieces and token pairs a worker remembers; beyond it, the memory starts afresh.
REMEMBERED = 600_000


class PrefixCounter:
    """Token counts of prefixes under one vocabulary."""

    def __init__(self, words: Vocabulary):
        self.words = words
        self._longest = max(map(len, words.ranks))
        self._pairs: dict[bytes, bool] = {}
        self._pieces: dict[str, bytes] = {}
        self._edges: dict[bytes, tuple] = {}
        self._latest: tuple[bytes, list[int], list[bytes]] = (b"", [0], [b""])

    def _merged(self, data: bytes) -> list[bytes]:
        """The encoding of a few bytes by merging the pair of lowest rank again and again."""
        parts, ranks = [data[i:i + 1] for i in range(len(data))], self.words.ranks
        while len(parts) > 1:
            rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _outer(self, token: bytes) -> tuple[list, list]:
        """What stands at a token's left and at its right edge while it is merged, each with the rank that ends it."""
        known = self._edges.get(token)
        if known is None:
            parts, ranks = [token[i:i + 1] for i in range(len(token))], self.words.ranks
            left, right = [], []
            while len(parts) > 1:
                rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            known = self._edges[token] = ([*left, (token, len(ranks))], [*right, (token, len(ranks))])
        return known

    def _neighbours(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens in a row are the encoding of their bytes: no merge may cross from one to the other."""
        a, b, i, j, ranks = self._outer(left)[1], self._outer(right)[0], 0, 0, self.words.ranks
        while True:
            (one, until), (other, till) = a[i], b[j]
            crossing = ranks.get(one + other)
            # Of equal merges the leftmost comes first.
            if crossing is not None and crossing < until and crossing <= till:
                return False
            if i == len(a) - 1 and j == len(b) - 1:
                return True
            if until <= till:
                i += 1
            else:
                j += 1

    def piece(self, text: str) -> bytes | list[int]:
        """Token counts at each prefix of one piece, by bytes, from the empty prefix on.

        What the piece shares with the one before it isn't worked out again.
        """
        known = self._pieces.get(text)
        if known is not None:
            return known
        data, ranks, pairs = text.encode(), self.words.ranks, self._pairs
        before, counts, last = self._latest
        shared = next((i for i, (a, b) in enumerate(zip(data, before)) if a != b), min(len(data), len(before)))
        del counts[shared + 1:], last[shared + 1:]
        for end in range(shared + 1, len(data) + 1):
            for start in range(max(0, end - self._longest), end):
                token = data[start:end]
                if token in ranks:
                    pair = last[start] + b"\0\0" + token
                    fits = pairs.get(pair)
                    if fits is None:
                        fits = pairs[pair] = self._neighbours(last[start], token) if start else self._merged(token) == [token]
                    if fits:
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
        self._latest = (data, counts, last)
        known = self._pieces[text] = bytes(counts) if max(counts) < 256 else list(counts)
        return known

    def total(self, text: str) -> int:
        """Token count of a whole text."""
        return sum(1 if n % 2 else sum(self.piece(p)[-1] for p in self.words.pieces(part))
                   for n, part in enumerate(self.words.stretches(text)))

    def totals(self, joined: str) -> np.ndarray:
        """Token counts of stretches that start with a blank and have no other."""
        pieces = pa.array(self.words.pieces(joined), pa.string()).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        for piece in sorted(distinct):
            self.piece(piece)
        each = np.fromiter((self._pieces[p][-1] for p in distinct), np.int64, len(distinct))
        opens = np.fromiter((p[0] == " " for p in distinct), bool, len(distinct))
        codes = pieces.indices.to_numpy()
        return sums(each[codes], np.append(np.flatnonzero(opens[codes]), len(codes)))

    def prefixes(self, text: str) -> np.ndarray:
        """Token counts of ``text[:k]`` for every ``k`` from 0, for text without special strings."""
        counts, before, run, run_before = [0], 0, "", 0
        for piece in self.words.pieces(text):
            inside, at = self.piece(piece), 0
            for k, letter in enumerate(piece, 1):
                at += len(letter.encode())
                counts.append(before + inside[at])
                if k == 1 and run and letter.isspace():
                    # The text ends within white space here, which then is one piece.
                    counts[-1] = run_before + self.piece(run + letter)[-1]
                elif k == 2 and len(piece) == 3 and piece in ("'re", "'ve", "'ll"):
                    counts[-1] = before + self.piece("'")[-1] + self.piece(letter)[-1]
            run, run_before = (piece, before) if piece.isspace() else ("", 0)
            before += inside[-1]
        return np.array(counts)

    def forget(self) -> None:
        """Start afresh once much is remembered."""
        for memory in (self._pairs, self._pieces, self._edges):
            if len(memory) > REMEMBERED:
                memory.clear()


@lru_cache(maxsize=4)
def counter(definition: str) -> PrefixCounter:
    return PrefixCounter(vocabulary(definition))


def token_counts(docs: DataFrame, vocabulary_file: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every text and find where it reaches a limit.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_chars``:
    the length in characters of the longest prefix with at most ``limit`` tokens. A null
    text counts as empty. Repeated rows stay; other columns are ignored.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = pc.fill_null(part.column("text"), "")
                totals, fitting = _counted(texts, counter(definition), limit)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pc.cast(pc.binary_length(texts), pa.int64()), pa.array(totals),
                     pa.array(totals > limit), pa.array(fitting)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long")


def _counted(texts: pa.Array, tokens: PrefixCounter, limit: int) -> tuple[np.ndarray, np.ndarray]:
    cut = chunks(texts, list(tokens.words.special))
    tokens.forget()
    words, heads = cut.words, cut.heads.to_pylist()
    counts = tokens.totals(cut.joined)[words.codes]
    chars = pc.utf8_length(words.distinct).to_numpy().astype(np.int64)[words.codes] + 1
    head_counts = np.array([tokens.total(head) for head in heads], np.int64)
    totals, fitting = head_counts + sums(counts, words.starts), sums(chars, words.starts) + [len(h) for h in heads]
    for i in np.flatnonzero(totals > limit):
        first, end = words.starts[i], words.starts[i + 1]
        before = head_counts[i] + np.cumsum(counts[first:end]) - counts[first:end]
        # Any prefix that reaches into a word has a token more than all before it.
        last = int(np.searchsorted(before, limit)) - 1
        if last < 0:
            fitting[i] = np.flatnonzero(tokens.prefixes(heads[i]) <= limit)[-1]
            continue
        inside = tokens.prefixes(" " + words.distinct[int(words.codes[first + last])].as_py())
        fitting[i] = len(heads[i]) + chars[first:first + last].sum() + np.flatnonzero(before[last] + inside <= limit)[-1]
    for i in cut.whole:
        text = texts[int(i)].as_py()
        totals[i], fitting[i] = tokens.total(text), _fitting(text, tokens, limit)
    return totals, fitting


def _fitting(text: str, tokens: PrefixCounter, limit: int) -> int:
    """Longest prefix of any text with at most ``limit`` tokens; a special string is never cut."""
    before = at = best = 0
    for n, part in enumerate(tokens.words.stretches(text)):
        counts = np.array([0, 1]) if n % 2 else tokens.prefixes(part)
        fits = np.flatnonzero(before + counts <= limit)
        if len(fits):
            best = at + (len(part) if n % 2 and fits[-1] else int(fits[-1]))
        before, at = before + int(counts[-1]), at + len(part)
    return best
