"""Byte-level byte-pair encoding by a vocabulary file of the tokenizers library.

The file (``.json``) is read on Spark's driver and its text travels with the tasks,
so executors need no copy. A text is cut at the single blanks that precede
another character: no token reaches over them, so each distinct chunk of a batch is
encoded once.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from shopflow.llm.columnar import Words, ragged, sums

#: How the byte-level pre-tokenizer cuts a text.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merge order and special strings of a byte-level vocabulary."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in model["model"]["vocab"].items() if t not in self.special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.ranks = {bytes([b]): b for b in range(256)}
        for left, right in merges:
            self.ranks.setdefault(as_bytes(left + right), len(self.ranks))
        self.by_rank = np.array([self.ids[token] for token in self.ranks], np.uint32)
        self.blank = np.array([token[:1] == b" " for token in self.ranks])
        self._apart = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        import tiktoken

        self._encoding = tiktoken.Encoding("byte_pairs", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def pieces(self, text: str) -> list[str]:
        """The stretches of ordinary text within which bytes are merged."""
        return _CUT.findall(text)

    def stretches(self, text: str) -> list[str]:
        """Ordinary text and special strings in turn, starting with ordinary text."""
        return self._apart.split(text) if self._apart else [text]

    def ranked(self, text: str) -> np.ndarray:
        """Ranks of the tokens of ordinary text."""
        return self._encoding.encode_to_numpy(text, disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; special strings in it count as their token."""
        parts = []
        for n, part in enumerate(self.stretches(text)):
            parts.append([self.special[part]] if n % 2 else self.by_rank[self.ranked(part)])
        return np.concatenate(parts).astype(np.uint32)


_CUT = regex.compile(PATTERN)


@lru_cache(maxsize=4)
def vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


@dataclass
class Chunks:
    """Texts cut before single blanks.

    Text ``i`` is ``heads[i]`` and then, each with a blank before it, its ``words``.
    Texts listed in ``whole`` can't be cut so and appear empty: those with a blank at
    the end or before other white space, or with a special string.
    """

    heads: pa.Array
    words: Words
    whole: np.ndarray

    @property
    def joined(self) -> str:
        """All distinct words in a row, each with its blank; only there do blanks stand."""
        if not len(self.words.distinct):
            return ""
        return " " + pc.binary_join(pa.ListArray.from_arrays([0, len(self.words.distinct)], self.words.distinct), " ")[0].as_py()


def chunks(texts: pa.Array, special: list[str]) -> Chunks:
    odd = "|".join([r" [\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]| $", *map(re.escape, special)])
    whole = pc.match_substring_regex(texts, odd).to_numpy(zero_copy_only=False)
    lists = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
    heads = pc.list_element(lists, 0)
    counts = pc.list_value_length(lists).to_numpy() - 1
    starts = np.concatenate([[0], np.cumsum(counts)])
    rest = lists.flatten().take(pa.array(ragged(lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py() + 1, counts)))
    encoded = rest.dictionary_encode()
    return Chunks(heads, Words(starts, encoded.indices.to_numpy(), encoded.dictionary), np.flatnonzero(whole))


def encoded(texts: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where those of each text start; null counts as empty."""
    tokens = vocabulary(definition)
    texts = pc.fill_null(texts, "")
    cut = chunks(texts, list(tokens.special))
    ranks = tokens.ranked(cut.joined)
    first = np.flatnonzero(tokens.blank[ranks])
    lengths = np.diff(np.append(first, len(ranks)))
    heads = [tokens.ranked(head) for head in cut.heads.to_pylist()]
    for i in cut.whole:
        heads[i] = None
    counts = lengths[cut.words.codes]
    inside = ranks[ragged(first[cut.words.codes], counts)]
    ends = np.cumsum(sums(counts, cut.words.starts))
    parts = []
    for i, head in enumerate(heads):
        if head is None:
            parts.append(tokens.encode(texts[i].as_py()))
        else:
            parts.append(tokens.by_rank[head])
            parts.append(tokens.by_rank[inside[ends[i - 1] if i else 0:ends[i]]])
    sizes = sums(counts, cut.words.starts) + np.array([0 if h is None else len(h) for h in heads], np.int64)
    sizes[cut.whole] = [len(tokens.encode(texts[int(i)].as_py())) for i in cut.whole]
    return np.concatenate([np.zeros(0, np.uint32), *parts]), np.concatenate([[0], np.cumsum(sizes)])
