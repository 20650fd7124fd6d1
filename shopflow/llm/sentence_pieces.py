"""Encode and decode text with a merge-type SentencePiece vocabulary.

Symbols of a text start as single letters. An agenda holds each two neighbours whose
union is a piece, and the best-scored pair is joined first, the leftmost of equals.
No piece of such a vocabulary has a blank after another letter, so the stretches
before blanks are independent. The distinct ones of a batch are encoded side by side, each
with its own agenda, and the results are compared with the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopflow.llm.columnar import Words, coded, ragged, slices, sums

BLANK = "▁"
#: Longest stretches that are encoded side by side, by letters; each longer one has a heap.
WIDTHS = (8, 16, 32, 64)
NEVER = np.iinfo(np.int32).max


class Pieces:
    """Pieces and scores of a model file, and the library that checks the results.

    A letter that is no piece has the number of its code point after those of all pieces.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self.library.get_piece_size()
        names = [self.library.id_to_piece(i) for i in range(self.size)]
        in_bytes = {int(names[i][3:5], 16): i for i in range(self.size) if self.library.is_byte(i)}
        plain = [i for i in range(self.size) if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        ids = {names[i]: i for i in plain}
        if any(BLANK in name.lstrip(BLANK) for name in ids):
            raise ValueError("the vocabulary has pieces with a blank inside")
        self.byte_ids = np.array([in_bytes[b] for b in range(256)])
        self.letters = np.arange(0x110000) + self.size
        self.letters[[ord(name) for name in ids if len(name) == 1]] = [i for name, i in ids.items() if len(name) == 1]
        # Equal scores share a rank, so the leftmost of equal pairs goes first.
        rank = {score: n for n, score in enumerate(sorted({-self.library.get_score(i) for i in plain}))}
        pairs = sorted((self._number(ids, name[:k]) << 21 | self._number(ids, name[k:]), rank[-self.library.get_score(i)], i)
                       for name, i in ids.items() for k in range(1, len(name))
                       if (k == 1 or name[:k] in ids) and (k == len(name) - 1 or name[k:] in ids))
        self.pairs, self.ranks, self.unions = (np.array(column, np.int64) for column in zip(*pairs))
        self.decimals = np.array([str(i).encode() for i in range(self.size)], object)
        self.texts = np.array([name.replace(BLANK, " ").encode() for name in names], object)
        self.texts[self.byte_ids] = [bytes([b]) for b in range(256)]

    def _number(self, ids: dict[str, int], name: str) -> int:
        return ids[name] if name in ids else ord(name) + self.size

    def union(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and number of the piece that each two symbols form; ``NEVER`` if there is none."""
        keys = left.astype(np.int64) << 21 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = (self.pairs[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], NEVER).astype(np.int32), self.unions[at]

    def encode(self, distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all stretches in a row, and where those of each start; blanks as in the vocabulary."""
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
        symbols = self.letters[np.frombuffer("".join(distinct).encode("utf-32-le"), np.uint32)]
        first = np.cumsum(lengths) - lengths
        kept = np.zeros(len(symbols), bool)
        low = 0
        for width in WIDTHS:
            rows = np.flatnonzero((lengths > low) & (lengths <= width))
            low = width
            for part in np.array_split(rows, len(rows) // 100_000 + 1):
                own = np.arange(width) < lengths[part, None]
                table = np.full((len(part), width), -1, np.int64)
                places = ragged(first[part], lengths[part])
                table[own] = symbols[places]
                table = self._joined(table)
                left = np.arange(width) < (table >= 0).sum(axis=1)[:, None]
                symbols[places[left[own]]] = table[table >= 0]
                kept[places] = left[own]
        for row in np.flatnonzero(lengths > low):
            place = slice(first[row], first[row] + lengths[row])
            joined = self._joined_long(symbols[place].tolist())
            symbols[first[row]:first[row] + len(joined)] = joined
            kept[first[row]:first[row] + len(joined)] = True
        starts = np.r_[0, np.cumsum(kept)][np.r_[first, len(kept)]]
        return self._in_bytes(symbols[kept], starts)

    def _joined(self, table: np.ndarray) -> np.ndarray:
        """Join the best pair of each row until no row has one; rows end with -1."""
        agenda, _ = self.union(table[:, :-1], table[:, 1:])
        columns, rows = np.arange(table.shape[1]), np.arange(len(table))
        done = table.copy()
        while len(rows):
            at, line = agenda.argmin(axis=1), np.arange(len(rows))
            some = agenda[line, at] < NEVER
            done[rows[~some]] = table[~some]
            rows, table, agenda, at, line = rows[some], table[some], agenda[some], at[some], np.arange(int(some.sum()))
            if not len(rows):
                break
            pair = self.union(table[line, at], table[line, at + 1])[1]
            move = np.minimum(columns + (columns > at[:, None]), len(columns) - 1)
            full = table[:, -1] >= 0
            table = np.take_along_axis(table, move, axis=1)
            table[full, -1] = -1
            table[line, at] = pair
            agenda = np.take_along_axis(agenda, np.minimum(move[:, :-1], len(columns) - 2), axis=1)
            agenda[full, -1] = NEVER
            agenda[line, np.minimum(at, len(columns) - 2)] = self.union(pair, table[line, np.minimum(at + 1, len(columns) - 1)])[0]
            inner = at > 0
            agenda[line[inner], at[inner] - 1] = self.union(table[line[inner], at[inner] - 1], pair[inner])[0]
        return done

    def _joined_long(self, symbols: list[int]) -> list[int]:
        """The same for one long stretch, with a heap as its agenda."""
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        row = np.array(symbols)
        ranks, unions = self.union(row[:-1], row[1:])
        agenda = [(int(ranks[i]), int(i), symbols[i], symbols[i + 1], int(unions[i])) for i in np.flatnonzero(ranks < NEVER)]
        heapify(agenda)
        while agenda:
            _, left, one, other, pair = heappop(agenda)
            right = after[left]
            # A pair is out of date once one of its symbols has been joined to another.
            if symbols[left] != one or right >= len(symbols) or symbols[right] != other:
                continue
            symbols[left], symbols[right] = pair, -1
            following = after[left] = after[right]
            if following < len(symbols):
                before[following] = left
            for start, end in ((before[left], left), (left, following)):
                if start >= 0 and end < len(symbols):
                    rank, union = self.union(np.array([symbols[start]]), np.array([symbols[end]]))
                    if rank[0] < NEVER:
                        heappush(agenda, (int(rank[0]), start, symbols[start], symbols[end], int(union[0])))
        return [s for s in symbols if s >= 0]

    def _in_bytes(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace letters that are no pieces by the pieces of their bytes."""
        other = symbols >= self.size
        letters, at = np.unique(symbols[other] - self.size, return_inverse=True)
        spelled = [chr(letter).encode() for letter in letters]
        counts = np.ones(len(symbols), np.int64)
        counts[other] = np.array(list(map(len, spelled)), np.int64)[at] if len(letters) else 1
        ids = np.repeat(symbols, counts)
        if len(letters):
            ids[np.repeat(other, counts)] = self.byte_ids[np.frombuffer(b"".join([spelled[i] for i in at]), np.uint8)]
        return ids, np.r_[0, np.cumsum(counts)][starts]

    def agreeing(self, distinct: list[str], ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Whether the library has the same ids for each stretch."""
        # The library puts one blank before every text itself.
        theirs = self.library.encode([d[1:].replace(BLANK, " ") for d in distinct], num_threads=1)
        counts = np.diff(starts)
        same = np.fromiter(map(len, theirs), np.int64, len(theirs)) == counts
        flat = np.fromiter(chain.from_iterable(t for t, s in zip(theirs, same) if s), np.int64)
        same[same] = sums((flat != ids[ragged(starts[:-1][same], counts[same])]).astype(np.int64), np.r_[0, np.cumsum(counts[same])]) == 0
        return same | np.array([d == BLANK for d in distinct], bool)


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    return Pieces(model)


def stretched(texts: pa.Array) -> tuple[Words, list[str]]:
    """Cut texts before each run of blanks; ``distinct`` shows blanks as the vocabulary does."""
    plain = pc.replace_substring(texts, BLANK, " ")
    words = coded(pc.split_pattern(plain, " "))
    distinct = [BLANK + w for w in words.distinct.to_pylist()]
    runs = pc.match_substring_regex(plain, "^ |  ").to_numpy(zero_copy_only=False)
    empty = pc.equal(plain, "").to_numpy(zero_copy_only=False)
    if not (runs | empty).any():
        return words, distinct
    codes, of, parts = words.codes, {}, []
    for i in range(len(texts)):
        own = codes[words.starts[i]:words.starts[i + 1]]
        if runs[i]:
            cut = re.findall(f"{BLANK}+[^{BLANK}]*", BLANK + plain[i].as_py().replace(" ", BLANK))
            own = np.array([of.setdefault(c, len(distinct) + len(of)) for c in cut])
        parts.append(own[:0] if empty[i] else own)
    return Words(np.r_[0, np.cumsum([len(p) for p in parts])], np.concatenate(parts).astype(np.int64), words.distinct), distinct + list(of)


def encoded_and_decoded(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each text, decode the ids again and return digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas),
    ``decoded_sha256`` (of the decoded text in UTF-8) and ``matches_library``. A null text
    counts as empty; repeated rows stay; other columns are ignored.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *_digests(pc.fill_null(part.column("text"), ""), pieces(model))],
                                                 ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "matches_library"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        convert, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, matches_library boolean")


def _digests(texts: pa.Array, own: Pieces) -> list[pa.Array]:
    words, distinct = stretched(texts)
    ids, starts = own.encode(distinct)
    agrees = sums((~own.agreeing(distinct, ids, starts)).astype(np.int64)[words.codes], words.starts) == 0
    counts = np.diff(starts)[words.codes]
    ids = ids[ragged(starts[words.codes], counts)]
    sizes = sums(counts, words.starts)
    written, decoded = [], []
    for row in np.split(ids, np.cumsum(sizes)[:-1]):
        written.append(hashlib.sha256(b",".join(own.decimals[row].tolist())).hexdigest())
        # The blank put before the text is dropped again; bytes that form no letter are replaced.
        text = b"".join(own.texts[row].tolist())[1:].decode(errors="replace")
        decoded.append(hashlib.sha256(text.encode()).hexdigest())
    return [pa.array(sizes), pa.array(written, pa.string()), pa.array(decoded, pa.string()), pa.array(agrees)]
