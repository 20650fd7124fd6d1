"""Find credentials in texts: fixed patterns, and a small neural network for what they miss.

Patterns find secrets of known forms. Every other long run of letters, digits and a few signs is a
candidate. A convolutional network judges both, together with the characters around them: candidates stay if it
takes them for secrets, and findings by pattern stay in any case but say whether it confirms them. The
network learns from labelled findings; the keys that patterns look for are hidden in half of its
examples, so it has to know a secret by its looks as well. Its score is calibrated on
findings kept back from training, and the threshold is the highest one that still recognises a stated share of them.

The first layer convolves characters one by one, which is a sum of table rows; what a
filter found anywhere in a candidate counts. Candidates may have any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from shopflow.llm.columnar import slices
from shopflow.llm.quality import calibrated
from shopflow.session import settled

#: Kinds of findings by pattern, in the order in which those at one place are listed.
KINDS = ("assign", "access", "hex")
#: What only the network finds.
LEARNED = "learned"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGNED = 6
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Runs that may be secrets of other forms, if they have a digit or ``_PLAIN`` characters.
_OTHER = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}")
_PLAIN = 16
#: Holds for every text with a finding or candidate; checked for many texts at once.
_ANY = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|[A-Za-z0-9+/_.=-]{12}"""

#: Characters before and after a candidate that the network sees.
BEFORE, AFTER = 24, 8
#: Labelled findings of each label that the network learns from at most, chosen by a hash.
EXAMPLES = 3_000
#: Share of secrets kept back from training that the threshold must let through.
LEAST_RECALL = 0.98
#: Characters joined by a filter, and filters.
WIDTH, FILTERS = 5, 32
#: Printable ASCII characters and one code for all others, told apart by where they stand.
_CHARACTERS = 96
_CODES = 3 * _CHARACTERS + 1
#: Characters that are convolved at once.
_BLOCK = 1 << 18

SPAN = "struct<kind:string,start:int,end:int,before:string,value:string,after:string>"


def findings(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found`` of each document: what patterns find and all other candidates.

    Places count code points; ``end`` is the first one after the finding. ``kind`` is one of ``KINDS``, or null for candidates.
    A null text counts as empty. Repeated rows and rows without an id stay.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_searched, f"doc_id {kind}, found array<{SPAN}>")


def spans(text: str) -> list[dict]:
    """Findings and candidates of one text, by start and kind."""
    found = []
    for kind, pattern in zip(KINDS, (_ASSIGN, _ACCESS, _HEX)):
        for match in pattern.finditer(text):
            start, end = match.span(2) if kind == "assign" else match.span()
            if kind != "assign" or end - start >= _ASSIGNED:
                found.append((match.start(), KINDS.index(kind), match.end(), start))
    covered = sorted((start, end) for start, _, end, _ in found)
    for match in _OTHER.finditer(text):
        start, end = match.span()
        if (end - start >= _PLAIN or any("0" <= c <= "9" for c in match[0])) and not any(a < end and start < b for a, b in covered):
            found.append((start, len(KINDS), end, start))
    return [{"kind": (*KINDS, None)[k], "start": start, "end": end, "before": text[max(0, value - BEFORE):value],
             "value": text[value:end], "after": text[end:end + AFTER]} for start, k, end, value in sorted(found)]


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                     ("before", pa.string()), ("value", pa.string()), ("after", pa.string())]))
    for batch in batches:
        for part in slices(batch):
            texts = pc.fill_null(part.column("text"), "")
            some = pc.match_substring_regex(texts, _ANY).to_pylist()
            found = [spans(texts[i].as_py()) if may else [] for i, may in enumerate(some)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, found_type)], ["doc_id", "found"])


@dataclass
class SecretNet:
    """A convolution over characters, the largest value of each filter, and a logistic output."""

    filters: np.ndarray  # WIDTH x codes x FILTERS
    offsets: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0

    def margins(self, examples: list[tuple[str, str, str]]) -> np.ndarray:
        return np.maximum(self.pooled(*encoded(examples)) + self.offsets, 0) @ self.weights + self.bias

    def scores(self, examples: list[tuple[str, str, str]]) -> np.ndarray:
        """Calibrated probability that each (before, value, after) is a secret."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(examples) + self.shift, -50, 50)))

    def responses(self, codes: np.ndarray) -> np.ndarray:
        """What each filter makes of the ``WIDTH`` characters from each place on."""
        return sum(self.filters[k][codes[k:len(codes) - WIDTH + 1 + k]] for k in range(WIDTH))

    def pooled(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The largest response of each filter in each example."""
        best = np.full((len(starts) - 1, FILTERS), -np.inf, np.float32)
        for low in range(0, starts[-1], _BLOCK):
            high = min(low + _BLOCK, starts[-1])
            first, last = np.searchsorted(starts, low, "right") - 1, np.searchsorted(starts, high)
            within = np.maximum(starts[first:last], low) - low
            top = np.maximum.reduceat(self.responses(codes[low:high + WIDTH - 1]), within)
            best[first:last] = np.maximum(best[first:last], top)
        return best


def encoded(examples: list[tuple[str, str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all characters in a row, with ``WIDTH`` blanks after each example, and where each example starts."""
    parts, starts = [], [0]
    for example in examples:
        for region, text in enumerate(example):
            point = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
            parts.append(np.where((point >= 32) & (point < 127), point - 32, _CHARACTERS - 1) + region * _CHARACTERS)
        parts.append(np.full(WIDTH, _CODES - 1))
        starts.append(starts[-1] + sum(map(len, example)) + WIDTH)
    parts.append(np.full(WIDTH, _CODES - 1))
    return np.concatenate(parts), np.array(starts)


def trained(labelled: DataFrame, examples: int = EXAMPLES) -> SecretNet | None:
    """Fit a network on labelled findings: ``before``, ``value``, ``after`` and ``secret`` (1 or 0).

    Repeated findings count once, and of each label up to ``examples`` reach Spark's driver. Without
    findings of both labels there is nothing to learn, and the result is None.
    """
    distinct = labelled.where("secret in (0, 1)").select("before", "value", "after", "secret").distinct()
    order = F.xxhash64("before", "value", "after")
    rows = [distinct.where(F.col("secret") == label).orderBy(order, "before", "value", "after").limit(examples).collect() for label in (1, 0)]
    if not all(rows):
        return None
    return fitted([tuple(r[:3]) for part in rows for r in part], np.repeat([1, 0], [len(part) for part in rows]))


def fitted(examples: list[tuple[str, str, str]], secret: np.ndarray, passes: int = 6, batch: int = 32, rate: float = 0.01) -> SecretNet:
    """Fit by gradient descent with momentum and scaled steps; a fifth of the examples only calibrates."""
    rng = np.random.default_rng(11)
    order = rng.permutation(len(examples))
    fit, rest = (order, order) if len(order) < 50 else (order[len(order) // 5:], order[:len(order) // 5])
    net = SecretNet(rng.normal(0, 0.1, (WIDTH, _CODES, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), rng.normal(0, 0.1, FILTERS).astype(np.float32))
    values = [net.filters, net.offsets, net.weights, np.zeros(1, np.float32)]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    hidden = [("", value, after) for _, value, after in examples]
    balance = np.where(secret == 1, len(secret) / (2 * max(secret.sum(), 1)), len(secret) / (2 * max((1 - secret).sum(), 1)))
    step = 0
    for _ in range(passes):
        for chosen in np.array_split(rng.permutation(fit), max(1, len(fit) // batch)):
            codes, starts = encoded([hidden[i] if rng.random() < 0.5 else examples[i] for i in chosen])
            response = net.responses(codes)
            place = np.array([a + response[a:b].argmax(axis=0) for a, b in zip(starts, starts[1:])])
            best = response[place, np.arange(FILTERS)]
            active = np.maximum(best + net.offsets, 0)
            chance = 1 / (1 + np.exp(-np.clip(active @ net.weights + values[3][0], -50, 50)))
            error = ((chance - secret[chosen]) * balance[chosen] / len(chosen)).astype(np.float32)
            back = error[:, None] * net.weights * (active > 0)
            slopes = [np.zeros_like(net.filters), back.sum(axis=0), error @ active, np.array([error.sum()], np.float32)]
            for k in range(WIDTH):
                np.add.at(slopes[0][k], (codes[place + k], np.arange(FILTERS)), back)
            step += 1
            for value, slope, mean, square in zip(values, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    net.bias = float(values[3][0])
    kept = [examples[i] for i in rest] + [hidden[i] for i in rest]
    truth = np.concatenate([secret[rest], secret[rest]]) == 1
    net.slope, net.shift = calibrated(net.margins(kept).astype(np.float64), truth)
    net.threshold = max(0.5, recalling(net.scores(kept)[truth], LEAST_RECALL))
    return net


def recalling(scores: np.ndarray, share: float) -> float:
    """The highest threshold that at least this share of ``scores`` reaches."""
    return float(np.sort(scores)[int(np.floor(len(scores) * (1 - share)))]) if len(scores) else 2.0


def judged(found: DataFrame, net: SecretNet | None) -> DataFrame:
    """Judge everything found; keep what patterns found and those candidates that the network takes for secrets.

    ``found`` is what ``findings`` returns. The result has ``doc_id`` and ``spans``: an array of ``kind``, ``start``, ``end``, ``score``
    and ``confirmed``, by start and kind. The score is the network's probability of a secret, for findings by pattern too, and
    a finding is confirmed if that reaches the threshold. Without a network both are null.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("confirmed", pa.bool_())]))
        for batch in batches:
            rows = batch.column("found").to_pylist()
            every = [s for row in rows for s in row]
            scores = net.scores([(s["before"], s["value"], s["after"]) for s in every]).tolist() if net and every else [None] * len(every)
            for s, score in zip(every, scores):
                s["score"], s["confirmed"] = score, None if score is None else score >= net.threshold
            kept = [[{"kind": s["kind"] or LEARNED} | {k: s[k] for k in ("start", "end", "score", "confirmed")}
                     for s in row if s["kind"] or s["confirmed"]] for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, kinds)], ["doc_id", "spans"])

    kind = found.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(judge, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int,score:double,confirmed:boolean>>")


def secrets(docs: DataFrame) -> DataFrame:
    """All secrets in each document, as ``judged`` gives them, by a network that learns from what patterns find.

    Findings by pattern serve as examples of secrets, all other candidates as examples of harmless text. Texts are read once.
    """
    found = settled(findings(docs))
    labelled = found.select(F.explode("found").alias("f")).select("f.before", "f.value", "f.after", F.col("f.kind").isNotNull().cast("int").alias("secret"))
    return judged(found, trained(labelled))
