"""A quality classifier that learns from labelled documents: naive Bayes support vectors.

A document's features say which n-grams of word shapes it has. Shapes keep what tells
prose from debris: case, digits, marks and repeats. Each feature is scaled by the
log ratio of its counts in good and in poor documents; a linear hinge-loss model is
then fitted by dual coordinate descent and its margin turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from shopflow.llm.columnar import coded, mixed, slices, sums, word_hashes

#: Labelled documents that a model is fitted on at most, chosen by a hash of their id.
TRAINING_ROWS = 12_000
#: Hashed features; a model has one weight for each.
FEATURES = 1 << 18
NGRAM = 3


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is a good one; null counts as empty."""
        features, starts = indicators(texts)
        margins = sums(self.weights[features].astype(np.float64), starts) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -50, 50)))


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text in a row, and where those of each text start."""
    words = coded(pc.split_pattern(pc.fill_null(texts, ""), " "))
    shapes = words.distinct
    for runs, sign in ((r"\p{Lu}+", "X"), (r"\p{Ll}+", "x"), (r"[\p{Lo}\p{Lm}\p{Lt}\p{M}]+", "o"), (r"\p{N}+", "9")):
        shapes = pc.replace_substring_regex(shapes, runs, sign)
    shapes = shapes.dictionary_encode()
    hashes = word_hashes(shapes.dictionary)[shapes.indices.to_numpy()][words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    owner, count = words.owners, len(texts)
    same = np.r_[False, (words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])][:len(owner)]
    signs = mixed(hashes + same.astype(np.uint64))
    found = []
    with np.errstate(over="ignore"):
        for n in range(1, NGRAM + 1):
            last = len(signs) - n + 1
            if last <= 0:
                break
            gram = np.full(last, n, np.uint64)
            for k in range(n):
                gram = gram * np.uint64(0x9E3779B97F4A7C15) + signs[k:last + k]
            within = owner[:last] == owner[n - 1:]
            found.append(owner[:last][within] * FEATURES + (mixed(gram[within]) % np.uint64(FEATURES)).astype(np.int64))
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs % FEATURES, np.searchsorted(pairs, np.arange(count + 1) * FEATURES)


def trained(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit a model on up to ``rows`` documents with a label.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor); rows with another or no
    quality are left out. Only the chosen documents' features reach Spark's driver. If
    all labels are alike or there are none, every text gets the same score.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                features, starts = indicators(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("quality"), pa.ListArray.from_arrays(starts.astype(np.int32), features.astype(np.int32))], ["quality", "features"])

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("int").alias("quality"))
              .mapInArrow(featured, "quality int, features array<int>").toArrow())
    rows = [features.values.to_numpy() for features in sample["features"]]
    return fitted(rows, sample["quality"].to_numpy().astype(np.int64) * 2 - 1)


def fitted(rows: list[np.ndarray], signs: np.ndarray, penalty: float = 1.0, passes: int = 8) -> QualityModel:
    """Fit on feature rows and their signs (1 good, -1 poor); a fifth of the rows only calibrates."""
    if len(set(signs.tolist())) < 2:
        return QualityModel(np.zeros(FEATURES, np.float32), 0.0, 0.0, 3.0 * float(np.sign(signs.sum()) or 1))
    rng = np.random.default_rng(7)
    order = rng.permutation(len(rows))
    fit, rest = (order, order) if len(rows) < 50 else (order[len(rows) // 5:], order[:len(rows) // 5])
    counts = {s: np.ones(FEATURES) for s in (1, -1)}
    for i in fit:
        counts[signs[i]][rows[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[-1] / counts[-1].sum())
    ratio[(counts[1] == 1) & (counts[-1] == 1)] = 0
    # Rows have unit length, so long texts don't outweigh short ones.
    values = {int(i): ratio[rows[i]] for i in fit}
    squares = {i: float(v @ v) + 1 for i, v in values.items()}
    weights, bias, alpha = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    for _ in range(passes):
        for i in rng.permutation(fit):
            i = int(i)
            slope = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - slope / squares[i], 0.0), penalty)
            if new != alpha[i]:
                step = (new - alpha[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                bias, alpha[i] = bias + step, new
    scaled = (weights * ratio).astype(np.float32)
    margins = np.array([float(scaled[rows[i]].sum()) + bias for i in rest])
    return QualityModel(scaled, bias, *calibrated(margins, signs[rest] > 0))


def calibrated(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns margins into probabilities."""
    high, low = (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2)
    target, at = np.where(good, high, low), np.array([1.0, 0.0])
    inputs = np.stack([margins, np.ones(len(margins))])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(at @ inputs, -30, 30)))
        curve = (inputs * np.maximum(chance * (1 - chance), 1e-6)) @ inputs.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, inputs @ (target - chance) - 1e-3 * (at - [1, 0]))
        at = at + np.clip(step, -1, 1)
    return float(max(at[0], 0.0)), float(at[1])


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every text; repeated rows stay."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(part.column("text")))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def good_only(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """The documents with a score of at least ``least``, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(model.scores(part.column("text")) >= least))

    return docs.mapInArrow(keep, docs.schema)
