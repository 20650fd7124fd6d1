"""Document fingerprints that estimate how much of one document another contains.

A fingerprint keeps every shingle hash below a fixed share of the hash range. So
the fingerprints of a long and a short document sample both texts at the same rate,
and the fingerprint of a union is the union of the fingerprints.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopflow.llm.columnar import mixed, plain_words, shingles, slices, word_hashes

#: Words of a shingle, and one of how many shingles is kept.
WIDTH, SCALE = 5, 8


def sketches(texts: pa.Array, width: int = WIDTH, scale: int = SCALE) -> list[np.ndarray]:
    """Sorted hashes kept of each text; null counts as empty.

    Every text keeps at least its smallest hash. A text without words keeps one hash of
    itself, so only equal ones of these agree.
    """
    distinct = pc.fill_null(texts, "").dictionary_encode()
    texts = distinct.dictionary
    hashes, starts = shingles(plain_words(texts), width)
    below = np.uint64((1 << 64) // scale)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    keep = hashes < below
    kept, owners = hashes[keep], owner[keep]
    order = np.lexsort((kept, owners))
    parts = np.split(kept[order], np.searchsorted(owners[order], np.arange(1, len(texts))))
    for i in range(len(texts)):
        if len(parts[i]):
            parts[i] = parts[i][np.r_[True, parts[i][1:] != parts[i][:-1]]]
        elif starts[i + 1] > starts[i]:
            parts[i] = hashes[starts[i]:starts[i + 1]].min(keepdims=True)
        else:
            parts[i] = mixed(word_hashes(texts.slice(i, 1)))
    return [parts[i] for i in distinct.indices.to_pylist()]


def written(sketch: np.ndarray) -> str:
    """A sketch as text: its sorted 64-bit hashes, big-endian, in base 64."""
    return base64.b64encode(sketch.astype(">u8").tobytes()).decode()


def read(fingerprint: str) -> np.ndarray:
    """The hashes of a written fingerprint."""
    return np.frombuffer(base64.b64decode(fingerprint), ">u8").astype(np.uint64)


def merged(fingerprints: Sequence[str]) -> str:
    """Fingerprint of all the documents together."""
    return written(np.unique(np.concatenate([read(f) for f in fingerprints])))


def containment(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of the smaller document's shingles that the larger one has too."""
    return len(np.intersect1d(one, other, assume_unique=True)) / min(len(one), len(other))


def fingerprints(docs: DataFrame, columns: dict[str, str], likeness: dict[str, tuple[str, str]], texts: Sequence[str]) -> DataFrame:
    """Fingerprint several text columns of each row and compare them.

    ``columns`` names the column for the fingerprint of each text column that is returned
    with one; ``likeness`` names each comparison and the two text columns it compares;
    ``texts`` are the text columns, which are not returned. All other columns stay. A null
    text counts as empty; repeated rows stay; an empty table gives an empty one.
    """
    kept = [c for c in docs.columns if c not in texts]
    kinds = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept]
    kinds += [f"{c} string" for c in columns.values()] + [f"{c} double" for c in likeness]

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, texts[0]):
                whole = sketches(pa.concat_arrays([part.column(t) for t in texts]))
                of = {t: whole[k * part.num_rows:(k + 1) * part.num_rows] for k, t in enumerate(texts)}
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), *(pa.array(map(written, of[t]), pa.string()) for t in columns),
                     *(pa.array(map(containment, of[a], of[b]), pa.float64()) for a, b in likeness.values())],
                    [*kept, *columns.values(), *likeness])

    return docs.mapInArrow(fingerprint, ", ".join(kinds))
