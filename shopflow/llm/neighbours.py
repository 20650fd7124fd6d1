"""Exact nearest neighbours of a set of query vectors by a block matrix join.

Queries and candidates are dealt into groups, and each pair of groups forms a tile, which one task
searches block by block. In a block, vectors rounded to 8 bits give all distances with a proven error bound. Only
pairs that the bound can't rule out are measured again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Vectors that are compared at once.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 4096
#: About how many vectors a tile has at most; larger tiles mean fewer copies of each vector.
QUERY_TILE, CANDIDATE_TILE = 1 << 16, 1 << 16


def nearest(vectors: DataFrame, is_query: Column, count: int = 10) -> DataFrame:
    """The ``count`` vectors with the smallest Euclidean distance to each query.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score`` (the distance in double precision), ties in order of ``vec_id``.
    A query with fewer candidates gets all of them. Vectors that are null or zero or
    hold null or non-finite components take no part, nor do rows without a ``vec_id``. Of rows
    that share a ``vec_id`` the smallest vector counts. Only vectors of equal length are compared.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = (vectors.where("vec_id is not null and embedding is not null").where(sound)
              .groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("width", F.size("embedding")))
    # Of equal vectors only those with the smallest ids can be among the nearest of any query.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1).drop("copy")
    queries, all_rows = vectors.select(F.count_if(is_query), F.count("*")).first()
    rows, columns = max(1, -(-queries // QUERY_TILE)), max(1, -(-all_rows // CANDIDATE_TILE))
    # Few candidates still make work for every core.
    columns = max(columns, min(-(-all_rows // CANDIDATE_BLOCK), 2 * vectors.sparkSession.sparkContext.defaultParallelism))
    tile = ["row", "column", "width"]

    def search(own: pa.Table, others: pa.Table) -> pa.Table:
        return pa.table(_searched(*_arrays(own), *_arrays(others), count), ["query_id", "vec_id", "score"])

    merged = Window.partitionBy("query_id").orderBy("score", "vec_id")
    # The tiles meet in a shuffle: copies of the queries for each column are too much to broadcast.
    return (_dealt(usable.where(is_query), "row", rows, "column", columns).groupBy(*tile)
            .cogroup(_dealt(candidates, "column", columns, "row", rows).groupBy(*tile))
            .applyInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(merged)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))


def _dealt(vectors: DataFrame, own: str, groups: int, other: str, others: int) -> DataFrame:
    """Each vector in its group of ``own``, once for each group of ``other``."""
    return vectors.select("vec_id", "embedding", "width", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias(own),
                          F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))


def _arrays(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a group, all of one length."""
    values = vectors["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return vectors["vec_id"].to_numpy().astype(np.int64), values.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def _searched(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> list[np.ndarray]:
    """Query, vector and distance of the ``count`` nearest vectors of each query in a tile."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for i in range(0, len(query_ids) if len(ids) else 0, QUERY_BLOCK):
        own = query_ids[i:i + QUERY_BLOCK], queries[i:i + QUERY_BLOCK]
        blocks = [_block(*own, ids[k:k + CANDIDATE_BLOCK], vectors[k:k + CANDIDATE_BLOCK], count) for k in range(0, len(ids), CANDIDATE_BLOCK)]
        query, vector, distance = map(np.concatenate, zip(*blocks))
        order = np.lexsort((vector, distance, query))
        order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < count]
        found.append((query[order], vector[order], distance[order]))
    return [np.concatenate(column) for column in zip(*found)]


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors as whole numbers from -127 to 127, the scale of each, and the length of what rounding lost."""
    scale = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(vectors - whole * scale[:, None], axis=1)


def _block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and distance of all pairs that can be among the nearest of the block."""
    queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    (a, a_scale, a_lost), (b, b_scale, b_lost) = rounded(queries), rounded(vectors)
    # Sums of products of whole numbers are exact in this type.
    exact = np.float32 if queries.shape[1] * 127 * 127 < 1 << 24 else np.float64
    products = (a.astype(exact) @ b.astype(exact).T).astype(np.float64) * a_scale[:, None] * b_scale
    a_size, b_size = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    squares = np.square(a_size)[:, None] + np.square(b_size) - 2 * products
    error = 2 * (a_lost[:, None] * b_size + (a_size + a_lost)[:, None] * b_lost) + 1e-9 * (np.square(a_size)[:, None] + np.square(b_size))
    own = query_ids[:, None] == ids
    most = np.where(own, np.inf, squares + error)
    if len(ids) > count:
        most = np.partition(most, count - 1, axis=1)[:, count - 1:count]
    else:
        most = np.full((len(queries), 1), np.inf)
    row, column = np.nonzero((squares - error <= most) & ~own)
    distances = [np.sqrt(np.square(queries[row[k:k + 65536]] - vectors[column[k:k + 65536]]).sum(axis=1)) for k in range(0, len(row), 65536)]
    return query_ids[row], ids[column], np.concatenate([np.zeros(0), *distances])
