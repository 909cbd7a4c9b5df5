"""Nearest vectors by cosine, through a few random projections.

Vectors of length one are projected to a few dimensions by a Gaussian matrix, whose projections
are stable: a projected squared distance over the true one follows a chi-square distribution.
Each block of vectors is indexed by a kd-tree over its projections.  A query visits leaves by
growing projected distance and verifies their vectors exactly, until a nearer vector than the
worst one found would, with the chosen confidence, have been projected nearer than the next leaf.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.batches import longs

#: Projected dimensions (even), vectors in a leaf, in a block, and queries that meet a block at a time.
PROJECTED, LEAF, BLOCK, QUERIES = 8, 64, 8192, 50_000
CONFIDENCE = 0.98
#: Leaves whose vectors are verified before the stopping test is repeated.
STEP = 4


def chi_square_quantile(share: float, freedom: int) -> float:
    """The value that a chi-square variable of even ``freedom`` stays below with probability ``share``."""
    below = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the leaves: halves at the median of the widest dimension, down to ``LEAF``."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        own = points[rows]
        by = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(rows) // 2)
        todo += [rows[by[:len(rows) // 2]], rows[by[len(rows) // 2:]]]
    return leaves


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 ) -> tuple[list[int], list[int], list[float]]:
    """The ``k`` nearest vectors of a block for each query, as query id, vector id and cosine."""
    norms, query_norms = np.sqrt((vectors**2).sum(1)), np.sqrt((queries**2).sum(1))
    matrix = np.random.default_rng(7).standard_normal((vectors.shape[1], PROJECTED))
    points = vectors / norms[:, None] @ matrix
    leaves = kd_leaves(points)
    low = np.array([points[rows].min(0) for rows in leaves])
    high = np.array([points[rows].max(0) for rows in leaves])
    limit = chi_square_quantile(CONFIDENCE, PROJECTED)
    out: tuple[list[int], list[int], list[float]] = ([], [], [])
    for query_id, query, norm, point in zip(query_ids, queries, query_norms, queries / query_norms[:, None] @ matrix):
        far = (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(1)
        order = np.argsort(far)
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        for a in range(0, len(order), STEP):
            if len(best) == k and far[order[a]] > limit * max(2 - 2 * best[-1], 0):
                break
            rows = np.concatenate([leaves[leaf] for leaf in order[a:a + STEP]])
            rows = rows[ids[rows] != query_id]
            best = np.append(best, (vectors[rows] * query).sum(1) / (norms[rows] * norm))
            best_ids = np.append(best_ids, ids[rows])
            first = np.lexsort((best_ids, -best))[:k]
            best, best_ids = best[first], best_ids[first]
        out[0].extend([query_id] * len(best))
        out[1].extend(best_ids.tolist())
        out[2].extend(best.tolist())
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest of ``vectors`` for each of ``queries``.

    Both hold ``vec_id`` and ``embedding``.  ``score`` is the cosine in double precision; ties go
    to the smaller ``vec_id``; a vector with the query's own id is no candidate.  Vectors that are
    null, all zero, or hold nulls or numbers that aren't finite take no part, and only vectors of
    equal length meet.  A repeated row counts once.  Other columns are ignored; empty tables give
    an empty result.
    """
    usable = lambda df: df.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)).dropDuplicates(["vec_id"])
    # Of equal vectors, only the k + 1 with the smallest ids can be among the k nearest of others.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    vectors = usable(vectors).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    queries = usable(queries)
    blocks, parts = max(1, -(-vectors.count() // BLOCK)), max(1, -(-queries.count() // QUERIES))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["length", "block", "part"]
    left = vectors.select("*", F.size("embedding").alias("length"), own(blocks).alias("block"), each(parts).alias("part"))
    right = queries.select("*", F.size("embedding").alias("length"), own(parts).alias("part"), each(blocks).alias("block"))

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        found = ([], [], [])
        if len(candidates) and len(asked):
            found = search_block(longs(candidates["vec_id"].combine_chunks()), _matrix(candidates["embedding"]),
                                 longs(asked["vec_id"].combine_chunks()), _matrix(asked["embedding"]), k)
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2], pa.float64())})

    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
