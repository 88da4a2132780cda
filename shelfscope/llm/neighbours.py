"""Nearest neighbours by stable projections and incremental search in a kd-tree.

Vectors are dealt into blocks. Each block's vectors are projected to a few dimensions with
Gaussian weights, which keeps distances up to a chi-square factor, and ordered by a kd-tree
of the projections. A query visits the tree's leaves from the nearest projected box
outwards and verifies their vectors in full. It stops when the chi-square distribution
says that a vector nearer than those found would almost surely have been seen.

Largest inner products become smallest distances by one further coordinate that gives
all indexed vectors the same length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shelfscope.session import ship_package

from .staging import stage

DIMENSIONS = 8
BLOCK_ROWS, QUERY_ROWS, LEAF_ROWS = 16_384, 1024, 64


def _weights(size: int) -> np.ndarray:
    return np.random.default_rng(13).standard_normal((size + 1, DIMENSIONS))


def chi_square(value: np.ndarray) -> np.ndarray:
    """The chi-square distribution function for DIMENSIONS (an even number of) degrees of freedom."""
    half = value / 2
    term, total = np.ones_like(half), np.ones_like(half)
    for i in range(1, DIMENSIONS // 2):
        term = term * half / i
        total = total + term
    return 1 - np.exp(-half) * total


def kd_order(points: np.ndarray) -> np.ndarray:
    """An order of the points in which every LEAF_ROWS of them form a leaf of a kd-tree."""
    order, waiting = np.arange(len(points)), [(0, len(points))]
    while waiting:
        low, high = waiting.pop()
        if high - low <= LEAF_ROWS:
            continue
        own = points[order[low:high]]
        axis = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
        leaves = -(-(high - low) // LEAF_ROWS)
        middle = leaves // 2 * LEAF_ROWS
        order[low:high] = order[low:high][np.argpartition(own[:, axis], middle)]
        waiting += [(low, low + middle), (low + middle, high)]
    return order


def _index(longest: float):
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        rest = np.sqrt(np.maximum(0, longest ** 2 - (vectors ** 2).sum(axis=1)))
        points = np.column_stack([vectors, rest]) @ _weights(vectors.shape[1])
        order = kd_order(points)
        return pd.DataFrame({"ids": [rows["id"].to_numpy(np.int64)[order].tobytes()],
                             "vectors": [vectors[order].tobytes()], "points": [points[order].tobytes()]})
    return build


def _queries(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    return pd.DataFrame({"query_ids": [rows["id"].to_numpy(np.int64).tobytes()], "queries": [vectors.tobytes()]})


def search_block(ids: np.ndarray, vectors: np.ndarray, points: np.ndarray, own: int, query: np.ndarray,
                 count: int, longest: float, certainty: float) -> tuple[np.ndarray, np.ndarray]:
    """The ids and inner products of a block's ``count`` best vectors, ties to smaller ids."""
    leaf_starts = np.arange(0, len(ids), LEAF_ROWS)
    low, high = np.minimum.reduceat(points, leaf_starts), np.maximum.reduceat(points, leaf_starts)
    at = np.append(query, 0.0) @ _weights(len(query))
    boxes = (np.maximum(0, np.maximum(low - at, at - high)) ** 2).sum(axis=1)
    order = np.argsort(boxes)
    best, score = np.zeros(0, dtype=np.int64), np.zeros(0)
    step = 8
    for first in range(0, len(order), step):
        if len(best) >= count:
            least = np.partition(score, len(score) - count)[len(score) - count]
            distance = max(1e-12, query @ query + longest ** 2 - 2 * least)
            seen = ((points[best[score >= least]] - at) ** 2).sum(axis=1).max()
            # Vectors equal to a found one have its projection, so ties are complete too.
            if boxes[order[first]] > seen * (1 + 1e-9) and chi_square(boxes[order[first]] / distance) >= certainty:
                break
        rows = (leaf_starts[order[first: first + step], None] + np.arange(LEAF_ROWS)).ravel()
        rows = rows[rows < len(ids)]
        rows = rows[ids[rows] != own]
        best, score = np.concatenate([best, rows]), np.concatenate([score, vectors[rows] @ query])
        if len(best) > count:
            kept = score >= np.partition(score, len(score) - count)[len(score) - count] - 1e-9
            best, score = best[kept], score[kept]
    # One fixed order of addition gives equal vectors equal products.
    score = np.cumsum(vectors[best] * query, axis=1)[:, -1] if len(best) else score
    order = np.lexsort((ids[best], -score))[:count]
    return ids[best[order]], score[order]


def _search(count: int, longest: float, certainty: float):
    def work(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, own = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                vectors, points, queries = (np.frombuffer(row[c]).reshape(n, -1) for c, n in (
                    ("vectors", len(ids)), ("points", len(ids)), ("queries", len(own))))
                found = [search_block(ids, vectors, points, i, q, count, longest, certainty)
                         for i, q in zip(own, queries)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own, [len(x) for x, _ in found])),
                     pa.array(np.concatenate([x for x, _ in found])), pa.array(np.concatenate([s for _, s in found]))],
                    names=["query_id", "id", "score"])
    return work


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id",
                       vector_column: str = "embedding", count: int = 20, certainty: float = 0.99) -> DataFrame:
    """For each query row, the ``count`` rows of ``vectors`` with the largest inner products.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``, computed in
    double precision; ties go to the smaller id. A row is no neighbour of its own id.
    Vectors that are null or zero, hold null or non-finite components, or differ in length
    from the most frequent length take no part. ``certainty`` is the chance with which each
    neighbour must have been seen in its block before a search may stop.
    """
    ship_package(vectors.sparkSession)

    def valid(rows: DataFrame) -> DataFrame:
        value = F.col(vector_column).cast("array<double>")
        rows = rows.select(F.col(id_column).cast("long").alias("id"), value.alias("vector"))
        finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    usable = valid(vectors)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    lengths = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(square).alias("square"))
    size, n, most = lengths.orderBy(F.desc("n"), F.desc("size")).first() or (0, 0, 0.0)
    longest, blocks = float(most) ** 0.5, n // BLOCK_ROWS + 1
    asked = valid(queries).where(F.size("vector") == size)
    index = stage(usable.where(F.size("vector") == size)
                  .groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
                  .applyInPandas(_index(longest), "ids binary, vectors binary, points binary"), "vector-index")
    packed = stage(asked.groupBy(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(asked.count() // QUERY_ROWS + 1)).alias("part"))
                   .applyInPandas(_queries, "query_ids binary, queries binary"), "vector-queries")
    # Every query block meets every index block: the rows paired here are blocks, not vectors.
    pairs = index.repartition(blocks).crossJoin(packed)
    found = pairs.mapInArrow(_search(count, longest, certainty), "query_id bigint, id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
