"""Nearest neighbours by inner product, through a few random projections.

Distances between projections to a few Gaussian directions follow the real
distances: their squared ratio has a chi-square distribution.  Candidates are
therefore taken from a kd-tree over the projections, nearest first, and verified
on the original vectors.  The search ends when a vector nearer than those found
would, by that distribution, almost surely have come up already (Sun et al.,
"SRS: Solving c-Approximate Nearest Neighbor Queries with a Tiny Index", 2014).

A coordinate that brings all vectors to one length turns the largest inner
product into the smallest distance.  The vectors are dealt out in shards of
bounded size, each with a tree of its own; blocks of queries visit every shard.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Projected dimensions; an even number keeps the distribution a finite sum.
PROJECTED = 8
#: How surely a missing neighbour would have been seen when the search stops.
CONFIDENCE = 0.97
LEAF_ROWS = 256
SHARD_ROWS = 16_384
BLOCK_QUERIES = 4096


def chi_square_limit(confidence: float = CONFIDENCE, degrees: int = PROJECTED) -> float:
    """The value that a chi-square variable stays below with chance ``confidence``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))
        low, high = (x, high) if 1 - above < confidence else (low, x)
    return high


def kd_leaves(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Split ``rows`` at the median of their widest dimension until leaves are small."""
    if len(rows) <= LEAF_ROWS:
        return [rows]
    part = points[rows]
    widest = np.argmax(part.max(axis=0) - part.min(axis=0))
    order = rows[np.argsort(part[:, widest], kind="stable")]
    half = len(rows) // 2
    return kd_leaves(points, order[:half]) + kd_leaves(points, order[half:])


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, length: float, k: int) -> pd.DataFrame:
    """The ``k`` best of ``vectors`` for each query; ``length`` is the greatest length of any vector."""
    padded = np.sqrt(np.maximum(0, length**2 - (vectors**2).sum(axis=1)))
    directions = np.random.default_rng(3).standard_normal((vectors.shape[1] + 1, PROJECTED))
    points = np.column_stack([vectors, padded]) @ directions
    scale = length / np.sqrt((queries**2).sum(axis=1))
    aims = (queries * scale[:, None]) @ directions[:-1]
    leaves = kd_leaves(points, np.arange(len(ids)))
    low, high = (np.array([f(points[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
    ends = np.cumsum([len(leaf) for leaf in leaves])
    order = np.concatenate(leaves)
    ids, vectors = ids[order], vectors[order]
    limit, found = chi_square_limit(), []
    for query_id, query, aim, stretch in zip(query_ids, queries, aims, scale):
        gaps = (np.maximum(0, np.maximum(low - aim, aim - high)) ** 2).sum(axis=1)
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        # A matrix product rounds by position; what it lets through is scored again, alike for equal rows.
        slack = 1e-9 * length * length / stretch
        for leaf in np.argsort(gaps, kind="stable"):
            full = len(best) == k
            if full and gaps[leaf] > limit * max(0.0, 2 * length**2 - 2 * stretch * best[-1]):
                break
            first = ends[leaf] - len(leaves[leaf])
            rough = vectors[first : ends[leaf]] @ query
            rows = first + np.flatnonzero(rough >= (best[-1] - slack if full else -np.inf))
            rows = rows[ids[rows] != query_id]
            if len(rows):
                best_ids = np.concatenate([best_ids, ids[rows]])
                best = np.concatenate([best, (vectors[rows] * query).sum(axis=1)])
                ranked = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[ranked], best[ranked]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best}))
    return pd.concat(found)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of every query row.

    ``vectors`` holds ``vec_id`` and ``embedding`` (array of numbers); other
    columns are ignored.  ``is_query`` picks the queries.  Nearness is the inner
    product in double precision.  Returns ``query_id, rank`` (from 1), ``vec_id,
    score``, ties by smaller ``vec_id``; fewer than ``k`` rows if there are fewer
    candidates.  Vectors that are null, zero or hold a null or non-finite
    component take no part, nor do those of another length than most; a repeated
    id names one vector, whose rows are no neighbours of each other; no rows give
    no rows.
    """
    wide = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", wide.alias("vector"), is_query.alias("is_query")).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    shapes = rows.groupBy(F.size("vector").alias("width")).agg(
        F.count("*").alias("n"), F.count_if("is_query").alias("queries"), F.max(norm).alias("length")
    )
    shape = shapes.orderBy(F.desc("n"), "width").first()
    width, count, queries, length = shape if shape else (0, 0, 0, 0.0)
    shards, blocks = max(1, math.ceil(count / SHARD_ROWS)), max(1, math.ceil(queries / BLOCK_QUERIES))
    rows = rows.where(F.size("vector") == width)
    place = F.xxhash64("vec_id")

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    candidates = rows.select("vec_id", "vector", F.lit(False).alias("asks"), F.pmod(place, F.lit(shards)).alias("shard"), each(blocks).alias("block"))
    questions = rows.where("is_query").select(
        "vec_id", "vector", F.lit(True).alias("asks"), each(shards).alias("shard"), F.pmod(place, F.lit(blocks)).alias("block")
    )

    def search(part: pd.DataFrame) -> pd.DataFrame:
        asks = part["asks"].to_numpy(bool)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, data = part["vec_id"].to_numpy(), np.stack(part["vector"].to_list())
        return search_shard(ids[~asks], data[~asks], ids[asks], data[asks], length, k)

    found = candidates.unionByName(questions).groupBy("block", "shard").applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
