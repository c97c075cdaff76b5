"""The elbow curve: how well k clusters fit the customers, for many k at once.

Every pass over the customers serves all k: each task finds the nearest centres
of each clustering and returns sums per cluster, from which the next centres
follow.  So nine clusterings need as many passes as the slowest of them alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.ml.clustering import MAX_ITERATIONS, scaled_cluster_features

#: Customers from which the first centres are chosen, drawn by a hash.
SAMPLE_ROWS = 2000
#: Choices of first centres that are tried on the sample for each k.
STARTS = 5
#: The passes end when no centre moves by more than this, in standard deviations.
LEAST_MOVE = 1e-6


def cluster_sums(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each centre: the number of rows nearest to it, their squared distances and their columns, summed."""
    distances = np.stack([((rows - c) ** 2).sum(1) for c in centres], 1)
    nearest = distances.argmin(1)
    measures = [np.ones(len(rows)), distances.min(1), *rows.T]
    return np.stack([np.bincount(nearest, m, len(centres)) for m in measures], 1)


def next_centres(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The means of the clusters; an empty one keeps its centre."""
    return np.where(sums[:, :1] > 0, sums[:, 2:] / np.maximum(sums[:, :1], 1), centres)


def first_centres(sample: np.ndarray, k: int, draw: np.random.Generator) -> np.ndarray:
    """Centres that suit the sample: distant rows are likelier to be chosen, then k-means runs on the sample."""
    best, least = None, np.inf
    for _ in range(STARTS):
        centres = sample[draw.integers(len(sample))][None]
        while len(centres) < k:
            far = np.min([((sample - c) ** 2).sum(1) for c in centres], 0)
            chance = far / far.sum() if far.sum() > 0 else None
            centres = np.vstack([centres, sample[draw.choice(len(sample), p=chance)]])
        for _ in range(MAX_ITERATIONS):
            sums = cluster_sums(sample, centres)
            moved = next_centres(sums, centres)
            if np.allclose(moved, centres, rtol=0, atol=LEAST_MOVE):
                break
            centres = moved
        if sums[:, 1].sum() < least:
            best, least = centres, sums[:, 1].sum()
    return best


def _all_sums(features: DataFrame, centres: Mapping[int, np.ndarray]) -> dict[int, np.ndarray]:
    """``cluster_sums`` of all rows for each k, in one pass."""
    width = next(iter(centres.values())).shape[1]
    names = ["n", "cost", *(f"x{i}" for i in range(width))]

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {k: np.zeros((k, width + 2)) for k in centres}
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            for k in centres:
                sums[k] += cluster_sums(rows, centres[k])
        for k, found in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([k] * k, pa.int32()), pa.array(range(k), pa.int32()), *map(pa.array, found.T)], ["k", "cluster", *names])

    parts = features.mapInArrow(sum_up, "k int, cluster int, " + ", ".join(f"{n} double" for n in names))
    totals = {k: np.zeros((k, width + 2)) for k in centres}
    for row in parts.groupBy("k", "cluster").agg(*[F.sum(n).alias(n) for n in names]).collect():
        totals[row.k][row.cluster] = row[2:]
    return totals


def elbow_curve(df: DataFrame, ks: Iterable[int] = range(2, 11), seed: int = 42) -> DataFrame:
    """Within-cluster sum of squares (``wssse``) for each k, on the scaled cluster features.

    Every customer counts in every pass.  Without usable customers, all sums are 0.
    """
    ks = sorted({int(k) for k in ks})
    order = F.xxhash64(F.lit(seed), "customer_id", "scaled")
    features = scaled_cluster_features(df).select("scaled", order.alias("place")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sample = np.array([r.scaled for r in features.orderBy("place", "scaled").limit(SAMPLE_ROWS).collect()])
        costs = dict.fromkeys(ks, 0.0)
        draw = np.random.default_rng(seed)
        moving = {k: first_centres(sample, k, draw) for k in ks} if len(sample) else {}
        for _ in range(MAX_ITERATIONS):
            if not moving:
                break
            sums = _all_sums(features.select("scaled"), moving)
            costs |= {k: float(s[:, 1].sum()) for k, s in sums.items()}
            moved = {k: next_centres(sums[k], c) for k, c in moving.items()}
            moving = {k: c for k, c in moved.items() if np.abs(c - moving[k]).max() > LEAST_MOVE}
    finally:
        features.unpersist()
    return df.sparkSession.createDataFrame(list(costs.items()), "k int, wssse double")
