"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Two close vectors have close projections in nearly every direction, two others only
in some (Huang et al., "Query-Aware Locality-Sensitive Hashing", VLDB 2015).  Each of
``PROJECTIONS`` random projections is sorted, and every vector collides with those
that lie in a window centred on its own value.  Pairs are compared exactly only if
they collide often enough; that count is set so that a pair at the cosine limit
reaches it with the chance ``RECALL``.

In a sorted projection, a window is the difference of two prefixes.  Prefixes are
kept as bit sets and collisions are added up bit by bit, so one machine word counts
for 64 pairs.

Large tables are first dealt into cells of a few further projections, several times
over, so that close vectors share a cell at least once, again with the chance
``RECALL``.  How many projections and repetitions depends on the number of vectors;
few vectors need none.  A pair counts in the first dealing that brings it together.
Cells with many vectors are divided into blocks, and each two blocks meet in a task
of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components, joined_rows
from shoplens.llm.projection_search import usable
from shoplens.llm.rows import cut_lineage

PROJECTIONS = 32
RECALL = 0.995
#: Half the width of a window, in distances between two vectors at the cosine limit.
REACH = 1.8
#: Width of a dealing cell; projections of unit vectors have a standard deviation of 1.
CELL = 2.0
#: Sending one more copy of a vector costs about as much as this many comparisons.
COPY_COST = 4096
BLOCK_ROWS = 8192
TILE = 1024


def collision_limit(projections: int = PROJECTIONS, recall: float = RECALL) -> int:
    """The count of collisions that a pair at the cosine limit reaches with the chance ``recall``."""
    hit = math.erf(REACH / math.sqrt(2))
    missed, count = 0.0, projections
    while missed < recall:
        missed += math.comb(projections, count) * hit**count * (1 - hit) ** (projections - count)
        count -= 1
    return count + 1


def dealing(count: int, distance: float) -> tuple[int, int]:
    """How many projections make a cell, and how often to deal, at least cost for ``count`` vectors.

    Vectors up to ``distance`` apart then share a cell with the chance ``RECALL``.
    """

    def same_cell(apart: float) -> float:
        x = CELL / apart
        return math.erf(x / math.sqrt(2)) - math.sqrt(2 / math.pi) / x * (1 - math.exp(-x * x / 2))

    def plan(width: int) -> tuple[float, int, int]:
        together = same_cell(distance) ** width
        times = 1 if together >= RECALL else math.ceil(math.log(1 - RECALL) / math.log(1 - together))
        return times * (count * same_cell(math.sqrt(2)) ** width / 2 + COPY_COST), width, times

    return min(plan(width) for width in range(33))[1:]


def prefix_sets(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values in order, and for each place the set of rows that come before it, as bits."""
    order = np.argsort(values, kind="stable")
    sets = np.zeros((len(values) + 1, TILE // 64), np.uint64)
    sets[np.arange(1, len(values) + 1), order // 64] = np.uint64(1) << (order % 64).astype(np.uint64)
    return values[order], np.bitwise_or.accumulate(sets, axis=0)


def frequent_pairs(asking: np.ndarray, tile: list[tuple[np.ndarray, np.ndarray]], window: float, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row of ``asking`` and a row of ``tile`` that collide in at least ``least`` projections."""
    # The counters start so far below a power of two that reaching ``least`` sets their highest bit.
    bits = len(tile).bit_length()
    start = (1 << bits) - least
    counters = [np.full((len(asking), TILE // 64), -(start >> k & 1), np.int64).view(np.uint64) for k in range(bits)]
    reached = np.zeros_like(counters[0])
    for values, (ordered, sets) in zip(asking.T, tile):
        carry = sets[np.searchsorted(ordered, values + window, "right")] ^ sets[np.searchsorted(ordered, values - window, "left")]
        for counter in counters:
            both = counter & carry
            counter ^= carry
            carry = both
        reached |= carry
    return np.nonzero(np.unpackbits(reached.view(np.uint8), axis=1, bitorder="little"))


def cosines(a: np.ndarray, b: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products of ``a[rows]`` with ``b[others]``; many pairs come from one matrix product."""
    if len(rows) * 16 > len(a) * len(b):
        return (a @ b.T)[rows, others]
    return np.einsum("ij,ij->i", a[rows], b[others])


def link_block(part: pd.DataFrame, least_cosine: float, window: float) -> pd.DataFrame:
    """Links between the two blocks of a task, or within its only one.

    Returns for each row with a link ``id``, ``links`` (vectors linked to it) and
    ``root``, the least row that links lead to here.
    """
    part = part.sort_values("id", ignore_index=True)
    data, cells = np.stack(part["vector"].to_list()), np.stack(part["cells"].to_list())
    copies, time = part["copies"].to_numpy(), int(part["time"].iloc[0])
    points = data @ np.random.default_rng(11).standard_normal((data.shape[1], PROJECTIONS))
    least = collision_limit()
    links, label = np.zeros(len(part), np.int64), np.arange(len(part))
    blocks = part["block"].to_numpy()
    left, right = (np.flatnonzero(blocks == b) for b in (blocks.min(), blocks.max()))
    within = blocks.min() == blocks.max()
    if within and part["first"].iloc[0] != part["second"].iloc[0]:
        return pd.DataFrame({"id": [], "links": [], "root": []})
    for j in range(0, len(right), TILE):
        others = right[j : j + TILE]
        tile = [prefix_sets(points[others, k]) for k in range(PROJECTIONS)]
        for i in range(0, j + 1 if within else len(left), TILE):
            rows = left[i : i + TILE]
            a, b = frequent_pairs(points[rows], tile, window, least)
            near = cosines(data[rows], data[others], a, b) >= least_cosine
            a, b = rows[a[near]], others[b[near]]
            # Each pair once: in one order, and in the first dealing that brings it together.
            once = (a < b if within else a != b) & ~(cells[a, :time] == cells[b, :time]).any(axis=1)
            a, b = a[once], b[once]
            if len(a):
                links += np.bincount(a, copies[b], len(part)).astype(np.int64) + np.bincount(b, copies[a], len(part)).astype(np.int64)
                label = joined_rows(label, a, b)
    ids, linked = part["id"].to_numpy(), links > 0
    return pd.DataFrame({"id": ids[linked], "links": links[linked], "root": ids[label[linked]]})


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """Links and near-duplicate group of every vector.

    ``vectors`` holds ``vec_id`` and ``embedding`` (array of numbers); other columns
    are ignored.  Two vectors are linked if their cosine, in double precision, is at
    least ``least_cosine``; about 1 in 100 pairs at the limit itself may be missed,
    far fewer above it, and copies never.

    Returns one row per row of ``vectors``: ``vec_id, n_links`` (other rows linked
    to it) and ``component_id``, the smallest ``vec_id`` that links lead to.
    Vectors that are null, zero, of another length than most, or that hold a null
    or non-finite component have no links, nor have rows without an id.  A repeated
    row counts as one more vector.  No rows give no rows.
    """
    wide = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", F.when(F.col("vec_id").isNotNull() & usable(F.col("embedding")), wide).alias("vector"))
    shape = rows.where("vector is not null").groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = shape.width if shape else 0
    # Equal vectors go on as one row; two hashes of 64 bits tell them apart.
    key = F.when(F.size("vector") == width, F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")))
    rows = rows.withColumn("key", key)
    contents = rows.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
    contents = cut_lineage(contents)
    distance = math.sqrt(2 - 2 * least_cosine)
    dimensions, times = dealing(contents.count(), distance)

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng(7)
        directions, shifts = rng.standard_normal((width, times * dimensions)), rng.uniform(0, CELL, times * dimensions)
        mix = rng.integers(1, 1 << 62, dimensions) | 1
        for part in parts:
            if len(part):
                data = np.stack(part["vector"].to_list())
                data /= np.abs(data).max(axis=1, keepdims=True)
                data /= np.linalg.norm(data, axis=1, keepdims=True)
                grid = np.floor((data @ directions + shifts) / CELL).astype(np.int64)
                cells = (grid.reshape(len(part), times, dimensions) * mix).sum(axis=2)
                yield pd.DataFrame({"id": part["id"], "copies": part["copies"], "vector": list(data), "cells": list(cells)})

    dealt = contents.select("id", "copies", "vector").mapInPandas(deal, "id long, copies long, vector array<double>, cells array<long>")
    placed = cut_lineage(dealt).select("id", "copies", "vector", "cells", F.posexplode("cells").alias("time", "cell"))
    sizes = placed.groupBy("time", "cell").count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS))
    met = placed.join(sizes, ["time", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}).drop("count", "blocks", "other")
    window = REACH * distance
    # Comparing takes far longer than reading, so partitions are not merged by their size.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    meeting = ["time", "cell", "first", "second"]
    compared = met.repartition(tasks, *meeting).groupBy(*meeting)
    found = cut_lineage(compared.applyInPandas(lambda part: link_block(part, least_cosine, window), "id long, links long, root long"))
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("id != root").select("id", "root")).withColumnRenamed("node", "id")
    known = contents.select("key", "id", "copies").join(totals, "id", "left").join(groups, "id", "left").select(
        "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return rows.select("vec_id", "key").join(known, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
