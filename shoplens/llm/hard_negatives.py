"""Hard negatives: for an anchor and a positive, the best rows of other labels that score just below it.

Anchors that point in similar directions share one list of candidates (Abuzaid
et al., "To Index or Not to Index: Optimizing Exact Maximum Inner Product Search",
ICDE 2019).  No member of an anchor cluster lies further from its centre than some
angle, so a candidate's length and its angle to the centre bound its inner product
with every member.  The list is sorted by that bound once; each member walks it
and stops as soon as no later candidate can still count, which makes the result
exact.

The same walk runs twice: for the nearest rows of the anchor's own label, then,
with their scores known, for the rows of other labels.  Candidates are dealt out
in shards and anchors in blocks, both of bounded size, so no task grows with the
table.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.rows import cut_lineage

SHARD_ROWS = 16_384
BLOCK_REQUESTS = 4096
#: Anchors of a block that share one list, on average.
CLUSTER_ANCHORS = 64
#: Candidates that are scored between two checks for the end of the walk.
STRIDE = 1024
#: Vectors are scored in whole numbers: each component is multiplied by this and rounded down.
SCALE = 256


def cluster_directions(directions: np.ndarray, clusters: int, passes: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Unit centres of ``clusters`` groups of unit vectors, and the group of each vector."""
    centres = directions[np.linspace(0, len(directions) - 1, clusters).astype(int)]
    for _ in range(passes):
        group = np.argmax(directions @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, group, directions)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres, np.argmax(directions @ centres.T, axis=1)


def best_candidates(requests: pd.DataFrame, candidates: pd.DataFrame, same_label: bool, k: int) -> pd.DataFrame:
    """The ``k`` best candidates for each request among those within its score limits.

    ``requests``: ``vec_id, positive_id, label, vector, low, high``.  Candidates have
    the request's label or, without ``same_label``, any other.  Returns
    ``anchor_id, positive_id, vec_id, score``.
    """
    ids, labels, data = (candidates[c].to_numpy() for c in ("vec_id", "label", "vector"))
    data = np.stack(data)
    lengths = np.linalg.norm(data, axis=1)
    directions = data / np.where(lengths > 0, lengths, 1)[:, None]
    aims = np.stack(requests["vector"].to_list())
    norms = np.linalg.norm(aims, axis=1)
    headings = aims / np.where(norms > 0, norms, 1)[:, None]
    owners, marks = requests["vec_id"].to_numpy(), requests["label"].to_numpy()
    floors, ceilings = requests["low"].to_numpy(float), requests["high"].to_numpy(float)
    centres, group = cluster_directions(headings, math.ceil(len(aims) / CLUSTER_ANCHORS))
    kept = []
    for number, centre in enumerate(centres):
        members = np.flatnonzero(group == number)
        if not len(members):
            continue
        spread = np.arccos(np.clip(headings[members] @ centre, -1, 1)).max()
        apart = np.arccos(np.clip(directions @ centre, -1, 1)) - spread
        # Slack for rounding: a bound that is a little too high only lengthens the walk.
        bound = lengths * (np.cos(np.maximum(apart, 0)) + 1e-7)
        walk = np.argsort(-bound, kind="stable")
        least = floors[members].copy()
        best = np.empty((3, 0))  # member, score, row of the candidate
        for start in range(0, len(walk), STRIDE):
            active = np.flatnonzero((bound[walk[start]] * norms[members] >= least) & (least <= ceilings[members]))
            if not len(active):
                break
            rows, asking = walk[start : start + STRIDE], members[active]
            scores = aims[asking] @ data[rows].T
            fits = (scores >= least[active, None]) & (scores <= ceilings[asking, None]) & (ids[rows] != owners[asking, None])
            fits &= (labels[rows] == marks[asking, None]) == same_label
            member, row = np.nonzero(fits)
            best = np.concatenate([best, [active[member], scores[member, row], rows[row]]], axis=1)
            best = best[:, np.lexsort((ids[best[2].astype(int)], -best[1], best[0]))]
            place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
            best = best[:, place < k]
            full = best[:, place[place < k] == k - 1]
            least[full[0].astype(int)] = full[1]
        chosen = requests.iloc[members[best[0].astype(int)]]
        kept.append(pd.DataFrame({"anchor_id": chosen["vec_id"].to_numpy(), "positive_id": chosen["positive_id"].to_numpy(), "vec_id": ids[best[2].astype(int)], "score": best[1].astype(np.int64)}))
    return pd.concat(kept)


def _search(requests: DataFrame, rows: DataFrame, row_count: int, request_count: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows for each request, as ``anchor_id, positive_id, rank, vec_id, score``."""
    shards, blocks = max(1, math.ceil(row_count / SHARD_ROWS)), max(1, math.ceil(request_count / BLOCK_REQUESTS))

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts))

    left = requests.select("vec_id", "positive_id", "label", "vector", "low", "high", each(shards).alias("shard"), dealt(blocks).alias("block"))
    # Aliases set these columns apart from the requests', which come from the same rows.
    fields = [F.col(c).alias(c) for c in ("vec_id", "label", "vector")]
    right = rows.select(*fields, dealt(shards).alias("shard"), each(blocks).alias("block"))

    def search(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or given.empty:
            return pd.DataFrame({"anchor_id": [], "positive_id": [], "vec_id": [], "score": []})
        return best_candidates(asked, given, same_label, k)

    schema = "anchor_id long, positive_id long, vec_id long, score long"
    found = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInPandas(search, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` holds ``vec_id``, ``label`` and ``embedding`` (array of numbers);
    other columns are ignored.  ``is_anchor`` picks the anchors.  A score is the
    inner product after ``SCALE`` times each component is rounded down; it is exact
    while it stays below 2**53.  An anchor's positives are the ``positives`` best
    other rows of its label.  A positive's negatives are the ``negatives`` best rows
    of other labels that score at most as much as the positive, and at least
    ``least_percent`` % of it; so a positive with a score below zero has none.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``; ties go to the smaller id.  Rows with a null
    id or label, or with a vector that is null, empty, of another length than most,
    or holds a null or non-finite component take no part.  Of rows with one id, only
    one counts.  No rows or no anchors give no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
    rows = usable.select("vec_id", F.struct("label", whole.alias("vector"), is_anchor.alias("is_anchor")).alias("row"))
    rows = cut_lineage(rows.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*"))
    shapes = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors"))
    shape = shapes.orderBy(F.desc("n"), "width").first()
    width, count, anchor_count = shape if shape else (0, 0, 0)
    rows = rows.where(F.size("vector") == width)
    anchors = rows.where("is_anchor")
    no_limit = [F.lit(None).cast("long").alias("positive_id"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")]
    nearest = _search(anchors.select("*", *no_limit), rows, count, anchor_count, True, positives)
    nearest = cut_lineage(nearest.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("high")))
    low = F.expr(f"(high * {least_percent} + 99) div 100").alias("low")
    requests = nearest.where("high >= 0").withColumnRenamed("anchor_id", "vec_id").join(anchors, "vec_id").select("*", low)
    found = _search(requests, rows, count, anchor_count * positives, False, negatives)
    return found.join(nearest, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("high").alias("positive_score"), F.col("score").alias("negative_score")
    )
