"""SimHash near-duplicates: exact comparison of 64-bit fingerprints in tiles.

Texts that share most of their word shingles get fingerprints that differ in
few bits.  Equal fingerprints are one row from the start, however many copies
a text has.  Distinct fingerprints are dealt out by the bits that two
fingerprints within the radius must share: 64 bits are cut into ``radius + 2``
blocks, at most ``radius`` of which can differ, so two fingerprints that are
close agree on two whole blocks.  Each group of equal blocks is ordered by
bit count and compared tile against tile with NumPy (exclusive-or, then bit
counts); tiles whose bit counts lie further apart than the radius are skipped,
since their rows must differ in more bits.  No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.rows import cut_lineage, map_rows

TILE = 1024


def fingerprint(text: str | None, width: int = 3) -> int:
    """The 64-bit SimHash of the word shingles of ``text``, as a signed number.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text of fewer than ``width`` words is one shingle; one without words has
    fingerprint 0.  A bit is set if more than half of the shingle hashes set it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    spans = zip(starts, ends[width - 1 :].tolist()) if len(words) >= width else [(0, len(line))]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], 42) for s, e in spans], np.uint64)
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (long) of every row of ``docs`` (``doc_id, text``)."""
    return map_rows(
        docs.select("doc_id", "text"), lambda i, text: [(i, fingerprint(text, width))], "doc_id long, fingerprint long"
    )


def _roots(size: int, label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining rows ``a`` with rows ``b``; a label is the least row of its set."""
    a, b = np.concatenate([a, np.arange(size)]), np.concatenate([b, label])
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def close_rows(prints: np.ndarray, radius: int, tile: int = TILE) -> np.ndarray:
    """For each fingerprint, the least row that it reaches over steps of at most ``radius`` bits."""
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    ordered = prints[order]
    ones = np.bitwise_count(ordered).astype(np.int64)
    label = np.arange(len(prints))
    for i in range(0, len(prints), tile):
        for j in range(i, len(prints), tile):
            if ones[j] - ones[min(i + tile, len(prints)) - 1] > radius:
                break
            near = np.bitwise_count(ordered[i : i + tile, None] ^ ordered[None, j : j + tile]) <= radius
            a, b = np.nonzero(near)
            label = _roots(len(prints), label, a + i, b + j)
    out = np.empty_like(label)
    out[order] = order[label]
    return out


def _links(radius: int):
    """Links between close rows of each group of a partition sorted by group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def compare(rows: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            bounds = np.concatenate([[0], cuts, [len(rows)]])
            found = []
            for k in np.flatnonzero(np.diff(bounds) > 1):
                group = rows[bounds[k] : bounds[k + 1]]
                reached = close_rows(group[:, 2].astype(np.uint64), radius)
                moved = np.flatnonzero(reached != np.arange(len(group)))
                found.append(np.stack([group[moved, 3], group[reached[moved], 3]], axis=1))
            links = np.concatenate(found) if found else np.empty((0, 2), np.int64)
            return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

        for batch in batches:
            if batch.num_rows:
                rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
                same = (rows[:, :2] == rows[-1, :2]).all(axis=1)
                whole = len(rows) - int(np.argmin(same[::-1])) if not same.all() else 0
                if whole or (held and (held[-1][-1, :2] != rows[0, :2]).any()):
                    yield compare(np.concatenate([*held, rows[:whole]]))
                    held = []
                held.append(rows[whole:])
        if held:
            yield compare(np.concatenate(held))

    return run


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    ``docs`` holds ``doc_id, text``; other columns are ignored.  Two documents
    are linked if their fingerprints differ in at most ``radius`` bits.

    Returns one row per row of ``docs``: ``doc_id, fingerprint`` (16 lowercase
    hex digits) and ``component_id``, the smallest ``doc_id`` that links lead
    to.  A null or empty text has fingerprint zero and is linked like any other;
    a row without an id gets the component of its group; no rows give no rows.
    """
    prints = cut_lineage(fingerprints(docs, width))
    distinct = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    edges = np.linspace(0, 64, radius + 3).astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]
    keys = F.array(*[F.struct(F.lit(i).cast("long").alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    grouped = (
        distinct.select(F.explode(keys).alias("key"), "fingerprint", "first_id")
        .select("key.table", "key.bits", "fingerprint", "first_id")
        .repartition("table", "bits")
        .sortWithinPartitions("table", "bits")
    )
    found = connected_components(grouped.mapInArrow(_links(radius), "a long, b long"))
    groups = distinct.join(found, distinct.first_id == found.node, "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
