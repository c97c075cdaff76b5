"""Quality rules: fixed limits on word statistics, then an isolation forest over them.

Random splits separate an unusual row from the rest after few steps, so a short
mean path through random trees marks an anomaly (Liu, Ting and Zhou, "Isolation
Forest", ICDM 2008).  The trees see statistics only.  How short a path must be
for a document to go is set from labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.rows import hash_share

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks"]
SYMBOLS = "#*$%&|<>"
TREES = 100
TREE_ROWS = 256
GOOD_WEIGHT = 3
#: Rows from which the trees are drawn, and labelled rows from which the threshold is set, at most about so many.
SAMPLE_ROWS = 20_000
#: Kinds of bytes: 1 for A-Z, 2 for other ASCII marks that are neither letters, digits nor white space.
BYTE_KINDS = np.array([1 if 65 <= b <= 90 else 2 if 33 <= b < 127 and not chr(b).isalnum() else 0 for b in range(256)], np.uint8)


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a run of ``width`` words found twice or more, the first one included."""
    if len(words) <= width:
        return 0
    numbers: dict[bytes, int] = {}
    code = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    runs = code[: len(code) - width + 1]
    for k in range(1, width):
        runs = np.unique(runs * len(numbers) + code[k : len(code) - width + 1 + k], return_inverse=True)[1]
    repeated = np.flatnonzero(np.bincount(runs)[runs] > 1)
    return len(np.unique(repeated[:, None] + np.arange(width)))


def text_statistics(text: str | None) -> list[int]:
    """The values named in ``STATISTICS``; null counts as empty.  Words are runs of anything but ASCII white space."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    kinds = np.bincount(BYTE_KINDS[np.frombuffer(data, np.uint8)], minlength=3)
    return [
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        int(kinds[1]),
        int(kinds[2]),
    ]


def fails_rules(s: np.ndarray) -> np.ndarray:
    """Fewer than 50 words, or over half of the words in repeated runs."""
    return (s[:, 0] < 50) | (100 * s[:, 4] > 50 * s[:, 0])


def shares(s: np.ndarray) -> np.ndarray:
    """The statistics as shares that do not depend on the length of a text.

    Repeated words count squared: one sentence said twice is nothing unusual.
    """
    s = s.astype(float)
    words, signs = np.maximum(s[:, 0], 1), np.maximum(s[:, 1], 1)
    return np.stack([s[:, 1] / words, s[:, 2] / words, (s[:, 4] / words) ** 2, s[:, 6] / signs, s[:, 7] / words], axis=1)


def mean_search_path(n: int) -> float:
    """Mean path of an unsuccessful search in a binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * sum(1 / k for k in range(1, n)) - 2 * (n - 1) / n


@dataclass
class Forest:
    """Random trees as tables: the feature and value of a split, the next node, and the path length at a leaf."""

    feature: np.ndarray
    value: np.ndarray
    below: np.ndarray
    path: np.ndarray
    depth: int
    scale: float
    threshold: float = np.inf

    @classmethod
    def grow(cls, rows: np.ndarray, seed: int = 5) -> Forest:
        random = np.random.default_rng(seed)
        size = min(TREE_ROWS, len(rows))
        depth = int(np.ceil(np.log2(max(size, 2))))
        nodes = 2 ** (depth + 1)
        feature = np.zeros((TREES, nodes), np.int64)
        value, path = np.full((TREES, nodes), np.inf), np.zeros((TREES, nodes))
        below = np.tile(np.arange(nodes), (TREES, 1))
        for tree in range(TREES):
            todo = [(1, 0, rows[random.choice(len(rows), size, replace=False)])]
            while todo:
                node, level, part = todo.pop()
                low, high = part.min(axis=0), part.max(axis=0)
                open_features = np.flatnonzero(high > low)
                if level == depth or not len(open_features):
                    path[tree, node] = level + mean_search_path(len(part))
                    continue
                k = random.choice(open_features)
                split = random.uniform(low[k], high[k])
                feature[tree, node], value[tree, node], below[tree, node] = k, split, 2 * node
                is_right = part[:, k] > split
                todo += [(2 * node + right, level + 1, part[is_right == right]) for right in (0, 1) if (is_right == right).any()]
        return cls(feature, value, below, path, depth, max(mean_search_path(size), 1.0))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Near 1 for rows that few splits isolate, below 0.5 for ordinary rows."""
        tree, at = np.arange(TREES), np.ones((len(rows), TREES), np.int64)
        for _ in range(self.depth):
            value = np.take_along_axis(rows, self.feature[tree, at], axis=1)
            at = self.below[tree, at] + (value > self.value[tree, at])
        return 2 ** (-self.path[tree, at].mean(axis=1) / self.scale)

    def calibrate(self, scores: np.ndarray, is_good: np.ndarray) -> None:
        """Set the threshold that best separates good from bad rows; without bad rows nothing is rejected.

        A share of good rows lost weighs ``GOOD_WEIGHT`` times a share of bad rows found.
        """
        if is_good.all() or not is_good.any():
            return
        order = np.argsort(-scores, kind="stable")
        good, ranked = is_good[order], scores[order]
        gain = np.cumsum(~good) / (~good).sum() - GOOD_WEIGHT * np.cumsum(good) / good.sum()
        gain[:-1][ranked[:-1] == ranked[1:]] = -1
        best = int(np.argmax(gain))
        if gain[best] > 0:
            following = ranked[best + 1] if best + 1 < len(ranked) else 0.0
            self.threshold = float((ranked[best] + following) / 2)


def _statistics_of(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([text_statistics(t) for t in batch.column("text").to_pylist()], np.int64).reshape(-1, len(STATISTICS))


def fit_quality(docs: DataFrame, labels: DataFrame) -> Forest:
    """Grow the trees from a sample of ``docs`` and set the threshold from ``labels`` (``doc_id, quality`` 0 or 1).

    Both samples are drawn by a hash of ``doc_id`` and hold about
    ``SAMPLE_ROWS`` rows; documents that fail the fixed rules are left out.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = SAMPLE_ROWS / max(1, known.count())
    drawn = docs.select("doc_id", "text").join(F.broadcast(known.where(hash_share("doc_id") < share)), "doc_id")
    if drawn.isEmpty():
        drawn = docs.select("doc_id", "text", F.lit(1).alias("quality")).where(hash_share("doc_id") < SAMPLE_ROWS / max(1, docs.count()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column("quality").cast(pa.int64()), *map(pa.array, _statistics_of(batch).T)]
            yield pa.RecordBatch.from_arrays(columns, names=["quality", *STATISTICS])

    schema = ", ".join(f"{c} long" for c in ["quality", *STATISTICS])
    found = np.array(sorted(drawn.select("quality", "text").mapInArrow(measure, schema).collect()), np.int64)
    found = found.reshape(-1, 1 + len(STATISTICS))
    found = found[~fails_rules(found[:, 1:])]
    rows = shares(found[:, 1:]) if len(found) else np.zeros((1, 5))
    forest = Forest.grow(rows)
    if len(found):
        forest.calibrate(forest.scores(rows), found[:, 0] == 1)
    return forest


def judge_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Statistics and verdict of every row of ``docs`` (``doc_id, text``); other columns are ignored.

    Returns ``doc_id``, the columns of ``STATISTICS``, ``base_failed`` (a fixed
    rule is broken), ``anomaly`` (the forest's score) and ``kept``.  Null and
    empty texts fail for want of words; repeated rows get equal answers; no rows
    give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _statistics_of(batch)
            failed, anomaly = fails_rules(found), shared.value.scores(shares(found))
            columns = [*found.T, failed, anomaly, ~failed & (anomaly < shared.value.threshold)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)], names=["doc_id", *STATISTICS, "base_failed", "anomaly", "kept"]
            )

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in STATISTICS), "base_failed boolean, anomaly double, kept boolean"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, schema)
