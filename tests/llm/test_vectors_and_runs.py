"""Near-duplicate vectors, hard negatives and periodic runs against brute force, on made-up rows."""

import hashlib
import random

import numpy as np
import pandas as pd
import pytest

from shoplens.llm import collision_dedup, hard_negatives, periodic_runs, queries

VECTORS = "vec_id long, label int, embedding array<float>"


def vector_rows(spark, data, ids=None, labels=None):
    ids = range(len(data)) if ids is None else ids
    labels = [0] * len(data) if labels is None else labels
    rows = [(int(i), None if x is None else int(x), [float(v) for v in row]) for i, x, row in zip(ids, labels, data)]
    return spark.createDataFrame(rows, VECTORS)


def families(rng, width=64):
    """Groups of vectors whose cosines lie on both sides of 0.9, some unrelated ones, and copies."""
    centres = rng.standard_normal((60, width))
    spread = rng.uniform(0, 0.5, (60, 1, 1))
    members = (centres[:, None] + spread * rng.standard_normal((60, 8, width))).reshape(-1, width)
    return np.concatenate([members, rng.standard_normal((200, width)), np.repeat(centres[:1], 40, axis=0)]).astype(np.float32)


def linked(data, least):
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= least
    np.fill_diagonal(near, False)
    return near


@pytest.mark.parametrize("copy_cost, block_rows", [(4096, 8192), (1, 50)])
def test_vector_links_equal_brute_force(spark, monkeypatch, copy_cost, block_rows):
    monkeypatch.setattr(collision_dedup, "COPY_COST", copy_cost)
    monkeypatch.setattr(collision_dedup, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(5)
    data = families(rng)
    ids = rng.permutation(3 * len(data))[: len(data)]
    near = linked(data, 0.9)
    got = collision_dedup.near_duplicate_vectors(vector_rows(spark, data, ids)).toPandas().set_index("vec_id").loc[ids]
    assert (got.n_links.to_numpy() <= near.sum(axis=1)).all()
    assert got.n_links.sum() >= 0.99 * near.sum()
    component = ids.copy()
    for _ in range(len(ids)):
        component = np.array([min(component[i], component[near[i]].min(initial=component[i])) for i in range(len(ids))])
    assert (got.component_id.to_numpy() == component).mean() >= 0.99


def test_few_projections_deal_out_small_tables_only_once():
    assert collision_dedup.dealing(1000, 0.447) == (0, 1)
    width, times = collision_dedup.dealing(10**9, 0.447)
    assert width > 10 and times < 1000


def test_odd_vectors_have_no_links(spark):
    rows = [
        (1, 0, [1.0, 0.0]),
        (2, 0, [2.0, 0.1]),
        (2, 0, [2.0, 0.1]),
        (3, 0, [0.0, 0.0]),
        (4, 0, None),
        (5, 0, [float("nan"), 1.0]),
        (6, 0, [None, 1.0]),
        (7, None, [1.0]),
        (8, 0, []),
        (None, 0, [1.0, 0.0]),
    ]
    frame = spark.createDataFrame(rows, VECTORS).selectExpr("*", "'x' AS component_id", "1 AS links", "0 AS cell")
    got = sorted(collision_dedup.near_duplicate_vectors(frame).collect(), key=lambda r: (r.vec_id is None, r.vec_id))
    assert [(r.vec_id, r.n_links, r.component_id) for r in got] == [
        (1, 2, 1), (2, 2, 1), (2, 2, 1), (3, 0, 3), (4, 0, 4), (5, 0, 5), (6, 0, 6), (7, 0, 7), (8, 0, 8), (None, 0, None),
    ]
    assert collision_dedup.near_duplicate_vectors(frame.limit(0)).isEmpty()


def expected_negatives(data, ids, labels, anchors, k=5):
    whole = np.floor(data.astype(float) * 256).astype(np.int64)
    scores, out = whole @ whole.T, []
    for a in anchors:
        ranked = sorted((j for j in range(len(ids)) if j != a), key=lambda j: (-scores[a, j], ids[j]))
        for p in [j for j in ranked if labels[j] == labels[a]][:k]:
            top = scores[a, p]
            fits = [j for j in ranked if labels[j] != labels[a] and 80 * top <= 100 * scores[a, j] <= 100 * top]
            out += [(ids[a], ids[p], r + 1, ids[j], top, scores[a, j]) for r, j in enumerate(fits[:k])]
    return sorted(tuple(int(x) for x in row) for row in out)


@pytest.mark.parametrize("stride, shard_rows, cluster", [(1024, 16384, 64), (16, 100, 4)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, stride, shard_rows, cluster):
    for name, value in (("STRIDE", stride), ("SHARD_ROWS", shard_rows), ("CLUSTER_ANCHORS", cluster), ("BLOCK_REQUESTS", shard_rows)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(2)
    data = rng.standard_normal((12, 8))[rng.integers(0, 12, 600)] + 0.4 * rng.standard_normal((600, 8))
    data[50:60] = data[0]  # ties
    data[60:70] *= 9  # long vectors
    data[70:73] = 0
    data = data.astype(np.float32)
    ids, labels = rng.permutation(600), rng.integers(0, 3, 600)
    from pyspark.sql import functions as F

    got = hard_negatives.mine_hard_negatives(vector_rows(spark, data, ids, labels), F.col("vec_id") % 20 == 0).collect()
    want = expected_negatives(data, ids, labels, np.flatnonzero(ids % 20 == 0))
    assert len(want) > 100
    assert sorted((r.anchor_id, r.positive_id, r.rank, r.negative_id, r.positive_score, r.negative_score) for r in got) == want


def test_odd_rows_are_no_anchors_positives_or_negatives(spark):
    from pyspark.sql import functions as F

    rows = [
        (0, 1, [1.0, 0.0]),
        (1, 1, [1.0, 0.0]),
        (1, 1, [1.0, 0.0]),
        (2, 2, [0.9, 0.0]),
        (3, None, [1.0, 0.0]),
        (4, 2, None),
        (5, 2, [1.0, None]),
        (6, 2, [1.0, float("inf")]),
        (7, 2, [1.0]),
        (8, 2, []),
        (None, 2, [1.0, 0.0]),
    ]
    frame = spark.createDataFrame(rows, VECTORS).selectExpr("*", "'x' AS anchor_id", "1 AS high", "0 AS shard")
    got = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") == 0).collect()
    assert [(r.anchor_id, r.positive_id, r.rank, r.negative_id, r.positive_score, r.negative_score) for r in got] == [(0, 1, 1, 2, 65536, 58880)]
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.col("vec_id") == 0).isEmpty()
    assert hard_negatives.mine_hard_negatives(frame, F.lit(False)).isEmpty()


def expected_runs(words):
    """Every run, by comparing the words at each distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def without_runs(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def looped_text(rng):
    """Phrases from a small vocabulary, some with inner repeats, each said one to six times."""
    parts = []
    for _ in range(rng.randint(0, 5)):
        unit = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(1, 40))]
        unit += ["a"] * rng.choice([0, 0, rng.randint(1, 30)])
        parts += (unit * rng.randint(1, 6))[: rng.randint(1, 300)]
    return rng.choice([" ", "\n", " \t "]).join(parts)


def test_runs_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [looped_text(rng) for _ in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    total = 0
    for i, text in enumerate(texts):
        want = expected_runs(text.split())
        assert [tuple(r) for r in got[i].runs] == want
        assert got[i].text == without_runs(text.split(), want)
        total += len(want)
    assert total > 800


def test_odd_texts(spark):
    long_text = "no end " * 200_000
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a a " * 24), (4, "a a " * 24), (5, "b " * 23), (None, "c"), (6, long_text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "'x' AS start")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in periodic_runs.collapse_runs(docs).collect()), key=str)
    assert got == sorted([
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 24, 1)], "a a"), (4, [(0, 24, 1)], "a a"),
        (5, [], " ".join("b" * 23)), (None, [], "c"), (6, [(0, 400_000, 2)], "no end"),
    ], key=str)
    assert periodic_runs.collapse_runs(docs.limit(0)).isEmpty()


def test_run_digests_name_the_strongest_run(spark):
    text = "x y z " * 9 + "q " + "a b " * 18 + "r " + "c " * 24
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first, second = sorted(queries.run_digests(docs).collect(), key=lambda r: r.doc_id)
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 65, 24, 1, 24000)
    assert first.runs_sha256 == hashlib.sha256(b"0,27,3\n28,36,2\n65,24,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"x y z q a b r c").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(second) == (2, 0, None, None, None, None, empty, empty)
