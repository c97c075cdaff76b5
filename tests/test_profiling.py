import numpy as np
from pyspark.sql import functions as F

from shoplens.operators.ordering import exact_quantiles
from shoplens.operators.profiling import histogram, null_counts, profile_columns, word_count


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 50, 501).astype(float)
    b = rng.normal(size=7)
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b] + [("c", 4.0)]
    df = spark.createDataFrame(rows, "column_name string, value double").repartition(5)
    got = {r.column_name: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, [0.25, 0.5, 0.75]).collect()}
    for name, vals in (("a", a), ("b", b), ("c", np.array([4.0]))):
        assert np.allclose(got[name], np.quantile(vals, [0.25, 0.5, 0.75]))


def test_profile_text_top_breaks_ties_by_text(spark):
    df = spark.createDataFrame([("b", True, 1.0), ("a", True, float("nan")), ("b", False, None), ("a", None, 3.0)], "t string, f boolean, x double")
    got = {r.column_name: r for r in profile_columns(df).collect()}
    assert (got["t"]["count"], got["t"].n_unique, got["t"].top, got["t"].freq) == (4, 2, "a", 2)
    assert (got["f"]["count"], got["f"].top, got["f"].freq) == (3, "true", 2)
    assert got["x"]["count"] == 2 and got["x"].mean == 2.0 and got["x"].p50 == 2.0


def test_null_counts_include_nan(spark):
    df = spark.createDataFrame([(None, float("nan"), ""), ("a", 1.0, None)], "s string, d double, e string")
    assert {r.column_name: r.n_missing for r in null_counts(df).collect()} == {"s": 1, "d": 1, "e": 1}


def test_histogram_closed_last_bin_and_constant(spark):
    df = spark.createDataFrame([(v,) for v in [0, 10, 10, 5, None]], "age int")
    got = {r.bin: r.n_rows for r in histogram(df, "age", 20).collect()}
    assert len(got) == 20 and got[19] == 2 and got[10] == 1 and got[0] == 1 and sum(got.values()) == 4
    const = histogram(spark.createDataFrame([(7,), (7,)], "age int"), "age", 20).collect()
    assert [(r.bin, r.lower, r.upper, r.n_rows) for r in const] == [(0, 7.0, 7.0, 2)]


def test_word_count_unicode_whitespace(spark):
    df = spark.createDataFrame([("Word word, word　 x\n",), (None,), ("x",)], "text string")
    got = {r.word: r.n for r in word_count(df).collect()}
    assert got == {"Word": 1, "word,": 1, "word": 1, "x": 2}
    assert word_count(df).filter(F.col("word") == "").count() == 0
