import math

from comparison import rows_of
from customer_rows import ROWS, shopper_frame
from pyspark.sql import functions as F

from shoplens.functions.customer import customer_value, membership_code, satisfaction_score, spend_tier
from shoplens.operators.scoring import (
    drop_spend_outliers,
    pivot_spend,
    rank_customers,
    spend_totals,
    top_spenders,
    unpivot_spend,
    with_spend_zscore,
)


def test_spend_tier_boundaries(spark):
    df = spark.createDataFrame(
        [(1001.0, 51), (1001.0, 50), (1001.0, None), (500.0, 1), (500.01, 1), (200.0, 1), (200.01, 1), (math.nan, 1), (None, 1)],
        "total_spend double, items_purchased int",
    )
    got = [r[0] for r in df.select(spend_tier()).collect()]
    assert got == ["Premium", "High", None, "Medium", "High", "Low", "Medium", "Low", None]


def test_scores_codes_and_value(spark):
    df = shopper_frame(spark).select(
        "customer_id", satisfaction_score().alias("s"), membership_code().alias("m"),
        customer_value("age", "total_spend", satisfaction_score()).alias("v"),
    )
    got = {r.customer_id: (r.s, r.m, r.v) for r in df.collect() if r.customer_id in (1, 2, 4, 5, 8)}
    assert got[1] == (3, 2, 0.5 * 1200.50 + 30)
    assert got[2] == (1, 1, 0.8 * 600.0 + 5)
    assert got[4][:2] == (2, None) and abs(got[4][2] - (0.8 * 1000.0 + 10)) < 1e-9
    assert got[5] == (0, None, None)
    assert got[8][0] == 0 and abs(got[8][2] - 0.3 * 1000.01) < 1e-9


def test_zscore_against_numpy(spark):
    import numpy as np

    scored = with_spend_zscore(spend_totals(shopper_frame(spark))).collect()
    totals = {r.customer_id: r.total_spend for r in scored}
    vals = np.array([v for v in totals.values() if v is not None])
    mu, sd = vals.mean(), vals.std(ddof=1)
    for r in scored:
        if r.total_spend is None:
            assert r.z_score is None
        else:
            assert abs(r.z_score - (r.total_spend - mu) / sd) < 1e-9
    kept = {r.customer_id for r in drop_spend_outliers(spark.createDataFrame(scored)).collect()}
    assert kept == {r.customer_id for r in scored if r.z_score is None or abs(r.z_score) <= 2}


def test_zscore_undefined_for_one_customer(spark):
    one = spark.createDataFrame([(1, 5.0)], "customer_id bigint, total_spend double")
    assert with_spend_zscore(one).first().z_score is None


def test_rank_is_a_permutation_in_order(spark):
    df = shopper_frame(spark).select("customer_id", "total_spend", "items_purchased")
    ranked = rank_customers(df, num_partitions=3).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ROWS) + 1))
    assert [r.customer_id for r in ranked] == [7, 1, 8, 4, 2, 3, 7, 6, 6, 5]


def test_ranks_are_complete_without_exchange_reuse(spark):
    df = spark.range(600_000).select(
        F.col("id").alias("customer_id"), (F.col("id") % 7919).cast("double").alias("total_spend"), F.lit(1).alias("items_purchased")
    )
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = rank_customers(df).agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(found) == (1, 600_000, 600_000)


def test_top_spenders(spark):
    top = top_spenders(shopper_frame(spark), 3).orderBy("position").collect()
    assert [(r.position, r.customer_id) for r in top] == [(1, 7), (2, 1), (3, 8)]


def test_pivot_and_unpivot_round_trip(spark):
    wide = pivot_spend(shopper_frame(spark))
    got = {r.customer_id: (r.female, r.male) for r in wide.collect()}
    assert got[5] == (None, None)
    assert got[6] == (None, None)
    assert got[7] == (None, 1500.10 - 15.25) or abs(got[7][1] - 1484.85) < 1e-9
    long = unpivot_spend(wide)
    back = pivot_spend(long.withColumnRenamed("total_spend", "total_spend"))
    assert rows_of(back) == rows_of(wide.filter(F.col("female").isNotNull() | F.col("male").isNotNull()))
