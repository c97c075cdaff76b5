"""Customer scores: tiers, per-customer totals, z-scores, rank, value, gender pivot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.customer import (
    customer_value,
    exact_sum,
    finite,
    membership_code,
    satisfaction_score,
    spend_tier,
)
from shoplens.operators.ordering import with_position


def with_satisfaction_score(df: DataFrame, mapping: Mapping[str, int] | None = None) -> DataFrame:
    return df.withColumn("satisfaction_score", satisfaction_score("satisfaction_level", mapping))


def with_spend_tier(df: DataFrame) -> DataFrame:
    """Add ``customer_segment``: Premium, High, Medium or Low."""
    return df.withColumn("customer_segment", spend_tier())


def with_customer_value(df: DataFrame, mapping: Mapping[str, int] | None = None) -> DataFrame:
    """Add ``customer_value`` from age, spend and the satisfaction score."""
    scored = df if "satisfaction_score" in df.columns else with_satisfaction_score(df, mapping)
    return scored.withColumn("customer_value", customer_value())


def encode_membership(df: DataFrame, column: str = "membership_type") -> DataFrame:
    """Add ``membership_code``: Bronze 0, Silver 1, Gold 2, anything else null."""
    return df.withColumn("membership_code", membership_code(column))


def customer_metrics(records: DataFrame) -> DataFrame:
    """Per customer id (null a group of its own): summed spend and items,
    mean rating and the number of records with an id.

    Partial aggregation runs before the shuffle, so a customer holding a large
    share of the records is reduced on the map side.
    """
    return records.groupBy("customer_id").agg(
        exact_sum("total_spend").alias("total_spend"),
        F.sum("items_purchased").cast("bigint").alias("total_items_purchased"),
        F.avg(finite("average_rating")).alias("avg_rating"),
        F.count("customer_id").alias("purchase_count"),
    )


def spend_totals(df: DataFrame) -> DataFrame:
    """Per non-null customer id: summed non-NaN spend and summed items."""
    return (
        df.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            exact_sum("total_spend").alias("total_spend"),
            F.sum("items_purchased").cast("bigint").alias("total_items_purchased"),
            F.count(F.lit(1)).alias("purchase_count"),
        )
    )


def spend_moments(metrics: DataFrame, spend: str = "total_spend") -> DataFrame:
    """One row: mean and sample standard deviation of the per-customer spend."""
    return metrics.agg(
        F.avg(spend).alias("spend_mean"),
        F.stddev_samp(spend).alias("spend_sd"),
    )


def with_spend_zscore(metrics: DataFrame, spend: str = "total_spend") -> DataFrame:
    """Add ``z_score`` = (spend - mean) / sample sd over all customers.

    The moments are one row, joined by broadcast, so the whole computation is
    one lazy plan with no value passed through the Spark driver.  The score is
    null for a null spend, fewer than two customers or a zero deviation.
    """
    moments = spend_moments(metrics, spend)
    z = F.when(
        F.col("spend_sd") > 0, (F.col(spend) - F.col("spend_mean")) / F.col("spend_sd")
    )
    return (
        metrics.crossJoin(F.broadcast(moments))
        .withColumn("z_score", z)
        .drop("spend_mean", "spend_sd")
    )


def drop_spend_outliers(scored: DataFrame, max_z: float = 2.0) -> DataFrame:
    """Keep customers with ``|z| <= max_z`` or an undefined z-score."""
    z = F.col("z_score")
    return scored.filter(z.isNull() | (F.abs(z) <= F.lit(max_z)))


def spend_rank_order() -> list:
    """Spend descending, items descending, id ascending; null and NaN last."""
    return [
        finite("total_spend").desc_nulls_last(),
        F.col("items_purchased").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
    ]


def rank_customers(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Global 1-based ``rank`` by spend, then items, then id; distinct for every row.

    Uses range partitioning and per-partition offsets instead of a global
    window, so no task holds the whole table.
    """
    return with_position(df, spend_rank_order(), "rank", num_partitions)


def top_spenders(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows first in the spend order, with their 1-based position.

    ``orderBy().limit()`` is planned as a per-partition top-n followed by a
    merge of at most ``n`` rows per partition.
    """
    order = spend_rank_order()
    top = df.select("customer_id", "total_spend", "items_purchased").orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "customer_id",
        "total_spend",
        "items_purchased",
    )


def pivot_spend(
    df: DataFrame,
    on: str = "gender",
    values: Sequence[str] = ("Female", "Male"),
    key: str = "customer_id",
    spend: str = "total_spend",
) -> DataFrame:
    """Summed spend per customer, one column per listed value of ``on``.

    The values are given, so no extra job discovers them; each column is a
    conditional sum in one aggregation.  A customer whose rows all have other
    values still gets a row, with null cells.
    """
    cells = [
        exact_sum(F.when(F.col(on) == F.lit(v), F.col(spend))).alias(v.lower()) for v in values
    ]
    return df.groupBy(key).agg(*cells)


def unpivot_spend(
    wide: DataFrame,
    values: Sequence[str] = ("Female", "Male"),
    key: str = "customer_id",
    on: str = "gender",
    spend: str = "total_spend",
) -> DataFrame:
    """Long form of ``pivot_spend``: one row per customer and value with a non-null cell."""
    pairs = F.array(
        *[
            F.struct(F.lit(v).alias(on), F.col(v.lower()).cast("double").alias(spend))
            for v in values
        ]
    )
    return (
        wide.select(key, F.inline(pairs))
        .filter(F.col(spend).isNotNull())
        .select(key, on, spend)
    )


def customer_360(valued: DataFrame, inliers: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per customer: totals and z-score, value, and spend cluster.

    ``inliers`` holds the per-customer totals with z-scores and outliers
    already removed, so the inner join with ``valued`` drops outliers;
    ``clusters`` is joined left, keeping a customer whose cluster is unknown.
    All three inputs are keyed by ``customer_id`` (one row each), so the joins
    never multiply rows and all shuffle on the same key.
    """
    return inliers.join(valued, "customer_id").join(clusters, "customer_id", "left")
