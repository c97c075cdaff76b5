"""Batch reports over the customer snapshot, each a function of (spark, data_dir).

``data_dir`` is a folder holding the tables as ``<name>.parquet``.  Every
function returns a lazy DataFrame unless it says otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.customer import age_group, customer_value, satisfaction_score
from shoplens.ml.clustering import cluster_by_spend
from shoplens.operators.cleaning import (
    at_risk_customers,
    drop_incomplete,
    young_customer_count,
)
from shoplens.operators.profiling import distinct_values, histogram, null_counts, profile_columns
from shoplens.operators.scoring import (
    customer_360,
    drop_spend_outliers,
    encode_membership,
    pivot_spend,
    rank_customers,
    spend_totals,
    top_spenders,
    unpivot_spend,
    with_spend_tier,
    with_spend_zscore,
)
from shoplens.operators.segments import city_segments, customer_segments, items_by_city_and_tier
from shoplens.schema import CATEGORICAL_COLUMNS, CUSTOMER_COLUMNS
from shoplens.session import new_work_dir
from shoplens.sinks.files import write_csv
from shoplens.sources.tables import shoppers


def segments_of_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: mean spend and total items per (membership, age group, city) of complete rows."""
    return customer_segments(drop_incomplete(shoppers(spark, data_dir)))


def city_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spend and total items per city over all rows."""
    return city_segments(shoppers(spark, data_dir))


def at_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsatisfied customers idle for more than 30 days, all columns."""
    return at_risk_customers(shoppers(spark, data_dir))


def young_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows and rows younger than 30, in one row."""
    return young_customer_count(shoppers(spark, data_dir), 30)


def age_group_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return shoppers(spark, data_dir).select("customer_id", "age", age_group().alias("age_group"))


def spend_tier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_spend_tier(shoppers(spark, data_dir)).select(
        "customer_id", "total_spend", "items_purchased", "customer_segment"
    )


def satisfaction_score_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return shoppers(spark, data_dir).select(
        "customer_id", "satisfaction_level", satisfaction_score().alias("satisfaction_score")
    )


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return shoppers(spark, data_dir).select(
        "customer_id", customer_value("age", "total_spend", satisfaction_score()).alias("customer_value")
    )


def membership_code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_membership(shoppers(spark, data_dir)).select("customer_id", "membership_type", "membership_code")


def complete_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(shoppers(spark, data_dir))


def items_per_city_and_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_by_city_and_tier(shoppers(spark, data_dir))


def best_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty rows first by spend, items, then id."""
    return top_spenders(shoppers(spark, data_dir), 20)


def customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global rank of every row by spend, items, then id."""
    df = shoppers(spark, data_dir).select("customer_id", "total_spend", "items_purchased")
    return rank_customers(df)


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer spend and item totals of the snapshot (repeated ids add up)."""
    return spend_totals(shoppers(spark, data_dir))


def spend_zscore_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_spend_zscore(customer_totals(spark, data_dir)).select("customer_id", "total_spend", "z_score")


def spend_inliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_spend_outliers(spend_zscore_report(spark, data_dir), 2.0)


def gender_spend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_spend(shoppers(spark, data_dir))


def gender_spend_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_spend(gender_spend_pivot(spark, data_dir))


def spend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means (k = 4, seed 1) on the raw per-customer spend and items."""
    return cluster_by_spend(customer_totals(spark, data_dir), 4, 1).select("customer_id", "cluster")


def shopper_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_columns(shoppers(spark, data_dir).select(*CUSTOMER_COLUMNS))


def shopper_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_counts(shoppers(spark, data_dir).select(*CUSTOMER_COLUMNS))


def categorical_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_values(shoppers(spark, data_dir), CATEGORICAL_COLUMNS)


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(shoppers(spark, data_dir), "age", 20)


def first_row_per_customer(df: DataFrame) -> DataFrame:
    """One row per customer id: its age and satisfaction level from one of its rows.

    ``min_by`` on a grouped aggregate picks the row with the highest
    recency-independent key deterministically and combines partially.
    """
    return df.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min_by(F.struct("age", "satisfaction_level"), F.struct("age", "satisfaction_level")).alias("_first")
    ).select("customer_id", F.col("_first.age").alias("age"), F.col("_first.satisfaction_level").alias("satisfaction_level"))


def customer_view(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """One row per customer: totals, z-score, value and spend cluster, outliers removed.

    The z-scores, value and cluster all come from the per-customer totals, so
    joins are one-to-one on ``customer_id`` and never multiply rows.
    """
    rows = shoppers(spark, data_dir)
    totals = spend_totals(rows)
    scored = drop_spend_outliers(with_spend_zscore(totals))
    first = first_row_per_customer(rows)
    clusters = cluster_by_spend(totals, 4, seed).select("customer_id", "cluster")
    valued = first.join(totals.select("customer_id", "total_spend"), "customer_id").select(
        "customer_id", customer_value("age", "total_spend", satisfaction_score()).alias("customer_value")
    )
    return customer_360(valued, scored, clusters).select(
        "customer_id",
        "total_spend",
        "total_items_purchased",
        "purchase_count",
        "z_score",
        "customer_value",
        F.col("cluster").cast("int").alias("cluster"),
    )


def customer_360_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_view(spark, data_dir).drop("purchase_count")


@dataclass
class SegmentReport:
    segments: DataFrame
    cities: DataFrame
    at_risk: DataFrame


def segment_report(rows: DataFrame) -> SegmentReport:
    """The batch report over complete rows: segments, city segments and the at-risk list."""
    kept = drop_incomplete(rows)
    return SegmentReport(customer_segments(kept), city_segments(kept), at_risk_customers(kept))


def segment_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the batch report and write its three outputs; returns the segments read back.

    The snapshot is exported to CSV first and read back with a header and the
    typed schema, as the report's CSV input is.  Outputs go to ``out_dir``, or
    to a fresh folder under the shared checkpoint folder.
    """
    from shoplens.sources.files import read_csv_typed

    out = out_dir or new_work_dir(spark, "segment-report")
    snapshot = f"{out}/snapshot_csv"
    write_csv(shoppers(spark, data_dir).select(*CUSTOMER_COLUMNS), snapshot)
    report = segment_report(read_csv_typed(spark, snapshot))
    report.segments.write.parquet(f"{out}/customer_segments")
    report.cities.write.parquet(f"{out}/city_segments")
    report.at_risk.write.parquet(f"{out}/at_risk_customers")
    return spark.read.parquet(f"{out}/customer_segments")


def customer_scoring_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The eight scoring tasks, each written out, then the joined customer view.

    Tasks: spend tiers, per-customer metrics, global rank, z-scores and the
    outlier-free table, gender pivot, spend clusters and customer values.
    """
    out = out_dir or new_work_dir(spark, "customer-scoring")
    rows = shoppers(spark, data_dir)
    with_spend_tier(rows).write.parquet(f"{out}/spend_tiers")
    totals = spend_totals(rows)
    totals.write.parquet(f"{out}/customer_metrics")
    rank_customers(rows.select("customer_id", "total_spend", "items_purchased")).write.parquet(f"{out}/customer_rank")
    zs = with_spend_zscore(totals)
    zs.write.parquet(f"{out}/spend_zscores")
    drop_spend_outliers(zs).write.parquet(f"{out}/spend_inliers")
    pivot_spend(rows).write.parquet(f"{out}/gender_pivot")
    cluster_by_spend(totals, 4, 1).select("customer_id", "cluster").write.parquet(f"{out}/spend_clusters")
    rows.select("customer_id", customer_value("age", "total_spend", satisfaction_score()).alias("customer_value")).write.parquet(
        f"{out}/customer_values"
    )
    customer_view(spark, data_dir).write.parquet(f"{out}/customer_view")
    return spark.read.parquet(f"{out}/customer_view")

