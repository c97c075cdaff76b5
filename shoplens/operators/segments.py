"""Segment reports: spend and items per membership, age group and city.

Each report is a single hash aggregation.  Spark aggregates partially on the
map side before the shuffle, so a city or tier holding a large share of the
rows costs one small partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.customer import age_group, exact_mean
from shoplens.schema import SEGMENT_KEYS


def with_age_group(df: DataFrame, column: str = "age") -> DataFrame:
    return df.withColumn("age_group", age_group(column))


def spend_and_items(spend: str = "total_spend", items: str = "items_purchased") -> list:
    """Mean of the non-null, non-NaN spend and the sum of non-null items."""
    return [
        exact_mean(spend).alias("avg_total_spend"),
        F.sum(F.col(items)).cast("bigint").alias("total_items_purchased"),
    ]


def customer_segments(df: DataFrame) -> DataFrame:
    """Per (membership, age group, city): mean spend and total items.

    Rows are not dropped here; callers that want complete rows only apply
    ``drop_incomplete`` first.  Text groups exactly as stored.
    """
    return with_age_group(df).groupBy(*SEGMENT_KEYS).agg(*spend_and_items())


def city_segments(df: DataFrame) -> DataFrame:
    """Per city as stored (null a group of its own): mean spend and total items."""
    return df.groupBy("city").agg(*spend_and_items())


def items_by_city_and_tier(df: DataFrame) -> DataFrame:
    """Items bought per (city, membership) over all age groups."""
    return df.groupBy("city", "membership_type").agg(
        F.sum("items_purchased").cast("bigint").alias("total_items_purchased")
    )
