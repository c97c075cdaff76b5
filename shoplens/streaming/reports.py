"""Streaming reports over the customer stream.

Each stream is parsed with the same column expressions as the batch
readers, and the reports are the batch operators applied to a streaming
frame.  The messages carry no event time, so the running aggregates are
unwindowed; their state is bounded by the number of groups (segments,
cities, customers), not by the number of messages.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.customer import add_money, age_group, exact_mean, exact_sum, finite, is_at_risk, money_sums
from shoplens.functions.messages import csv_message_fields, read_once
from shoplens.ml.features import as_array
from shoplens.ml.forest import Forest, score_anomalies
from shoplens.operators.segments import city_segments, customer_segments
from shoplens.schema import ALERT_COLUMNS, CUSTOMER_COLUMNS, SEGMENT_KEYS
from shoplens.streaming.redelivery import first_deliveries

MESSAGE_KEYS = ["msg_partition", "msg_offset"]


def parse_stream(stream: DataFrame, keep: tuple[str, ...] = tuple(MESSAGE_KEYS)) -> DataFrame:
    """The eleven typed fields of each CSV message; malformed fields are null, no row dropped."""
    return read_once(stream, keep, csv_message_fields("value"))


def stream_customer_segments(parsed: DataFrame) -> DataFrame:
    """Running segments since the query began (emit with output mode ``update``)."""
    return customer_segments(parsed)


def stream_city_segments(parsed: DataFrame) -> DataFrame:
    """Running city figures since the query began (output mode ``update``)."""
    return city_segments(parsed)


def stream_at_risk(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One alert per at-risk message: id, city, spend, recency and satisfaction."""
    return parsed.filter(is_at_risk()).select(*keep, *ALERT_COLUMNS)


def stream_customer_metrics(parsed: DataFrame) -> DataFrame:
    """Running per-customer totals; messages without an id are dropped."""
    return (
        parsed.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            exact_sum("total_spend").alias("total_spend"),
            F.sum("items_purchased").cast("bigint").alias("total_items_purchased"),
            F.avg(finite("average_rating")).alias("avg_rating"),
            F.count(F.lit(1)).alias("n_messages"),
        )
    )


def stream_hourly_cities(stream: DataFrame) -> DataFrame:
    """Messages, mean spend and at-risk alerts per city and hour of logging (output mode ``update``).

    Redelivered messages count once.  There is no watermark, because a message
    counts in its hour however late it arrives.
    """
    parsed = parse_stream(first_deliveries(stream), keep=("msg_ts",))
    return parsed.groupBy(F.date_trunc("hour", "msg_ts").cast("timestamp_ntz").alias("hour_start"), "city").agg(
        F.count(F.lit(1)).alias("n_messages"),
        exact_mean("total_spend").alias("avg_total_spend"),
        F.count_if(is_at_risk()).alias("n_alerts"),
    )


def complete_messages(parsed: DataFrame) -> DataFrame:
    """Messages with every record field present (and no NaN)."""
    return parsed.na.drop(how="any", subset=CUSTOMER_COLUMNS)


def stream_features(parsed: DataFrame, model: PipelineModel) -> DataFrame:
    """Complete messages with the saved preprocessing applied, ``features`` as an array."""
    out = model.transform(complete_messages(parsed))
    return out.select(*MESSAGE_KEYS, "customer_id", as_array("scaled_features").alias("features"))


def stream_anomalies(parsed: DataFrame, model: PipelineModel, forest: Forest) -> DataFrame:
    """Complete messages scored by the forest; only those above its threshold."""
    scored = score_anomalies(stream_features(parsed, model), forest, "features", "score")
    return scored.filter(F.col("score") > F.lit(forest.threshold)).select(
        *MESSAGE_KEYS, "customer_id", "score"
    )


def batch_number(size: int = 10) -> F.Column:
    """The count-based batch of a message: its offset divided by ``size``."""
    return F.floor(F.col("msg_offset") / F.lit(size)).cast("bigint")


def batched_segment_parts(parsed: DataFrame, size: int = 10) -> DataFrame:
    """Mergeable segment sums per (partition, count batch, segment) of one micro-batch.

    A count batch can straddle micro-batches (and a redelivery can arrive
    later), so each micro-batch stores sums and counts, which merge exactly.
    """
    spend_sum, spend_beyond = money_sums("total_spend")
    return (
        parsed.withColumn("batch_no", batch_number(size))
        .withColumn("age_group", age_group())
        .groupBy("msg_partition", "batch_no", *SEGMENT_KEYS)
        .agg(
            spend_sum.alias("spend_sum"),
            spend_beyond.alias("spend_beyond"),
            F.count(finite("total_spend")).alias("spend_n"),
            F.sum("items_purchased").cast("bigint").alias("items_sum"),
        )
    )


def batched_city_parts(parsed: DataFrame, size: int = 10) -> DataFrame:
    spend_sum, spend_beyond = money_sums("total_spend")
    return (
        parsed.withColumn("batch_no", batch_number(size))
        .groupBy("msg_partition", "batch_no", "city")
        .agg(
            spend_sum.alias("spend_sum"),
            spend_beyond.alias("spend_beyond"),
            F.count(finite("total_spend")).alias("spend_n"),
            F.sum("items_purchased").cast("bigint").alias("items_sum"),
        )
    )


def merge_parts(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Combine stored sums into mean spend and total items per key."""
    return parts.groupBy(*keys).agg(
        F.when(F.sum("spend_beyond").isNull(), F.try_divide(F.sum("spend_sum"), F.sum("spend_n")).cast("double"))
        .otherwise(F.try_divide(add_money(F.sum("spend_sum"), F.sum("spend_beyond")), F.sum("spend_n")))
        .alias("avg_total_spend"),
        F.sum("items_sum").cast("bigint").alias("total_items_purchased"),
    )
