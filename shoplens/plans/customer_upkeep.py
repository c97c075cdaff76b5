"""Keeping customer records right: the master, snapshot refreshes, alerts and attribute review.

Each job is a function of (spark, data_dir) returning a DataFrame.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.customer import DEFAULT_SATISFACTION_SCORES, satisfaction_score
from shoplens.operators.episodes import at_risk_episodes
from shoplens.operators.master import checked_lines, customer_history, customer_master, missing_columns, obsolete_alerts, refreshed_snapshot
from shoplens.operators.messages import MESSAGE_KEYS, parse_csv_messages
from shoplens.operators.profiling import correlations
from shoplens.schema import CUSTOMER_COLUMNS
from shoplens.session import new_work_dir
from shoplens.sources.headed_csv import headed_records, inferred_schema, typed_records
from shoplens.sources.tables import shopper_messages, shoppers, spool_lines, store_items

#: Messages that one task puts in order.
TASK_MESSAGES = 1_000_000


def customer_master_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One clean, current record per customer.

    Incomplete rows are written to ``incomplete_rows``, with the columns they lack.
    """
    out = out_dir or new_work_dir(spark, "customer-master")
    rows = shoppers(spark, data_dir).select(*CUSTOMER_COLUMNS).withColumn("missing", missing_columns())
    rows.where(F.size("missing") > 0).write.parquet(f"{out}/incomplete_rows")
    customer_master(rows.where(F.size("missing") == 0).drop("missing")).write.parquet(f"{out}/customers")
    return spark.read.parquet(f"{out}/customers")


def snapshot_refresh_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The customer snapshot after taking in all dropped CSV files.

    Unusable lines are written to ``malformed_lines``, with their place and the reason.
    """
    out = out_dir or new_work_dir(spark, "snapshot-refresh")
    checked_lines(spool_lines(spark, data_dir)).write.parquet(f"{out}/checked_lines")
    lines = spark.read.parquet(f"{out}/checked_lines")
    lines.where("reason is not null").select("place.file_path", "place.line_no", "line", "reason").write.parquet(f"{out}/malformed_lines")
    refreshed_snapshot(shoppers(spark, data_dir), lines.where("reason is null")).write.parquet(f"{out}/shoppers")
    return spark.read.parquet(f"{out}/shoppers")


def customer_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's records from the dropped exports with their periods, for reports as of any past day."""
    return customer_history(checked_lines(spool_lines(spark, data_dir)).where("reason is null"))


def inferred_csv_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Names, types and value counts of the columns of all dropped CSV files.

    The records themselves are written to ``records`` with these names and types.
    """
    out = out_dir or new_work_dir(spark, "inferred-csv")
    records = headed_records(spool_lines(spark, data_dir))
    inferred_schema(records).write.parquet(f"{out}/schema")
    schema = spark.read.parquet(f"{out}/schema")
    types = {r["column_name"]: r["data_type"] for r in schema.orderBy("column_name").collect()}
    typed_records(records, types).write.parquet(f"{out}/records")
    return schema


def at_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each customer became at risk, for how many messages, and when they recovered."""
    delivered = shopper_messages(spark, data_dir)
    messages = parse_csv_messages(delivered.dropDuplicates(list(MESSAGE_KEYS)), keep=(*MESSAGE_KEYS, "msg_ts"))
    return at_risk_episodes(messages, tasks=math.ceil(delivered.count() / TASK_MESSAGES) or 1)


def obsolete_at_risk_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored at-risk items whose customers are no longer at risk."""
    return obsolete_alerts(store_items(spark, data_dir), shoppers(spark, data_dir))


def attribute_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each pair of numeric customer attributes moves together, satisfaction included."""
    numeric = ["age", "total_spend", "items_purchased", "average_rating", "days_since_last_purchase"]
    attributes = {c: F.col(c) for c in numeric}
    attributes["discount_applied"] = F.col("discount_applied").cast("int")
    attributes["satisfaction_level"] = F.when(F.col("satisfaction_level").isin(*DEFAULT_SATISFACTION_SCORES), satisfaction_score())
    return correlations(shoppers(spark, data_dir), attributes)
