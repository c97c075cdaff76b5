"""Weekly comparison of the customer stream with the snapshot that models were trained on.

Only counts per week and value are kept, and each micro-batch adds its own, so late
messages count in the week in which they were logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.messages import decode_utf8
from shoplens.operators.cleaning import drop_incomplete
from shoplens.operators.drift import VALUE, distances, value_counts
from shoplens.operators.messages import checked_messages
from shoplens.schema import CUSTOMER_COLUMNS
from shoplens.streaming.changelog import read_rows
from shoplens.streaming.io import batch_table_writer, read_message_files, run_available
from shoplens.streaming.redelivery import first_deliveries

COUNT_SCHEMA = "week_start date, attribute string, number double, text string, n bigint"
ATTRIBUTES = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]


def weekly_drift(
    spark: SparkSession, source_dir: str, customers: DataFrame, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Take in the available messages; returns each week's distance from ``customers`` per attribute.

    Complete CSV messages count, each once, and complete rows of ``customers``.  Returns
    ``week_start`` (a Monday), ``attribute, n_messages`` and ``distance``, as ``distances``
    defines it.
    """
    messages = first_deliveries(read_message_files(spark, source_dir, files_per_batch))
    is_csv = ~decode_utf8("value").rlike(r"(?U)^\s*\{")
    usable = checked_messages(messages.where(is_csv), keep=["msg_ts"]).where("status = 'ok'")
    weekly = usable.withColumn("week_start", F.date_trunc("week", "msg_ts").cast("date"))
    store = batch_table_writer(f"{work_dir}/value_counts")
    writer = weekly.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: store(value_counts(batch, ATTRIBUTES, ["week_start"]), batch_id)
    )
    run_available(writer, f"{work_dir}/checkpoint")
    parts = read_rows(spark, f"{work_dir}/value_counts", spark.createDataFrame([], COUNT_SCHEMA).schema)
    counts = parts.groupBy("week_start", *VALUE).agg(F.sum("n").alias("n"))
    reference = value_counts(drop_incomplete(customers.select(*CUSTOMER_COLUMNS)), ATTRIBUTES)
    found = distances(counts, reference, "week_start")
    return found.select("week_start", "attribute", F.col("n_rows").alias("n_messages"), "distance")
