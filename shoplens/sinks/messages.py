"""Publishing shopper records as unkeyed CSV messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.messages import csv_line, plain_number
from shoplens.schema import CUSTOMER_FIELDS


def format_csv_messages(df: DataFrame, keep: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """One standard-CSV text per row of the 11 record fields, as ``value``."""
    fields = [plain_number(n).alias(n) if isinstance(t, T.DoubleType) else F.col(n) for n, t in CUSTOMER_FIELDS]
    return df.select(*keep, csv_line(fields).alias("value"))


def publish_records(df: DataFrame, servers: str, topic: str) -> None:
    """Send each row as an unkeyed UTF-8 CSV message, acknowledged by all replicas."""
    (
        format_csv_messages(df, keep=())
        .select(F.encode("value", "UTF-8").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.acks", "all")
        .option("topic", topic)
        .save()
    )


def publish_to_files(df: DataFrame, path: str) -> None:
    """Write the messages as text files, one message per line (a topic stand-in)."""
    format_csv_messages(df, keep=()).write.mode("errorifexists").text(path)
