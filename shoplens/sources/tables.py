"""Readers for the Parquet tables of a data folder.

Every table is one ``<name>.parquet`` file or folder under ``data_dir``.  The
readers return lazy DataFrames, so column pruning and filter push-down reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer snapshot: one row per exported customer record."""
    return read_table(spark, data_dir, "shoppers")


def shopper_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered customer messages: partition, offset, log time and raw bytes."""
    return read_table(spark, data_dir, "shopper_messages")


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction lines: transaction, user, product and units."""
    return read_table(spark, data_dir, "purchases")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw product price list, loaded as text."""
    return read_table(spark, data_dir, "products")


def spool_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of CSV files picked up from the landing folder."""
    return read_table(spark, data_dir, "spool_lines")


def store_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current contents of the keyed report store."""
    return read_table(spark, data_dir, "store_items")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A text collection: one document per row."""
    return read_table(spark, data_dir, "documents")
