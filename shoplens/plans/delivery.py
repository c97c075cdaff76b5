"""Ingest and delivery jobs: messages, dropped files, the keyed store and tables.

Each is a function of (spark, data_dir) returning a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.customer import age_group, is_at_risk
from shoplens.functions.documents import floats_to_decimal, json_document
from shoplens.operators.cleaning import young_customer_count
from shoplens.operators.messages import parse_csv_messages, parse_json_messages, split_messages
from shoplens.operators.segments import city_segments, customer_segments
from shoplens.schema import ALERT_COLUMNS, CUSTOMER_COLUMNS
from shoplens.session import new_work_dir
from shoplens.sinks.files import append_table
from shoplens.sinks.messages import format_csv_messages
from shoplens.sinks.rolled_files import land_rolled
from shoplens.sinks.store import (
    STORE_COLUMNS,
    as_items,
    invalid_keys,
    load_raw_items,
    one_item_per_key,
    upsert_by_key,
)
from shoplens.sources.files import csv_file_records
from shoplens.sources.tables import products, shopper_messages, shoppers, spool_lines, store_items



def parsed_csv_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded positionally into the eleven typed fields."""
    return parse_csv_messages(shopper_messages(spark, data_dir))


def parsed_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message read as a JSON object, fields matched by name."""
    return parse_json_messages(shopper_messages(spark, data_dir))


def split_and_cast_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages split on commas into text fields, then cast; the id stays text."""
    return split_messages(shopper_messages(spark, data_dir))


def spool_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the dropped CSV files, header and blank lines skipped."""
    return csv_file_records(spool_lines(spark, data_dir))


def typed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product price list with repeated header lines removed and prices as doubles."""
    from shoplens.functions.messages import to_double

    raw = products(spark, data_dir).filter(F.col("product_id") != F.lit("product_id"))
    return raw.select("product_id", to_double(F.trim(F.col("price"))).alias("price")).distinct()


def customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per customer row, null fields left out."""
    rows = shoppers(spark, data_dir)
    return rows.select("customer_id", json_document(CUSTOMER_COLUMNS).alias("doc"))


def decimal_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = shoppers(spark, data_dir).select("customer_id", "total_spend", "average_rating")
    return floats_to_decimal(rows)


def unstorable_segment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that cannot be keyed by (membership, city) because a key is null."""
    return invalid_keys(shoppers(spark, data_dir), "membership_type", "city").select(
        "customer_id", "membership_type", "city", "reason"
    )


def city_segment_items(cities: DataFrame) -> DataFrame:
    return as_items(
        cities,
        "city_segments",
        "city",
        None,
        json_document(["city", "avg_total_spend", "total_items_purchased"]),
    )


def upsert_city_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after replacing city segment items with fresh ones.

    Rows with a null city are rejected before the write; the write itself
    refuses null or repeated keys.
    """
    cities = city_segments(shoppers(spark, data_dir)).filter(F.col("city").isNotNull())
    return upsert_by_key(store_items(spark, data_dir), city_segment_items(cities))


def load_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after loading every customer row as a text item keyed by id."""
    return load_raw_items(
        shoppers(spark, data_dir).select(*CUSTOMER_COLUMNS),
        store_items(spark, data_dir),
        "ecommerce_data",
        "customer_id",
    )


def segments_to_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append the segment report to a relational table with at most five writers.

    ``target`` is a JDBC URL with ``#table`` or a table folder (by default a
    new, empty one under the shared checkpoint folder); returns the table
    read back.
    """
    segments = customer_segments(shoppers(spark, data_dir))
    dest = target or f"{new_work_dir(spark, 'segments-table')}/customer_segments"
    append_table(segments, dest, max_writers=5)
    if dest.startswith("jdbc:"):
        url, _, table = dest.partition("#")
        return spark.read.jdbc(url, table)
    return spark.read.parquet(dest)


def report_items(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New store items of the three reports, and the rows rejected for a null key."""
    with_group = rows.withColumn("age_group", age_group())
    seg = customer_segments(rows)
    seg_items = as_items(
        seg.filter(F.col("membership_type").isNotNull() & F.col("city").isNotNull()),
        "customer_segments",
        "membership_type",
        F.concat_ws("#", F.col("city"), F.col("age_group")),
        json_document(["membership_type", "city", "age_group", "avg_total_spend", "total_items_purchased"]),
    )
    cities = city_segments(rows)
    city_items = city_segment_items(cities.filter(F.col("city").isNotNull()))
    risky = rows.filter(is_at_risk())
    risk_items = one_item_per_key(
        as_items(risky.filter(F.col("customer_id").isNotNull()), "at_risk_customers", "customer_id", None, json_document(ALERT_COLUMNS))
    )
    rejected = (
        with_group.filter(F.col("membership_type").isNull() | F.col("city").isNull())
        .select(F.lit("customer_segments").alias("store_table"), "customer_id", "membership_type", "city")
        .unionByName(
            rows.filter(F.col("city").isNull()).select(
                F.lit("city_segments").alias("store_table"), "customer_id", "membership_type", "city"
            )
        )
    )
    return seg_items.unionByName(city_items).unionByName(risk_items), rejected


def object_store_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the three reports and upsert them into the keyed store.

    Also writes the customer counts (all and under 30) and the rows rejected
    for a null key next to the new store version, which is returned read back.
    """
    out = out_dir or new_work_dir(spark, "object-store-report")
    rows = shoppers(spark, data_dir).select(*CUSTOMER_COLUMNS)
    young_customer_count(rows).write.parquet(f"{out}/customer_counts")
    items, rejected = report_items(rows)
    rejected.write.parquet(f"{out}/rejected_rows")
    store = upsert_by_key(store_items(spark, data_dir), items)
    store.select(*STORE_COLUMNS).write.parquet(f"{out}/store")
    return spark.read.parquet(f"{out}/store")


def rolled_landing_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the lines of dropped files in daily text files of bounded length, size and age.

    With the same ``out_dir``, a later run lands only lines that are new.
    """
    return land_rolled(spool_lines(spark, data_dir), out_dir or new_work_dir(spark, "rolled-landing"))


def customer_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer row as a standard-CSV message text."""
    return format_csv_messages(shoppers(spark, data_dir))


def message_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer totals over every delivered message (redeliveries count again)."""
    from shoplens.operators.scoring import customer_metrics

    return customer_metrics(parsed_csv_messages(spark, data_dir))


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over the text collection."""
    from shoplens.operators.profiling import word_count
    from shoplens.sources.tables import documents

    return word_count(documents(spark, data_dir), "text")
