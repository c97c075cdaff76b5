"""Streaming sources and sinks.

The stream operators accept any streaming frame with a binary or text
``value`` column (a Kafka topic, a folder of message files), so the same code
runs on a broker or on files.  Sinks that must survive restarts and replays
write per micro-batch, keyed by ``batch_id``: a replayed batch overwrites its
own rows instead of appending them again, which turns Spark's at-least-once
``foreachBatch`` into exactly-once table contents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoplens.schema import CUSTOMER_COLUMNS, CUSTOMER_DDL
from shoplens.session import few_listing_tasks

MESSAGE_SCHEMA = "msg_partition int, msg_offset bigint, msg_ts timestamp_ntz, value binary"


def read_topic(
    spark: SparkSession, servers: str, topic: str, start: str = "latest"
) -> DataFrame:
    """Subscribe to one Kafka topic: partition, offset, timestamp and value."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", start)
        .load()
    )
    return raw.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        "value",
    )


def read_message_files(
    spark: SparkSession, directory: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Messages landed as Parquet files in a folder, read as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    with few_listing_tasks(spark):
        return reader.parquet(directory)


def read_spool(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each new file of the folder line by line, with its path and arrival time.

    Line ends (``\\n`` or ``\\r\\n``) are removed; blank lines are kept.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    with few_listing_tasks(spark):
        lines = reader.load(directory)
    return lines.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").alias("line"),
        F.current_timestamp().alias("arrival_ts"),
    )


def read_spool_csv(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Customer CSV files dropped into a folder, read as a stream of typed rows.

    The fixed customer schema is applied by position and each file's header
    line is skipped; double-quoted fields are allowed, and an empty or
    unconvertible field is null.  Rows keep the path of their file.
    """
    reader = (
        spark.readStream.schema(CUSTOMER_DDL)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        .option("nullValue", "")
        .option("escape", '"')
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    with few_listing_tasks(spark):
        rows = reader.csv(directory)
    return rows.select(F.col("_metadata.file_path").alias("file_path"), *CUSTOMER_COLUMNS)


def read_spool_rows(spark: SparkSession, directory: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Already-split spool rows landed as Parquet files, read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    with few_listing_tasks(spark):
        return reader.parquet(directory)


def stream_to_console(df: DataFrame, mode: str = "update", num_rows: int = 20, truncate: bool = False) -> StreamingQuery:
    """Print each micro-batch; rows are not truncated by default."""
    return (
        df.writeStream.outputMode(mode)
        .format("console")
        .option("numRows", str(num_rows))
        .option("truncate", str(truncate).lower())
        .start()
    )


def batch_table_writer(path: str, fmt: str = "parquet", max_writers: int | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch under ``batch_id=<n>``.

    The batch's folder is overwritten, so a replayed batch replaces its rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        if max_writers:
            out = out.coalesce(max_writers)
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .format(fmt)
            .save(path)
        )

    return write


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder of any storage; none if there is no such folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in system.listStatus(place)] if system.exists(place) else []


def read_output(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet", **options: str) -> DataFrame:
    """What a stream has written to ``path``; no rows if it has written nothing yet."""
    if not folder_names(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).options(**options).load(path)


def latest_per_key(changelog: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current state of a changelog: for every key, the values of its latest batch.

    A grouped ``max_by``, combined partially on the map side.
    """
    latest = changelog.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_available(query_builder, checkpoint: str, trigger_available_now: bool = True) -> None:
    """Start a query on a checkpoint, process everything available, and wait for it."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    # Every batch lists its files anew, by the session's setting at that time.
    with few_listing_tasks(SparkSession.active()):
        q = writer.start()
        q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
