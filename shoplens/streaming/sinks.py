"""Started streaming queries that deliver parsed customer streams to sinks.

Each function configures the sink, its checkpoint and its trigger, starts
the query and returns the ``StreamingQuery``.  ``available_now=True``
processes everything that is available and stops, which is how scheduled
jobs and tests run; otherwise the query keeps running on a processing-time
trigger (``interval``) or as fast as data arrives.  Restarting on the same
checkpoint resumes where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoplens.sinks.files import write_jdbc
from shoplens.streaming.io import batch_table_writer
from shoplens.streaming.reports import MESSAGE_KEYS, batched_city_parts, batched_segment_parts, stream_at_risk

# CSV options that keep text exact: quotes escaped by doubling, spaces kept.
CSV_ARCHIVE_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

REPORT_TABLES = ("ecommerce_data", "customer_segments", "city_segments", "at_risk_customers")


def start(
    writer: DataStreamWriter, checkpoint: str, available_now: bool = False, interval: str | None = None
) -> StreamingQuery:
    """Start a configured writer on its checkpoint with the chosen trigger."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def await_query(query: StreamingQuery) -> None:
    """Wait for a query to stop and raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def archive_stream(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    format: str = "csv",
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Append parsed rows to headerless files under ``path``.

    The file sink's own log makes the archive exactly-once: a replayed batch
    does not add its files twice.
    """
    writer = stream.writeStream.outputMode("append").format(format).option("path", path)
    if format == "csv":
        for k, v in CSV_ARCHIVE_OPTIONS.items():
            writer = writer.option(k, v)
    return start(writer, checkpoint, available_now, interval)


def replace_batch(spark: SparkSession, url: str, table: str, staging: str, columns: Sequence[str], batch_id: int) -> None:
    """Put the rows of ``staging`` into ``table`` in one transaction, in place of any that ``batch_id`` left before."""
    names = ", ".join(f'"{c}"' for c in columns)
    connection = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        statement.executeUpdate(f'DELETE FROM {table} WHERE "batch_id" = {batch_id}')
        statement.executeUpdate(f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging}")
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def jdbc_batch_writer(url: str, table: str, max_writers: int = 5, **properties: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that puts each batch into a relational table once, with its ``batch_id``.

    The executors fill a staging table, ``<table>_staging``, and one transaction
    moves its rows over.  So readers see a batch wholly or not at all, and a batch
    that is replayed after a failure replaces its own rows.  ``url`` must hold all
    that the database needs to let the Spark driver in.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        staging = f"{table}_staging"
        # Without rows, this only creates the table if there is none yet.
        write_jdbc(rows.limit(0), url, table, "append", 1, properties)
        write_jdbc(rows, url, staging, "overwrite", max_writers, properties)
        replace_batch(batch.sparkSession, url, table, staging, rows.columns, batch_id)

    return write


def stream_to_jdbc(
    stream: DataFrame,
    url: str,
    table: str,
    checkpoint: str,
    max_writers: int = 5,
    available_now: bool = False,
    interval: str | None = None,
    **properties: str,
) -> StreamingQuery:
    """Write each batch's updated groups to a table, which becomes a changelog.

    Rows carry their ``batch_id``, so readers take the latest row per key.  Every
    batch is in the table once, however often it is replayed.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(
        jdbc_batch_writer(url, table, max_writers, **properties)
    )
    return start(writer, checkpoint, available_now, interval)


def count_batched_reports(batch: DataFrame, size: int = 10) -> dict[str, DataFrame]:
    """Segments, city figures and at-risk rows of each run of ``size`` messages.

    Messages are cut into count batches by partition and offset (offset div
    ``size``), so each report covers exactly those messages, whatever the
    micro-batch boundaries; segment parts hold sums and counts that merge
    exactly when a count batch spans two micro-batches.
    """
    return {
        "customer_segments": batched_segment_parts(batch, size),
        "city_segments": batched_city_parts(batch, size),
        "at_risk_customers": stream_at_risk(batch, keep=tuple(MESSAGE_KEYS)),
    }


def fan_out_reports(
    stream: DataFrame,
    sinks: Mapping[str, str],
    checkpoint: str,
    size: int = 10,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each micro-batch and its count-batch reports to four tables.

    ``sinks`` maps each name of ``REPORT_TABLES`` to a table path.  The batch
    is persisted once and read by the four writes; a failed write fails the
    batch, which Spark replays and which then replaces its own rows.
    """
    writers = {name: batch_table_writer(sinks[name]) for name in REPORT_TABLES}

    def fan_out(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            writers["ecommerce_data"](batch, batch_id)
            for name, report in count_batched_reports(batch, size).items():
                writers[name](report, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.outputMode("append").foreachBatch(fan_out)
    return start(writer, checkpoint, available_now, interval)


def land_events(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    bucket: str = "10 minutes",
    max_records: int = 5000,
    time_column: str = "arrival_ts",
    line_column: str = "line",
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Land raw lines as text files in ``day=yy-MM-dd/bucket=HHmm`` folders.

    ``bucket`` is the folder width; files hold at most ``max_records`` lines,
    and the trigger ``interval`` bounds how long a line waits to be landed.
    """
    ts = F.col(time_column).cast("timestamp")
    start_of_bucket = F.window(ts, bucket).getField("start")
    landed = stream.select(
        F.date_format(ts, "yy-MM-dd").alias("day"),
        F.date_format(start_of_bucket, "HHmm").alias("bucket"),
        F.col(line_column).alias("line"),
    )
    writer = (
        landed.writeStream.outputMode("append")
        .format("text")
        .partitionBy("day", "bucket")
        .option("path", path)
        .option("maxRecordsPerFile", str(max_records))
    )
    return start(writer, checkpoint, available_now, interval)
