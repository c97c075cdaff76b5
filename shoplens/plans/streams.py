"""Streaming jobs over landed message and spool folders.

Each job reads a folder as a stream (``maxFilesPerTrigger`` files per
micro-batch), runs until every available file is processed
(``trigger(availableNow=True)``) and returns its output read back.  Calling
a job again with the same ``work_dir`` resumes from its checkpoints: only
files that arrived since are read, and replayed batches replace their own
rows, so nothing is counted twice.  On a broker the same operators run on
``read_topic`` with a continuous trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplens.operators.messages import checked_messages
from shoplens.schema import CUSTOMER_DDL, SEGMENT_KEYS
from shoplens.streaming.changelog import changelog_writer, current_state, read_rows
from shoplens.streaming.io import (
    batch_table_writer,
    read_message_files,
    read_output,
    read_spool,
    read_spool_csv,
    read_spool_rows,
    run_available,
)
from shoplens.streaming.redelivery import first_deliveries
from shoplens.streaming.reports import (
    MESSAGE_KEYS,
    batched_segment_parts,
    merge_parts,
    parse_stream,
    stream_anomalies,
    stream_at_risk,
    stream_city_segments,
    stream_customer_metrics,
    stream_customer_segments,
    stream_features,
    stream_hourly_cities,
)
from shoplens.streaming.sinks import REPORT_TABLES, archive_stream, await_query, fan_out_reports, land_events, start

BatchWriter = Callable[[DataFrame, int], None]


@dataclass
class StreamPaths:
    """Where a job keeps its output tables and checkpoints."""

    work_dir: str

    def table(self, name: str) -> str:
        return f"{self.work_dir}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.work_dir}/checkpoints/{name}"


def _messages(spark: SparkSession, source_dir: str, files_per_batch: int | None) -> DataFrame:
    return parse_stream(read_message_files(spark, source_dir, files_per_batch))


def _run_report(agg: DataFrame, paths: StreamPaths, name: str, keys: Sequence[str]) -> DataFrame:
    """Process the available messages of a running report and return its current state."""
    writer = changelog_writer(paths.table(name), agg.schema, keys)
    run_available(agg.writeStream.outputMode("update").foreachBatch(writer), paths.checkpoint(name))
    return current_state(agg.sparkSession, paths.table(name), agg.schema, keys)


def running_segments(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running segments; returns the current state after the available messages."""
    segments = stream_customer_segments(_messages(spark, source_dir, files_per_batch))
    return _run_report(segments, StreamPaths(work_dir), "customer_segments", SEGMENT_KEYS)


def running_city_segments(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running city figures in their own table and checkpoint."""
    cities = stream_city_segments(_messages(spark, source_dir, files_per_batch))
    return _run_report(cities, StreamPaths(work_dir), "city_segments", ["city"])


def running_customer_metrics(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running totals per customer."""
    metrics = stream_customer_metrics(_messages(spark, source_dir, files_per_batch))
    return _run_report(metrics, StreamPaths(work_dir), "customer_metrics", ["customer_id"])


def _append_files(df: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append the available rows to Parquet files and return all rows written so far."""
    run_available(df.writeStream.outputMode("append").format("parquet").option("path", path), checkpoint)
    return read_output(df.sparkSession, path, df.schema)


def at_risk_alerts(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per-message alerts appended to files (exactly once through the sink's log)."""
    paths = StreamPaths(work_dir)
    alerts = stream_at_risk(_messages(spark, source_dir, files_per_batch), keep=tuple(MESSAGE_KEYS))
    return _append_files(alerts, paths.table("alerts"), paths.checkpoint("alerts"))


def print_batch(batch: DataFrame, batch_id: int) -> None:
    """Print every row of a micro-batch in full; the Spark driver holds one partition at a time."""
    print(f"Batch {batch_id}: {', '.join(batch.columns)}")
    for row in batch.toLocalIterator():
        print(*row, sep=", ")


def printing(store: BatchWriter) -> BatchWriter:
    """A ``foreachBatch`` function that prints each batch before ``store`` writes it."""

    def show_and_store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            print_batch(batch, batch_id)
            store(batch, batch_id)
        finally:
            batch.unpersist()

    return show_and_store


def alerts_job(
    spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None, to_console: bool = True
) -> DataFrame:
    """Running segments printed after each batch, and every alert printed untruncated.

    Two queries run side by side on their own checkpoints; the alerts are also kept
    in a table, which is returned.  Every printed row passes through the Spark
    driver, so busy deployments turn ``to_console`` off and read the tables.
    """
    paths = StreamPaths(work_dir)
    parsed = _messages(spark, source_dir, files_per_batch)
    segments, alerts = stream_customer_segments(parsed), stream_at_risk(parsed, keep=tuple(MESSAGE_KEYS))
    stores = {
        "segments": changelog_writer(paths.table("segments"), segments.schema, SEGMENT_KEYS),
        "alerts": batch_table_writer(paths.table("alerts")),
    }
    running = []
    for name, rows, mode in (("segments", segments, "update"), ("alerts", alerts, "append")):
        writer = rows.writeStream.outputMode(mode).foreachBatch(printing(stores[name]) if to_console else stores[name])
        running.append(start(writer, paths.checkpoint(name), available_now=True))
    for query in running:
        await_query(query)
    return read_rows(spark, paths.table("alerts"), alerts.schema)


def hourly_city_report(
    spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None, to_console: bool = True
) -> DataFrame:
    """Figures per city and hour of logging; with ``to_console``, the rows that each batch changes are printed."""
    paths, keys = StreamPaths(work_dir), ["hour_start", "city"]
    hourly = stream_hourly_cities(read_message_files(spark, source_dir, files_per_batch))
    store = changelog_writer(paths.table("hourly_cities"), hourly.schema, keys)
    writer = hourly.writeStream.outputMode("update").foreachBatch(printing(store) if to_console else store)
    run_available(writer, paths.checkpoint("hourly_cities"))
    return current_state(spark, paths.table("hourly_cities"), hourly.schema, keys)


def message_intake(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Each message taken in once: complete records to ``customers``, all others to ``quarantine``.

    Quarantined messages keep their raw value, with the status that tells why.
    Returns the status and the fields of every message.
    """
    paths = StreamPaths(work_dir)
    messages = first_deliveries(read_message_files(spark, source_dir, files_per_batch))
    accept, reject = batch_table_writer(paths.table("customers")), batch_table_writer(paths.table("quarantine"))

    def divide(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            accept(batch.where("status = 'ok'").drop("value"), batch_id)
            reject(batch.where("status != 'ok'").select(*MESSAGE_KEYS, "value", "status"), batch_id)
        finally:
            batch.unpersist()

    run_available(checked_messages(messages).writeStream.outputMode("append").foreachBatch(divide), paths.checkpoint("intake"))
    schema = StructType.fromDDL(f"msg_partition int, msg_offset bigint, status string, {CUSTOMER_DDL}")
    accepted, rejected = (read_rows(spark, paths.table(name), schema) for name in ("customers", "quarantine"))
    return accepted.unionByName(rejected)


def segments_to_tables(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Segments and city figures, each appended per batch to its own table.

    Both queries start before either is awaited; each has its own checkpoint.
    Returns the current segment state.
    """
    paths = StreamPaths(work_dir)
    parsed = _messages(spark, source_dir, files_per_batch)
    segments, cities = stream_customer_segments(parsed), stream_city_segments(parsed)
    running = []
    for name, report, keys in (("customer_segments", segments, SEGMENT_KEYS), ("city_segments", cities, ["city"])):
        store = changelog_writer(paths.table(name), report.schema, keys)
        writer = report.writeStream.outputMode("update").foreachBatch(store)
        running.append(start(writer, paths.checkpoint(name), available_now=True))
    for query in running:
        await_query(query)
    return current_state(spark, paths.table("customer_segments"), segments.schema, SEGMENT_KEYS)


def archive_messages(
    spark: SparkSession, source_dir: str, work_dir: str, fmt: str = "parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Parsed messages appended to files of the given format, restartable."""
    paths = StreamPaths(work_dir)
    parsed = _messages(spark, source_dir, files_per_batch)
    await_query(archive_stream(parsed, paths.table("archive"), paths.checkpoint("archive"), fmt, available_now=True))
    options = {"escape": '"'} if fmt == "csv" else {}
    return read_output(spark, paths.table("archive"), parsed.schema, fmt, **options)


def spool_lines_stream(spark: SparkSession, spool_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of the files dropped into ``spool_dir``, tagged with path and arrival time."""
    paths = StreamPaths(work_dir)
    return _append_files(read_spool(spark, spool_dir, files_per_batch), paths.table("spool"), paths.checkpoint("spool"))


def spool_customers_stream(spark: SparkSession, spool_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Typed customer rows of the CSV files dropped into ``spool_dir``, appended to files."""
    paths = StreamPaths(work_dir)
    rows = read_spool_csv(spark, spool_dir, files_per_batch)
    return _append_files(rows, paths.table("spool_customers"), paths.checkpoint("spool_customers"))


def features_stream(spark: SparkSession, source_dir: str, model_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Complete messages with the saved preprocessing model applied."""
    from shoplens.ml.features import load_pipeline

    paths = StreamPaths(work_dir)
    model = load_pipeline(model_dir)
    feats = stream_features(_messages(spark, source_dir, files_per_batch), model)
    return _append_files(feats, paths.table("features"), paths.checkpoint("features"))


def anomaly_alerts(
    spark: SparkSession,
    source_dir: str,
    model_dir: str,
    forest_dir: str,
    work_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Messages flagged by the saved preprocessing and forest."""
    from shoplens.ml.features import load_pipeline
    from shoplens.ml.forest import load_forest

    paths = StreamPaths(work_dir)
    model = load_pipeline(model_dir)
    forest = load_forest(spark, forest_dir)
    flagged = stream_anomalies(_messages(spark, source_dir, files_per_batch), model, forest)
    run_available(
        flagged.writeStream.outputMode("append").foreachBatch(batch_table_writer(paths.table("anomalies"))), paths.checkpoint("anomalies")
    )
    return read_rows(spark, paths.table("anomalies"), flagged.schema)


def batched_reports(
    spark: SparkSession, source_dir: str, work_dir: str, size: int = 10, files_per_batch: int | None = None
) -> DataFrame:
    """Reports per count batch of ``size`` messages, written to four tables.

    Each micro-batch is written to ``ecommerce_data``, ``customer_segments``,
    ``city_segments`` and ``at_risk_customers`` under its ``batch_id``.
    Segment tables hold sums and counts that merge exactly across
    micro-batches; the merged segments per count batch are returned.
    """
    paths = StreamPaths(work_dir)
    parsed = _messages(spark, source_dir, files_per_batch)
    sinks = {name: paths.table(name) for name in REPORT_TABLES}
    await_query(fan_out_reports(parsed, sinks, paths.checkpoint("batched"), size, available_now=True))
    parts = read_rows(spark, paths.table("customer_segments"), batched_segment_parts(parsed, size).schema)
    return merge_parts(parts, ["msg_partition", "batch_no", *SEGMENT_KEYS])


def land_spool(
    spark: SparkSession,
    rows_dir: str,
    work_dir: str,
    schema: str = "file_path string, line_no int, line string, arrival_ts timestamp_ntz",
    max_records: int = 5000,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Land raw lines in folders by day (``yy-MM-dd``) and ten-minute bucket (``HHmm``).

    Files hold at most ``max_records`` lines.  Returns the landed lines read back.
    """
    paths = StreamPaths(work_dir)
    rows = read_spool_rows(spark, rows_dir, schema, files_per_batch)
    await_query(
        land_events(rows, paths.table("landing"), paths.checkpoint("landing"), "10 minutes", max_records, available_now=True)
    )
    return read_output(spark, paths.table("landing"), "line string, day string, bucket string", "text").select("day", "bucket", "line")
