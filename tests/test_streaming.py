import os
import shutil

import pytest
from comparison import rows_of
from pyspark.sql.types import StructType

from shoplens.operators.segments import customer_segments
from shoplens.plans import streams
from shoplens.session import new_work_dir
from shoplens.sources.files import csv_file_records
from shoplens.streaming.io import read_spool, read_spool_csv, run_available
from shoplens.streaming.reports import parse_stream

# Made-up messages delivered in two waves; one is delivered twice, one is cut short.
WAVE1 = [
    (0, 0, "1,Male,30,X,Gold,10.5,2,3.0,True,40,Unsatisfied"),
    (0, 1, "2,Female,40,Y,Silver,20.25,3,4.0,False,10,Satisfied\r"),
    (1, 0, "3,Male,3O,X"),
]
WAVE2 = [
    (0, 1, "2,Female,40,Y,Silver,20.25,3,4.0,False,10,Satisfied\r"),
    (0, 12, "1,Male,30,X,Gold,5.0,1,3.0,True,45,Unsatisfied"),
    (1, 11, None),
]
SCHEMA = "msg_partition int, msg_offset bigint, value string"


def _land(spark, rows, folder):
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "msg_partition", "msg_offset", "timestamp_ntz'2026-07-01 00:00:00' AS msg_ts", "CAST(value AS BINARY) AS value"
    )
    df.coalesce(1).write.mode("append").parquet(folder)


def _two_waves(spark, job):
    work = new_work_dir(spark, "stream-test")
    src = f"{work}/source"
    _land(spark, WAVE1, src)
    job(spark, src, work)
    _land(spark, WAVE2, src)
    return job(spark, src, work)


def _batch_parsed(spark):
    df = spark.createDataFrame(WAVE1 + WAVE2, SCHEMA).selectExpr("msg_partition", "msg_offset", "CAST(value AS BINARY) AS value")
    return parse_stream(df)


def test_running_segments_equal_batch_after_restart(spark):
    got = _two_waves(spark, streams.running_segments)
    assert rows_of(got) == rows_of(customer_segments(_batch_parsed(spark)))


def test_alerts_keep_redeliveries_once_per_delivery(spark):
    got = _two_waves(spark, streams.at_risk_alerts).collect()
    assert sorted((r.msg_partition, r.msg_offset) for r in got) == [(0, 0), (0, 12)]


def test_archive_holds_each_delivery_once(spark):
    got = _two_waves(spark, streams.archive_messages)
    assert got.count() == len(WAVE1) + len(WAVE2)


def test_batched_reports_by_offset_batches(spark):
    got = {(r.msg_partition, r.batch_no, r.city): r.total_items_purchased for r in _two_waves(spark, streams.batched_reports).collect()}
    assert got[(0, 0, "X")] == 2 and got[(0, 0, "Y")] == 6 and got[(0, 1, "X")] == 1
    assert got[(1, 0, "X")] is None and got[(1, 1, None)] is None


# Made-up CSV files dropped in two waves: a quoted city with a comma, CRLF line
# ends, a blank line, a short row and a value that does not convert.
SPOOL_FILES = {
    "a.csv": ["customer_id,gender,age,city,membership_type,total_spend,items_purchased,average_rating,discount_applied,days_since_last_purchase,satisfaction_level",
              '1,Male,30,"Port, North",Gold,10.5,2,3.0,True,40,Unsatisfied\r', "", "2,Female,x,Y"],
    "b.csv": ["customer_id,gender,age,city,membership_type,total_spend,items_purchased,average_rating,discount_applied,days_since_last_purchase,satisfaction_level",
              "3,Female,40,Y,Silver,20.25,3,4.0,False,10,Satisfied"],
}


def test_spool_customers_stream_equals_batch_parse(spark):
    work = new_work_dir(spark, "spool-csv-test")
    spool = f"{work}/spool"
    # Files are written beside the folder, then moved in whole, as a landing
    # process drops them.
    for i, lines in enumerate(SPOOL_FILES.values()):
        with open(f"{spool}-{i}.txt", "w", newline="") as f:
            f.write("\n".join(lines) + "\n")
    os.makedirs(spool)
    shutil.move(f"{spool}-0.txt", f"{spool}/a.csv")
    first = streams.spool_customers_stream(spark, spool, work)
    assert first.count() == 2
    shutil.move(f"{spool}-1.txt", f"{spool}/b.csv")
    got = streams.spool_customers_stream(spark, spool, work)
    numbered = [(name, n + 1, line) for name, lines in SPOOL_FILES.items() for n, line in enumerate(lines)]
    want = csv_file_records(spark.createDataFrame(numbered, "file_path string, line_no int, line string"))
    assert rows_of(got.drop("file_path")) == rows_of(want.drop("file_path"))
    by_id = {r.customer_id: r for r in got.collect()}
    assert by_id[1].city == "Port, North" and by_id[1].satisfaction_level == "Unsatisfied"
    assert by_id[2].age is None and by_id[2].city == "Y" and by_id[2].membership_type is None


STREAM_JOBS = [
    streams.running_segments,
    streams.running_city_segments,
    streams.running_customer_metrics,
    streams.at_risk_alerts,
    streams.alerts_job,
    streams.hourly_city_report,
    streams.message_intake,
    streams.segments_to_tables,
    streams.archive_messages,
    streams.batched_reports,
]


@pytest.mark.parametrize("job", STREAM_JOBS, ids=lambda job: job.__name__)
def test_a_stream_without_messages_gives_no_rows(spark, job):
    work = new_work_dir(spark, "empty-stream")
    os.makedirs(f"{work}/source")
    first = job(spark, f"{work}/source", work)
    assert first.isEmpty()
    _land(spark, WAVE1, f"{work}/source")
    assert job(spark, f"{work}/source", work).schema.simpleString() == first.schema.simpleString()


@pytest.mark.parametrize("job", [streams.at_risk_alerts, streams.alerts_job], ids=lambda job: job.__name__)
def test_messages_without_an_alert_give_no_rows(spark, job):
    work = new_work_dir(spark, "no-alert")
    _land(spark, WAVE1[1:], f"{work}/source")
    assert job(spark, f"{work}/source", work).isEmpty()


@pytest.mark.parametrize("read, n_rows", [(read_spool_csv, 90), (read_spool, 180)])
def test_many_spool_folders_are_listed_by_few_tasks(spark, read, n_rows):
    work = new_work_dir(spark, "listing-test")
    lines = spark.range(90).selectExpr("concat('Customer ID\\n', id) line", "id as name").repartition(1)
    lines.write.partitionBy("name").text(f"{work}/spool")
    tracker = spark.sparkContext.statusTracker()
    known = set(tracker.getJobIdsForGroup(None))
    before = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    runs = []

    def keep(batch, batch_id):
        runs.append(str(spark.streams.active[0].runId))
        batch.write.parquet(f"{work}/out")

    run_available(read(spark, f"{work}/spool").writeStream.foreachBatch(keep), f"{work}/checkpoint")
    jobs = {*tracker.getJobIdsForGroup(None)} - known | {*tracker.getJobIdsForGroup(runs[0])}
    stages = [tracker.getStageInfo(stage) for job in jobs for stage in tracker.getJobInfo(job).stageIds]
    assert len(stages) >= 3
    assert max(stage.numTasks for stage in stages) <= 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == before
    assert spark.read.parquet(f"{work}/out").count() == n_rows
