"""Preview, membership codes, the 360 join, message decoding, PCA and stream sinks."""

import numpy as np
from comparison import rows_of
from customer_rows import ROWS, shopper_frame
from pyspark.sql import functions as F

from shoplens.ml.features import frequency_indexes, index_strings
from shoplens.ml.pca import project_pca
from shoplens.operators.master import checked_lines, customer_history
from shoplens.operators.profiling import preview
from shoplens.operators.scoring import (
    customer_360,
    drop_spend_outliers,
    encode_membership,
    spend_totals,
    with_spend_zscore,
)
from shoplens.session import new_work_dir
from shoplens.streaming.reports import parse_stream
from shoplens.streaming.sinks import await_query, count_batched_reports, jdbc_batch_writer, land_events, stream_to_jdbc


def test_preview_orders_then_limits(spark):
    got = preview(shopper_frame(spark), 3, [F.col("customer_id").desc()]).collect()
    assert [r.customer_id for r in got] == [8, 7, 7]
    assert preview(shopper_frame(spark), 4).count() == 4


def test_encode_membership_exact_tiers_only(spark):
    got = {(r.customer_id, r.membership_type): r.membership_code for r in encode_membership(shopper_frame(spark)).collect()}
    assert got[(1, "Gold")] == 2 and got[(2, "Silver")] == 1 and got[(3, "Bronze")] == 0
    assert got[(4, "gold")] is None and got[(5, "Platinum")] is None


def test_customer_360_drops_outliers_and_keeps_missing_clusters(spark):
    totals = spend_totals(shopper_frame(spark))
    inliers = drop_spend_outliers(with_spend_zscore(totals), max_z=1.0)
    valued = totals.select("customer_id", (F.col("total_spend") * 2).alias("customer_value"))
    clusters = spark.createDataFrame([(1, 0), (2, 1)], "customer_id bigint, cluster int")
    got = customer_360(valued, inliers, clusters)
    kept = {r.customer_id for r in inliers.collect()}
    rows = got.collect()
    assert {r.customer_id for r in rows} == kept
    assert len(rows) == len(kept)
    by_id = {r.customer_id: r for r in rows}
    assert all(by_id[i].cluster is None for i in kept - {1, 2})


# Made-up raw messages: CSV, cut short, JSON and null.
MESSAGES = [
    (0, 0, "1,Male,30,X,Gold,1.5,2,3.0,True,4,Satisfied"),
    (0, 1, "2,Female,4O,Y"),
    (1, 0, '{"customer_id": 5, "city": "Z", "age": 30}'),
    (1, 1, None),
]


def _messages(spark):
    return spark.createDataFrame(MESSAGES, "msg_partition int, msg_offset bigint, value string").withColumn(
        "value", F.col("value").cast("binary")
    )


def test_project_pca_matches_numpy(spark):
    rng = np.random.default_rng(7)
    train = rng.normal(size=(60, 3)) @ np.array([[3.0, 0.0, 0.0], [1.0, 1.0, 0.0], [0.0, 0.5, 0.2]])
    test = rng.normal(size=(9, 3))
    to_df = lambda a: spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(a)], "id int, features array<double>")
    got = project_pca(to_df(train), to_df(test), k=2).orderBy("id").collect()
    mean = train.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(train - mean, rowvar=False))
    comps = vectors[:, np.argsort(values)[::-1][:2]].T
    comps *= np.sign(comps[np.arange(2), np.argmax(np.abs(comps), axis=1)])[:, None]
    want = (test - mean) @ comps.T
    assert np.allclose([[r.pc1, r.pc2] for r in got], want, atol=1e-9)


def test_count_batched_reports_equal_brute_force(spark):
    rows = [(p, o, f"{o},Male,{20 + o},C{o % 3},Gold,{o}.5,{o},3.0,True,{40 + o},Unsatisfied") for p in (0, 1) for o in range(23)]
    batch = parse_stream(
        spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, value string").withColumn("value", F.col("value").cast("binary"))
    )
    parts = count_batched_reports(batch, size=10)
    got = {(r.msg_partition, r.batch_no, r.city): r.items_sum for r in parts["city_segments"].collect()}
    want = {}
    for p, o, _ in rows:
        key = (p, o // 10, f"C{o % 3}")
        want[key] = want.get(key, 0) + o
    assert got == want
    assert parts["at_risk_customers"].count() == len(rows)


def test_stream_to_jdbc_appends_changelog(spark):
    work = new_work_dir(spark, "jdbc-test")
    src = f"{work}/source"
    spark.createDataFrame([(r[0], r[3], r[5]) for r in ROWS if r[5] == r[5] and r[5] is not None], "customer_id bigint, city string, spend double").write.parquet(src)
    stream = spark.readStream.schema("customer_id bigint, city string, spend double").parquet(src)
    running = stream.groupBy("city").agg(F.sum("spend").alias("spend"))
    url = "jdbc:derby:memory:shoplens_test;create=true"
    q = stream_to_jdbc(running, url, "city_spend", f"{work}/checkpoint", max_writers=2, available_now=True, driver="org.apache.derby.jdbc.EmbeddedDriver")
    await_query(q)
    table = spark.read.format("jdbc").option("url", url).option("dbtable", "city_spend").option("driver", "org.apache.derby.jdbc.EmbeddedDriver").load()
    batch = spark.read.parquet(src).groupBy("city").agg(F.sum("spend").alias("spend"))
    assert rows_of(table.drop("batch_id")) == rows_of(batch)
    write = jdbc_batch_writer(url, "city_spend", driver="org.apache.derby.jdbc.EmbeddedDriver")
    for batch_id in (0, 1, 1):
        write(batch, batch_id)
    assert sorted(r["batch_id"] for r in table.collect()) == [k for k in (0, 1) for _ in range(batch.count())]


def test_land_events_buckets_by_day_and_ten_minutes(spark):
    work = new_work_dir(spark, "landing-test")
    src = f"{work}/source"
    lines = [("a", "2026-07-01 10:09:59"), ("b", "2026-07-01 10:10:00"), ("c", "2026-07-02 23:59:00")]
    spark.createDataFrame(lines, "line string, ts string").selectExpr("line", "CAST(ts AS TIMESTAMP) AS arrival_ts").write.parquet(src)
    stream = spark.readStream.schema("line string, arrival_ts timestamp").parquet(src)
    await_query(land_events(stream, f"{work}/landed", f"{work}/checkpoint", max_records=1, available_now=True))
    got = spark.read.schema("value string, day string, bucket string").text(f"{work}/landed").collect()
    assert sorted((r.day, r.bucket, r.value) for r in got) == [("26-07-01", "1000", "a"), ("26-07-01", "1010", "b"), ("26-07-02", "2350", "c")]


def test_distributed_indexes_equal_those_of_the_indexer(spark):
    texts = ["b", "a", "b", "é", "a", "c", "", "b"]
    df = spark.createDataFrame([(i, t, texts[-i]) for i, t in enumerate(texts)], "id int, city string, gender string")
    columns = ["city", "gender"]
    expected = index_strings(columns).fit(df).transform(df).select("id", "city_index", "gender_index")
    assert rows_of(frequency_indexes(df, columns).select(*expected.columns)) == rows_of(expected)
    empty = frequency_indexes(df.withColumn("city", F.lit(None).cast("string")), columns)
    assert empty.where("city_index is null and gender_index is not null").count() == len(texts)


def test_history_starts_a_period_with_each_change(spark):
    # Made-up records of one customer.
    def line(city):
        return f"7,Female,30,{city},Gold,10.5,2,4.5,TRUE,3,Satisfied"

    rows = [("a", 2, line("Ulm"), "2026-07-01"), ("b", 2, line("Bonn") + "\r", "2026-07-02"), ("c", 2, line("Ulm"), "2026-07-03"), ("c", 3, line("Kiel"), "2026-07-03"), ("d", 2, "7,broken", "2026-07-04")]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string, ts string").withColumn("arrival_ts", F.col("ts").cast("timestamp_ntz"))
    found = customer_history(checked_lines(lines).where("reason is null")).orderBy("valid_from").collect()
    assert [(r.city, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found] == [("Ulm", 1, 2), ("Bonn", 2, 3), ("Kiel", 3, None)]
