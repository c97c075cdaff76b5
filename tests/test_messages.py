import json
import math

import pytest
from comparison import rows_of
from customer_rows import shopper_frame
from pyspark.sql import functions as F

from shoplens.functions.documents import floats_to_decimal, json_document
from shoplens.functions.messages import csv_message_fields, csv_message_text_fields, json_message_fields
from shoplens.schema import CUSTOMER_COLUMNS, CUSTOMER_DDL
from shoplens.sinks.messages import format_csv_messages
from shoplens.sources.files import csv_file_records
from shoplens.streaming.reports import parse_stream

# Made-up raw messages: a clean line, a carriage return, a cut-short line,
# a bad age, extra fields, a JSON object and a null value.
RAW = [
    "1,Male,30,X,Gold,1.5,2,3.0,True,4,Satisfied",
    "2,Female,41,Y,Silver,10.25,3,4.0,FALSE,40,Unsatisfied\r",
    "3,Male,3O,Z",
    "4,Male,,Z,Bronze,abc,1,2.0,yes,5,Neutral,extra",
    '{"customer_id": 5, "gender": "Male", "age": 30}',
    None,
]


def _raw(spark):
    return spark.createDataFrame([(i, None if v is None else v.encode()) for i, v in enumerate(RAW)], "msg_offset bigint, value binary")


def test_csv_messages(spark):
    rows = _raw(spark).select("msg_offset", *csv_message_fields("value")).orderBy("msg_offset").collect()
    assert rows[0].discount_applied is True and rows[0].total_spend == 1.5
    assert rows[1].satisfaction_level == "Unsatisfied" and rows[1].discount_applied is False
    assert rows[2].age is None and rows[2].city == "Z" and rows[2].membership_type is None
    assert rows[3].age is None and rows[3].total_spend is None and rows[3].discount_applied is None
    assert rows[3].satisfaction_level == "Neutral"
    assert rows[4].customer_id is None and rows[4].gender == ' "gender": "Male"'
    assert all(rows[5][c] is None for c in CUSTOMER_COLUMNS)


def test_split_keeps_carriage_return(spark):
    rows = _raw(spark).select("msg_offset", *csv_message_text_fields("value")).orderBy("msg_offset").collect()
    assert rows[1].satisfaction_level == "Unsatisfied\r"
    assert rows[2].gender == "Male" and rows[2].membership_type is None


def test_json_messages(spark):
    rows = _raw(spark).select("msg_offset", *json_message_fields("value")).orderBy("msg_offset").collect()
    assert (rows[4].customer_id, rows[4].gender, rows[4].age) == (5, "Male", 30)
    assert all(rows[0][c] is None for c in CUSTOMER_COLUMNS)
    assert all(rows[5][c] is None for c in CUSTOMER_COLUMNS)


def test_published_messages_parse_back(spark):
    src = shopper_frame(spark).union(
        spark.createDataFrame([(9, 'a "q"', 20, "Comma, Town", "Gold", 0.1, 1, 1.0, True, 1, "x")], shopper_frame(spark).schema)
    )
    msgs = format_csv_messages(src)
    back = msgs.select(F.from_csv("value", CUSTOMER_DDL, {"nullValue": "", "escape": '"'}).alias("r")).select("r.*")
    assert rows_of(back) == rows_of(src)


def test_json_documents_round_trip(spark):
    docs = shopper_frame(spark).select("customer_id", json_document(CUSTOMER_COLUMNS).alias("doc")).collect()
    for r in docs:
        d = json.loads(r.doc)
        assert d["customer_id"] == r.customer_id
    five = [json.loads(r.doc) for r in docs if r.customer_id == 5][0]
    assert "age" not in five and five["average_rating"] == "NaN"


def test_floats_to_decimal_exact(spark):
    df = spark.createDataFrame([(0.1, math.nan), (1e30, None), (-151.50799999999998, 2.5)], "a double, b double")
    got = floats_to_decimal(df).collect()
    assert str(got[0].a) == "0.100000000000000000" and got[0].b is None
    assert got[1].a is None
    assert str(got[2].a) == "-151.507999999999980000"


def test_spool_records(spark):
    # Made-up dropped files: header, carriage returns, a blank line, a quoted field, a cut line.
    lines = [
        ("f1", 1, "Customer ID,Gender,Age,City,Membership Type,Total Spend,Items Purchased,Average Rating,Discount Applied,Days Since Last Purchase,Satisfaction Level\r"),
        ("f1", 2, '1,Male,30,"Comma, Town",Gold,1.5,2,3.0,TRUE,4,\r'),
        ("f1", 3, "\r"),
        ("f1", 4, "2,Female,4"),
        ("f2", 1, "Customer ID,Gender"),
        ("f2", 2, "3,Male,30,X,Gold,1.5,2,3.0,FALSE,4,Neutral"),
    ]
    df = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    got = {(r.file_path, r.customer_id): r for r in csv_file_records(df).collect()}
    assert set(got) == {("f1", 1), ("f1", 2), ("f2", 3)}
    assert got[("f1", 1)].city == "Comma, Town" and got[("f1", 1)].satisfaction_level is None
    assert got[("f1", 1)].discount_applied is True
    assert got[("f1", 2)].age == 4 and got[("f1", 2)].city is None


@pytest.mark.parametrize("read", [ parse_stream])
def test_a_filter_reads_no_message_twice(spark, read):
    """The fields of a message are found once, however many of them a later filter names."""
    messages = spark.createDataFrame([], "msg_partition int, msg_offset bigint, value binary")
    usable = read(messages).where("customer_id > 0 and age > 0 and city != '' and total_spend > 0 and satisfaction_level != ''")
    filters = [line for line in usable._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("split(" in line for line in filters)
