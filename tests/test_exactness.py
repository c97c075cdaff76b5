"""Values at the edge of their range; all rows are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from shoplens.functions.customer import exact_mean, exact_sum
from shoplens.functions.messages import csv_message_fields, json_message_fields, plain_number, to_double


def test_money_skips_only_null_and_nan(spark):
    rows = [("a", float("inf")), ("a", 5.0), ("b", 1e27), ("c", 0.1), ("c", 0.2), ("c", None), ("c", float("nan")), ("d", None)]
    df = spark.createDataFrame(rows, "city string, spend double")
    got = {r.city: (r.s, r.m) for r in df.groupBy("city").agg(exact_sum("spend").alias("s"), exact_mean("spend").alias("m")).collect()}
    assert got == {"a": (float("inf"),) * 2, "b": (1e27, 1e27), "c": (0.3, 0.15), "d": (None, None)}


def test_message_fields_of_a_wrong_kind_are_null(spark):
    df = spark.createDataFrame([("1,F,34\r\r",), ('{"customer_id": 1, "city": 12, "gender": "F", "membership_type": {"a": 1}}',)], "value string")
    csv = df.limit(1).select(*csv_message_fields(F.lit("1,F,34\n"))).first()
    assert (csv.customer_id, csv.age) == (1, None)
    parsed = df.where("value like '{%'").select(*json_message_fields()).first()
    assert (parsed.customer_id, parsed.city, parsed.gender, parsed.membership_type) == (1, None, "F", None)


def test_numbers_are_written_without_exponent_and_read_back_equal(spark):
    rng = np.random.default_rng(6)
    sizes = 10.0 ** rng.uniform(-307, 308, 3000) * rng.choice([-1, 1], 3000)
    values = [12345678.5, 1e7, 0.00012, 3.0, -2.5e8, 0.000123456789012345, 1e-13, 1.5e30, 5e-324, 1.7976931348623157e308, 0.0]
    values += sizes.tolist() + rng.uniform(0, 1e-3, 500).tolist() + rng.uniform(1e6, 1e12, 500).tolist()
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_number("v").alias("t"))
    rows = df.select("v", "t", to_double(F.col("t")).alias("again")).collect()
    assert all("E" not in r.t and r.again == r.v for r in rows)
