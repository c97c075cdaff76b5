"""The shopper record: eleven fields, shared by every table, message and file.

The canonical names are snake_case.  CSV exports spell them in title case;
``TITLE_CASE_HEADER`` bridges the two.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical field names and Spark types of the shopper record, in record order.
CUSTOMER_FIELDS: list[tuple[str, T.DataType]] = [
    ("customer_id", T.LongType()),
    ("gender", T.StringType()),
    ("age", T.IntegerType()),
    ("city", T.StringType()),
    ("membership_type", T.StringType()),
    ("total_spend", T.DoubleType()),
    ("items_purchased", T.IntegerType()),
    ("average_rating", T.DoubleType()),
    ("discount_applied", T.BooleanType()),
    ("days_since_last_purchase", T.IntegerType()),
    ("satisfaction_level", T.StringType()),
]

CUSTOMER_COLUMNS: list[str] = [name for name, _ in CUSTOMER_FIELDS]

CUSTOMER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CUSTOMER_FIELDS])

CUSTOMER_DDL = ", ".join(f"{n} {t.simpleString().upper()}" for n, t in CUSTOMER_FIELDS)

# Header of exported customer CSV files, in record order.
TITLE_CASE_HEADER: list[str] = [
    "Customer ID",
    "Gender",
    "Age",
    "City",
    "Membership Type",
    "Total Spend",
    "Items Purchased",
    "Average Rating",
    "Discount Applied",
    "Days Since Last Purchase",
    "Satisfaction Level",
]

TITLE_TO_CANONICAL = dict(zip(TITLE_CASE_HEADER, CUSTOMER_COLUMNS))

CATEGORICAL_COLUMNS = ["gender", "city", "membership_type", "satisfaction_level"]
NUMERIC_COLUMNS = [
    "customer_id",
    "age",
    "total_spend",
    "items_purchased",
    "average_rating",
    "days_since_last_purchase",
]
DOUBLE_COLUMNS = ["total_spend", "average_rating"]

# Segment and alert columns of the report tables.
SEGMENT_KEYS = ["membership_type", "age_group", "city"]
ALERT_COLUMNS = [
    "customer_id",
    "city",
    "total_spend",
    "days_since_last_purchase",
    "satisfaction_level",
]

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("count", T.IntegerType()),
    ]
)
