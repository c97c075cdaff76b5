"""File and in-memory sources of shopper records.

Three schema modes exist for customer files: types inferred from the data, a
fixed schema applied by position (which also renames the title-case header),
and all text followed by guarded casts.  Every reader converts to the
canonical record once, at the source, and stays lazy.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.messages import strip_one_cr
from shoplens.schema import CUSTOMER_COLUMNS, CUSTOMER_DDL, CUSTOMER_SCHEMA


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or folder with a header; column types inferred from the data."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType = CUSTOMER_SCHEMA) -> DataFrame:
    """A CSV file or folder with the schema applied by position.

    The header line is skipped and its names replaced by the schema's; a field
    that does not convert is null and the row is kept.
    """
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .csv(path, header=True)
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or folder with every column read as text, blanks as ``""``."""
    return spark.read.csv(path, header=True, inferSchema=False).na.fill("")


def read_object_csv(spark: SparkSession, uri: str) -> DataFrame:
    """A CSV object in a bucket (``s3a://...``) or any Hadoop file system URI.

    The object is read by the executors through the Hadoop connector, never
    downloaded to the Spark driver.
    """
    return read_csv_inferred(spark, uri)


def from_records(spark: SparkSession, rows: Iterable, schema: T.StructType | str = CUSTOMER_SCHEMA) -> DataFrame:
    """A table from in-memory rows or a pandas frame (small inputs only)."""
    return spark.createDataFrame(rows if not isinstance(rows, list) else list(rows), schema)


def parse_csv_lines(
    lines: DataFrame,
    line: str = "line",
    ddl: str = CUSTOMER_DDL,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Parse lines of customer CSV files with the fixed schema, by position.

    Double-quoted fields are allowed; an empty field, a missing field and a
    value that does not convert are null.  One trailing carriage return is
    removed first.  ``keep`` names columns carried through unchanged.
    """
    text = strip_one_cr(F.col(line))
    parsed = F.from_csv(text, ddl, {"mode": "PERMISSIVE", "nullValue": "", "escape": '"'})
    return lines.select(*keep, parsed.alias("_rec")).select(*keep, "_rec.*")


def csv_file_records(lines: DataFrame) -> DataFrame:
    """Customer records of dropped CSV files given as numbered lines.

    ``lines`` has ``file_path``, ``line_no`` (1-based) and ``line``.  Each
    file's first line is its header and is skipped, as are blank lines.  Every
    line is parsed on its own, so the work is spread over all tasks however
    large a single file is.
    """
    body = lines.filter(
        (F.col("line_no") > 1) & (F.trim(strip_one_cr(F.col("line"))) != F.lit(""))
    )
    return parse_csv_lines(body, keep=["file_path"]).select("file_path", *CUSTOMER_COLUMNS)
