"""Projections, filters and casts over shopper records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.customer import is_at_risk
from shoplens.functions.messages import convert_text
from shoplens.schema import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA, TITLE_TO_CANONICAL


def conform_columns(
    df: DataFrame,
    keep: Iterable[str] | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Iterable[str] = (),
) -> DataFrame:
    """Rename, then keep and drop columns; bridges title-case CSV headers."""
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    if keep is not None:
        df = df.select(*keep)
    drop = list(drop)
    return df.drop(*drop) if drop else df


def canonical_names(df: DataFrame) -> DataFrame:
    """Rename title-case customer headers (``Customer ID``) to snake_case."""
    present = {k: v for k, v in TITLE_TO_CANONICAL.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop a row when any column is null, or any float column is NaN."""
    return df.na.drop(how="any")


def cast_columns(df: DataFrame, schema: T.StructType = CUSTOMER_SCHEMA) -> DataFrame:
    """Convert text columns to the schema's types; unconvertible values become null."""
    cols = []
    for field in schema.fields:
        if field.name not in df.columns:
            continue
        c = F.col(field.name)
        if isinstance(df.schema[field.name].dataType, T.StringType):
            c = convert_text(c, field.dataType)
        else:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    others = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(*cols, *others)


def at_risk_customers(
    df: DataFrame,
    days: int = 30,
    level: str = "Unsatisfied",
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Rows idle for more than ``days`` with exactly the given satisfaction level."""
    out = df.filter(is_at_risk(days, level))
    return out.select(*columns) if columns is not None else out


def customers_younger_than(df: DataFrame, age: int = 30) -> DataFrame:
    """Rows whose age is strictly below the bound; a null age never qualifies."""
    return df.filter(F.col("age") < F.lit(age))


def young_customer_count(df: DataFrame, age: int = 30) -> DataFrame:
    """One row: all rows and the rows younger than ``age``, in one scan."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("age") < F.lit(age)).alias(f"n_under_{age}"),
    )


def rows_with_label(df: DataFrame, column: str, value) -> DataFrame:
    """Rows of one cluster, one class or the anomalies."""
    return df.filter(F.col(column) == F.lit(value))


def customer_record(df: DataFrame) -> DataFrame:
    """The eleven record columns, in record order."""
    return df.select(*CUSTOMER_COLUMNS)
