"""Rendering rows as documents for the keyed store and exact decimals.

The keyed store holds JSON documents and rejects binary floats, so floats are
turned into decimals through their shortest text form (0.1 stays 0.1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_document(columns: Sequence[str | Column]) -> Column:
    """One JSON object of the given columns; null fields are left out.

    Numbers stay JSON numbers and booleans JSON booleans; a NaN double is
    written as the string ``"NaN"``.
    """
    return F.to_json(F.struct(*[F.col(c) if isinstance(c, str) else c for c in columns]))


def to_json_items(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The key columns plus ``doc``, a JSON document of ``columns`` (default all)."""
    cols = list(columns) if columns is not None else df.columns
    return df.select(*keys, json_document(cols).alias("doc"))


def text_document(columns: Sequence[str]) -> Column:
    """A JSON object holding every field as text, nulls as empty strings."""
    return F.to_json(
        F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns])
    )


def float_to_decimal(c: Column, precision: int = 38, scale: int = 18) -> Column:
    """A double as an exact decimal of its shortest text form; NaN, infinities
    and values out of range give null."""
    text = c.cast("string")
    return F.when(~F.isnan(c), text.try_cast(T.DecimalType(precision, scale)))


def _convert(c: Column, dtype: T.DataType, precision: int, scale: int) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float_to_decimal(c.cast("double"), precision, scale)
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: _convert(x, dtype.elementType, precision, scale))
    if isinstance(dtype, T.MapType):
        return F.transform_values(c, lambda _, v: _convert(v, dtype.valueType, precision, scale))
    if isinstance(dtype, T.StructType):
        return F.struct(
            *[_convert(c.getField(f.name), f.dataType, precision, scale).alias(f.name) for f in dtype.fields]
        )
    return c


def floats_to_decimal(df: DataFrame, precision: int = 38, scale: int = 18) -> DataFrame:
    """Every float column, also inside arrays, maps and structs, as DECIMAL(p, s)."""
    return df.select(
        *[_convert(F.col(f.name), f.dataType, precision, scale).alias(f.name) for f in df.schema.fields]
    )
