"""Data review: distinct values, column profiles, missing values, histograms, words.

Every profile is computed by a fixed number of aggregations over the whole
table; nothing is collected to the Spark driver.  Per-column statistics are
stacked with ``unpivot`` so one row describes one column.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.customer import finite
from shoplens.operators.ordering import exact_quantiles


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every distinct value of each listed column, null included, with its row count.

    One scan: the columns are stacked into (attribute, value) pairs and counted
    in one aggregation, partially on the map side, so a dominant value costs
    one partial row per task.
    """
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        ).alias("_p")
    ).select("_p.attribute", "_p.value")
    return stacked.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column: null, or NaN for floating columns."""
    cells = []
    for f in df.schema.fields:
        c = F.col(f.name)
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        cells.append(F.count_if(missing).alias(f.name))
    wide = df.agg(*cells)
    return wide.unpivot([], [f.name for f in df.schema.fields], "column_name", "n_missing")


_PROFILE_COLUMNS = [
    ("column_name", T.StringType()),
    ("count", T.LongType()),
    ("mean", T.DoubleType()),
    ("std", T.DoubleType()),
    ("min", T.DoubleType()),
    ("p25", T.DoubleType()),
    ("p50", T.DoubleType()),
    ("p75", T.DoubleType()),
    ("max", T.DoubleType()),
    ("n_unique", T.LongType()),
    ("top", T.StringType()),
    ("freq", T.LongType()),
]


def _numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    Moments come from one aggregation.  Quartiles interpolate linearly between
    order statistics and are found with ``exact_quantiles``, which places the
    (column, value) counts on a range-partitioned global order instead of
    collecting any column's values into one task.
    """
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), finite(F.col(c).cast("double")).alias("value"))
                    for c in columns
                ]
            )
        ).alias("_p")
    ).select("_p.column_name", "_p.value")
    moments = stacked.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(stacked.filter(F.col("value").isNotNull()), [0.25, 0.5, 0.75])
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(moments, "column_name", "left")
        .join(quart, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).alias("count"),
            "mean",
            "std",
            "min",
            F.col("q0").alias("p25"),
            F.col("q1").alias("p50"),
            F.col("q2").alias("p75"),
            "max",
        )
    )


def _text_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, distinct count, most frequent value (ties to the smallest text) and its count."""
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lower(F.col(c).cast("string")).alias("value")
                        if isinstance(df.schema[c].dataType, T.BooleanType)
                        else F.col(c).cast("string").alias("value"),
                    )
                    for c in columns
                ]
            )
        ).alias("_p")
    ).select("_p.column_name", "_p.value")
    freq = (
        stacked.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_column = freq.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("n_unique"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("_top"),
    )
    out = per_column.select(
        "column_name",
        F.col("count").cast("bigint").alias("count"),
        F.col("n_unique").cast("bigint").alias("n_unique"),
        F.col("_top.v").alias("top"),
        (-F.col("_top.neg")).cast("bigint").alias("freq"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    # A column with no non-null value still gets a row, with count 0.
    return names.join(out, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"),
        "top",
        "freq",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column describing its values (see ``_PROFILE_COLUMNS``)."""
    numeric = [f.name for f in df.schema.fields if _is_numeric(f.dataType)]
    text = [f.name for f in df.schema.fields if not _is_numeric(f.dataType)]
    parts = []
    if numeric:
        parts.append(_numeric_profile(df, numeric))
    if text:
        parts.append(_text_profile(df, text))
    out = None
    for p in parts:
        full = p.select(
            *[
                (F.col(n) if n in p.columns else F.lit(None)).cast(t).alias(n)
                for n, t in _PROFILE_COLUMNS
            ]
        )
        out = full if out is None else out.unionByName(full)
    return out


def histogram(df: DataFrame, column: str = "age", bins: int = 20) -> DataFrame:
    """Equal-width bins from the minimum to the maximum; the last bin is closed.

    The range is one aggregated row, joined by broadcast; every row falls in
    one bin by arithmetic, and the counts are left-joined onto the full list
    of bins, so empty bins are kept.  A constant column gives one bin.
    """
    spark = df.sparkSession
    v = F.col(column).cast("double")
    values = df.select(v.alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    bounds = values.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = (
        values.crossJoin(F.broadcast(bounds))
        .select(
            F.when(F.col("hi") == F.col("lo"), F.lit(0))
            .otherwise(F.least(F.floor((F.col("_v") - F.col("lo")) / width), F.lit(bins - 1)))
            .cast("int")
            .alias("bin")
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    grid = (
        spark.range(bins)
        .select(F.col("id").cast("int").alias("bin"))
        .crossJoin(F.broadcast(bounds))
        .filter((F.col("hi") > F.col("lo")) | (F.col("bin") == 0))
        .select(
            "bin",
            F.when(F.col("hi") == F.col("lo"), F.col("lo"))
            .otherwise(F.col("lo") + F.col("bin") * width)
            .alias("lower"),
            F.when(F.col("hi") == F.col("lo"), F.col("hi"))
            .when(F.col("bin") == bins - 1, F.col("hi"))
            .otherwise(F.col("lo") + (F.col("bin") + 1) * width)
            .alias("upper"),
        )
    )
    return grid.join(binned, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def word_count(df: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of each whitespace-separated word; case and punctuation kept.

    Words are maximal runs of non-whitespace characters, Unicode whitespace
    included.  The split happens per row on the executors and the counts are
    combined partially before the shuffle, so frequent words cost one partial
    row per task.
    """
    words = df.select(
        F.explode(F.split(F.col(column), r"(?U)[\s\x{1C}-\x{1F}]+")).alias("word")
    ).filter(F.col("word") != F.lit(""))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def preview(df: DataFrame, n: int = 20, order_by: Sequence | None = None) -> DataFrame:
    """The first ``n`` rows, in the given order when one is given.

    With an order, Spark plans a top-k (``TakeOrderedAndProject``): each
    partition keeps its best ``n`` rows and only those are merged.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def correlations(df: DataFrame, attributes: dict[str, Column]) -> DataFrame:
    """Pearson's coefficient of every pair of ``attributes`` over the rows that have both.

    Null, NaN and infinite values are missing.  The coefficient is null with fewer
    than two such rows, or if either attribute is constant in them.  One pass over
    the rows serves all pairs.
    """
    numbers = {n: c.cast("double") for n, c in sorted(attributes.items())}
    rows = df.select(*[F.when(F.abs(c) < float("inf"), c).alias(n) for n, c in numbers.items()])

    def measures(a: str, b: str) -> Column:
        x, y = F.when(F.col(b).isNotNull(), F.col(a)), F.when(F.col(a).isNotNull(), F.col(b))
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        found = F.try_divide(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x)), F.stddev_pop(y))
        within = F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found)))
        return F.struct(F.lit(a).alias("attribute_a"), F.lit(b).alias("attribute_b"), F.count(x).alias("n_rows"), within.alias("correlation"))

    return rows.agg(F.array(*[measures(a, b) for a, b in combinations(numbers, 2)]).alias("pairs")).select(F.inline("pairs"))
