"""How far the values of each attribute have moved away from a reference table.

Both sides are counted by value first.  Shares of numbers up to a value are found from
two global orders of those counts, so no attribute or period is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.ordering import with_weight_before

VALUE = ["attribute", "number", "text"]


def value_counts(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows per value of each column, within each group of ``by``: ``attribute``, ``number`` or ``text``, and ``n``."""

    def entry(name: str):
        dtype = df.schema[name].dataType
        is_number = isinstance(dtype, T.NumericType)
        number = F.col(name).cast("double") if is_number else F.lit(None).cast("double")
        text = F.lit(None).cast("string") if is_number else F.col(name).cast("string")
        return F.struct(F.lit(name).alias("attribute"), number.alias("number"), text.alias("text"))

    values = df.select(*by, F.inline(F.array(*map(entry, columns))))
    return values.groupBy(*by, *VALUE).agg(F.count("*").alias("n"))


def _number_distances(counts: DataFrame, reference: DataFrame, period: str) -> DataFrame:
    """The greatest difference between the shares of rows up to any value.

    Between two values of a period only the reference moves, and always upwards, so the
    difference is greatest at a value of the period or right before one.
    """
    sides = counts.select("attribute", "number", F.lit(0).cast("bigint").alias("there")).distinct()
    sides = sides.union(reference.select("attribute", "number", "n"))
    merged = sides.groupBy("attribute", "number").agg(F.sum("there").alias("there"))
    there = with_weight_before(merged, [F.col("attribute").asc(), F.col("number").asc()], "there", "there_before")
    there_sizes = there.groupBy("attribute").agg(F.min("there_before").alias("there_first"), F.sum("there").alias("there_rows"))
    here = with_weight_before(counts, [F.col(c).asc() for c in (period, "attribute", "number")], "n", "before")
    sizes = here.groupBy(period, "attribute").agg(F.min("before").alias("first"), F.sum("n").alias("rows"))
    # Both tables of sizes have one row per attribute, and per period.
    placed = here.join(there, ["attribute", "number"]).join(F.broadcast(there_sizes), "attribute").join(F.broadcast(sizes), [period, "attribute"])

    def apart(here_added: str, there_added: str):
        up_to = (F.col("before") - F.col("first") + F.expr(here_added)) / F.col("rows")
        return F.abs(up_to - F.try_divide(F.col("there_before") - F.col("there_first") + F.expr(there_added), F.col("there_rows")))

    distance = F.max(F.greatest(apart("0", "0"), apart("n", "there")))
    return placed.groupBy(period, "attribute").agg(F.max("rows").alias("n_rows"), distance.alias("distance"))


def _text_distances(counts: DataFrame, reference: DataFrame, period: str) -> DataFrame:
    """Half the summed differences between the shares of each value.

    Values that a period lacks add their whole share of the reference, which is 1 less
    the shares of the values that it has.
    """
    there_sizes = reference.groupBy("attribute").agg(F.sum("n").alias("there_rows"))
    sizes = counts.groupBy(period, "attribute").agg(F.sum("n").alias("rows"))
    there = reference.select("attribute", "text", F.col("n").alias("there"))
    placed = (
        counts.join(there, ["attribute", "text"], "left")
        .join(F.broadcast(there_sizes), "attribute", "left")
        .join(F.broadcast(sizes), [period, "attribute"])
    )
    share = F.coalesce("there", F.lit(0)) / F.col("there_rows")
    distance = (F.sum(F.abs(F.col("n") / F.col("rows") - share) - share) + 1) / 2
    return placed.groupBy(period, "attribute").agg(F.max("rows").alias("n_rows"), distance.alias("distance"))


def distances(counts: DataFrame, reference: DataFrame, period: str) -> DataFrame:
    """Distance of every ``period`` and attribute from the reference: 0 for equal shares, 1 for no overlap.

    Both tables come from ``value_counts``, ``counts`` by ``period``, and hold no nulls.
    Numbers are compared by their greatest difference in cumulative share, texts by half
    the sum of differences.  The distance is null if the reference has no rows.
    """
    is_number = F.col("number").isNotNull()
    numbers = _number_distances(counts.where(is_number), reference.where(is_number), period)
    return numbers.unionByName(_text_distances(counts.where(~is_number), reference.where(~is_number), period))
