"""The customer master: complete, current and uniformly spelled records, kept fresh from files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.customer import is_at_risk
from shoplens.functions.messages import convert_text, csv_fields, strip_one_cr
from shoplens.schema import CATEGORICAL_COLUMNS, CUSTOMER_COLUMNS, CUSTOMER_FIELDS, DOUBLE_COLUMNS


def stripped(c: str) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")


def missing_columns(columns: list[str] = CUSTOMER_COLUMNS) -> Column:
    """Names of the columns in which a customer row is null, NaN or blank, as an array."""

    def name_if_missing(c: str) -> Column:
        lacking = F.col(c).isNull()
        if c in DOUBLE_COLUMNS:
            lacking |= F.isnan(c)
        elif c in CATEGORICAL_COLUMNS:
            lacking |= stripped(c) == ""
        return F.when(lacking, F.lit(c))

    return F.array_compact(F.array(*[name_if_missing(c) for c in columns]))


def with_one_spelling(df: DataFrame, column: str) -> DataFrame:
    """Texts of ``column`` that differ only in case or outer white space all take the most frequent spelling.

    Ties go to the spelling that is smallest by code point.
    """
    df = df.withColumn(column, stripped(column)).withColumn("_lower", F.lower(column))
    spellings = df.groupBy("_lower", column).agg(F.count(F.lit(1)).alias("_n"))
    common = spellings.groupBy("_lower").agg(F.min_by(column, F.struct(-F.col("_n"), column)).alias("_common"))
    return df.join(common, "_lower").withColumn(column, F.col("_common")).drop("_lower", "_common")


def customer_master(complete: DataFrame) -> DataFrame:
    """One record per customer of ``complete``: the latest export, in uniform spelling.

    The latest export has the highest spend, then the lowest recency.  It is taken whole.
    """
    for column in CATEGORICAL_COLUMNS:
        complete = with_one_spelling(complete, column)
    newest = F.max_by(F.struct(*CUSTOMER_COLUMNS), F.struct("total_spend", -F.col("days_since_last_purchase")))
    return complete.groupBy("customer_id").agg(newest.alias("row")).select("row.*")


def checked_lines(lines: DataFrame) -> DataFrame:
    """Customer records of dropped CSV files, with the ``reason`` why a line is unusable, or null.

    Headers and blank lines are skipped.  Equal lines count once, where they came
    first.  A usable line has as many fields as a customer record, a customer id,
    and no field that fails to convert.  ``place`` orders lines by arrival.
    """
    text = strip_one_cr(F.col("line"))
    first = (
        lines.where((F.col("line_no") > 1) & (F.trim(text) != ""))
        .groupBy(text.alias("line"))
        .agg(F.min(F.struct("arrival_ts", "file_path", "line_no")).alias("place"))
        .withColumn("fields", csv_fields("line"))
    )
    raw = {n: F.nullif(F.get("fields", F.lit(i)), F.lit("")) for i, (n, _) in enumerate(CUSTOMER_FIELDS)}
    typed = {n: convert_text(raw[n], t) for n, t in CUSTOMER_FIELDS}
    bad = [F.when(raw[n].isNotNull() & typed[n].isNull(), F.lit(n)) for n in CUSTOMER_COLUMNS]
    reason = (
        F.when(F.size("fields") != len(CUSTOMER_FIELDS), F.concat(F.size("fields"), F.lit(" fields")))
        .when(raw["customer_id"].isNull(), "no customer_id")
        .when(F.coalesce(*bad).isNotNull(), F.concat(F.lit("not convertible: "), F.concat_ws(", ", *bad)))
    )
    return first.select("line", "place", reason.alias("reason"), *[c.alias(n) for n, c in typed.items()])


def refreshed_snapshot(snapshot: DataFrame, usable: DataFrame) -> DataFrame:
    """``snapshot`` with the customers of ``usable`` lines added or replaced by their latest line."""
    latest = usable.groupBy("customer_id").agg(F.max_by(F.struct(*CUSTOMER_COLUMNS), "place").alias("row")).select("row.*")
    return snapshot.select(*CUSTOMER_COLUMNS).join(latest, "customer_id", "left_anti").unionByName(latest)


def customer_history(usable: DataFrame) -> DataFrame:
    """Which record of each customer was valid from when until when.

    ``usable`` lines that arrived at the same time count as one, the last.  A period
    begins with a customer's first record and with each that differs from the one
    before; ``valid_to`` is null for the current one.
    """
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    record = F.struct(*CUSTOMER_COLUMNS)
    return (
        usable.groupBy("customer_id", F.col("place.arrival_ts").alias("valid_from"))
        .agg(F.max_by(record, "place").alias("row"))
        .withColumn("before", F.lag("row").over(in_time))
        .where(~F.col("row").eqNullSafe(F.col("before")))
        .select("row.*", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))
    )


def obsolete_alerts(items: DataFrame, shoppers: DataFrame) -> DataFrame:
    """At-risk items of the keyed store whose customer is not at risk in any row of ``shoppers``.

    The ``reason`` is ``recovered``, or ``unknown`` if there is no such customer.
    """
    risk = shoppers.groupBy(F.col("customer_id").cast("string").alias("partition_key")).agg(
        F.bool_or(F.coalesce(is_at_risk(), F.lit(False))).alias("at_risk")
    )
    return (
        items.where(F.col("store_table") == "at_risk_customers")
        .join(risk, "partition_key", "left")
        .where("at_risk is null or not at_risk")
        .select("partition_key", "sort_key", "written_at", F.when(F.col("at_risk").isNull(), "unknown").otherwise("recovered").alias("reason"))
    )
