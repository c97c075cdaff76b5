"""Global positions without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.  The
helpers here instead range-partition the rows on the sort key (Spark samples
the key to pick balanced boundaries), number the rows inside each sorted
partition, and add the count of all earlier partitions, taken from a table
with one row per partition.  A running tie-break id lets the range
partitioner split even a run of identical keys, so a hot value cannot pile
up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def sorted_numbered(
    df: DataFrame,
    order: Sequence[Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, tagged with ``_pid`` and ``_local``.

    ``_pid`` is the range partition and ``_local`` the 0-based position within it.
    The partition count is fixed, so adaptive execution does not coalesce the
    ranges and every consumer sees the same partitions.
    """
    n = _partitions(df, num_partitions)
    tie = F.col("_tie").asc()
    keys = [*order, tie]
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = tagged.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    numbered = (
        ranged.withColumn("_mid", mid)
        .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
        .drop("_mid", "_tie")
    )
    # Rows and offsets both read this table, so it is written once: ranges drawn twice need not agree.
    checkpoint_root(df.sparkSession)
    return numbered.checkpoint()


def _partition_offsets(numbered: DataFrame, weight: Column) -> DataFrame:
    """Per range partition: the total weight of all earlier partitions.

    One row per partition, so the table is bounded by the partition count and
    safe to broadcast; its running sum runs on that tiny table only.
    """
    totals = numbered.groupBy("_pid").agg(F.sum(weight).alias("_w"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_pid", F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_offset"))


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in the global ``order``.

    Positions are exactly 1..n.  Rows equal in every key take consecutive
    positions in file order.
    """
    numbered = sorted_numbered(df, order, num_partitions)
    offsets = _partition_offsets(numbered, F.lit(1))
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )


def with_weight_before(
    df: DataFrame,
    order: Sequence[Column],
    weight: str,
    name: str = "start",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the summed ``weight`` of all rows before each row in the global order.

    Used on pre-aggregated (value, count) tables to find order statistics: the
    row covers the 0-based positions ``[start, start + weight)``.
    """
    numbered = sorted_numbered(df, order, num_partitions)
    offsets = _partition_offsets(numbered, F.col(weight))
    within = Window.partitionBy("_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    return (
        numbered.withColumn("_run", F.coalesce(F.sum(weight).over(within), F.lit(0)))
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_run")).cast("bigint"))
        .drop("_pid", "_local", "_offset", "_run")
    )


def exact_quantiles(
    stacked: DataFrame,
    probs: Sequence[float],
    group: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Exact quantiles per group by linear interpolation between order statistics.

    ``stacked`` holds (group, value) rows with non-null values.  The values are
    first reduced to (group, value, count), then placed on the global order
    with ``with_weight_before``; the two order statistics around each target
    position ``(n - 1) * p`` are found with a join against a table of
    (groups x probabilities x 2) targets, which is broadcast.  No group is
    gathered into one task, however many distinct values it holds.

    Returns one row per group with one column ``q<i>`` per probability.
    """
    counted = stacked.groupBy(group, value).agg(F.count(F.lit(1)).alias("_w"))
    placed = with_weight_before(counted, [F.col(group).asc(), F.col(value).asc()], "_w", "_start")
    base = placed.groupBy(group).agg(
        F.min("_start").alias("_base"), F.sum("_w").alias("_n")
    )
    targets = base.select(
        group,
        "_base",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
        ).alias("_q"),
        "_n",
    ).select(
        group,
        "_base",
        F.col("_q.qi").alias("qi"),
        ((F.col("_n") - 1) * F.col("_q.p")).alias("h"),
    ).select(
        group,
        "qi",
        "h",
        (F.col("_base") + F.floor("h")).alias("pos_lo"),
        (F.col("_base") + F.ceil("h")).alias("pos_hi"),
    )
    # Both ends from one pass over the targets (a union would plan them twice).
    bounds = F.explode(
        F.array(
            F.struct(F.col("pos_lo").alias("pos"), F.lit(0).alias("end")),
            F.struct(F.col("pos_hi").alias("pos"), F.lit(1).alias("end")),
        )
    )
    ends = targets.select(group, "qi", "h", bounds.alias("_e")).select(group, "qi", "h", "_e.pos", "_e.end")
    hit = placed.alias("v").join(
        F.broadcast(ends.alias("t")),
        (F.col(f"v.{group}") == F.col(f"t.{group}"))
        & (F.col("t.pos") >= F.col("v._start"))
        & (F.col("t.pos") < F.col("v._start") + F.col("v._w")),
    )
    pivoted = hit.groupBy(F.col(f"t.{group}").alias(group), F.col("t.qi").alias("qi")).agg(
        F.first("t.h").alias("h"),
        F.max(F.when(F.col("t.end") == 0, F.col(f"v.{value}"))).alias("lo"),
        F.max(F.when(F.col("t.end") == 1, F.col(f"v.{value}"))).alias("hi"),
    )
    q = F.col("lo") + (F.col("hi") - F.col("lo")) * (F.col("h") - F.floor("h"))
    return pivoted.groupBy(group).agg(
        *[F.max(F.when(F.col("qi") == i, q)).alias(f"q{i}") for i in range(len(probs))]
    )
