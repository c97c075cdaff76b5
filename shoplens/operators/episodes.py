"""Times during which a customer was at risk, from the history of their messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.customer import is_at_risk


def at_risk_episodes(messages: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per unbroken run of at-risk messages of a customer.

    ``messages`` are parsed, with ``msg_ts, msg_partition, msg_offset``, each once;
    those without a customer, a recency or a satisfaction level are skipped.
    ``recovered_at`` is the time of the next message after the run, if any.

    Runs are first found within each hour of a customer, so that one customer with
    very many messages is spread over many tasks.  Only the first and last run of an
    hour can go on in another hour; these are joined up per customer.  The hours are
    dealt over ``tasks`` tasks, by default as Spark chooses; a number that follows the
    messages keeps what a task sorts from growing with them.
    """
    known = messages.dropna(subset=["customer_id", "days_since_last_purchase", "satisfaction_level"])
    hour = ["customer_id", "hour"]
    in_hour = Window.partitionBy(*hour).orderBy("msg_ts", "msg_partition", "msg_offset")
    turns = F.col("at_risk") != F.lag("at_risk").over(in_hour)
    known = known.select("customer_id", "msg_ts", "msg_partition", "msg_offset", F.date_trunc("hour", "msg_ts").alias("hour"), is_at_risk().alias("at_risk"))
    runs = (
        (known.repartition(tasks, *hour) if tasks else known)
        .withColumn("turn", F.coalesce(turns, F.lit(False)).cast("int"))
        .withColumn("run", F.sum("turn").over(in_hour))
        .groupBy(*hour, "run", "at_risk")
        .agg(F.min("msg_ts").alias("started_at"), F.max("msg_ts").alias("last_seen_at"), F.count(F.lit(1)).alias("n_messages"))
        .withColumn("recovered_at", F.lead("started_at").over(Window.partitionBy(*hour).orderBy("run")))
    )
    inner = (F.col("run") > 0) & F.col("recovered_at").isNotNull()
    columns = ["customer_id", "started_at", "last_seen_at", "n_messages", "recovered_at"]

    of_customer = Window.partitionBy("customer_id").orderBy("hour", "run")
    goes_on = F.lag(F.col("at_risk") & F.col("recovered_at").isNull()).over(of_customer)
    edges = (
        runs.where(~inner)
        .withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
        .withColumn("next_at", F.coalesce("recovered_at", F.lead("started_at").over(of_customer)))
        .withColumn("episode", F.sum("begins").over(of_customer))
        .where("at_risk")
        .groupBy("customer_id", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.sum("n_messages").alias("n_messages"),
            F.max_by("next_at", F.struct("hour", "run")).alias("recovered_at"),
        )
    )
    return runs.where(inner & F.col("at_risk")).select(*columns).unionByName(edges.select(*columns))
