"""Connected components of a graph too large for one machine.

Alternating star contraction (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014): every pass links the neighbours of each
node to the smallest of them, until only stars around the smallest node of
each component are left.  Passes are few (logarithmic in practice), the edge
count never grows, and a node with very many edges only meets a grouped
minimum, which Spark pre-aggregates, and a join, which it can split.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.rows import cut_lineage


def _relink(sides: DataFrame, keep) -> DataFrame:
    """Link the neighbours ``v`` chosen by ``keep``, and ``u``, to the least node around ``u``."""
    least = sides.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return sides.join(least, "u").where(keep).select(F.col("v").alias("u"), F.col("low").alias("v"))


def _is_settled(pairs: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none itself."""
    ends = F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("links")), F.struct(F.col("v").alias("node"), F.lit(0).alias("links"))))
    nodes = pairs.select(ends.alias("end")).groupBy("end.node").agg(F.sum("end.links").alias("links"), F.min("end.links").alias("least"))
    return nodes.where("links > 1 or (links = 1 and least = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that is not the smallest of its own.

    ``edges``: two columns of one orderable type, in any direction, repeated or
    not.  Rows with a null end and loops say nothing and are skipped.

    Returns ``node, component``, where ``component`` is the smallest node that
    can be reached.  A node without a row is its own component; so no edges
    give no rows.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))
    )
    pairs = cut_lineage(pairs.distinct())
    while not _is_settled(pairs):
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        outward = _relink(both, F.col("v") > F.col("u"))
        inward = outward.groupBy("u").agg(F.min("v").alias("low"))
        rest = outward.join(inward, "u").where(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs = cut_lineage(inward.withColumnRenamed("low", "v").unionByName(rest).distinct())
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))


def joined_rows(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels of numbered rows after linking rows ``a`` with rows ``b``, on one machine.

    ``label`` names for each row the least row of its set, at first itself.
    """
    ends, others = np.concatenate([a, np.arange(len(label))]), np.concatenate([b, label])
    while True:
        low, new = np.minimum(label[ends], label[others]), label.copy()
        np.minimum.at(new, ends, low)
        np.minimum.at(new, others, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new
