"""Mix sources to target weights by systematic sampling.

Every source has a target number of words.  Its documents stand in a row, and
each one is worth the same expected number of copies.  Walking along the row,
the expected copies are summed up from one random offset, and a document is
emitted once for every whole number that the sum crosses in it.

The row is ordered by size, so that any stretch of it gets its share of copies
to within one, and the words taken come near the target.  Documents that hold
more than a hundredth of their source are drawn first; the others then make up
for the words that those took too many or too few.

Only DataFrame operations run.  A position in the row is the count of documents
in earlier cells, taken from a small table of cells, plus the rank within the
cell; both tables grow with the square root of the corpus, so a source that
holds most of it is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.rows import cut_lineage, hash_share

#: No document is taken more often than this.
MOST_COPIES = 2


def word_count(text: Column | str) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float) -> DataFrame:
    """Words wanted from each source: ``source, source_no, source_size, target``.

    ``sizes`` holds ``source, size`` per document.  Sources in code point order,
    null last, get ``weights`` in turn and divide ``share`` times all words by
    them.  A target stops at ``MOST_COPIES`` times its source's size, and the
    rest goes to the other sources by weight.  With ``level`` words per unit of
    weight, each target is the smaller of its limit and ``weight * level``; the
    level that uses up all words is the highest of those found by taking the
    sources in the order in which they reach their limits.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1)
    limited = (
        per_source.withColumn("source_no", number)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * MOST_COPIES)
    )
    reached = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everywhere = Window.partitionBy()
    left = F.sum("source_size").over(everywhere) * share - F.sum("most").over(reached) + F.col("most")
    open_weight = F.sum("weight").over(everywhere) - F.sum("weight").over(reached) + F.col("weight")
    level = F.max("level").over(everywhere)
    return (
        limited.withColumn("level", left / open_weight)
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * level))
        .select("source", "source_no", "source_size", "target")
    )


def _draw(rows: DataFrame, expected: DataFrame, cells: int, seed: int) -> DataFrame:
    """Add ``copies`` to ``rows``; ``expected`` has the copies a document of each source is worth."""
    cell = ["source_no", "size_class", "cell"]
    placed = rows.withColumn("size_class", F.floor(8 * F.log2(F.col("size") + 1))).withColumn(
        "cell", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(cells))
    )
    ahead = Window.partitionBy("source_no").orderBy("size_class", "cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(*cell)
        .count()
        .withColumn("start", F.coalesce(F.sum("count").over(ahead), F.lit(0)))
        .join(expected, "source_no")
        .select(*cell, "start", "worth")
    )
    within = F.row_number().over(Window.partitionBy(*cell).orderBy("size", "doc_id"))
    offset = F.floor(hash_share("source_no", F.lit(seed)) * 1024) / 1024
    ranked = placed.withColumn("place", within).join(starts, cell).withColumn("place", F.col("place") + F.col("start"))
    crossed = F.floor(offset + F.col("place") * F.col("worth")) - F.floor(offset + (F.col("place") - 1) * F.col("worth"))
    return ranked.withColumn("copies", crossed).select(*rows.columns, "copies")


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` holds ``doc_id, text, source``; other columns are ignored.  Returns
    one row per row of ``docs``: ``doc_id, size`` (words), ``source_size,
    target`` (words of its source, there and wanted), ``copies`` (0 to 2) and
    ``taken`` (words).  A null text has size 0; a null source is a source of its
    own; repeated rows each count; no rows give no rows.  The draw depends on
    the rows and ``seed`` alone, so reruns agree.
    """
    sizes = cut_lineage(docs.select("doc_id", "source", word_count("text").alias("size")))
    targets = cut_lineage(source_targets(sizes, weights, share))
    cells = int((sizes.count() ** 0.5) / 16) + 1
    rows = sizes.join(targets, sizes.source.eqNullSafe(targets.source)).select(
        "doc_id", "source_no", "size", "source_size", "target"
    )
    is_long = F.col("size") * 100 > F.col("source_size")
    worth = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    long_ones = cut_lineage(_draw(rows.where(is_long), targets.select("source_no", worth.alias("worth")), cells, seed))
    drawn = long_ones.groupBy("source_no").agg(
        F.sum("size").alias("long_size"), F.sum(F.col("size") * F.col("copies")).alias("long_taken")
    )
    missing = F.col("target") - F.coalesce("long_taken", F.lit(0))
    rest = F.col("source_size") - F.coalesce("long_size", F.lit(0))
    made_up = F.when(rest > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(MOST_COPIES)), missing / rest))).otherwise(0.0)
    expected = targets.join(drawn, "source_no", "left").select("source_no", made_up.alias("worth"))
    short_ones = _draw(rows.where(~is_long), expected, cells, seed + 1)
    return long_ones.unionByName(short_ones).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, seed: int = 7) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; all columns are kept.

    Rows that repeat an id are all given the most copies that one of them drew.
    """
    drawn = mix_sources(docs, weights, share, seed).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("n"))
    copies = drawn.select(F.col("doc_id").alias("drawn_id"), F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy_no"))
    joined = docs.join(copies, docs["doc_id"].eqNullSafe(copies["drawn_id"]))
    return joined.select(*[docs[c] for c in docs.columns])
