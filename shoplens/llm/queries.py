"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    bpe_automaton,
    collision_dedup,
    hard_negatives,
    language_id,
    page_text,
    passage_dedup,
    periodic_runs,
    projection_search,
    quality_rules,
    simhash,
    source_mixing,
    toxicity,
    url_filter,
)
from shoplens.sources.tables import read_table


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), width=3, radius=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is kept from learning."""
    docs = read_table(spark, data_dir, "documents")
    unseen = language_id.held_out("doc_id", 4, 2)
    model = language_id.fit_languages(docs.where(~unseen))
    return language_id.identify_languages(docs, model).select("doc_id", unseen.alias("held_out"), "lang_pred", "score")


def tokenizer_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded with the word-end BPE vocabulary in ``TOKENIZER_DIR``."""
    tokenizer = bpe_automaton.WordTokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe_automaton.round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix takes from every document."""
    return source_mixing.mix_sources(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document, and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    forest = quality_rules.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return quality_rules.judge_quality(docs, forest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is kept from learning."""
    docs = read_table(spark, data_dir, "documents")
    unseen = language_id.held_out("doc_id", 5, 0)
    labels = read_table(spark, data_dir, "labels").where(~unseen).select("doc_id", "toxic")
    lexicon = toxicity.fit_lexicon(docs, labels)
    return toxicity.score_toxicity(docs, lexicon).select("doc_id", unseen.alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of each document that an earlier document has already."""
    return passage_dedup.repeated_passages(read_table(spark, data_dir, "documents"))


URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL rules, or an alias of the page, allow or block each page."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(read_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return projection_search.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and group of every vector; the first of each group is kept."""
    groups = collision_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), least_cosine=0.9)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Five hard negatives for each of the five positives of every hundredth vector."""
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0, positives=5, negatives=5, least_percent=80)


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the strongest one, and digests of all and of the rest.

    The strongest run has the most periods; ties go to the first, then to the
    shorter period.
    """
    stronger = "(best, run) -> if(best is null or run.length * best.period > best.length * run.period, run, best)"
    strongest = F.expr(f"aggregate(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>), {stronger})")
    lines = F.array_join(F.expr("transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n'))"), "")
    return periodic_runs.collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), strongest.alias("best"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")
    ).select(
        "doc_id", "n_runs", "best.*", F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"
    )
