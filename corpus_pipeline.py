"""Corpus preparation: from raw documents to token ids, in five stages.

``run`` applies the stages in order.  Each takes the rows that the one before it
kept and its result is written as Parquet and read again, so a lost executor
costs no more than the stage at work.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe_automaton, language_id, passage_dedup, simhash, source_mixing
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without a text or without a letter.

    The model learns from the rows of ``docs`` that name their language.
    """
    model = language_id.fit_languages(docs)
    shared = spark.sparkContext.broadcast(model)
    is_known = F.udf(lambda text: shared.value.predict(text)[0] != language_id.UNKNOWN, "boolean", useArrow=True)
    return docs.where(is_known("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs, width=3, radius=2)
    surplus = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has already; every document stays."""
    return passage_dedup.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return source_mixing.mixed_documents(docs, weights=(5, 2, 1), share=1.5)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: ``doc_id, ids``."""
    tokenizer = bpe_automaton.WordTokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe_automaton.encode_documents(docs, tokenizer)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``; returns what the last one made."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
