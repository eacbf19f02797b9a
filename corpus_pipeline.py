"""Prepare a training corpus: from raw documents to packed token ids.

Documents without a known language go, then copies, then near-copies; what is left is mixed to the
sources' target weights and encoded. Each stage's result is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import exact_dedup, language_id, mixing, piece_codec, simhash
from ledgerlake.llm.staging import stage
from ledgerlake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are not in one language the corpus has labels for."""
    return language_id.identified_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.distinct_documents(docs, exact_dedup.new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.distinct_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of the words."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return piece_codec.encode_documents(docs, piece_codec.default_model_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a folder of tables after all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(spark, apply(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
