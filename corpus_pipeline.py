"""From raw documents to token ids: five stages, each written before the next reads it.

A stage takes the session, the documents its predecessor kept and the folder of tables.
All stages but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hedonic.llm.byte_pairs import SharedRanks, encode_texts
from hedonic.llm.decontamination import without_benchmark_passages
from hedonic.llm.ngram_join import one_of_each_group
from hedonic.llm.personal_data import without_personal_data
from hedonic.llm.quality import without_poor_documents
from hedonic.llm.queries import RANKS_FILE
from hedonic.llm.tables import corpus_table, kept


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and unnatural documents."""
    return without_poor_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_benchmark_passages(docs, corpus_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return without_personal_data(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts."""
    return encode_texts(docs, SharedRanks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
