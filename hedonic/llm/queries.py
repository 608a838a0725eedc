"""The corpus operators applied to whole tables, each a function ``(spark, root)``.

``root`` holds the tables ``documents``, ``pages``, ``benchmark`` and ``labels`` as
Parquet.  Models learn from a fixed share of the documents, chosen by a checksum of
``doc_id``, so that the others can show how good they are.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.byte_pairs import SharedRanks, round_trip
from hedonic.llm.class_model import class_model_scores
from hedonic.llm.decontamination import benchmark_passages
from hedonic.llm.language_id import document_languages
from hedonic.llm.main_text import page_texts
from hedonic.llm.ngram_join import jaccard_groups
from hedonic.llm.personal_data import BASE_KINDS, find_personal_data
from hedonic.llm.quality import quality_verdicts
from hedonic.llm.ranked_search import best_documents
from hedonic.llm.secret_scan import find_secrets
from hedonic.llm.tables import corpus_table
from hedonic.llm.toxicity import toxicity_scores
from hedonic.llm.warc import read_archives, write_archives
from hedonic.session import scratch_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is in one of ``parts`` shares; one without id never is."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def corpus_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under the class-based language model."""
    scores = class_model_scores(corpus_table(spark, root, "documents"), ~_held_out(7, 2))
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def _span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the ``kinds`` among ``spans``, a digest of those and a list of all."""
    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(k) for k in kinds),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document."""
    return _span_digest(find_secrets(corpus_table(spark, root, "documents")), ("assign", "access", "hex"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document."""
    return _span_digest(find_personal_data(corpus_table(spark, root, "documents")), BASE_KINDS)


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The article text of each web page."""
    return page_texts(corpus_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and its place."""
    return benchmark_passages(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of each document, with digests of its ids and of the text they
    decode to.  ``tokenizers`` is the folder of rank files, by default the one that
    the environment variable ``TOKENIZER_DIR`` names."""
    ranks = SharedRanks(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    decoded = round_trip(corpus_table(spark, root, "documents"), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic."""
    scores = toxicity_scores(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"),
                             ~_held_out(3, 1))
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it."""
    return quality_verdicts(corpus_table(spark, root, "documents"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, from its words."""
    found = document_languages(corpus_table(spark, root, "documents"), ~_held_out(5, 0))
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "lang_pred", "score", "shares")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their word 5-grams."""
    return jaccard_groups(corpus_table(spark, root, "documents"))


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def page_archives(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The pages as web archives in ``folder`` (by default a new one below the checkpoint
    root), read back: what each page's record is and the digest of its payload."""
    pages = corpus_table(spark, root, "pages")
    folder = folder or scratch_path(spark, "page_archives")
    write_archives(pages, folder)
    kind = dict(pages.dtypes)["page_id"]
    return read_archives(spark, folder, payloads=False).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind))
