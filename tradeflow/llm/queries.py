"""Queries over a folder of document tables: query(spark, data_dir) -> DataFrame.

Those with a tokenizer read its file from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.embedding_links import linked_embeddings
from tradeflow.llm.language import language_predictions
from tradeflow.llm.language_model import language_model_scores
from tradeflow.llm.mixing import mixing_rates
from tradeflow.llm.near_duplicates import near_duplicates
from tradeflow.llm.packing import packed_documents as pack_documents
from tradeflow.llm.page_texts import page_texts as extract_page_texts
from tradeflow.llm.personal_data import KINDS, personal_data
from tradeflow.llm.quality_classifier import quality_scores
from tradeflow.llm.quality_rules import fails, rule_ledger
from tradeflow.llm.source_audit import source_divergence
from tradeflow.llm.token_counts import section_token_counts as count_section_tokens
from tradeflow.llm.whitening import whitened_embeddings as whiten

LEAST_QUALITY = 0.3
RULE_POLICY = "web-1"
# Share of all words that each language gets.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that models don't learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    found = language_predictions(docs, docs.where(~held_out(5, 0)))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from four fifths of the labelled ones."""
    labels = _table(spark, data_dir, "labels").where(~held_out(5, 0))
    found = quality_scores(_table(spark, data_dir, "documents"), labels)
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and whether it stays."""
    ledger = rule_ledger(_table(spark, data_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         fails("base").alias("base_failed"), (~fails("base") & ~fails(RULE_POLICY)).alias("kept"),
                         "n_lines", "failures")


def document_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-probability, learned from six sevenths of them."""
    docs = _table(spark, data_dir, "documents")
    found = language_model_scores(docs, docs.where(~held_out(7, 2)))
    return found.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return linked_embeddings(_table(spark, data_dir, "embeddings"))


def document_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that languages reach their targets."""
    docs = _table(spark, data_dir, "documents")
    return mixing_rates(docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_TARGETS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text."""
    return extract_page_texts(_table(spark, data_dir, "pages"))


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_section_tokens(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each language's sources differ, and the terms that tell them apart."""
    return source_divergence(_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data: counts per kind, the places of
    all spans as kind:start:end, and a digest of those that patterns find."""
    found = personal_data(_table(spark, data_dir, "documents"))

    def places(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(places("base"), 256).alias("base_sha256"), places("spans").alias("spans"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four main components, each with unit variance."""
    return whiten(_table(spark, data_dir, "embeddings"))
