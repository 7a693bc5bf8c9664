"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), where docs is what the stage before
kept, and returns documents with all their columns; the last one returns their
places in sequences. run() writes every stage's result to the shared checkpoint
folder and reads it again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.mixing import mixing_rates, repeat_by_rate
from tradeflow.llm.near_duplicates import near_duplicates
from tradeflow.llm.packing import packed_documents
from tradeflow.llm.quality_classifier import quality_scores
from tradeflow.llm.quality_rules import fails, rule_ledger
from tradeflow.llm.queries import LANGUAGE_TARGETS, LEAST_QUALITY, RULE_POLICY, held_out, tokenizer_file
from tradeflow.llm.storage import stored


# How often mixing may use one document.
MOST_REPEATS = 10.0


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """docs without the documents of rejected (doc_id)."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def _judged(docs: DataFrame, rejected: Callable[[DataFrame, DataFrame | None], DataFrame],
            labels: DataFrame | None = None, once: bool = False) -> DataFrame:
    """docs without the documents that rejected(docs, labels) names by doc_id.

    Rows that share a doc_id, or have none, are judged one by one, as their texts
    may differ: then row numbers stand in for doc_id. once: of rows with the same
    doc_id and words only one stays.
    """
    repeated = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if repeated.isEmpty():
        return _without(docs, rejected(docs, labels))
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    if once:
        words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
        rows = rows.withColumns({"_words": words, "_unnamed": F.when(F.col("doc_id").isNull(), F.col("_row"))})
        rows = rows.dropDuplicates(["doc_id", "_unnamed", "_words"]).drop("_words", "_unnamed")
    rows = stored(rows, "numbered-documents")
    own = rows.select(F.col("_row").alias("doc_id"), "text")
    if labels is not None:
        labels = rows.select("doc_id", "_row").join(labels, "doc_id").select(F.col("_row").alias("doc_id"), "quality")
    lost = rejected(own, labels).select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(lost, "_row", "left_anti").select(docs.columns)


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are unlikely to be of good quality. Null and empty texts
    are judged by their statistics too."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(5, 0))
    return _judged(docs, lambda own, known: quality_scores(own, known).where(F.col("score") < LEAST_QUALITY), labels)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the rule policy, as null and empty texts do."""
    return _judged(docs, lambda own, _: rule_ledger(own).where(fails(RULE_POLICY)))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of it. Texts
    without words are copies of nothing; those with one doc_id count as one."""
    return _judged(docs, lambda own, _: near_duplicates(own).where(~F.col("kept")), once=True)


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of rare languages until all reach their target share, or
    each is used MOST_REPEATS times. None is dropped; those without words or a
    known language stay as they are or follow their likeliest languages."""
    rates = mixing_rates(docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_TARGETS, lowest=1.0,
                         highest=MOST_REPEATS)
    return repeat_by_rate(docs, rates)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents' token pieces in sequences. A text without tokens
    still has a piece with the end id."""
    return packed_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_removal),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of data_dir."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
