"""Named corpus queries: each applies one operator to a whole table of a folder.

Every function takes the session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import best_fit, decontamination, filter_audit, near_duplicates, packing, quality_classifier, quality_rules, repeated_passages, toxicity
from carepulse.llm.staging import written


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int, part: int):
    """Whether a document is kept out of learning, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def _predicted(scores: DataFrame, parts: int, part: int) -> DataFrame:
    return scores.select("doc_id", _held_out(parts, part).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition and tokeniser fertility of every document, and whether it stays."""
    return quality_rules.quality_rules(table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out."""
    documents, labels = table(spark, root, "documents"), table(spark, root, "labels")
    return _predicted(toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels.where(~_held_out(3, 1)))), 3, 1)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out."""
    statistics = written(quality_classifier.document_statistics(table(spark, root, "documents")), "quality-statistics")
    labels = table(spark, root, "labels").select("doc_id", "quality").where(~_held_out(4, 2))
    model = quality_classifier.fit_quality(statistics.join(labels, "doc_id"))
    return _predicted(quality_classifier.score_quality(statistics, model), 4, 2)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their two-word shingles."""
    return near_duplicates.near_duplicate_groups(table(spark, root, "documents"), width=2)


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once 100-byte passages that stand earlier are removed."""
    cut = repeated_passages.remove_repeated_passages(table(spark, root, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark text, with its place and the edits in it."""
    return decontamination.benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(table(spark, root, "documents"), _vocabulary("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def best_fit_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces, uncut where possible, in as few sequences of 2048 tokens as best fit needs."""
    pieces = best_fit.pack_best_fit(table(spark, root, "documents"), _vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove in each of their 120 orders, per language."""
    marks = table(spark, root, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failures = filter_audit.text_failures(table(spark, root, "documents")).join(marks, "doc_id", "left")
    return filter_audit.audit_filters(failures, "ABCDE", ["good", "toxic"])
