"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each stage's result is a table in the shared
folder, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.decontamination import benchmark_passages
from carepulse.llm.near_duplicates import near_duplicate_groups
from carepulse.llm.packing import pack_documents
from carepulse.llm.quality_rules import quality_rules
from carepulse.llm.repeated_passages import remove_repeated_passages
from carepulse.llm.staging import written


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the repetition and fertility rules.  Rows without ``doc_id`` go here."""
    return docs.join(quality_rules(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def one_row_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per ``doc_id``: of several, the one whose text sorts first."""
    repeated = written(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    # Only repeated rows are shuffled with their texts.
    first = F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row")
    again = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(first).select("row.*")
    return written(docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(again), "single-documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that shares 80 % of its five-word shingles, once."""
    docs = one_row_each(docs)
    return docs.join(near_duplicate_groups(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 100 bytes and more that stand earlier; those left blank go.

    A character cut in two becomes a replacement character.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    # Apart from the operator's own columns, those of the documents may have any name.
    cut = remove_repeated_passages(docs.select("doc_id", "text", F.struct(F.lit(True).alias("_row"), *others).alias("others")))
    text = F.when(F.col("n_removed") > 0, F.make_valid_utf8(F.col("kept").cast("string"))).otherwise(F.col("text"))
    cut = cut.withColumn("text", text).where("n_removed = 0 or text rlike '\\\\S'").select("doc_id", "text", "others.*")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return cut.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no text of the folder's ``benchmark`` table."""
    leaks = benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns what the last one gives."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
