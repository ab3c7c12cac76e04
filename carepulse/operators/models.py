"""Checks of the model tables before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import text as T

DEFECT_COLUMNS = ["tbl", "model", "item", "problem"]


def validate_model_tables(lexicon: DataFrame, vectors: DataFrame, weights: DataFrame, dim: int = 32) -> DataFrame:
    """One row per defect: ``tbl, model, item, problem``; no rows when clean."""
    lex = lexicon.withColumn("norm", T.normalize_term(F.col("term")))
    dup = (
        lex.groupBy("model", "term", "label").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .select(F.lit("ner_lexicon").alias("tbl"), "model", F.col("term").alias("item"), F.lit("duplicate").alias("problem"))
    )
    unnorm = (
        lex.where(F.col("term") != F.col("norm")).select("model", "term").distinct()
        .select(F.lit("ner_lexicon").alias("tbl"), "model", F.col("term").alias("item"), F.lit("unnormalized").alias("problem"))
    )
    conflict = (
        lex.where(F.col("norm") != "").groupBy("model", "norm").agg(F.countDistinct("label").alias("n")).where(F.col("n") > 1)
        .select(F.lit("ner_lexicon").alias("tbl"), "model", F.col("norm").alias("item"), F.lit("label_conflict").alias("problem"))
    )
    good_vec = F.coalesce((F.size("vector") == dim) & F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    bad_vec = vectors.where(~good_vec).select(
        F.lit("word_vectors").alias("tbl"), F.lit(None).cast("string").alias("model"), F.col("word").alias("item"), F.lit("bad_vector").alias("problem")
    )
    not_lower = vectors.where(F.col("word") != F.lower("word")).select(
        F.lit("word_vectors").alias("tbl"), F.lit(None).cast("string").alias("model"), F.col("word").alias("item"), F.lit("not_lower").alias("problem")
    )
    want = F.when(F.col("model") == "sentiment", F.lit(dim)).otherwise(F.lit(3 * dim))
    good_w = F.coalesce((F.size("weights") == want) & F.forall("weights", lambda x: x.isNotNull()), F.lit(False))
    bad_w = weights.where(~good_w).select(
        F.lit("model_weights").alias("tbl"), "model", F.col("label").alias("item"), F.lit("bad_weights").alias("problem")
    )
    out = dup
    for d in (unnorm, conflict, bad_vec, not_lower, bad_w):
        out = out.unionByName(d)
    return out.distinct()
