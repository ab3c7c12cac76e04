"""Scans of the workload's Parquet tables with declared schemas.

Each reader selects and casts exactly the declared columns, so downstream
plans see a fixed schema and the Parquet scan reads only what is used
(``ReadSchema`` shows the pruned columns; filters on ``batch_date`` and
``feed`` reach the scan as ``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "tweet_rows": [
        ("batch_date", "date"), ("name", "string"), ("ids", "string"),
        ("stakeholder_categories", "string"), ("contents", "string"),
        ("tweet_date", "string"), ("sentiment", "string"),
    ],
    "feed_pages": [
        ("fetch_id", "bigint"), ("feed", "string"), ("batch_date", "date"),
        ("page_cursor", "bigint"), ("fetched_at", "timestamp_ntz"),
        ("http_status", "int"), ("payload", "string"),
    ],
    "export_files": [
        ("file_id", "bigint"), ("path", "string"), ("feed", "string"), ("sep", "string"),
        ("batch_date", "date"), ("landed_at", "timestamp_ntz"), ("body", "string"),
    ],
    "daily_exports": [
        ("file_id", "bigint"), ("path", "string"), ("batch_date", "date"),
        ("landed_at", "timestamp_ntz"), ("body", "string"),
    ],
    "influencer_ranks": [
        ("batch_date", "date"), ("influencer_name", "string"), ("ids", "string"), ("influencer_rank", "string"),
    ],
    "ner_lexicon": [("model", "string"), ("term", "string"), ("label", "string")],
    "word_vectors": [("word", "string"), ("vector", "array<float>")],
    "model_weights": [
        ("model", "string"), ("label", "string"), ("weights", "array<double>"), ("bias", "double"),
    ],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared columns and types."""
    df = spark.read.parquet(table_path(root, name))
    return df.select([F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


def tweet_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tweet_rows")


def feed_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_pages")


def export_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_files")


def daily_exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_exports")


def influencer_ranks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "influencer_ranks")


def ner_lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ner_lexicon")


def word_vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "word_vectors")


def model_weights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_weights")


def tweets_of_days(spark: SparkSession, root: str, first_day, last_day=None) -> DataFrame:
    """Flat tweet rows of the inclusive day range (filter pushed to the scan)."""
    last_day = last_day or first_day
    return tweet_rows(spark, root).where(F.col("batch_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
