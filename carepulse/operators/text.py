"""Sentence and token tables over flat tweet rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import text as T
from carepulse.session import spread


def clean_contents(rows: DataFrame, src: str = "contents", dst: str = "contents") -> DataFrame:
    """Delete every ASCII double quote from the text column."""
    return rows.withColumn(dst, T.strip_quotes(F.col(src)))


def split_sentences(rows: DataFrame) -> DataFrame:
    """``ids, contents (cleaned), sentences`` for rows with non-null contents."""
    c = clean_contents(spread(rows.where(F.col("contents").isNotNull())))
    return c.select("ids", "contents", T.sentences(F.col("contents")).cast(T.SENTENCE_TYPE).alias("sentences"))


def tokenize(rows: DataFrame, keep=("ids",)) -> DataFrame:
    """``keep..., contents (cleaned), tokens`` for rows with non-null contents."""
    c = clean_contents(spread(rows.where(F.col("contents").isNotNull())))
    return c.select(*keep, "contents", T.tokens(F.col("contents")).cast(T.TOKEN_TYPE).alias("tokens"))


def token_counts(rows: DataFrame, keep=("batch_date",)) -> DataFrame:
    """Number of tokens of each row's cleaned text (no offsets needed)."""
    c = spread(rows.where(F.col("contents").isNotNull()))
    return c.select(*keep, F.size(F.regexp_extract_all(T.strip_quotes(F.col("contents")), F.lit(T.TOKEN_PATTERN), 0)).alias("n_tokens"))
