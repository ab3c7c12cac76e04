"""Sentiment: a logistic model over the mean word vector of each tweet.

Because the document vector is a mean, ``w . x = mean over known tokens of
(w . v(token))``.  Each word's vector is therefore reduced once to one number,
``w . v(word)``, and the per-tweet work is a join on the token text and a
sum and count per tweet -- two numbers per tweet cross the shuffle, not 32.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.operators import lexicon as L
from carepulse.operators import vectors as V
from carepulse.session import bounded_broadcast

POSITIVE_AT = 0.6
NEGATIVE_AT = 0.4


def rename_prior_sentiment(rows: DataFrame) -> DataFrame:
    """The prior label ``sentiment`` becomes ``orginal_sentiment`` (name as published)."""
    return rows.withColumnRenamed("sentiment", "orginal_sentiment")


def drop_empty_documents(df: DataFrame, col: str = "document") -> DataFrame:
    """Keeps non-empty documents (NULL is dropped too); blank text stays."""
    return df.where(F.col(col) != "")


def label(p) -> F.Column:
    return F.when(p >= POSITIVE_AT, "positive").when(p <= NEGATIVE_AT, "negative").otherwise("neutral")


def probability(total, known, b: float) -> F.Column:
    """Of a positive document, from the sum and number of its known words' scores."""
    z = F.when(known > 0, total / known).otherwise(F.lit(0.0)) + F.lit(b)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def score_documents(rows: DataFrame, vectors: DataFrame, weights: DataFrame, model: str = "sentiment",
                    keep=(), document: bool = True) -> DataFrame:
    """``row_uid, keep..., [document], p, sentiment`` for rows with non-empty cleaned text."""
    word_score, b = word_scores(vectors, weights, model)
    return score_tokenized(V.word_rows(rows, keep=keep), word_score, b, keep, document)


def word_scores(vectors: DataFrame, weights: DataFrame, model: str = "sentiment"):
    """``(word -> w . v(word))`` table and the bias of a one-label linear model."""
    _, w, b = V.linear_weights(weights, model)[0]
    return bounded_broadcast(vectors.select("word", V.dot(F.col("vector"), w).alias("ws")), row_bytes=72), b


def score_tokenized(toks: DataFrame, word_score: DataFrame, b: float, keep=(), document: bool = True) -> DataFrame:
    """Scores rows that already carry ``row_uid`` and cleaned ``contents`` (and
    ``words`` or ``lw`` when already tokenized).

    Only numbers are aggregated per row, grouped by ``row_uid`` and the kept
    columns (a hash aggregation over narrow token rows).  With ``document`` the
    row's text is joined back by ``row_uid``; reports that do not need the
    text never move it.
    """
    ex = V.exploded_words(toks, keep)
    g = ex.join(word_score, "word", "left").groupBy("row_uid", *keep).agg(
        F.sum("ws").alias("_sum"), F.count("ws").alias("_n")
    )
    cols = ["row_uid", *keep]
    if document:
        g = toks.select("row_uid", F.col("contents").alias("document")).join(g, "row_uid")
        cols.append("document")
    return g.select(*cols, probability(F.col("_sum"), F.col("_n"), b).alias("p")).withColumn("sentiment", label(F.col("p")))


def sentiment_job(rows: DataFrame, vectors: DataFrame, weights: DataFrame, keep=()) -> DataFrame:
    """The daily job: rename the prior label, clean, score, drop empty documents.

    Returns ``keep..., document, sentiment``; the author and the prior label
    are dropped unless kept.
    """
    r = rename_prior_sentiment(rows)
    scored = score_documents(r, vectors, weights, keep=keep)
    return drop_empty_documents(scored.select(*keep, "document", "sentiment"))


def sentiment_labels(rows: DataFrame, vectors: DataFrame, weights: DataFrame, keep=()) -> DataFrame:
    """``keep..., sentiment`` of the daily job's rows, without carrying the text."""
    return score_documents(rows, vectors, weights, keep=keep, document=False).select(*keep, "sentiment")


def mention_sentiment(rows: DataFrame, lexicon: DataFrame, vectors: DataFrame, weights: DataFrame, keep=()) -> DataFrame:
    """``keep..., model, chunk, sentiment``: each entity mention with the label of its text.

    ``lexicon`` is a clean lookup.  Terms and word scores are one table, so every text is
    tokenized and looked up once.  Its matches and two numbers are grouped; the text comes along once.
    """
    scores, b = word_scores(vectors, weights)
    terms = lexicon.groupBy(F.col("term").alias("key")).agg(F.collect_list("model").alias("models"))
    known = bounded_broadcast(terms.join(scores.withColumnRenamed("word", "key"), "key", "full"), row_bytes=128)
    toks = L.tokenized_rows(rows, keep)
    hits = L.candidate_rows(toks, L.max_term_words(lexicon), keep).join(known, "key", "left").where("models is not null or ws is not null or row is not null")
    matches = F.transform("models", lambda m: F.struct(
        m.alias("model"), F.col("i"), (-F.col("k")).alias("nk"), F.col("k"), F.col("begin"), F.col("end")))
    score = F.when(F.col("k") == 1, F.col("ws"))
    found = hits.groupBy("row_uid").agg(
        F.any_value("row", F.lit(True)).alias("row"), F.sort_array(F.flatten(F.collect_list(matches))).alias("ms"),
        F.sum(score).alias("total"), F.count(score).alias("known"))
    chosen = L.pick_leftmost_longest(F.col("ms"), "array<struct<model:string,i:int,nk:int,k:int,begin:int,end:int>>")
    chunk = F.substring("contents", F.col("m.begin") + 1, F.col("m.end") - F.col("m.begin") + 1)
    return found.where(F.size("ms") > 0).select(
        "row.*", label(probability(F.col("total"), F.col("known"), b)).alias("sentiment"), F.explode(chosen).alias("m")
    ).select(*keep, "m.model", chunk.alias("chunk"), "sentiment")
