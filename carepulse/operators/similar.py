"""Texts closest in meaning, by a text encoder that the user supplies.

Vectors of asked and known texts are dealt into parts, and every part of one side meets every
part of the other in one task, so a vector is sent once for each part of the other side.
There, each known text belongs to the nearest of a bounded number of pivots, which are vectors
of known texts.  The matches found so far bound how far a better one can be, and by the
triangle inequality of angles only pivots whose texts reach within that bound are compared.
So the result equals comparing with every text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from carepulse.functions import text as T
from carepulse.session import spread, work_root

Encoder = Callable[[Sequence[str]], np.ndarray]

PIVOTS = 256
# Numbers in the vectors of either side that are compared in one task, and texts compared at once.
BLOCK_NUMBERS = 1 << 22
ROWS_AT_ONCE = 1024
# Added to bounds on angles, so that rounding loses no match.
ROUNDING = 1e-6


def mean_vector_encoder(vectors: DataFrame) -> Callable[[], Encoder]:
    """Loads an encoder that gives the mean vector of a text's known words, zeros if none.

    The vocabulary is held by each Python worker, so ``vectors`` must fit there.
    """
    rows = vectors.select("word", "vector").collect()
    table = {r.word: i for i, r in enumerate(rows)}
    values = np.array([r.vector for r in rows], dtype=np.float64)
    space = "[" + T.WHITESPACE + "]"
    pattern = T.TOKEN_PATTERN.replace(r"\s", space).replace(r"\S", "[^" + T.WHITESPACE + "]")

    def load() -> Encoder:
        token = regex.compile(pattern)

        def encode(texts):
            out = np.zeros((len(texts), values.shape[1] if len(values) else 1))
            for row, text in enumerate(texts):
                words = (m.group().lstrip(T.WHITESPACE).lower() for m in token.finditer(text))
                known = [table[w] for w in words if w in table]
                if known:
                    out[row] = values[known].mean(axis=0)
            return out

        return encode

    return load


def encoded(texts: DataFrame, load_encoder: Callable[[], Encoder], batch_size: int) -> DataFrame:
    """``texts`` with the ``vector`` of each ``text``; the encoder is loaded once per worker."""

    def load():
        encode = load_encoder()
        return lambda batch: np.asarray(encode([str(t) for t in batch]), dtype=np.float64)

    vector = predict_batch_udf(load, return_type=ArrayType(DoubleType()), batch_size=batch_size)
    return texts.withColumn("vector", vector("text"))


def _units(vectors) -> np.ndarray:
    v = np.stack(list(vectors))
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1, 1))


def most_similar(texts: DataFrame, load_encoder: Callable[[], Encoder], n: int = 5, batch_size: int = 256,
                 pivots: int = PIVOTS, block: int | None = None) -> DataFrame:
    """``text, match, similarity``: the ``n`` known texts closest to each asked one, by cosine.

    ``texts`` has distinct values of ``text`` and says in ``asked`` which are asked about; the
    others are known.  Texts whose vector is all zeros are left out.  ``block`` bounds the
    texts of either side in one task; by default it follows from the length of the vectors.
    """
    spark = texts.sparkSession
    work_root(spark)
    vectors = encoded(spread(texts), load_encoder, batch_size).withColumn("id", F.monotonically_increasing_id())
    vectors = vectors.checkpoint().where(F.exists("vector", lambda x: x != 0))
    asked, known = vectors.where("asked").drop("asked"), vectors.where("not asked").drop("asked")
    chosen = known.orderBy(F.xxhash64("text"), "text").limit(pivots).select("vector").collect()
    if not chosen:
        return asked.select("text", F.lit("").alias("match"), F.lit(0.0).alias("similarity")).limit(0)
    centres = _units(r.vector for r in chosen)
    block = block or max(1, BLOCK_NUMBERS // centres.shape[1])
    parts = lambda side: max(1, -(-side.count() // block))
    asking, knowing = parts(asked), max(parts(known), spark.sparkContext.defaultParallelism)
    part = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    a = asked.select("id", "vector", part(asking).alias("a"), each(knowing).alias("k"))
    k = known.select("id", "vector", each(asking).alias("a"), part(knowing).alias("k"))
    found = a.groupBy("a", "k").cogroup(k.groupBy("a", "k")).applyInPandas(
        lambda a, k: _closest(a, k, centres, n), "id long, match_id long, similarity double")
    best = Window.partitionBy("id").orderBy(F.desc("similarity"), "match_id")
    top = found.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= n)
    matches = known.select(F.col("id").alias("match_id"), F.col("text").alias("match"))
    return top.join(asked.select("id", "text"), "id").join(matches, "match_id").select("text", "match", "similarity")


def _closest(asked: pd.DataFrame, known: pd.DataFrame, centres: np.ndarray, n: int) -> pd.DataFrame:
    """The ``n`` texts of ``known`` closest to each of ``asked``."""
    found = [pd.DataFrame({"id": [], "match_id": [], "similarity": []})]
    if not len(asked) or not len(known):
        return found[0]
    near = lambda v: np.concatenate([(v[i:i + ROWS_AT_ONCE] @ centres.T).argmax(axis=1) for i in range(0, len(v), ROWS_AT_ONCE)])
    x, y = _units(asked.vector), _units(known.vector)
    pivot, order = near(y), near(x).argsort(kind="stable")
    x, ids = x[order], asked.id.to_numpy()[order]
    order = pivot.argsort(kind="stable")
    y, names, pivot = y[order], known.id.to_numpy()[order], pivot[order]
    starts = np.searchsorted(pivot, np.arange(len(centres) + 1))
    reach = np.full(len(centres), -np.inf)
    np.maximum.at(reach, pivot, np.arccos(np.clip((y * centres[pivot]).sum(axis=1), -1, 1)))
    # Single precision finds the candidates; ``slack`` covers its error, and exact values decide.
    x32, y32, slack = x.astype(np.float32), y.astype(np.float32), 2.5e-7 * (x.shape[1] + 4)
    for start in range(0, len(x), ROWS_AT_ONCE):
        own, own32 = x[start:start + ROWS_AT_ONCE], x32[start:start + ROWS_AT_ONCE]
        cosines, matches = np.full((len(own), n), -np.inf), np.zeros((len(own), n), dtype=np.int64)
        angles = _angles(own, centres)
        for p in angles.mean(axis=0).argsort():
            for first in range(starts[p], starts[p + 1], 4 * ROWS_AT_ONCE):
                last = min(first + 4 * ROWS_AT_ONCE, starts[p + 1])
                least = cosines[:, -1]
                rows = (angles[:, p] - reach[p] <= np.arccos(np.clip(least, -1, 1)) + ROUNDING).nonzero()[0]
                rough, least = own32[rows] @ y32[first:last].T, least[rows]
                if last - first > n and np.isinf(least).any():
                    least = np.maximum(least, np.partition(rough, -n, axis=1)[:, -n])
                row, column = (rough >= least[:, None] - slack).nonzero()
                if not len(row):
                    continue
                row, column = rows[row], column + first
                better = np.unique(row)
                row = np.concatenate([better.repeat(n), row])
                value = np.concatenate([cosines[better].ravel(), np.einsum("ij,ij->i", own[row[len(better) * n:]], y[column])])
                match = np.concatenate([matches[better].ravel(), names[column]])
                order = np.lexsort((-value, row))
                place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
                order, place = order[place < n], place[place < n]
                cosines[row[order], place], matches[row[order], place] = value[order], match[order]
        row, place = np.isfinite(cosines).nonzero()
        found.append(pd.DataFrame({"id": ids[start + row], "match_id": matches[row, place], "similarity": cosines[row, place]}))
    return pd.concat(found[1:])


def similar_earlier(rows: DataFrame, day, load_encoder: Callable[[], Encoder], n: int = 5, **options) -> DataFrame:
    """For each distinct text of ``day`` the ``n`` closest texts of earlier days that don't occur on it.

    ``options`` are those of :func:`most_similar`.
    """
    on_day = F.col("batch_date") == F.lit(str(day)).cast("date")
    texts = (
        rows.where(F.col("batch_date") <= F.lit(str(day)).cast("date"))
        .select(T.strip_quotes(F.col("contents")).alias("text"), on_day.alias("asked"))
        .where("text != ''").groupBy("text").agg(F.max("asked").alias("asked"))
    )
    return most_similar(texts, load_encoder, n, **options)
