"""Near-duplicate texts with banded MinHash locality-sensitive hashing.

Each distinct text becomes its set of lower-cased token trigrams.  Every trigram is hashed
once, and the ``bands x rows`` MinHash values of a batch of texts follow from these hashes; texts sharing all
values of any band become candidate pairs through an equi-join on (band,
band hash).  A pair with Jaccard similarity s becomes a candidate with
probability 1 - (1 - s^rows)^bands (0.9996 at s = 0.8 with 20 x 5, 0.05 at
s = 0.3), so buckets hold near copies, not common words.  Candidates are then
scored exactly from their shingle sets and kept at ``min_similarity``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import text as T
from carepulse.session import work_root


def shingled_texts(rows: DataFrame, min_tokens: int = 5, n: int = 3) -> DataFrame:
    """``text, shingles`` for distinct cleaned texts with at least ``min_tokens`` tokens."""
    texts = rows.where(F.col("contents").isNotNull()).select(T.strip_quotes(F.col("contents")).alias("text")).distinct()
    toks = texts.withColumn("tk", F.transform(T.token_texts(F.col("text")), F.lower))
    toks = toks.where(F.size("tk") >= min_tokens)
    grams = F.transform(
        F.sequence(F.lit(0), F.size("tk") - n),
        lambda i: F.concat_ws(" ", *[F.get(F.col("tk"), i + j) for j in range(n)]),
    )
    return toks.select("text", F.array_distinct(grams).alias("shingles"))


def hash_with(hashes: np.ndarray, i: int) -> np.ndarray:
    """What ``xxhash64(shingle, i)`` gives for shingles whose ``xxhash64(shingle)`` is known."""
    p1, p2, p3, p5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
    with np.errstate(over="ignore"):
        h = (hashes + p5 + np.uint64(4)) ^ (np.uint64(i) * p1)
        h = ((h << np.uint64(23)) | (h >> np.uint64(41))) * p2 + p3
        h = (h ^ (h >> np.uint64(33))) * p2
        h = (h ^ (h >> np.uint64(29))) * p3
    return h ^ (h >> np.uint64(32))


def _signatures(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes = batch.column("hashes")
            values, starts = hashes.flatten().to_numpy().view(np.uint64), np.r_[0, np.cumsum(hashes.value_lengths().to_numpy())[:-1]]
            least = np.stack([np.minimum.reduceat(hash_with(values, i).view(np.int64), starts) for i in range(k)], axis=1)
            mh = pa.ListArray.from_arrays(pa.array(np.arange(0, least.size + 1, k, dtype=np.int32)), pa.array(least.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("tid"), mh], ["tid", "mh"])

    return run


def minhash_signatures(texts: DataFrame, k: int) -> DataFrame:
    """``tid, mh``: ``k`` MinHash values, the minimum of ``xxhash64(shingle, i)`` per function ``i``.

    ``texts`` has ``tid`` and ``shingles``, at least one each.
    """
    hashes = texts.select("tid", F.transform("shingles", lambda s: F.xxhash64(s)).alias("hashes"))
    return hashes.mapInArrow(_signatures(k), "tid long, mh array<long>")


def near_duplicates(rows: DataFrame, bands: int = 20, rows_per_band: int = 5, min_similarity: float = 0.5) -> DataFrame:
    """``text_a, text_b, similarity`` for near-copy pairs (``text_a < text_b``)."""
    work_root(rows.sparkSession)
    sh = shingled_texts(rows).withColumn("tid", F.xxhash64("text")).checkpoint()
    sig = minhash_signatures(sh, bands * rows_per_band)
    keyed = sig.select(
        "tid",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice(F.col("mh"), b * rows_per_band + 1, rows_per_band)),
            )
        ).alias("band", "bh"),
    )
    a, b = keyed.alias("a"), keyed.alias("b")
    cand = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bh") == F.col("b.bh")) & (F.col("a.tid") < F.col("b.tid")))
        .select(F.col("a.tid").alias("ta"), F.col("b.tid").alias("tb"))
        .distinct()
    )
    left = sh.select(F.col("tid").alias("ta"), F.col("text").alias("x"), F.col("shingles").alias("sx"))
    right = sh.select(F.col("tid").alias("tb"), F.col("text").alias("y"), F.col("shingles").alias("sy"))
    scored = cand.join(left, "ta").join(right, "tb").select(
        "x", "y",
        (F.size(F.array_intersect("sx", "sy")) / F.size(F.array_union("sx", "sy"))).alias("similarity"),
    ).where(F.col("similarity") >= min_similarity)
    return scored.select(
        F.least("x", "y").alias("text_a"), F.greatest("x", "y").alias("text_b"), "similarity"
    ).where(F.col("text_a") != F.col("text_b"))
