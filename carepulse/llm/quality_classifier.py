"""Quality classifier: regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm import text_arrays as TA

FEATURES = ("size", "word_length", "symbols", "capitals", "punctuation", "distinct_words", "distinct_pairs", "line_length")

_KINDS = np.zeros((4, 256), np.int64)
_KINDS[0, list(b"#*$%&|<>!")] = 1
_KINDS[1, 65:91] = 1
_KINDS[2, list(b".,;:?()\"'-")] = 1
_KINDS[3, 10] = 1


def _distinct(values: np.ndarray) -> float:
    return len(np.unique(values)) / len(values) if len(values) else 1.0


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in TA.slices(batch):
            data, at = TA.text_bytes(part.column("text"))
            start, end, before = TA.words(data, at)
            word = TA.word_hashes(data, start, end)
            pair = TA.mix(word[:-1] * np.uint64(3) + word[1:]) if len(word) else word
            total = np.zeros((4, len(data) + 1), np.int64)
            for k in range(4):
                np.cumsum(_KINDS[k][data], out=total[k, 1:])
            kinds = total[:, at[1:]] - total[:, at[:-1]]
            letters, words = np.r_[0, np.cumsum(end - start)][before], np.diff(before)
            size = np.maximum(1, np.diff(letters))
            # Logarithms and arcsines bring sizes and shares closer to a normal distribution.
            share = lambda x: np.arcsin(np.sqrt(np.clip(x, 0, 1)))
            columns = [
                np.log1p(words),
                np.log(size / np.maximum(1, words)),
                share(kinds[0] / size),
                share(kinds[1] / size),
                share(kinds[2] / size),
                share(np.array([_distinct(word[a:b]) for a, b in zip(before[:-1], before[1:], strict=True)])),
                share(np.array([_distinct(pair[a : max(a, b - 1)]) for a, b in zip(before[:-1], before[1:], strict=True)])),
                np.log1p(words / (kinds[3] + 1)),
            ]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, pa.float64()) for c in columns)], ["doc_id", *FEATURES])


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the transformed statistics named in ``FEATURES``, for every row.

    A null text counts as empty.
    """
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_statistics, "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES))


@dataclass(frozen=True)
class QualityModel:
    """For classes 0 and 1: mean, lower Cholesky factor of the covariance and log weight."""

    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    weights: tuple[float, float]


def fit_quality(labelled: DataFrame, shrink: float = 0.1) -> QualityModel:
    """Learn both classes from the statistics and ``quality`` (0 or 1) of labelled documents.

    Spark sums products over all rows, and the driver sees two rows of sums.  Each
    class covariance is drawn by ``shrink`` towards the pooled variances, which
    keeps it invertible.  A class without rows is taken as the other one; without any
    labelled row, both are alike and every document scores 0.5.  Repeated rows count each.
    """
    n = len(FEATURES)
    products = [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"p{i}_{j}") for i in range(n) for j in range(i + 1)]
    rows = labelled.where("quality in (0, 1)").groupBy("quality").agg(F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f) for f in FEATURES], *products).collect()
    if not rows:
        return QualityModel((np.zeros(n),) * 2, (np.eye(n),) * 2, (0.0, 0.0))
    sums = {r.quality: r for r in rows}
    means, covariances, counts = {}, {}, {}
    for y, r in sums.items():
        means[y], counts[y] = np.array([r[f] for f in FEATURES]) / r.n, r.n
        full = np.zeros((n, n))
        for i in range(n):
            for j in range(i + 1):
                full[i, j] = full[j, i] = r[f"p{i}_{j}"] / r.n - means[y][i] * means[y][j]
        covariances[y] = full
    pooled = sum(counts[y] * covariances[y] for y in counts) / sum(counts.values())
    target = np.diag(np.maximum(np.diag(pooled), 1e-4))
    pick = lambda values, y: values.get(y, next(iter(values.values())))
    factors = tuple(np.linalg.cholesky((1 - shrink) * pick(covariances, y) + shrink * target) for y in (0, 1))
    total = sum(counts.values())
    return QualityModel(tuple(pick(means, y) for y in (0, 1)), factors, tuple(float(np.log((counts.get(y, 0) + 1) / (total + 2))) for y in (0, 1)))


def _densities(model: QualityModel):
    inverses = [np.linalg.inv(f) for f in model.factors]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch.column(f).to_numpy(zero_copy_only=False) for f in FEATURES], 1)
            log = [
                w - np.log(np.diag(f)).sum() - 0.5 * (((x - m) @ inverse.T) ** 2).sum(1)
                for m, f, inverse, w in zip(model.means, model.factors, inverses, model.weights, strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(np.clip(log[0] - log[1], -700, 700))))], ["doc_id", "score"])

    return run


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score``: the probability of class 1, from the difference of Mahalanobis log densities."""
    return statistics.mapInArrow(_densities(model), "doc_id long, score double")
