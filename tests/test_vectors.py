import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from carepulse.operators import sentiment as SE
from carepulse.plans import queries as Q
from carepulse.sources import tables as TB

DAY = "2024-04-10"


def _vocab(spark, sf001):
    return {r.word: np.array(r.vector, dtype=np.float64) for r in TB.word_vectors(spark, sf001).collect()}


def _weights(spark, sf001, model):
    rows = TB.model_weights(spark, sf001).where(F.col("model") == model).collect()
    return sorted(((r.label, np.array(r.weights), r.bias) for r in rows), key=lambda x: x[0].encode())


def test_sentiment_job_drops_empty_and_prior(spark, sf001):
    # Made-up rows: empty, quotes-only, null and blank texts.
    rows = spark.createDataFrame(
        [("@a", "", "positive"), ("@b", '""', None), ("@c", None, None), ("@d", "  ", "Negative"), ("@e", "fever today", None)],
        "ids string, contents string, sentiment string",
    )
    out = SE.sentiment_job(rows, TB.word_vectors(spark, sf001), TB.model_weights(spark, sf001))
    assert out.columns == ["document", "sentiment"]
    assert sorted(r.document for r in out.collect()) == ["  ", "fever today"]


def test_daily_share_equals_job_rows(spark, sf001):
    from collections import defaultdict

    job = SE.sentiment_job(TB.tweet_rows(spark, sf001), TB.word_vectors(spark, sf001), TB.model_weights(spark, sf001),
                           keep=("batch_date",)).collect()
    want = defaultdict(Counter)
    for r in job:
        want[r.batch_date][r.sentiment] += 1
    for r in Q.sentiment_daily_share(spark, sf001).collect():
        c = want.pop(r.batch_date)
        assert (r.documents, r.positive, r.neutral, r.negative) == (sum(c.values()), c["positive"], c["neutral"], c["negative"])
        assert abs(r.positive_share - c["positive"] / sum(c.values())) < 1e-12
    assert not want


def _np_tags(toks, vocab, labels):
    vec = [vocab.get(t[3].lower(), np.zeros(32)) for t in toks]
    out = []
    for i, t in enumerate(toks):
        prev = vec[i - 1] if i > 0 and toks[i - 1][0] == t[0] else np.zeros(32)
        nxt = vec[i + 1] if i + 1 < len(toks) and toks[i + 1][0] == t[0] else np.zeros(32)
        f = np.concatenate([prev, vec[i], nxt])
        s = [float(w @ f) + b for _, w, b in labels]
        best = max(s)
        out.append(next(lab for (lab, _, _), x in zip(labels, s) if x >= best - 1e-9))
    return out


def _np_chunks(toks, tags):
    chunks, cur = [], None
    for t, g in zip(toks, tags):
        prefix, lab = g[:2], g[2:]
        if prefix == "I-" and cur and cur[0] == lab and cur[1] == t[0]:
            cur = (cur[0], cur[1], cur[2], t[2])
            continue
        if cur:
            chunks.append(cur)
        cur = (lab, t[0], t[1], t[2]) if prefix in ("B-", "I-") else None
    if cur:
        chunks.append(cur)
    return chunks
