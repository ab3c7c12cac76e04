import numpy as np
import pytest

from carepulse.operators import similar as SI
from carepulse.plans import queries as Q


def check(got, asked, known, n):
    """``got`` is a right answer for ``asked`` and ``known``, both from text to vector."""
    unit = lambda vs: np.array([v / np.linalg.norm(v) for v in vs])
    names = {t: i for i, t in enumerate(known)}
    cosines = unit(asked.values()) @ unit(known.values()).T
    found = {}
    for r in got:
        found.setdefault(r.text, {})[r.match] = r.similarity
    assert set(found) == set(asked) and len(got) == len(asked) * min(n, len(known))
    for row, text in zip(cosines, asked):
        least = np.sort(row)[::-1][:n][-1]
        for match, similarity in found[text].items():
            assert similarity == pytest.approx(row[names[match]], abs=1e-9)
            assert similarity >= least - 1e-9


@pytest.mark.parametrize("known,pivots,block,batch_size", [(400, 20, 16, 7), (400, 256, 8192, 64), (3, 2, 16, 1)])
def test_equals_comparing_with_every_text(spark, known, pivots, block, batch_size):
    def load():
        def encode(texts):  # a third of the texts are close together
            rng = [np.random.default_rng(int(t)) for t in texts]
            return np.array([r.normal(size=6) * (0.05 if int(t) % 3 == 0 else 1) + (int(t) % 3 == 0) if int(t) != 5 else np.zeros(6) for t, r in zip(texts, rng)])
        return encode

    texts = [(str(i), i >= known) for i in range(known + 60)]
    got = SI.most_similar(spark.createDataFrame(texts, "text string, asked boolean"), load, 5, batch_size, pivots, block).collect()
    vector = lambda want: {t: load()([t])[0] for t, asked in texts if asked == want and t != "5"}
    check(got, vector(True), vector(False), 5)


def test_no_earlier_texts(spark, table_dir):
    assert Q.similar_earlier_tweets(spark, table_dir, day="2000-01-01").count() == 0


def test_vectors_are_not_sent_once_for_each_pivot(spark):
    load = lambda: lambda texts: np.array([[1.0, float(t)] for t in texts])
    texts = spark.createDataFrame([(str(i), i >= 40) for i in range(60)], "text string, asked boolean")
    found = SI.most_similar(texts, load, 5, pivots=40)
    assert "pivot" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 20 * 5
