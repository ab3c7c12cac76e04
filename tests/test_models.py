from collections import Counter

import numpy as np

from carepulse.operators import models as M
from carepulse.plans import pipeline as PL
from carepulse.sources import tables as TB


def test_chain_reload_gives_identical_results(spark, sf001, tmp_path):
    day_rows = TB.tweets_of_days(spark, sf001, "2024-04-11")
    chain = PL.build_chain(TB.table_path(sf001, "ner_lexicon"), TB.table_path(sf001, "word_vectors"),
                           TB.table_path(sf001, "model_weights"))
    before = Counter(tuple(r) for r in chain.transform(day_rows).collect())
    PL.save_chain(chain, str(tmp_path / "chain"), {
        "ner_lexicon": TB.ner_lexicon(spark, sf001), "word_vectors": TB.word_vectors(spark, sf001),
        "model_weights": TB.model_weights(spark, sf001),
    })
    after = Counter(tuple(r) for r in PL.load_chain(str(tmp_path / "chain")).transform(day_rows).collect())
    assert before == after and sum(before.values()) > 0


def test_validate_model_tables(spark):
    # Made-up model tables with one defect of each kind.
    lex = spark.createDataFrame(
        [("d", "flu", "D"), ("d", "flu", "D"), ("d", " Flu ", "D"), ("c", "x", "A"), ("c", "X", "B")],
        "model string, term string, label string",
    )
    vec = spark.createDataFrame(
        [("ok", [0.0] * 32), ("short", [0.0] * 31), ("Upper", [0.0] * 32), ("nul", None), ("hole", [0.0] * 31 + [None])],
        "word string, vector array<float>",
    )
    w = spark.createDataFrame(
        [("sentiment", "positive", [0.0] * 32, 0.0), ("d", "O", [0.0] * 95, 0.0), ("d", "B-D", [0.0] * 96, 0.0)],
        "model string, label string, weights array<double>, bias double",
    )
    got = sorted(tuple(r) for r in M.validate_model_tables(lex, vec, w).collect())
    assert got == sorted([
        ("ner_lexicon", "d", "flu", "duplicate"), ("ner_lexicon", "d", " Flu ", "unnormalized"),
        ("ner_lexicon", "c", "X", "unnormalized"), ("ner_lexicon", "c", "x", "label_conflict"),
        ("word_vectors", None, "short", "bad_vector"), ("word_vectors", None, "nul", "bad_vector"),
        ("word_vectors", None, "hole", "bad_vector"), ("word_vectors", None, "Upper", "not_lower"),
        ("model_weights", "d", "O", "bad_weights"),
    ])
