from collections import Counter

from pyspark.sql import functions as F

from carepulse.operators import lexicon as L
from carepulse.plans import jobs as J
from carepulse.sources import tables as TB
from tests import brute_force as R

TEXT = "Take aspirin 2.5 mg daily. Lung cancer hurts!"


def lex(spark, rows):
    return spark.createDataFrame(rows, "model string, term string, label string")


def rows_df(spark, texts):
    return spark.createDataFrame([(f"@u{i}", t) for i, t in enumerate(texts)], "ids string, contents string")


def test_longest_match_wins(spark):
    lx = lex(spark, [("diseases", "cancer", "DISEASE"), ("diseases", "lung cancer", "DISEASE")])
    got = L.entity_chunks(rows_df(spark, [TEXT]), J.lexicon_models(lx)).collect()
    assert [(r.begin, r.end, r.chunk) for r in got] == [(27, 37, "Lung cancer")]


def test_posology_chunks(spark):
    lx = lex(spark, [("posology", "aspirin", "DRUG"), ("posology", "2.5 mg", "DOSAGE"), ("posology", "daily", "FREQUENCY")])
    got = sorted((r.begin, r.end, r.chunk, r.ner_label) for r in L.entity_chunks(rows_df(spark, [TEXT]), J.lexicon_models(lx)).collect())
    assert got == [(5, 11, "aspirin", "DRUG"), (13, 18, "2.5 mg", "DOSAGE"), (20, 24, "daily", "FREQUENCY")]


def test_rules(spark):
    lx = lex(spark, [
        ("diseases", "  Flu  ", "DISEASE"), ("diseases", "flu", "DISEASE"), ("diseases", "hay   fever", "DISEASE"),
        ("clinical", "flu", "PROBLEM"), ("clinical", "flu", "A_FIRST"),
    ])
    texts = [
        "no match here",
        "flu flu",                      # two adjacent chunks
        "Hay\tFEVER and hay. fever",    # case and spacing ignored; no match across a sentence end
        "flu flu",                      # repeated row repeats chunks
    ]
    got = L.entity_chunks(rows_df(spark, texts), J.lexicon_models(lx)).collect()
    c = Counter((r.ids, r.model, r.chunk, r.ner_label) for r in got)
    assert c[("@u1", "diseases", "flu", "DISEASE")] == 2
    assert c[("@u3", "diseases", "flu", "DISEASE")] == 2
    assert c[("@u1", "clinical", "flu", "A_FIRST")] == 2
    assert c[("@u2", "diseases", "Hay\tFEVER", "DISEASE")] == 1
    assert not any(r.ids == "@u0" for r in got)
    assert sum(1 for r in got if r.ids == "@u2") == 1


def test_bio_tags(spark):
    lx = J.lexicon_models(lex(spark, [("diseases", "lung cancer", "DISEASE")]))
    got = L.bio_tags(rows_df(spark, [TEXT, "", "none"]), lx).collect()
    tags = {r.ids: r.tags for r in got}
    assert tags["@u0"] == ["O"] * 6 + ["B-DISEASE", "I-DISEASE", "O", "O"]
    assert tags["@u1"] == [] and tags["@u2"] == ["O"]


def test_day_matches_reference(spark, table_dir):
    rows = TB.tweets_of_days(spark, table_dir, "2024-04-10")
    lexicon = TB.ner_lexicon(spark, table_dir)
    got = Counter(
        (r.ids, r.model, r.sentence, r.begin, r.end, r.chunk, r.ner_label)
        for r in L.entity_chunks(rows, J.lexicon_models(lexicon)).collect()
    )
    models = R.lexicon_models([tuple(r) for r in lexicon.collect()])
    want = Counter()
    for r in rows.where(F.col("contents").isNotNull()).collect():
        text = r.contents.replace('"', "")
        for m, terms in models.items():
            for s, b, e, ch, lab in R.chunks(text, terms):
                want[(r.ids, m, s, b, e, ch, lab)] += 1
    assert got == want
    assert sum(want.values()) > 0


def test_all_models_equals_single_models(spark, sf001):
    rows = TB.tweets_of_days(spark, sf001, "2024-04-11")
    lexicon = TB.ner_lexicon(spark, sf001)
    together = Counter(tuple(r) for r in J.ner(rows, lexicon).collect())
    apart = Counter()
    for m in L.MODELS:
        apart.update(tuple(r) for r in J.ner(rows, lexicon, [m]).collect())
    assert together == apart


def test_load_lexicon_model(spark):
    lx = lex(spark, [("d", " A  b ", "Y"), ("d", "a b", "X"), ("d", "   ", "Z"), ("d", "a b", "X")])
    got = sorted(tuple(r) for r in L.load_lexicon_model(lx).collect())
    assert got == [("d", "a b", "X")]


def test_only_terms_of_a_small_lexicon_leave_the_row(spark):
    lx = J.lexicon_models(lex(spark, [("diseases", "lung cancer", "DISEASE"), ("diseases", "flu", "DISEASE")]))
    toks = L.tokenized_rows(rows_df(spark, [TEXT, "no flu, lung or cancer"]), ("ids",))
    spans = L.candidate_rows(toks, 2, ("ids",), L.small_lexicon(lx)).collect()
    assert sorted((r.row.ids, r.key) for r in spans) == [("@u0", "lung cancer"), ("@u1", "flu")]


def test_large_lexicon_gives_the_same_names(spark, sf001, monkeypatch):
    rows, lexicon = TB.tweets_of_days(spark, sf001, "2024-04-11"), J.lexicon_models(TB.ner_lexicon(spark, sf001))
    small = Counter(tuple(r) for r in L.entity_names(rows, lexicon).collect())
    monkeypatch.setattr(L, "TERMS_IN_ROW", 10)
    assert small and Counter(tuple(r) for r in L.entity_names(rows, lexicon).collect()) == small
