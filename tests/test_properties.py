"""Property tests over generated inputs (each example is a batch of texts, so
one Spark job checks many cases)."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carepulse.operators import lexicon as L
from carepulse.operators import text as TX
from carepulse.plans import jobs as J
from carepulse.sources import csv as C
from tests import brute_force as R

# Made-up text alphabet: words, digits, joiners, sentence marks, white space,
# quotes, pipes, handles, links and non-Latin letters.
PIECES = ["flu", "Fever", "hay", "2.5", "mg", "x-ray", "don't", ".", "!", "?", ",", " ", "  ", "\n", "\t", "\r",
          '"', "|", "@dr_who", "#tag", "https://t.co/a.b", "é", "日本", "😀", "Dr.", "fever,", "FLU"]
texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=25).map("".join), min_size=1, max_size=40)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(texts)
def test_tokens_match_reference_and_slice_back(spark, batch):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(batch)], "ids string, contents string")
    for r in TX.tokenize(df).collect():
        text = r.contents
        got = [(x.sentence, x.begin, x.end, x.result) for x in r.tokens]
        assert got == R.tokens(text)
        assert all(text[b:e + 1] == s for _, b, e, s in got)


@SETTINGS
@given(texts)
def test_chunks_never_overlap_within_a_model(spark, batch):
    lex = spark.createDataFrame(
        [("diseases", "flu", "A"), ("diseases", "hay fever", "B"), ("diseases", "fever", "C"), ("diseases", "2.5 mg", "D"),
         ("posology", "flu flu", "E"), ("posology", "x-ray", "F")],
        "model string, term string, label string",
    )
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(batch)], "ids string, contents string")
    got = L.entity_chunks(df, J.lexicon_models(lex)).collect()
    spans = {}
    for r in got:
        spans.setdefault((r.ids, r.model), []).append((r.begin, r.end))
    for s in spans.values():
        s.sort()
        assert all(a[1] < b[0] for a, b in zip(s, s[1:]))
    models = R.lexicon_models([tuple(x) for x in lex.collect()])
    want = Counter()
    for i, t in enumerate(batch):
        text = t.replace('"', "")
        for m, terms in models.items():
            for sent, b, e, ch, lab in R.chunks(text, terms):
                want[(str(i), m, sent, b, e, ch, lab)] += 1
    assert Counter((r.ids, r.model, r.sentence, r.begin, r.end, r.chunk, r.ner_label) for r in got) == want


@SETTINGS
@given(texts)
def test_results_do_not_depend_on_partitioning(spark, batch):
    lex = spark.createDataFrame([("diseases", "flu", "A"), ("diseases", "hay fever", "B")], "model string, term string, label string")
    df = spark.createDataFrame([(str(i % 3), t) for i, t in enumerate(batch)], "ids string, contents string")
    one = Counter(tuple(r) for r in J.ner(df.repartition(1), lex).collect())
    many = Counter(tuple(r) for r in J.ner(df.repartition(7), lex).collect())
    assert one == many


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list('ab |,"\n\r\t é😀')), max_size=12), min_size=1, max_size=30))
def test_csv_round_trip(spark, tmp_path_factory, values):
    df = spark.createDataFrame(list(enumerate(values)), "k int, v string")
    for sep in ("|", ","):
        path = str(tmp_path_factory.mktemp("rt"))
        C.write_csv(df, path, sep=sep)
        back = sorted((r.k, r.v) for r in C.read_csv(spark, path, "k int, v string", sep=sep).collect())
        assert back == [(k, None if v == "" else v) for k, v in enumerate(values)]
