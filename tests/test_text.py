from pyspark.sql import functions as F

from carepulse.operators import text as TX
from carepulse.sources import tables as TB
from tests import brute_force as R

EXAMPLE = "Take aspirin 2.5 mg daily. Lung cancer hurts!"


def test_example_sentences_and_tokens(spark):
    df = spark.createDataFrame([("a", EXAMPLE)], "ids string, contents string")
    s = TX.split_sentences(df).first()["sentences"]
    assert [(x.begin, x.end, x.result) for x in s] == [(0, 25, "Take aspirin 2.5 mg daily."), (27, 44, "Lung cancer hurts!")]
    t = TX.tokenize(df).first()["tokens"]
    assert [x.result for x in t] == ["Take", "aspirin", "2.5", "mg", "daily", ".", "Lung", "cancer", "hurts", "!"]
    assert [x.sentence for x in t] == [0] * 6 + [1] * 4


def test_edge_texts(spark):
    # Made-up texts covering blank, empty, quotes-only, abbreviations and emoji.
    texts = ["", "   ", '""', "Dr. X said\n\n hi 😀 you", "see http://a.b/c. Next!", "a\tb\rc\x0bd\x0ce"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)] + [("n", None)], "ids string, contents string")
    got = {r["ids"]: r for r in TX.tokenize(df).collect()}
    assert "n" not in got
    for i, t in enumerate(texts):
        clean = t.replace('"', "")
        want = [(s, b, e, x) for s, b, e, x in R.tokens(clean)]
        assert [(x.sentence, x.begin, x.end, x.result) for x in got[str(i)]["tokens"]] == want


def test_day_matches_reference(spark, table_dir):
    rows = TB.tweets_of_days(spark, table_dir, "2024-04-10")
    sents = {(r["ids"], r["contents"]): r["sentences"] for r in TX.split_sentences(rows).collect()}
    toks = TX.tokenize(rows).collect()
    assert len(toks) == rows.where(F.col("contents").isNotNull()).count()
    for r in toks:
        text = r["contents"]
        assert [(x.sentence, x.begin, x.end, x.result) for x in r["tokens"]] == R.tokens(text)
        for x in r["tokens"]:
            assert text[x.begin:x.end + 1] == x.result
        want = [(b, e, body) for b, e, body, _, _ in R.sentences(text)]
        assert [(x.begin, x.end, x.result) for x in sents[(r["ids"], text)]] == want


def test_annotation_helpers(spark):
    from carepulse.functions import annotations as AN
    from carepulse.functions import text as T

    df = spark.createDataFrame([(EXAMPLE,), (None,)], "t string")
    out = df.select(
        AN.assemble_document(F.col("t")).alias("doc"),
        AN.with_metadata(T.sentences(F.col("t")), kind="result").alias("s"),
    ).collect()
    assert out[0].doc[0].begin == 0 and out[0].doc[0].end == len(EXAMPLE) - 1 and out[0].doc[0].result == EXAMPLE
    assert out[1].doc == []
    assert out[0].s[1].metadata == {"kind": "Lung cancer hurts!"}
    one = spark.createDataFrame([(EXAMPLE,)], "t string")
    z = one.select(F.explode(AN.zip_annotations(AN.assemble_document(F.col("t")), T.sentences(F.col("t")))).alias("z"))
    rows = z.select(F.col("z.a.result").alias("a"), F.col("z.b.result").alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [(EXAMPLE, "Take aspirin 2.5 mg daily."), (None, "Lung cancer hurts!")]
    ent = one.select(AN.annotation_field(F.get(AN.with_metadata(T.sentences(F.col("t")), entity="result"), 0), "entity").alias("e"))
    assert ent.first().e == "Take aspirin 2.5 mg daily."
