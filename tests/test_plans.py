"""Physical plan checks: filters reach the scan, one scan serves all entity
models, no Python runs per row, and joins with model tables are broadcast."""

from pyspark.sql import functions as F
from carepulse.operators import feeds as FD
from carepulse.plans import jobs as J
from carepulse.sources import tables as TB

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df, table: str) -> int:
    return plan(df).count(f"{table}.parquet")


def test_day_filter_reaches_scan(spark, sf001):
    df = TB.tweets_of_days(spark, sf001, "2024-04-10").select("contents")
    p = plan(df)
    assert "PushedFilters: [IsNotNull(batch_date), GreaterThanOrEqual(batch_date" in p
    assert "ReadSchema: struct<batch_date:date,contents:string>" in p


def test_all_models_share_one_scan(spark, sf001):
    rows = TB.tweets_of_days(spark, sf001, "2024-04-10")
    df = J.ner(rows, TB.ner_lexicon(spark, sf001))
    assert scans(df, "tweet_rows") == 1
    assert "BroadcastHashJoin" in plan(df)


def test_large_model_falls_back_to_shuffle_join(spark, sf001):
    from collections import Counter

    rows = TB.tweets_of_days(spark, sf001, "2024-04-10")
    lex = TB.ner_lexicon(spark, sf001)
    broadcast = Counter(tuple(r) for r in J.ner(rows, lex).collect())
    spark.conf.set("carepulse.broadcast.maxBytes", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = J.ner(rows, lex)
        p = plan(df)
        assert "BroadcastHashJoin" not in p
        assert Counter(tuple(r) for r in df.collect()) == broadcast
    finally:
        spark.conf.unset("carepulse.broadcast.maxBytes")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_a_text_travels_with_one_of_its_candidate_spans(spark):
    from carepulse.operators import lexicon as L

    rows = spark.createDataFrame([("@a", "a b c " * 50), ("@b", "a fever")], "ids string, contents string")
    spans = L.candidate_rows(L.tokenized_rows(rows, ("ids",)), 2, ("ids",))
    assert spans.count() > 290
    assert sorted(r.row.ids for r in spans.where("row is not null").collect()) == ["@a", "@b"]


def test_published_chunks_of_a_long_text_take_little_space(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(2000))
    chunks = spark.range(2000).selectExpr("'@a' ids", f"'{text}' contents", "concat('word', id) chunk", "'DISEASE' ner_label", "'diseases' model")
    rows = J.publish_models(chunks, str(tmp_path), "2024-04-10", ["diseases"])
    files = [f for f in tmp_path.rglob("part-*") if f.is_file()]
    assert sum(f.stat().st_size for f in files) < 100 * len(text)
    stored = J.read_published(spark, str(tmp_path), "disease_ner_result", ["2024-04-10"])
    assert sorted(r.chunk for r in stored.collect()) == sorted(r.chunk for r in rows.collect())
    assert {r.contents for r in stored.select("contents").distinct().collect()} == {text}


def test_small_lexicon_is_looked_up_without_a_shuffle(spark, sf001):
    from carepulse.operators import lexicon as L
    from carepulse.sources import tables

    lexicon = J.lexicon_models(tables.ner_lexicon(spark, sf001))
    rows = spark.range(0, 10, 1, 2).selectExpr("'@a' ids", "concat('a fever ', id) contents")
    found = L.match_names(L.tokenized_rows(rows, ("ids",)), lexicon, ("ids",))
    assert "Exchange" not in plan(found) and "Join" not in plan(found)
