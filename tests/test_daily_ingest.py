"""The daily ingest on made-up pages: days without rejects, reruns and large pages."""

import json
import time

from pyspark.sql import functions as F

from carepulse.operators import pages as P
from carepulse.plans import ingest_jobs as IJ
from carepulse.plans import jobs as J
from carepulse.plans import queries as Q
from carepulse.sources import tables as TB

DAY = "2024-04-10"
GOOD = {"lang": "en", "database": "hc-0107", "timestamp": "t", "tweet": {"text": "flu", "user": {"screen_name": "a"}}}
BAD = {**GOOD, "tweet": {"user": {"stakeholder_categories": [{}]}}}


def pages(spark, *versions):
    rows = [(k, "tweets", 1, 200, json.dumps({"tweets": records})) for k, records in enumerate(versions)]
    df = spark.createDataFrame(rows, "fetch_id long, feed string, page_cursor long, http_status int, payload string")
    return df.withColumn("batch_date", F.lit(DAY).cast("date")).withColumn("fetched_at", F.timestamp_seconds("fetch_id").cast("timestamp_ntz"))


def report(df):
    return {r.feed: (r.rows_written, r.records_rejected, r.pages_quarantined) for r in df.collect()}


def test_rerun_clears_old_rejects(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    none = {"influencers": (0, 0, 0), "urls": (0, 0, 0)}
    assert report(IJ.daily_ingest(spark, pages(spark, [GOOD]), DAY, f"{tmp_path}/clean")) == {"tweets": (1, 0, 0), **none}
    out = f"{tmp_path}/fetched-again"
    assert report(IJ.daily_ingest(spark, pages(spark, [GOOD, BAD]), DAY, out)) == {"tweets": (1, 1, 0), **none}
    assert report(IJ.daily_ingest(spark, pages(spark, [GOOD, BAD], [GOOD, GOOD]), DAY, out)) == {"tweets": (2, 0, 0), **none}


def test_large_pages_take_time_in_step(spark):
    def seconds(n):
        df = pages(spark, [GOOD] * n).cache()
        df.count()
        start = time.monotonic()
        assert P.explode_records(df).agg(F.count("v")).first()[0] == n
        return time.monotonic() - start

    seconds(100)
    assert seconds(16_000) < 12 * max(0.5, seconds(4_000))


def test_wider_backfill_reads_changed_days_anew(spark, sf001, tmp_path):
    run, lex = J.NerBackfill(str(tmp_path)), TB.ner_lexicon(spark, sf001)
    term = lex.where("model = 'diseases'").first().term.strip()
    tweets = lambda *texts: spark.createDataFrame([(d, "@a", t) for d, t in texts], "d string, ids string, contents string").withColumn("batch_date", F.col("d").cast("date"))
    run.run(tweets((DAY, f"{term} {term}")), lex, DAY, DAY)
    run.run(tweets((DAY, f"one {term}"), ("2024-04-11", term)), lex, DAY, "2024-04-11")
    found = run.read(spark, DAY, "2024-04-11").where("model = 'diseases'").collect()
    assert sorted((str(r.batch_date), r.contents) for r in found) == [(DAY, f"one {term}"), ("2024-04-11", term)]


def test_tags_of_long_texts_take_time_in_step(spark, sf001):
    lex = J.lexicon_models(TB.ner_lexicon(spark, sf001), ["diseases"])
    term = lex.first().term

    def seconds(n):
        start = time.monotonic()
        df = spark.createDataFrame([("@a", f"so {term} . " * n)], "ids string, contents string")
        tags = Q.L.bio_tags(df, lex).first().tags
        assert tags == ["O", "B-DISEASE", *["I-DISEASE"] * term.count(" "), "O"] * n
        return time.monotonic() - start

    seconds(10)
    assert seconds(2_000) < 20 * max(1, seconds(500))
