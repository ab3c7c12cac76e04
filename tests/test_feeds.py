import json

import pytest
from pyspark.sql import functions as F

from carepulse.functions import dates as D
from carepulse.operators import ingest as I
from carepulse.operators import pages as P
from carepulse.plans import ingest_jobs as IJ

DAY = "2024-01-10"


def pages_df(spark, feed, records, status=200, fetch_id=1, cursor=10, at="2024-01-11 01:00:00"):
    payload = json.dumps({feed: records, "page": 1, "count": len(records)})
    return spark.createDataFrame(
        [(fetch_id, feed, DAY, cursor, at, status, payload)],
        "fetch_id bigint, feed string, batch_date string, page_cursor bigint, fetched_at string, http_status int, payload string",
    ).select("fetch_id", "feed", F.col("batch_date").cast("date").alias("batch_date"), "page_cursor",
             F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "http_status", "payload")


def records(spark, feed, recs):
    return P.explode_records(P.usable_current(pages_df(spark, feed, recs)))


def test_batch_keys(spark):
    row = spark.range(1).select(
        D.batch_key(F.lit(DAY).cast("date")).alias("k"),
        D.batch_key(F.lit(DAY).cast("date"), "influencers", strict=True).alias("ki"),
        D.batch_key(F.lit(DAY).cast("date"), "urls", strict=True).alias("ku"),
        D.batch_key(F.lit(DAY).cast("date"), "urls").alias("lenient_urls"),
    ).first()
    assert row.k == "5d988abe29d0511392f22fe39667690c458652e69ae58b65c8c8c7f82f3e1dec"
    assert row.ki == "c0735e6e203121f3e08362b5c71d2fc0270610c06d4766b59547d97efb8f2b72"
    assert row.ku == "4d2df99356683ff7e9d5005beb49e90770f4a2ebb2f3b60f850947da104fee8e"
    assert row.lenient_urls == row.k + "_urls"


def test_tweet_fields(spark):
    # Made-up feed records, one per field rule.
    recs = [
        {"timestamp": "t", "tweet": {"text": "hi", "user": {"display_name": "Sam", "screen_name": "sam",
                                                          "stakeholder_categories": [{"name": "Doctor"}, {"name": "Researcher"}]}}},
        {},
        {"tweet": {"user": {"screen_name": ""}}},
        {"tweet": {"user": {"stakeholder_categories": []}}},
        {"tweet": {"user": {"stakeholder_categories": [{"id": 1}]}}},
        {"tweet": {"user": {"screen_name": None}, "text": 5}},
        None,
    ]
    out = [tuple(r) for r in I.flatten_tweets(records(spark, "tweets", recs).orderBy("pos")).collect()]
    assert out[0] == ("Sam", "@sam", "Doctor , Researcher", "hi", "t")
    assert out[1] == ("", "", None, "", "")
    assert out[2] == ("", "@", None, "", "")
    assert out[3] == ("", "", None, "", "")
    assert out[4] == ("", "", None, "5", "")
    assert out[5] == ("", "", None, "", "")
    assert len(out) == 6


def test_influencer_and_url_rules(spark):
    inf = records(spark, "influencers", [{"rank": 3}, {"user": {}}, {"rank": 41.0, "user": {"influence_score": 68.58, "display_name": "A"}}])
    got = [tuple(r) for r in I.flatten_influencers(inf.orderBy("pos")).collect()]
    assert got == [
        ("2024-01-10T00:00:00", "", "", "", "", None),
        ("2024-01-10T00:00:00", "A", "41.0", "68.58", "", None),
    ]
    urls = records(spark, "urls", [{"url": "u"}, {"meta": {}}, {"url": "x", "meta": {"title": "T|\n\"q\"", "description": "d"}}])
    got = [tuple(r) for r in I.flatten_urls(urls.orderBy("pos")).collect()]
    assert got == [("2024-01-10T00:00:00", "", "", "", "asdffs"), ("2024-01-10T00:00:00", "x", "", 'T|\n"q"', "asdffsd")]
    assert [tuple(r) for r in I.flatten_urls(urls.orderBy("pos"), "").select("description").collect()] == [("",), ("d",)]


def test_quarantine_reasons(spark):
    recs = records(spark, "influencers", [{"rank": 3}, {"user": {"stakeholder_categories": [{"name": 1}]}}, {"user": {}}])
    dr = IJ.DayRecords(P.current_pages(pages_df(spark, "influencers", [])).where("current"), recs)
    got = sorted((r.pos, r.reason) for r in IJ.quarantine(dr).collect())
    assert got == [(0, "no_user"), (1, "bad_category")]


def test_page_status(spark):
    base = pages_df(spark, "tweets", [{"a": 1}])
    rows = [
        base,
        base.withColumn("fetch_id", F.lit(2).cast("bigint")).withColumn("http_status", F.lit(500)),
        base.withColumn("fetch_id", F.lit(3).cast("bigint")).withColumn("payload", F.lit('{"tweets": [1, 2')),
        base.withColumn("fetch_id", F.lit(4).cast("bigint")).withColumn("payload", F.lit('{"page": 1}')),
        base.withColumn("fetch_id", F.lit(5).cast("bigint")).withColumn("payload", F.lit('{"tweets": {"x": 1}}')),
        base.withColumn("fetch_id", F.lit(6).cast("bigint")).withColumn("payload", F.lit(None).cast("string")).withColumn("http_status", F.lit(204)),
        base,  # a re-delivered copy
    ]
    df = rows[0]
    for r in rows[1:]:
        df = df.unionByName(r)
    df = df.withColumn("page_cursor", F.col("fetch_id") + 100)
    got = {r.fetch_id: (r.status, r.n_records) for r in P.parse_feed_payloads(df).collect()}
    assert got == {1: ("usable", 1), 2: ("http_error", None), 3: ("invalid_json", None), 4: ("no_feed_array", None),
                   5: ("no_feed_array", None), 6: ("http_error", None)}


def test_current_version(spark):
    a = pages_df(spark, "tweets", [{"x": 1}], fetch_id=1, at="2024-01-11 01:00:00")
    b = pages_df(spark, "tweets", [{"x": 1}, {"x": 2}], fetch_id=2, at="2024-01-12 01:00:00")
    c = pages_df(spark, "tweets", [{"x": 3}], fetch_id=3, at="2024-01-12 01:00:00")
    cur = {r.fetch_id: r.current for r in P.parse_feed_payloads(a.unionByName(b).unionByName(c)).collect()}
    assert cur == {1: False, 2: False, 3: True}
    day = P.usable_current(a.unionByName(b).unionByName(c), "tweets", DAY)
    assert [r.fetch_id for r in day.collect()] == [3]


def test_strict_export_fails_without_key(spark, tmp_path):
    pages = pages_df(spark, "influencers", [{"rank": 1, "user": {"display_name": "a"}}])
    with pytest.raises(IJ.StrictExportError):
        IJ.strict_export(pages, DAY, "influencers", str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    ok = pages_df(spark, "urls", [{"url": "u", "resolved_url": None, "meta": {"title": None, "description": "d"}}])
    got = [tuple(r) for r in IJ.strict_export(ok, DAY, "urls", str(tmp_path / "ok")).collect()]
    assert got == [("2024-01-10T00:00:00", "u", None, None, "d")]


def test_event_time_formats(spark):
    vals = ["2024-03-05T14:22:09Z", "2024-03-05 14:22:09", "2024-03-05T14:22:09.123+00:00", "1709648529000",
            "2024-03-05T14:22:09+01:00", "2024-13-05T14:22:09Z", None, "x"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(D.micros_to_date(D.event_micros(F.col("t")))).collect()]
    import datetime as dt
    d = dt.date(2024, 3, 5)
    assert got == [d, d, d, d, None, None, None, None]
