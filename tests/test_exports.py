import csv
import io
from collections import Counter

from pyspark.sql import functions as F

from carepulse.operators import exports as EX
from carepulse.plans import queries as Q
from carepulse.sources import tables as TB


def py_parse(body: str, sep: str):
    text = body[1:] if body.startswith("﻿") else body
    rows = list(csv.reader(io.StringIO(text, newline=""), delimiter=sep, quotechar='"', doublequote=True, strict=False))
    return [[None if f == "" else f for f in r] for r in rows]


def test_pipe_exports_match_python_csv(spark, sf001):
    files = TB.export_files(spark, sf001)
    rows, aside = EX.read_exports(files, "tweets", "|")
    got = Counter(tuple(r) for r in rows.collect())
    want = Counter()
    aside_ids = {r.file_id for r in aside.collect()}
    for f in files.where((F.col("feed") == "tweets") & (F.col("sep") == "|")).collect():
        text = f.body[1:] if f.body.startswith("﻿") else f.body
        if text.count('"') % 2 == 1:
            assert f.file_id in aside_ids
            continue
        recs = py_parse(f.body, "|")
        if not recs or recs[0] != ["name", "IDs", "stakeholder_categories", "Contents", "date"]:
            assert f.file_id in aside_ids
            continue
        for i, r in enumerate(recs[1:], start=1):
            r = (r + [None] * 5)[:5]
            want[(f.file_id, i, *r)] += 1
    assert got == want


def test_awkward_bodies(spark):
    # Made-up landed files: quoted separators and line breaks, CRLF, BOM, truncation.
    bodies = [
        (1, "name|IDs|stakeholder_categories|Contents|date\r\n\"a|b\"|@x||\"say \"\"hi\"\"\nthere\"|d\r\n"),
        (2, "﻿name|IDs|stakeholder_categories|Contents|date\nn|@y\n"),
        (3, "name|IDs|stakeholder_categories|Contents|date\nn|@z||\"cut"),
        (4, "name|IDs|stakeholder_categories|Text|date\nn|@w|||\n"),
        (5, "name|IDs|stakeholder_categories|Contents|date\n"),
    ]
    files = spark.createDataFrame(
        [(i, f"landing/tweets/k/{i}.csv", "tweets", "|", b) for i, b in bodies],
        "file_id bigint, path string, feed string, sep string, body string",
    )
    rows, aside = EX.read_exports(files, "tweets", "|")
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [(1, 1, "a|b", "@x", None, 'say "hi"\nthere', "d"), (2, 1, "n", "@y", None, None, None)]
    assert sorted((r.file_id, r.reason) for r in aside.collect()) == [(3, "ends_in_quotes"), (4, "bad_header")]
    status = {r.file_id: (r.status, r.records) for r in EX.validate_exports(files.withColumn("feed", F.lit("tweets"))).collect()}
    assert status == {1: ("ok", 1), 2: ("ok", 1), 3: ("truncated", None), 4: ("bad_header", None), 5: ("empty", 0)}


def _round_trip(spark, sf001, fn):
    day = "2024-04-10"
    src = TB.tweets_of_days(spark, sf001, day).select("name", "ids", "stakeholder_categories", "contents", "tweet_date")
    want = Counter(tuple(None if v == "" else v for v in r) for r in src.collect())
    got = Counter(tuple(r) for r in fn(spark, sf001, day).collect())
    assert got == want


def test_pipe_round_trip(spark, sf001):
    _round_trip(spark, sf001, Q.pipe_csv_round_trip)


def test_comma_round_trip(spark, sf001):
    _round_trip(spark, sf001, Q.comma_csv_round_trip)


def test_awkward_round_trip(spark, tmp_path):
    from carepulse.sources import csv as C

    vals = ['say "hi" | there', "line\nbreak", "  padded  ", "😀", "", None, "a,b", "cr\rlf\r\n"]
    df = spark.createDataFrame(list(enumerate(vals)), "k int, v string")
    for sep in ("|", ","):
        p = str(tmp_path / f"rt{ord(sep)}")
        C.write_csv(df, p, sep=sep)
        back = sorted((r.k, r.v) for r in C.read_csv(spark, p, "k int, v string", sep=sep).collect())
        assert back == [(k, None if v == "" else v) for k, v in enumerate(vals)]
