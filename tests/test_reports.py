import datetime as dt
from collections import Counter

import numpy as np
from carepulse.operators import neardup as ND
from carepulse.plans import jobs as J
from carepulse.plans import queries as Q
from carepulse.sources import tables as TB


def test_near_duplicates_small(spark):
    # Made-up texts: a near copy pair, an unrelated text and a short text.
    base = "the quick brown fox jumps over the lazy dog near the river bank today"
    texts = [base, base + " again", "completely different words are here for this test case", "too short"]
    rows = spark.createDataFrame([(t,) for t in texts], "contents string")
    got = {(r.text_a, r.text_b): r.similarity for r in ND.near_duplicates(rows).collect()}
    a, b = sorted([base, base + " again"])
    assert list(got) == [(a, b)]
    assert abs(got[(a, b)] - 12 / 13) < 1e-9


def test_publish_day_partition(spark, sf001):
    d1, d2 = "2024-04-10", "2024-04-11"
    got = Counter(tuple(r) for r in Q.publish_day_partition(spark, sf001, d1, d2).collect())
    want = Counter()
    for d in (d1, d2):
        for r in Q.ner_diseases_day(spark, sf001, d).collect():
            want[(dt.date.fromisoformat(d), *r)] += 1
    assert got == want


def test_resume_equals_full_backfill(spark, sf001):
    full = Counter(tuple(r) for r in Q.backfill_ner_range(spark, sf001, "2024-04-08", "2024-04-21").collect())
    resumed = Counter(tuple(r) for r in Q.resume_interrupted_backfill(spark, sf001, "2024-04-08", "2024-04-21", 1).collect())
    assert full == resumed and sum(full.values()) > 0
    direct = Counter()
    rows = TB.tweets_of_days(spark, sf001, "2024-04-08", "2024-04-21")
    for r in J.ner(rows, TB.ner_lexicon(spark, sf001), keep=("batch_date", "ids")).collect():
        direct[(r.batch_date, r.ids, r.contents, r.chunk, r.ner_label, r.model)] += 1
    assert full == direct


def test_restart_redoes_partly_written_days(spark, sf001, tmp_path):
    first, last = "2024-04-08", "2024-04-14"
    rows, lex = TB.tweet_rows(spark, sf001), TB.ner_lexicon(spark, sf001)
    run = J.NerBackfill(str(tmp_path / "pub"), chunk_days=3)
    run.run(rows, lex, first, last, stop_after_chunks=1)
    # Made-up leftovers of an attempt that stopped while writing a later day:
    # a stray part file in a day folder the restart must replace whole.
    for export in ("disease_ner_result", "psology_ner_result", "clinical_ner_result"):
        d = tmp_path / "pub" / f"export={export}" / "batch_date=2024-04-12"
        d.mkdir(parents=True, exist_ok=True)
        (d / "part-stale.csv").write_text("IDs|Contents|chunk|ner_label\n@stale|stale text|stale|STALE\n", encoding="utf-8")
    run.run(rows, lex, first, last)
    got = Counter(tuple(r) for r in run.read(spark, first, last).collect())
    want = Counter()
    for r in J.ner(TB.tweets_of_days(spark, sf001, first, last), lex, keep=("batch_date", "ids")).collect():
        want[(r.batch_date, r.ids, r.contents, r.chunk, r.ner_label, r.model)] += 1
    assert got == want
    assert not any(r[1] == "@stale" for r in got)
