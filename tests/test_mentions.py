"""Reports on what tweets mention together, against plain Python over the same tables."""

import hashlib
import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carepulse.operators import mentions as MN
from carepulse.plans import queries as Q
from carepulse.sources import tables as TB
from tests import brute_force as R


def entity(chunk):
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", chunk).lower()


@pytest.fixture(scope="module")
def tweets(spark, table_dir):
    """Every tweet row with its tokens and the chunks of each model."""
    models = R.lexicon_models([(r.model, r.term, r.label) for r in TB.ner_lexicon(spark, table_dir).collect()])
    out = []
    for r in TB.tweet_rows(spark, table_dir).collect():
        text = (r.contents or "").replace('"', "")
        out.append((r, R.tokens(text), {m: [(s, b, e, entity(c), label) for s, b, e, c, label in R.chunks(text, terms)] for m, terms in models.items()}))
    return out


def counted(df, keys):
    rows = df.collect()
    found = {tuple(r)[:keys]: tuple(r)[keys:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_drug_regimens(spark, table_dir, tweets):
    want = Counter()
    for _, _, chunks in tweets:
        drugs = [c for c in chunks["posology"] if c[4] == "DRUG"]
        for s, b, e, detail, label in chunks["posology"]:
            near = [(max(x[1] - e, b - x[2]), x[1], x[3]) for x in drugs if x[0] == s]
            if label in ("DOSAGE", "FREQUENCY", "ROUTE") and near:
                want[min(near)[2], label, detail] += 1
    assert counted(Q.drug_regimens(spark, table_dir), 3) == {k: (n,) for k, n in want.items()} != {}


def test_nearest_drug_on_ties_and_across_sentences(spark):
    lexicon = spark.createDataFrame([("posology", t, x) for t, x in [("aa", "DRUG"), ("bb", "DRUG"), ("daily", "FREQUENCY")]], "model string, term string, label string")
    texts = ["aa daily bb", "aa  daily bb", "aa. daily", "daily bb daily daily aa"]
    rows = spark.createDataFrame([(t,) for t in texts], "contents string")
    assert counted(MN.drug_regimens(rows, lexicon), 3) == {("aa", "FREQUENCY", "daily"): (2,), ("bb", "FREQUENCY", "daily"): (3,)}


def test_drug_safety_signals(spark, table_dir, tweets):
    named = [({c[3] for c in x["posology"] if c[4] == "DRUG"}, {c[3] for c in x["clinical"] if c[4] == "PROBLEM"}) for *_, x in tweets]
    named = [x for x in named if x[0]]
    a, p = Counter(d for x in named for d in x[0]), Counter(q for x in named for q in x[1])
    want = {}
    for (d, q), n in Counter((d, q) for x in named for d in x[0] for q in x[1]).items():
        b, c = p[q] - n, len(named) - a[d]
        want[d, q] = (n, pytest.approx((n / a[d]) / (b / c)) if b else None)
    assert counted(Q.drug_safety_signals(spark, table_dir), 2) == want != {}


def test_entity_cooccurrence_daily(spark, table_dir, tweets):
    want = Counter()
    for r, _, chunks in tweets:
        named = {(m, c[3]) for m, cs in chunks.items() for c in cs}
        want.update((r.batch_date, *x, *y) for x in named for y in named if x[0] < y[0] and x[1] != y[1])
    assert counted(Q.entity_cooccurrence_daily(spark, table_dir), 5) == {k: (n,) for k, n in want.items()} != {}


def test_denied_problems(spark, table_dir, tweets):
    named, denied = Counter(), Counter()
    for _, tokens, chunks in tweets:
        for s, b, _, problem, label in chunks["clinical"]:
            if label == "PROBLEM":
                named[problem] += 1
                before = [t for t in tokens if t[0] == s and t[1] < b][-6:]
                denied[problem] += any(t[3].lower() in ("no", "not", "never", "without") for t in before)
    assert counted(Q.denied_problems(spark, table_dir), 1) == {(k,): (n, denied[k]) for k, n in named.items()} != {}


def test_disease_opinion_leaders(spark, table_dir, tweets):
    authors = defaultdict(set)
    for r, tokens, chunks in tweets:
        if r.ids is not None:
            own = r.ids.lower()
            for handle in {t[3].lower() for t in tokens if t[3][0] == "@" and len(t[3]) > 1} - {own}:
                for c in chunks["diseases"]:
                    authors[c[3], handle].add(own)
    by_disease = defaultdict(list)
    for (disease, _), who in authors.items():
        by_disease[disease].append(len(who))
    want = {(d, 1 + sum(n > len(who) for n in by_disease[d]), h, len(who)) for (d, h), who in authors.items()}
    assert {tuple(r) for r in Q.disease_opinion_leaders(spark, table_dir).collect()} == {w for w in want if w[1] <= 10} != set()


def test_disease_link_sources(spark, table_dir, tweets):
    hosts = defaultdict(set)
    for r in Q.FD.feed_records(TB.feed_pages(spark, table_dir), "urls").select("record").collect():
        record = json.loads(r.record)
        url, to = (record.get("url"), record.get("resolved_url")) if isinstance(record, dict) else (None, None)
        if isinstance(url, str) and isinstance(to, str) and re.match("https?://", to):
            hosts[url].add(re.split("[/?#:]", to.split("://", 1)[1])[0].lower())
    number, authors = Counter(), defaultdict(set)
    for r, tokens, chunks in tweets:
        for key in {(c[3], h) for c in chunks["diseases"] for t in tokens for h in hosts.get(t[3], ())}:
            number[key] += 1
            authors[key] |= {r.ids.lower()} if r.ids is not None else set()
    assert counted(Q.disease_link_sources(spark, table_dir), 2) == {k: (n, len(authors[k])) for k, n in number.items()} != {}


def test_link_in_a_third_of_all_tweets(spark):
    lexicon = spark.createDataFrame([("diseases", "flu", "DISEASE")], "model string, term string, label string")
    texts = ["flu http://a http://b http://a", "flu http://c", "no link flu"] * 200
    rows = spark.createDataFrame([(f"@u{k % 5}" if k % 2 else None, t) for k, t in enumerate(texts)], "ids string, contents string")
    hosts = spark.createDataFrame([("http://a", "x"), ("http://a", "y"), ("http://b", "x"), ("http://a", "x")], "link string, host string")
    assert counted(MN.disease_link_sources(rows, lexicon, hosts), 2) == {("flu", "x"): (200, 5), ("flu", "y"): (200, 5)}


def test_database_disease_coverage(spark, table_dir):
    got = Q.database_disease_coverage(spark, table_dir)
    records = Q.IN.filter_language(Q.FD.feed_records(TB.feed_pages(spark, table_dir), "tweets"))
    flat = Q.IN.flatten_tweets(records, keep=("record",)).select("record", "contents").collect()
    terms = R.lexicon_models([(r.model, r.term, r.label) for r in TB.ner_lexicon(spark, table_dir).collect()])["diseases"]
    want = Counter()
    for r in flat:
        database = json.loads(r.record).get("database")
        if isinstance(database, str):
            want.update((d, database) for d in {entity(c[3]) for c in R.chunks(r.contents.replace('"', ""), terms)})
    total = Counter()
    for (disease, _), n in want.items():
        total[disease] += n
    assert counted(got, 2) == {k: (n, pytest.approx(n / total[k[0]])) for k, n in want.items()} != {}


def test_deidentified_tweets_are_the_cleaned_texts_with_other_handles(spark, table_dir, tweets):
    name = lambda handle: "@" + hashlib.sha256(("sample-key" + handle.lower()).encode()).hexdigest()
    want = Counter()
    for r, tokens, _ in tweets:
        text = None if r.contents is None else r.contents.replace('"', "")
        for _, b, e, token in reversed(tokens):
            if token[0] == "@" and len(token) > 1:
                text = text[:b] + name(token) + text[e + 1 :]
        want[r.batch_date, None if r.ids is None else name(r.ids), r.stakeholder_categories, text] += 1
    assert Counter(map(tuple, Q.deidentified_tweets(spark, table_dir).collect())) == want


def test_reconciliation_pairs_equal_rows_by_count(spark, table_dir):
    exports = Q.daily_ingest_reconciliation(spark, table_dir).collect()
    files = TB.daily_exports(spark, table_dir)
    day_of = {r.file_id: r.batch_date for r in files.collect()}
    records, _ = Q.EX.read_exports(files.selectExpr("*", "'tweets' feed", "'|' sep"), "tweets", "|")
    exported, ingested = defaultdict(Counter), defaultdict(Counter)
    for r in records.collect():
        exported[day_of[r.file_id]][tuple(x or "" for x in tuple(r)[2:])] += 1
    for r in Q.IJ.flat_feeds(Q.IJ.day_records(TB.feed_pages(spark, table_dir)))["tweets"].collect():
        ingested[r.batch_date][tuple(x or "" for x in tuple(r)[1:])] += 1
    want = set()
    for day in exported.keys() | ingested.keys():
        e, i, both = exported[day].total(), ingested[day].total(), (exported[day] & ingested[day]).total()
        want.add((day, e, i, both, i - both, e - both))
    assert {tuple(r) for r in exports} == want and len(exports) == len(want) > 0


def test_nightly_run(spark, table_dir, tmp_path):
    models = R.lexicon_models([(r.model, r.term, r.label) for r in TB.ner_lexicon(spark, table_dir).collect()])
    tweets = Q.ingest_tweets_day(spark, table_dir, "2024-04-10", out=f"{tmp_path}/tweets").collect()
    for run_date in ("2024-04-11", "2024-04-11", "2024-04-12"):
        got = Q.nightly_text_run(spark, table_dir, run_date, out=f"{tmp_path}/run")
        rows = Counter(map(tuple, got.collect()))
        if run_date == "2024-04-11":
            want = Counter()
            for t in tweets:
                text = t.contents.replace('"', "")
                want.update((f"20240411ner_{m}", t.ids or None, text, chunk, label) for m, terms in models.items() for *_, chunk, label in R.chunks(text, terms))
            assert rows == want
        assert {r[0][:8] for r in rows} <= {run_date.replace("-", "")}
    published = Q.J.read_published(spark, f"{tmp_path}/run", "disease_ner_result", ["2024-04-10"])
    assert published.count() == sum(n for r, n in want.items() if r[0].endswith("diseases"))
    assert spark.read.format("text").load(f"{tmp_path}/run/tweets/*.csv").agg(F.count("*")).first()[0] >= len(tweets)
