"""Named queries over a folder of the workload's tables.

Each function takes ``(spark, root)`` -- ``root`` is the folder holding the
Parquet tables -- plus keyword parameters with working defaults, and returns a
DataFrame.  Jobs that publish files write below the session's shared folder
(``spark.checkpoint.dir``), or in ``out`` where they take it.  The folder is the same in
every run over the same tables, so a rerun replaces what it published before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse import session as S
from carepulse.functions import dates as DT
from carepulse.functions import json as JS
from carepulse.functions import text as T
from carepulse.operators import ingest as IN
from carepulse.operators import pages as P
from carepulse.operators import sentiment as SE
from carepulse.operators import exports as EX
from carepulse.operators import feeds as FD
from carepulse.operators import lexicon as L
from carepulse.operators import mentions as MN
from carepulse.operators import models as M
from carepulse.operators import similar as SI
from carepulse.operators import text as TX
from carepulse.plans import ingest_jobs as IJ
from carepulse.plans import jobs as J
from carepulse.plans import restatements as RS
from carepulse.sources import csv as C
from carepulse.sources import tables as TB

# The busiest batch day; the default for single-day jobs.
DEFAULT_DAY = "2024-04-10"


# --- text -------------------------------------------------------------------

def split_sentences(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Sentences with code-point offsets of each of a day's cleaned tweets."""
    return TX.split_sentences(TB.tweets_of_days(spark, root, day))


def tokenize_tweets(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Tokens with sentence number and offsets of each of a day's cleaned tweets."""
    return TX.tokenize(TB.tweets_of_days(spark, root, day))


# --- lexicon entity models --------------------------------------------------

def load_lexicon_model(spark: SparkSession, root: str) -> DataFrame:
    """Clean lexicon lookup: one label per normalized term per model."""
    return L.load_lexicon_model(TB.ner_lexicon(spark, root))


def lexicon_bio_tags(spark: SparkSession, root: str, day: str = DEFAULT_DAY, model: str = "diseases") -> DataFrame:
    """BIO tags of every token of a day's tweets under one lexicon model."""
    lex = J.lexicon_models(TB.ner_lexicon(spark, root), [model])
    return L.bio_tags(TB.tweets_of_days(spark, root, day), lex)


def entity_spans(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Every chunk of the three lexicon models in a day's tweets, with offsets."""
    lex = J.lexicon_models(TB.ner_lexicon(spark, root))
    chunks = L.entity_chunks(TB.tweets_of_days(spark, root, day), lex)
    return chunks.select("ids", "model", "sentence", "begin", "end", "chunk", "ner_label")


def _ner_model_day(spark, root, day, model, out) -> DataFrame:
    ent = J.ner(TB.tweets_of_days(spark, root, day), TB.ner_lexicon(spark, root), [model])
    ent = J.publish_models(ent, S.job_dir(spark, "ner_day", root, out), day, [model])
    return ent.select("ids", "contents", "chunk", "ner_label")


def ner_diseases_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """Disease mentions of a day's tweets, published under the day's folder."""
    return _ner_model_day(spark, root, day, "diseases", out)


def ner_posology_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """Drug, dosage, frequency and route mentions of a day's tweets, published."""
    return _ner_model_day(spark, root, day, "posology", out)


def ner_clinical_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """Problem, test and treatment mentions of a day's tweets, published."""
    return _ner_model_day(spark, root, day, "clinical", out)


def ner_all_models_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """All three models in one pass over the day's tweets, published per model."""
    ent = J.ner(TB.tweets_of_days(spark, root, day), TB.ner_lexicon(spark, root))
    return J.publish_models(ent, S.job_dir(spark, "ner_all_models_day", root, out), day)


def flagship_disease_authors(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Which diseases did English tweets posted on ``day`` mention, and who posted them?"""
    tweets = FD.english_tweets_posted_on(TB.feed_pages(spark, root), day)
    tweets = tweets.withColumn("row_uid", F.struct("fetch_id", "pos"))
    ent = J.ner(tweets, TB.ner_lexicon(spark, root), ["diseases"])
    return ent.select("ids", "chunk")


# --- raw feed pages ---------------------------------------------------------



def parse_feed_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Status, record count and current flag of every distinct fetch."""
    return P.parse_feed_payloads(TB.feed_pages(spark, root))


def dedupe_redelivered_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch once; re-fetches of a page under new ids all stay."""
    return P.dedupe_redelivered(TB.feed_pages(spark, root)).select(*P.PAGE_COLUMNS)


def feed_page_scan(spark: SparkSession, root: str, feed: str = "tweets", first_day: str = "2024-04-01",
                   last_day: str = "2024-04-15") -> DataFrame:
    """Distinct fetches of one feed in an inclusive day range, any status."""
    pages = TB.feed_pages(spark, root).where(
        (F.col("feed") == feed) & F.col("batch_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    )
    return P.dedupe_redelivered(pages).select("fetch_id", "feed", "batch_date", "fetched_at", "payload")


def validate_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Daily health of the raw feed per day and feed."""
    return P.validate_feed_pages(TB.feed_pages(spark, root))


def explode_feed_records(spark: SparkSession, root: str, feed: str = "tweets", day: str = DEFAULT_DAY) -> DataFrame:
    """One row per record of the day's current usable pages of one feed."""
    return FD.feed_records(TB.feed_pages(spark, root), feed, day).select("fetch_id", "pos", "record")


def english_filter(spark: SparkSession, root: str, day: str = DEFAULT_DAY, lang: str = "en") -> DataFrame:
    """Tweet records of a batch day whose language is exactly ``lang``."""
    return IN.filter_language(FD.feed_records(TB.feed_pages(spark, root), "tweets", day), lang).select("fetch_id", "pos")


def database_filter(spark: SparkSession, root: str, day: str = DEFAULT_DAY, databases=IN.DEFAULT_DATABASES) -> DataFrame:
    """Tweet records of a batch day from the chosen topic databases."""
    recs = IN.filter_databases(FD.feed_records(TB.feed_pages(spark, root), "tweets", day), databases)
    return recs.select("fetch_id", "pos", JS.string_at(F.col("v"), "$.database").alias("database"))


def _ingest_day(spark, root, day, feed, out, **kw) -> DataFrame:
    return IJ.ingest_feed(TB.feed_pages(spark, root), day, feed, S.job_dir(spark, f"ingest_{feed}_day", root, out), **kw)[0]


def ingest_tweets_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY, lang: str = "en",
                      databases=IN.DEFAULT_DATABASES, out: str | None = None) -> DataFrame:
    """A day's tweet records as the five-column tweets file (written with quarantine)."""
    return _ingest_day(spark, root, day, "tweets", out, lang=lang, databases=databases)


def ingest_influencers_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """A day's influencer records as the six-column influencers file."""
    return _ingest_day(spark, root, day, "influencers", out)


def ingest_urls_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY,
                    description_prefix: str = IN.DESCRIPTION_PREFIX, out: str | None = None) -> DataFrame:
    """A day's shared-link records as the five-column urls file."""
    return _ingest_day(spark, root, day, "urls", out, description_prefix=description_prefix)


def ingest_influencers_strict(spark: SparkSession, root: str, day: str = "2024-03-01", out: str | None = None) -> DataFrame:
    """Strict four-column influencer export; fails with no output on a missing key."""
    return IJ.strict_export(TB.feed_pages(spark, root), day, "influencers", S.job_dir(spark, "strict", root, out))


def ingest_urls_strict(spark: SparkSession, root: str, day: str = "2024-04-06", out: str | None = None) -> DataFrame:
    """Strict five-column url export; fails with no output on a missing key."""
    return IJ.strict_export(TB.feed_pages(spark, root), day, "urls", S.job_dir(spark, "strict", root, out))


def quarantine_malformed_records(spark: SparkSession, root: str, day: str = DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """Pages and records the lenient ingest of a day set aside, with reasons."""
    q = IJ.quarantine(IJ.day_records(TB.feed_pages(spark, root), day))
    IJ.write_quarantine(q, S.job_dir(spark, "quarantine", root, out), day)
    return q.select(*IJ.QUARANTINE_COLUMNS)


def daily_feed_ingest(spark: SparkSession, root: str, day: str = DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """Whole daily ingest of the three feeds with a per-feed report."""
    return IJ.daily_ingest(spark, TB.feed_pages(spark, root), day, S.job_dir(spark, "daily_feed_ingest", root, out))


def nightly_text_run(spark: SparkSession, root: str, run_date: str = "2024-04-11", lang: str = "en",
                     databases=IN.DEFAULT_DATABASES, out: str | None = None) -> DataFrame:
    """The nightly run from a run date alone: yesterday's tweets file, then all models' entities."""
    from carepulse.plans import nightly as N

    out = S.job_dir(spark, "nightly_text_run", root, out)
    return N.nightly_run(TB.feed_pages(spark, root), TB.ner_lexicon(spark, root), run_date, out, lang=lang, databases=databases)


def daily_ingest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the landed daily exports against those that ingest derives from the same days' pages."""
    files = TB.daily_exports(spark, root)
    records, _ = EX.read_exports(files.select("*", F.lit("tweets").alias("feed"), F.lit("|").alias("sep")), "tweets", "|")
    exported = records.join(files.select("file_id", "batch_date"), "file_id").select("batch_date", *IN.TWEET_COLUMNS)
    return EX.reconcile(exported, IJ.flat_feeds(IJ.day_records(TB.feed_pages(spark, root), feed="tweets"))["tweets"])


def backfill_ingest_range(spark: SparkSession, root: str, first_day: str = "2024-03-01",
                          last_day: str = "2024-05-30", out: str | None = None) -> DataFrame:
    """Daily tweet ingest over a day range into one store partitioned by day."""
    out = S.job_dir(spark, "backfill_ingest", root, out)
    paths = IJ.backfill_ingest(TB.feed_pages(spark, root), first_day, last_day, out)
    days = F.col("batch_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    return IJ.read_day_store(spark, paths["tweets"]).where(days).select("batch_date", *IN.TWEET_COLUMNS)


def replace_day_partitions(spark: SparkSession, root: str, t1: str = "2024-04-20 00:00:00",
                           t2: str = "2024-06-30 00:00:00") -> DataFrame:
    """Tweet store kept current by replacing whole days that were re-fetched."""
    pages = TB.feed_pages(spark, root)
    out = S.new_run_dir(spark, "replace_day_partitions")
    t1c, t2c = F.lit(t1).cast("timestamp_ntz"), F.lit(t2).cast("timestamp_ntz")
    first = pages.where(F.col("fetched_at") <= t1c)
    IJ.backfill_ingest(first, "0001-01-01", "9999-12-31", out)
    second = pages.where(F.col("fetched_at") <= t2c)
    changed = pages.where((F.col("fetched_at") > t1c) & (F.col("fetched_at") <= t2c)).select("batch_date").distinct()
    redo = second.join(changed, "batch_date", "left_semi")
    IJ.backfill_ingest(redo, "0001-01-01", "9999-12-31", out)
    return IJ.read_day_store(spark, f"{out}/tweets").select("batch_date", *IN.TWEET_COLUMNS)


def day_window_filter(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Tweet records of any batch whose own timestamp falls in the UTC day."""
    recs = FD.feed_records(TB.feed_pages(spark, root), "tweets")
    return FD.posted_in_day(IN.flatten_tweets(recs), day)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Tweet records that arrived in a later day's batch than their posting day."""
    recs = FD.feed_records(TB.feed_pages(spark, root), "tweets")
    ev = recs.select("batch_date", DT.micros_to_date(DT.event_micros(JS.text_at(F.col("record"), "$.timestamp"))).alias("event_date"))
    return (
        ev.where(F.col("event_date") < F.col("batch_date"))
        .groupBy("batch_date", "event_date")
        .agg(F.count(F.lit(1)).alias("records"))
        .select("batch_date", "event_date", F.datediff("batch_date", "event_date").alias("lag_days"), "records")
    )


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Undeclared keys in feed records and how many records hold each."""
    recs = P.explode_records(P.usable_current(TB.feed_pages(spark, root)))
    return P.feed_schema_drift(recs)


def batch_key_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Window texts, file names and keys of every batch day."""
    d = TB.feed_pages(spark, root).select("batch_date").distinct()
    day = F.col("batch_date")
    return d.select(
        "batch_date",
        DT.window_start(day).alias("start_text"),
        DT.window_end(day).alias("end_text"),
        DT.batch_file_name(day, "tweets").alias("tweets_file"),
        DT.batch_file_name(day, "influencers").alias("influencers_file"),
        DT.batch_file_name(day, "urls").alias("urls_file"),
        DT.batch_file_name(day, "influencers", strict=True).alias("strict_influencers_file"),
        DT.batch_file_name(day, "urls", strict=True).alias("strict_urls_file"),
    )


_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"


def _decimal(col):
    return F.when(col.rlike(_DECIMAL), F.trim(col).try_cast("double"))


def influencer_daily_ranking(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Top influencers of each day by the feed's rank, ties included."""
    dr = IJ.day_records(TB.feed_pages(spark, root), feed="influencers")
    inf = IN.flatten_influencers(IJ.of_feed(dr.records, "influencers"), keep=("batch_date",))
    ranked = inf.select(
        "batch_date", "influencer_name",
        _decimal(F.col("influencer_rank")).alias("rank"), _decimal(F.col("influence_score")).alias("score"),
    ).where(F.col("rank").isNotNull())
    w = Window.partitionBy("batch_date").orderBy("rank")
    return (
        ranked.withColumn("position", F.rank().over(w).cast("int"))
        .where(F.col("position") <= top)
        .select("batch_date", "position", "influencer_name", "rank", "score")
    )


def _host(url):
    """Host of a web address in lower case; null for anything else."""
    return F.when(url.startswith("http://") | url.startswith("https://"), F.lower(F.regexp_extract(url, r"^https?://([^/?#:]*)", 1)))


def shared_url_counts(spark: SparkSession, root: str) -> DataFrame:
    """Shared links per day and host, with distinct pages."""
    recs = FD.feed_records(TB.feed_pages(spark, root), "urls")
    r = JS.string_at(F.col("v"), "$.resolved_url")
    links = recs.select("batch_date", r.alias("r")).where(F.col("r").startswith("http://") | F.col("r").startswith("https://"))
    links = links.select(
        "batch_date",
        _host(F.col("r")).alias("host"),
        F.regexp_extract("r", r"^([^?#]*)", 1).alias("page"),
    )
    return links.groupBy("batch_date", "host").agg(F.count(F.lit(1)).alias("links"), F.countDistinct("page").alias("pages"))


def tweets_with_link_titles(spark: SparkSession, root: str, day: str = "2024-04-30") -> DataFrame:
    """Titles of the shared pages behind each link in a day's tweets."""
    rows = TB.tweets_of_days(spark, root, day).where(F.col("contents").isNotNull())
    links = rows.select("ids", F.explode(T.token_texts(T.strip_quotes(F.col("contents")))).alias("link")).where(
        F.col("link").startswith("http://") | F.col("link").startswith("https://")
    )
    recs = FD.feed_records(TB.feed_pages(spark, root), "urls")
    titles = recs.select(
        JS.string_at(F.col("v"), "$.url").alias("url"), JS.string_at(F.col("v"), "$.meta.title").alias("title")
    ).where(F.col("url").isNotNull() & F.col("title").isNotNull()).distinct()
    return links.join(titles, links["link"] == titles["url"]).select("ids", "link", "title")


def latest_feed_pages(spark: SparkSession, root: str, batch_days: int = 30, out: str | None = None) -> DataFrame:
    """Page store keyed by ``page_cursor`` built by idempotent, order-free merges.

    Fetches are merged in batches of ``batch_days`` of fetch time, newest batch
    first, then the newest batch once more, which must change nothing.
    """
    from carepulse.plans import page_store as PS

    pages = TB.feed_pages(spark, root)
    store = PS.PageStore(S.job_dir(spark, "page_store", root, out))
    span = pages.agg(F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi")).first()
    if span["lo"] is None:
        return store.read(spark)
    width = dt.timedelta(days=batch_days)
    bounds = []
    lo = span["lo"]
    while lo <= span["hi"]:
        bounds.append((lo, lo + width))
        lo += width
    batches = [pages.where((F.col("fetched_at") >= F.lit(a)) & (F.col("fetched_at") < F.lit(b))) for a, b in bounds]
    for batch in [*reversed(batches), batches[-1]]:
        store.merge(batch)
    return store.read(spark)


# --- entity reports over all days -------------------------------------------

def _all_mentions(spark, root) -> DataFrame:
    """Entity rows of all three models over every batch day (one scan)."""
    return L.entity_names(TB.tweet_rows(spark, root), J.lexicon_models(TB.ner_lexicon(spark, root)), keep=("batch_date", "ids"))


def backfill_ner_range(spark: SparkSession, root: str, first_day: str = "2024-04-01",
                       last_day: str = "2024-04-30", out: str | None = None) -> DataFrame:
    """All three models over a day range, published per export and day."""
    run = J.NerBackfill(S.job_dir(spark, "backfill_ner", root, out))
    run.run(TB.tweet_rows(spark, root), TB.ner_lexicon(spark, root), first_day, last_day)
    return run.read(spark, first_day, last_day)


def resume_interrupted_backfill(spark: SparkSession, root: str, first_day: str = "2024-04-01",
                                last_day: str = "2024-04-30", stop_after_chunks: int = 2) -> DataFrame:
    """A backfill stopped after some chunks and restarted: every day exactly once."""
    run = J.NerBackfill(S.new_run_dir(spark, "resume_backfill"), chunk_days=7)
    rows, lex = TB.tweet_rows(spark, root), TB.ner_lexicon(spark, root)
    run.run(rows, lex, first_day, last_day, stop_after_chunks=stop_after_chunks)
    run.run(rows, lex, first_day, last_day)
    return run.read(spark, first_day, last_day)


def publish_day_partition(spark: SparkSession, root: str, day1: str = "2024-04-10",
                          day2: str = "2024-04-11") -> DataFrame:
    """Publish D1, D2 then D1 again: each day ends with exactly one copy."""
    out = S.new_run_dir(spark, "publish_day_partition")
    lex = TB.ner_lexicon(spark, root)
    for d in (day1, day2, day1):
        ent = J.ner(TB.tweets_of_days(spark, root, d), lex, ["diseases"])
        J.publish_day(ent, out, L.EXPORT_NAMES["diseases"], d)
    return J.read_published(spark, out, L.EXPORT_NAMES["diseases"], [day1, day2]).select(
        "batch_date", "ids", "contents", "chunk", "ner_label"
    )


def _lexicon(spark, root) -> DataFrame:
    return L.load_lexicon_model(TB.ner_lexicon(spark, root))


def drug_regimens(spark: SparkSession, root: str) -> DataFrame:
    """Dosages, frequencies and routes that people state with each drug."""
    return MN.drug_regimens(TB.tweet_rows(spark, root), _lexicon(spark, root))


def drug_safety_signals(spark: SparkSession, root: str) -> DataFrame:
    """Drugs named with a health problem, and how much more often than other drugs."""
    return MN.drug_safety_signals(TB.tweet_rows(spark, root), _lexicon(spark, root))


def entity_cooccurrence_daily(spark: SparkSession, root: str) -> DataFrame:
    """Tweets per day that mention two entities of different models together."""
    return MN.entity_cooccurrence(TB.tweet_rows(spark, root), _lexicon(spark, root))


def denied_problems(spark: SparkSession, root: str, cues=MN.DENIALS) -> DataFrame:
    """How often each health problem is named, and how often denied, as in 'not a fever'."""
    return MN.denied_problems(TB.tweet_rows(spark, root), _lexicon(spark, root), cues)


def disease_opinion_leaders(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The accounts that most authors point to when they talk about each disease."""
    return MN.disease_opinion_leaders(TB.tweet_rows(spark, root), _lexicon(spark, root), top)


def disease_link_sources(spark: SparkSession, root: str) -> DataFrame:
    """The sites that people cite when they talk about each disease."""
    records = FD.feed_records(TB.feed_pages(spark, root), "urls")
    hosts = records.select(JS.string_at(F.col("v"), "$.url").alias("link"), _host(JS.string_at(F.col("v"), "$.resolved_url")).alias("host")).where("link is not null and host is not null")
    return MN.disease_link_sources(TB.tweet_rows(spark, root), _lexicon(spark, root), hosts)


def database_disease_coverage(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """Which topic databases supply the tweets about each disease."""
    records = IN.filter_language(FD.feed_records(TB.feed_pages(spark, root), "tweets"), lang)
    records = records.withColumn("database", JS.string_at(F.col("v"), "$.database")).where("database is not null")
    return MN.database_disease_coverage(IN.flatten_tweets(records, keep=("database",)), _lexicon(spark, root))


def deidentified_tweets(spark: SparkSession, root: str, key: str = "sample-key") -> DataFrame:
    """All tweets with stable pseudonyms in place of authors and mentioned accounts."""
    return MN.deidentified(TB.tweet_rows(spark, root), key)


# --- flat tweet reports -----------------------------------------------------


# --- word vectors and sentiment ---------------------------------------------


def sentiment_scores(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Probability and three-way label of each non-empty cleaned tweet of a day."""
    s = SE.score_documents(TB.tweets_of_days(spark, root, day), TB.word_vectors(spark, root), TB.model_weights(spark, root))
    return s.select("document", "p", "sentiment")


def sentiment_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """Daily sentiment job, written as a headerless pipe file for the day."""
    folder = S.job_dir(spark, "sentiment", root, out)
    scored = SE.sentiment_job(TB.tweets_of_days(spark, root, day), TB.word_vectors(spark, root), TB.model_weights(spark, root)).checkpoint()
    C.write_csv(scored, f"{folder}/{day}", sep="|", header=False)
    return scored


def sentiment_daily_share(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts and share of positive, neutral and negative tweets."""
    s = SE.sentiment_labels(TB.tweet_rows(spark, root), TB.word_vectors(spark, root), TB.model_weights(spark, root),
                            keep=("batch_date",))
    g = s.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("documents"),
        *[F.count(F.when(F.col("sentiment") == lab, 1)).alias(lab) for lab in ("positive", "neutral", "negative")],
    )
    return g.withColumn("positive_share", F.col("positive") / F.col("documents"))


def sentiment_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Model labels against the prior labels that came with the tweets."""
    rows = TB.tweet_rows(spark, root).withColumn("prior", F.lower(T.trim_ws(F.col("sentiment"))))
    rows = rows.where(F.col("prior").isin("positive", "neutral", "negative"))
    s = SE.score_documents(rows, TB.word_vectors(spark, root), TB.model_weights(spark, root), keep=("prior",),
                           document=False)
    g = s.groupBy("prior", F.col("sentiment").alias("predicted")).agg(F.count(F.lit(1)).alias("rows"))
    return g.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("prior")))


def entity_count_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Each day's entity counts as first reported and after late and re-fetched pages."""
    return RS.entity_count_restatements(TB.feed_pages(spark, root), TB.ner_lexicon(spark, root))


def similar_earlier_tweets(spark: SparkSession, root: str, day: str = DEFAULT_DAY, load_encoder=None) -> DataFrame:
    """The five earlier texts closest in meaning to each of a day's; by default texts are
    encoded as the mean vector of their words."""
    load_encoder = load_encoder or SI.mean_vector_encoder(TB.word_vectors(spark, root))
    return SI.similar_earlier(TB.tweet_rows(spark, root), day, load_encoder)


# --- landed CSV exports -----------------------------------------------------



def _read_exports(spark, root, feed, sep) -> DataFrame:
    rows, aside = EX.read_exports(TB.export_files(spark, root), feed, sep)
    aside.write.parquet(f"{S.new_run_dir(spark, 'export_set_aside')}/{feed}")
    return rows


def read_pipe_csv_exports(spark: SparkSession, root: str) -> DataFrame:
    """Records of every readable landed pipe tweets export; set-aside files are
    written with their reason next to the run."""
    return _read_exports(spark, root, "tweets", "|")


def read_comma_csv_exports(spark: SparkSession, root: str) -> DataFrame:
    """Records of every readable landed comma strict-influencer export; set-aside
    files are written with their reason next to the run."""
    return _read_exports(spark, root, "influencers_strict", ",")


def validate_csv_exports(spark: SparkSession, root: str) -> DataFrame:
    """Truncation, header and emptiness check of every landed export."""
    return EX.validate_exports(TB.export_files(spark, root))


def select_batch_files(spark: SparkSession, root: str, feed: str = "tweets",
                       days=("2024-04-10", "2024-03-07", "2024-05-23")) -> DataFrame:
    """Landed files of chosen days found by the batch key in their path."""
    strict = feed.endswith("_strict")
    base = feed[: -len("_strict")] if strict else feed
    keys = spark.createDataFrame([(d,) for d in days], "d string").select(
        F.col("d").cast("date").alias("batch_day")
    ).select("batch_day", DT.batch_key(F.col("batch_day"), base, strict).alias("key"))
    files = TB.export_files(spark, root).where(F.col("feed") == feed).withColumn("key", F.get(F.split("path", "/"), 2))
    return files.join(F.broadcast(keys), "key").select("file_id", "path", "batch_day")


class MissingContentsError(RuntimeError):
    """A chosen export file has no ``Contents`` column."""


def ner_comma_export_day(spark: SparkSession, root: str, day: str = "2024-03-07", out: str | None = None) -> DataFrame:
    """Entity extraction over a day's comma tweet exports, quotes kept, all models."""
    files = TB.export_files(spark, root).where(F.col("batch_date") == F.lit(day).cast("date"))
    rows, bad = EX.comma_tweet_rows(files)
    missing = bad.limit(1).collect()
    if missing:
        raise MissingContentsError(f"export {missing[0]['path']} has no Contents column")
    ent = J.ner(rows, TB.ner_lexicon(spark, root), clean=False)
    return J.publish_models(ent, S.job_dir(spark, "ner_comma_export_day", root, out), day)


def pipe_csv_round_trip(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """A day's flat tweets written as pipe CSV with header and read back."""
    return _round_trip(spark, root, day, "|")


def comma_csv_round_trip(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """A day's flat tweets written as comma CSV with header and read back."""
    return _round_trip(spark, root, day, ",")


def _round_trip(spark, root, day, sep) -> DataFrame:
    rows = TB.tweets_of_days(spark, root, day).select(
        "name", "ids", "stakeholder_categories", "contents", F.col("tweet_date").alias("date")
    )
    path = f"{S.new_run_dir(spark, 'csv_round_trip')}/{day}"
    C.write_csv(rows, path, sep=sep, header_names=IJ.TWEET_HEADER)
    back = C.read_csv(spark, path, "name string, ids string, stakeholder_categories string, contents string, date string", sep=sep)
    return back


def validate_model_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every defect of the lexicon, vector and weight tables."""
    return M.validate_model_tables(TB.ner_lexicon(spark, root), TB.word_vectors(spark, root), TB.model_weights(spark, root))


# --- models learned from the tweets, graph and near copies ------------------


def near_duplicate_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct tweet texts that are near copies."""
    from carepulse.operators import neardup as ND

    return ND.near_duplicates(TB.tweet_rows(spark, root))


def annotation_chain_reload(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The text chain saved with its model tables, reloaded and applied to a day."""
    from carepulse.plans import pipeline as PL

    path = S.new_run_dir(spark, "annotation_chain")
    chain = PL.build_chain(TB.table_path(root, "ner_lexicon"), TB.table_path(root, "word_vectors"), TB.table_path(root, "model_weights"))
    PL.save_chain(chain, path, {
        "ner_lexicon": TB.ner_lexicon(spark, root), "word_vectors": TB.word_vectors(spark, root),
        "model_weights": TB.model_weights(spark, root),
    })
    return PL.load_chain(path).transform(TB.tweets_of_days(spark, root, day))
