"""Continuous jobs: each reads a landing folder with ``readStream`` and handles
every micro-batch with ``foreachBatch``.

Progress is kept in the query's checkpoint folder, so a restart resumes after
the last committed batch.  A batch may be replayed after a failure, so every
batch write is idempotent: keyed merges that keep a maximum, whole-day
partition replacement, or a folder named by the batch id that a replay
overwrites.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions import dates as D
from carepulse.functions import json as JS
from carepulse.plans import ingest_jobs as IJ
from carepulse.plans import jobs as J
from carepulse.plans.page_store import PageStore
from carepulse.operators import ingest as IN
from carepulse.operators import pages as P
from carepulse.operators import sentiment as SE
from carepulse.session import existing, work_root
from carepulse.sources import tables as TB

TWEET_ROWS_SCHEMA = ", ".join(f"{c} {t}" for c, t in TB.SCHEMAS["tweet_rows"])
PAGES_SCHEMA = ", ".join(f"{c} {t}" for c, t in TB.SCHEMAS["feed_pages"])


def read_landing(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the Parquet files landing in ``path``."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(path)


def run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process everything available now, then stop (a restart resumes)."""
    q = (
        stream.writeStream.queryName(name).foreachBatch(handler)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()


# --- latest page versions ---------------------------------------------------

def latest_pages(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Maintain the latest version of each page; returns the store."""
    store = PageStore(out)
    run(read_landing(spark, landing, PAGES_SCHEMA, files_per_batch), lambda df, _: store.merge(df), checkpoint, "latest_pages")
    return store.read(spark)


# --- tweet ingest -----------------------------------------------------------

def tweet_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None,
                 lang: str = "en", databases=IN.DEFAULT_DATABASES) -> DataFrame:
    """Flat tweets per day, re-derived from current page versions whenever a
    day receives pages; rows of superseded versions are withdrawn by replacing
    the whole day.  The quarantine table is replaced per day as well."""
    store = PageStore(f"{out}/pages")
    tweets_path, quarantine_path = f"{out}/tweets", f"{out}/quarantine"

    def handle(batch: DataFrame, _batch_id: int) -> None:
        days = store.merge(batch)
        if not days:
            return
        pages = store.read(spark).where(F.col("batch_date").isin(days))
        dr = IJ.day_records(pages)
        flat = IN.flatten_tweets(IJ.lenient_tweets(dr.records, lang, databases), keep=("batch_date",))
        q = IJ.quarantine(dr, lang, databases)
        marks = spark.createDataFrame([(d,) for d in days], "batch_date date")
        for df, path in ((IJ.with_day_markers(flat, marks), tweets_path), (IJ.with_day_markers(q, marks), quarantine_path)):
            (df.hint("rebalance", "batch_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_date").parquet(path))

    run(read_landing(spark, landing, PAGES_SCHEMA, files_per_batch), handle, checkpoint, "tweet_ingest")
    tweets = existing(lambda: IJ.read_day_store(spark, tweets_path).select("batch_date", *IN.TWEET_COLUMNS))
    return tweets if tweets is not None else spark.createDataFrame([], "batch_date date, " + ", ".join(f"{c} string" for c in IN.TWEET_COLUMNS))


# --- entity extraction and sentiment over landing tweet rows ----------------

def _per_batch_writer(out: str, transform):
    def handle(batch: DataFrame, batch_id: int) -> None:
        (transform(batch).hint("rebalance", "batch_date").write.mode("overwrite")
         .partitionBy("batch_date").parquet(f"{out}/batch={batch_id}"))
    return handle


def ner_all_models(spark: SparkSession, landing: str, lexicon: DataFrame, out: str, checkpoint: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Entity rows of all three models for every landed tweet row, exactly once."""
    lex = J.lexicon_models(lexicon).persist()
    handler = _per_batch_writer(out, lambda b: J.ner(b, lex, keep=("batch_date", "ids")))
    run(read_landing(spark, landing, TWEET_ROWS_SCHEMA, files_per_batch), handler, checkpoint, "ner_all_models")
    return _read_batches(spark, out, "batch_date date, ids string, contents string, chunk string, ner_label string, model string")


def sentiment(spark: SparkSession, landing: str, vectors: DataFrame, weights: DataFrame, out: str, checkpoint: str,
              files_per_batch: int | None = None) -> DataFrame:
    """Sentiment rows for every landed tweet row, exactly once."""
    handler = _per_batch_writer(out, lambda b: SE.sentiment_job(b, vectors, weights, keep=("batch_date",)))
    run(read_landing(spark, landing, TWEET_ROWS_SCHEMA, files_per_batch), handler, checkpoint, "sentiment")
    return _read_batches(spark, out, "batch_date date, document string, sentiment string")


def _read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    cols = [c.split()[0] for c in schema.split(", ")]
    found = existing(lambda: spark.read.option("basePath", out).parquet(f"{out}/batch=*").select(*cols))
    return found if found is not None else spark.createDataFrame([], schema)


# --- daily counts with a lateness allowance ---------------------------------

VERSION = "page_cursor bigint, fetch_id bigint, fetched_at timestamp_ntz, days array<struct<event_date:date,records:bigint>>"


def _page_versions(batch: DataFrame) -> DataFrame:
    """One row per usable fetch of tweets, with its number of records per posting day."""
    tweets = batch.where(F.col("feed") == "tweets").dropDuplicates(["fetch_id"])
    usable = P.classify(tweets).where(F.col("status") == "usable")
    day = D.micros_to_date(D.event_micros(JS.text_at(F.col("record"), "$.timestamp")))
    per_day = P.explode_records(usable).groupBy("fetch_id", day.alias("event_date")).agg(F.count(F.lit(1)).alias("records"))
    days = per_day.where("event_date is not null").groupBy("fetch_id").agg(F.collect_list(F.struct("event_date", "records")).alias("days"))
    return usable.select("page_cursor", "fetch_id", "fetched_at").join(days, "fetch_id", "left").select(
        "page_cursor", "fetch_id", "fetched_at", F.coalesce("days", F.array()).alias("days"))


def _counted(versions: DataFrame, allowance_days: int) -> DataFrame:
    """``versions`` with only those days for which each is the latest on-time version of
    its page: fetched before the day's allowance ends, and the next version is not."""
    later = Window.partitionBy("page_cursor").orderBy("fetched_at", "fetch_id")
    end = lambda d: F.date_add(d["event_date"], allowance_days).cast("timestamp_ntz")
    return versions.withColumn("_next", F.lead("fetched_at").over(later)).withColumn("days", F.filter(
        "days", lambda d: (F.col("fetched_at") < end(d)) & (F.col("_next").isNull() | (F.col("_next") >= end(d))))).drop("_next")


def daily_counts_late_cutoff(spark: SparkSession, landing: str, out: str, checkpoint: str,
                             files_per_batch: int | None = None, allowance_days: int = 3,
                             arrival_delay: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Tweet records per posting day, counting only page versions fetched before
    ``event day + allowance_days`` (00:00), and per page only its latest such
    usable version, even if that one has no record of the day.

    Pages may arrive in any order, but none after a page that was fetched more than
    ``arrival_delay`` later; one that does is ignored.  The clock is therefore the latest
    ``fetched_at`` seen less that delay.  Once it passes a day's allowance, the day's
    count is final: it moves to the results table and leaves the state.  State holds page
    versions that have open days or that an older version may still arrive behind.

    Each batch writes its state, results and clock under its own id and reads only
    those of earlier batches, so a batch that is run again gives the same.
    """
    state_path, final_path, clock_path = f"{out}/state", f"{out}/final", f"{out}/clock"
    counts = "event_date date, records bigint"

    def read_or_empty(path, schema):
        schema = f"{schema}, batch bigint"
        found = existing(lambda: spark.read.schema(schema).parquet(path))
        return found if found is not None else spark.createDataFrame([], schema)

    def last_clock(before: int | None = None) -> tuple:
        """Number and clock of the last finished batch."""
        clocks = read_or_empty(clock_path, "clock timestamp_ntz")
        last = (clocks if before is None else clocks.where(F.col("batch") < before)).agg(F.max(F.struct("batch", "clock"))).first()[0]
        return (last.batch, last.clock) if last else (-1, None)

    def state_of(batch: int) -> DataFrame:
        return read_or_empty(state_path, VERSION).where(F.col("batch") == batch).drop("batch")

    def per_day(versions: DataFrame) -> DataFrame:
        return versions.select(F.inline("days")).groupBy("event_date").agg(F.sum("records").alias("records"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        last, before = last_clock(batch_id)
        seen = batch.agg(F.max("fetched_at")).first()[0]
        if seen is None:
            return
        now = max(t for t in (before, seen - arrival_delay) if t is not None)
        time = lambda t: F.lit(t.isoformat()).cast("timestamp_ntz")
        if before is not None:
            batch = batch.where(F.col("fetched_at") >= time(before))
        known = state_of(last).unionByName(_page_versions(batch)).dropDuplicates(["page_cursor", "fetched_at", "fetch_id"])
        versions = _counted(known, allowance_days).checkpoint()
        final = lambda d: F.date_add(d["event_date"], allowance_days).cast("timestamp_ntz") <= time(now)
        per_day(versions.withColumn("days", F.filter("days", final))).write.mode("overwrite").parquet(f"{final_path}/batch={batch_id}")
        (versions.withColumn("days", F.filter("days", lambda d: ~final(d)))
         .where((F.size("days") > 0) | (F.col("fetched_at") >= time(now)))
         .write.mode("overwrite").parquet(f"{state_path}/batch={batch_id}"))
        spark.createDataFrame([(now,)], "clock timestamp_ntz").write.mode("overwrite").parquet(f"{clock_path}/batch={batch_id}")

    work_root(spark)
    run(read_landing(spark, landing, PAGES_SCHEMA, files_per_batch), handle, checkpoint, "daily_counts_late_cutoff")
    final = read_or_empty(final_path, counts).select("event_date", "records")
    return final.unionByName(per_day(state_of(last_clock()[0]))).groupBy("event_date").agg(F.sum("records").cast("bigint").alias("records"))
