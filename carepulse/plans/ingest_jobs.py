"""Daily feed ingest: raw pages to the three flat files and a quarantine table.

One entry point per day (:func:`daily_ingest`) and one per day range
(:func:`backfill_ingest`).  A range is processed in one job: records of all
its days are flattened together and written partitioned by ``batch_date``
with dynamic partition overwrite, so rerunning a range replaces exactly its
days.  Rejected records and unusable pages go to the quarantine table with a
reason instead of failing the run; strict exports validate first and write
nothing when a required key is missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions import dates as D
from carepulse.operators import ingest as I
from carepulse.operators import pages as P
from carepulse.sources import csv as C

TWEET_HEADER = ["name", "IDs", "stakeholder_categories", "Contents", "date"]
QUARANTINE_COLUMNS = ["fetch_id", "feed", "pos", "reason", "record"]


class StrictExportError(RuntimeError):
    """A strict export found an unusable page or a record without a required key."""


@dataclass
class DayRecords:
    """A day's (or range's) current pages and their records, per feed."""

    pages: DataFrame  # current pages of the chosen feeds and days, with status
    records: DataFrame  # records of the usable ones: fetch_id, feed, batch_date, pos, record, v


def day_records(pages: DataFrame, first_day=None, last_day=None, feed: str | None = None) -> DayRecords:
    cur = P.current_pages(pages, feed, first_day, last_day).where(F.col("current"))
    recs = P.explode_records(cur.where(F.col("status") == "usable"))
    return DayRecords(cur, recs)


def of_feed(df: DataFrame, feed: str) -> DataFrame:
    return df.where(F.col("feed") == feed)


def lenient_tweets(recs: DataFrame, lang: str = "en", databases=I.DEFAULT_DATABASES) -> DataFrame:
    """Tweet records that pass the language and database filters."""
    return I.filter_databases(I.filter_language(of_feed(recs, "tweets"), lang), databases)


def quarantine(dr: DayRecords, lang: str = "en", databases=I.DEFAULT_DATABASES) -> DataFrame:
    """Unusable current pages (``pos`` NULL) and rejected records, with reasons."""
    bad_pages = dr.pages.where(F.col("status") != "usable").select(
        "fetch_id", "feed", F.lit(None).cast("int").alias("pos"), F.col("status").alias("reason"),
        F.lit(None).cast("string").alias("record"), "batch_date",
    )
    recs = dr.records
    return bad_pages.unionByName(_with_day(recs, lang, databases))


def _with_day(recs: DataFrame, lang, databases) -> DataFrame:
    parts = [
        lenient_tweets(recs, lang, databases),
        of_feed(recs, "influencers"),
        of_feed(recs, "urls"),
    ]
    out = None
    for p, reason in zip(parts, (I._tweet_reject, I._influencer_reject, I._url_reject)):
        q = p.withColumn("reason", reason(F.col("v"))).where(F.col("reason").isNotNull()).select(
            *QUARANTINE_COLUMNS, "batch_date"
        )
        out = q if out is None else out.unionByName(q)
    return out


def flat_feeds(dr: DayRecords, lang="en", databases=I.DEFAULT_DATABASES, description_prefix=I.DESCRIPTION_PREFIX):
    """The three lenient flat tables, each with ``batch_date`` kept."""
    recs = dr.records
    return {
        "tweets": I.flatten_tweets(lenient_tweets(recs, lang, databases), keep=("batch_date",)),
        "influencers": I.flatten_influencers(of_feed(recs, "influencers"), keep=("batch_date",)),
        "urls": I.flatten_urls(of_feed(recs, "urls"), description_prefix, keep=("batch_date",)),
    }


def write_day_files(flat: dict, out: str, day) -> dict:
    """Write a day's three pipe CSV files named by the batch key; returns paths."""
    spark = next(iter(flat.values())).sparkSession
    names = spark.range(1).select(
        *[D.batch_file_name(F.lit(day).cast("date"), feed).alias(feed) for feed in flat]
    ).first().asDict()
    paths = {}
    for feed, df in flat.items():
        body = df.drop("batch_date")
        header = TWEET_HEADER if feed == "tweets" else body.columns
        paths[feed] = f"{out}/{feed}/{names[feed]}"
        C.write_csv(body, paths[feed], sep="|", header_names=header)
    return paths


def write_quarantine(q: DataFrame, out: str, day) -> str:
    """Replace the quarantined rows of ``day``, also by none; returns the day's folder."""
    path = f"{out}/quarantine"
    days = q.sparkSession.range(1).select(F.lit(str(day)).cast("date").alias("batch_date"))
    (with_day_markers(q, days).hint("rebalance", "batch_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(path))
    return f"{path}/batch_date={day}"


def ingest_feed(pages: DataFrame, day, feed: str, out: str, **options) -> tuple[DataFrame, str]:
    """Ingest one feed of one day: its file and the day's quarantine.

    Returns the rows, computed once, and the path of the file.  ``options`` are those
    of :func:`flat_feeds`.
    """
    dr = day_records(pages, day)
    flat = flat_feeds(dr, **options)[feed].checkpoint()
    path = write_day_files({feed: flat}, out, day)[feed]
    write_quarantine(quarantine(dr, **{k: options[k] for k in ("lang", "databases") if k in options}), out, day)
    return flat.drop("batch_date"), path


def daily_ingest(spark: SparkSession, pages: DataFrame, day, out: str, lang="en", databases=I.DEFAULT_DATABASES,
                 description_prefix=I.DESCRIPTION_PREFIX) -> DataFrame:
    """Ingest one day: three files, the quarantine table, and a report per feed.

    The day's current pages are read once and kept for the four writes.
    """
    dr = day_records(pages, day)
    recs = dr.records.persist()
    cur = dr.pages.persist()
    try:
        dr = DayRecords(cur, recs)
        flat = flat_feeds(dr, lang, databases, description_prefix)
        paths = write_day_files(flat, out, day)
        q = quarantine(dr, lang, databases)
        rejects = read_day_store(spark, write_quarantine(q, out, day))
        written = {feed: C.read_pipe_csv(spark, p, ",".join(f"c{i} string" for i in range(len(flat[feed].columns) - 1))).count() for feed, p in paths.items()}
        counts = {r["feed"]: (r["rejected"], r["pages"]) for r in rejects.groupBy("feed").agg(
            F.count(F.col("pos")).alias("rejected"), F.count(F.when(F.col("pos").isNull(), 1)).alias("pages")).collect()}
        names = {feed: p.rsplit("/", 1)[1] for feed, p in paths.items()}
        rows = [
            (feed, names[feed], written[feed], counts.get(feed, (0, 0))[0], counts.get(feed, (0, 0))[1])
            for feed in ("tweets", "influencers", "urls")
        ]
        return spark.createDataFrame(
            rows, "feed string, file_name string, rows_written bigint, records_rejected bigint, pages_quarantined bigint"
        )
    finally:
        recs.unpersist()
        cur.unpersist()


def with_day_markers(flat: DataFrame, days: DataFrame) -> DataFrame:
    """Adds one marker row (``_day_marker`` true, other columns NULL) per day of
    ``days``, so a day whose new result is empty still replaces its partition
    under dynamic partition overwrite.  Readers drop marker rows."""
    cols = [c for c in flat.columns if c != "batch_date"]
    marks = days.select(*[F.lit(None).cast(flat.schema[c].dataType).alias(c) for c in cols], "batch_date",
                        F.lit(True).alias("_day_marker"))
    return flat.withColumn("_day_marker", F.lit(None).cast("boolean")).unionByName(marks)


def read_day_store(spark: SparkSession, path: str) -> DataFrame:
    """A day-partitioned store without its marker rows."""
    df = spark.read.parquet(path)
    return df.where(F.col("_day_marker").isNull()).drop("_day_marker")


def backfill_ingest(pages: DataFrame, first_day, last_day, out: str, lang="en", databases=I.DEFAULT_DATABASES,
                    description_prefix=I.DESCRIPTION_PREFIX) -> dict:
    """Ingest an inclusive day range in one job per output, partitioned by day.

    Every day with page rows in the range is replaced whole, even when its new
    result is empty.
    """
    raw = day_records(pages, first_day, last_day)
    cur, recs = raw.pages.persist(), raw.records.persist()
    try:
        dr = DayRecords(cur, recs)
        days = cur.select("batch_date").distinct()
        flat = flat_feeds(dr, lang, databases, description_prefix)
        flat["quarantine"] = quarantine(dr, lang, databases)
        paths = {}
        for name, df in flat.items():
            paths[name] = f"{out}/{name}"
            (with_day_markers(df, days).hint("rebalance", "batch_date")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_date").parquet(paths[name]))
        return paths
    finally:
        cur.unpersist()
        recs.unpersist()


def strict_export(pages: DataFrame, day, feed: str, out: str | None = None) -> DataFrame:
    """Strict export of ``feed`` ('influencers' or 'urls') for one day.

    Every page and record is validated before anything is written; the first
    problem raises :class:`StrictExportError` and nothing is written.
    """
    dr = day_records(pages, day, feed=feed)
    bad_page = dr.pages.where(F.col("status") != "usable").select("fetch_id", F.col("status").alias("reason"))
    bad_rec = dr.records.select("fetch_id", I.strict_violation(feed).alias("reason")).where(F.col("reason").isNotNull())
    problem = bad_page.unionByName(bad_rec).limit(1).collect()
    if problem:
        raise StrictExportError(f"strict {feed} export of {day}: fetch {problem[0]['fetch_id']}: {problem[0]['reason']}")
    flat = I.flatten_influencers_strict(dr.records) if feed == "influencers" else I.flatten_urls_strict(dr.records)
    if out is not None:
        spark = pages.sparkSession
        name = spark.range(1).select(D.batch_file_name(F.lit(day).cast("date"), feed, strict=True)).first()[0]
        C.write_csv(flat, f"{out}/{feed}_strict/{name}", sep=",")
    return flat
