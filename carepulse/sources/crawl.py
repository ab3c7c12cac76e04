"""Crawling a range of days page by page.

Requests are rows, one per page, so a day with many pages is shared among tasks.  A
``fetch`` function turns request rows into answer rows; :func:`http_fetch` makes one that
asks the API.  :func:`crawl` asks again for pages whose answer is of no use and lands every
page's last answer once.
"""

from __future__ import annotations

import time
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse import session as S
from carepulse.functions import dates as D
from carepulse.operators import ingest as IN
from carepulse.operators import pages as P
from carepulse.sources import feed_source as FS

FEEDS = ("tweets", "influencers", "urls")
REQUEST = "page_cursor bigint, feed string, batch_date date, start string, end string, language string, databases string, requests int"
ANSWER = "http_status int, payload string"

# Answers that one task holds before it passes them on.
ANSWERS_HELD = 32


def page_requests(pages: DataFrame, lang: str = "en", databases=IN.DEFAULT_DATABASES) -> DataFrame:
    """What to ask for each row of ``pages`` (``page_cursor, feed, batch_date``): the day's
    window, the language and the topic databases."""
    return pages.select(
        "page_cursor", "feed", "batch_date",
        D.window_start(F.col("batch_date")).alias("start"), D.window_end(F.col("batch_date")).alias("end"),
        F.lit(lang).alias("language"), F.lit(",".join(databases)).alias("databases"),
    )


def http_fetch(url: str, token: str | None = None, timeout: float = 60, connections: int = 16,
               opener=urllib.request.urlopen) -> Callable[[DataFrame], DataFrame]:
    """A ``fetch`` that asks the API at ``url``, with at most ``connections`` requests at once."""

    def answers(batches):
        for batch in batches:
            for first in range(0, len(batch), ANSWERS_HELD):
                part = batch.iloc[first:first + ANSWERS_HELD]
                got = [
                    FS.ask(url, r.feed, {"start": r.start, "end": r.end, "databases": r.databases,
                                         "language": r.language, "page": r.page_cursor}, token, timeout, opener)
                    for r in part.itertuples()
                ]
                yield part.assign(http_status=pd.array([s for s, _ in got], dtype="Int32"), payload=[b for _, b in got])

    return lambda requests: requests.repartition(connections, "page_cursor").mapInPandas(answers, f"{REQUEST}, {ANSWER}")


def crawl(pages: DataFrame, fetch: Callable[[DataFrame], DataFrame], out: str, first_day, last_day, feeds=FEEDS,
          max_requests: int = 3, pause: float = 0, lang: str = "en", databases=IN.DEFAULT_DATABASES) -> DataFrame:
    """Fetch the ``pages`` of ``feeds`` from ``first_day`` to ``last_day`` and land them in ``out``.

    A page is requested until its answer is usable, at most ``max_requests`` times, with
    ``pause`` seconds before pages are asked for again.  The answers of each turn are written
    before the next, so a lost executor repeats only requests of the present turn.  ``out``
    is partitioned by feed and day; a rerun replaces the feeds and days it was asked for,
    also those without pages now.

    Returns ``page_cursor, feed, batch_date, requests, http_status, payload, usable``, one
    row per page.  A page that stays unusable has its last answer.
    """
    spark = pages.sparkSession
    turns = S.new_run_dir(spark, "crawl")
    days = F.sequence(F.lit(str(first_day)).cast("date"), F.lit(str(last_day)).cast("date"))
    chosen = pages.where(F.col("feed").isin(*feeds) & F.col("batch_date").between(str(first_day), str(last_day)))
    waiting = page_requests(chosen.dropDuplicates(["page_cursor"]), lang, databases)
    asked = waiting.columns
    landed = None
    for turn in range(1, max_requests + 1):
        answers = fetch(waiting.withColumn("requests", F.lit(turn)))
        (P.classify(answers).withColumn("usable", F.col("status") == "usable").drop("status", "n_records")
         .write.parquet(f"{turns}/{turn}"))
        got = spark.read.parquet(f"{turns}/{turn}")
        waiting = got.where(~F.col("usable")).select(asked)
        last = turn == max_requests or waiting.isEmpty()
        final = got if last else got.where("usable")
        landed = final if landed is None else landed.unionByName(final)
        if last:
            break
        time.sleep(pause)
    landed = landed.select("page_cursor", "feed", "batch_date", "requests", "http_status", "payload", "usable")
    # A row without a page for each feed and day lets a day that has no pages now replace its old ones.
    marks = spark.range(1).select(F.explode(F.array(*map(F.lit, feeds))).alias("feed"), days.alias("d")).select(
        "feed", F.explode("d").alias("batch_date"))
    (landed.unionByName(marks, allowMissingColumns=True).hint("rebalance", "feed", "batch_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("feed", "batch_date").parquet(out))
    return read_landed(spark, out).where(F.col("feed").isin(*feeds) & F.col("batch_date").between(str(first_day), str(last_day)))


def read_landed(spark, out: str) -> DataFrame:
    """All pages landed in ``out``."""
    kept = spark.read.schema("page_cursor bigint, requests int, http_status int, payload string, usable boolean, feed string, batch_date date").parquet(out)
    return kept.where("page_cursor is not null").select(
        "page_cursor", "feed", "batch_date", "requests", "http_status", "payload", "usable")
