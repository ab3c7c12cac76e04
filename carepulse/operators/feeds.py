"""Feed records ready for the text jobs: tweets of usable current pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import dates as D
from carepulse.operators import ingest, pages as P


def feed_records(pages: DataFrame, feed: str, first_day=None, last_day=None) -> DataFrame:
    """Records of the current usable pages of ``feed`` (optionally a day range)."""
    return P.explode_records(P.usable_current(pages, feed, first_day, last_day))


def posted_in_day(tweets: DataFrame, day) -> DataFrame:
    """Tweets whose own timestamp ``date`` lies in the UTC day (half-open)."""
    micros = D.event_micros(F.col("date"))
    return tweets.where(D.in_utc_day(micros, day))


def english_tweets_posted_on(pages: DataFrame, day, lang: str = "en") -> DataFrame:
    """Flat English tweets of every batch posted within ``day`` (no database filter),
    with the ``fetch_id`` and ``pos`` that identify each."""
    recs = ingest.filter_language(feed_records(pages, "tweets"), lang)
    return posted_in_day(ingest.flatten_tweets(recs, keep=("fetch_id", "pos")), day)
