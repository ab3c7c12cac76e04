"""How far each day's first entity counts moved once late and re-fetched pages were in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.operators import analytics as A
from carepulse.operators import ingest as IN
from carepulse.operators import pages as P
from carepulse.plans import ingest_jobs as IJ
from carepulse.plans import jobs as J


def reported_pages(pages: DataFrame, report_days: int = 2) -> DataFrame:
    """Usable tweet pages that a day's first report or its final state counts, as ``first`` and ``final``.

    The first report knows only what was fetched before the batch day plus ``report_days``,
    at 00:00; in both states a page's latest version counts, or none if that is unusable.
    """
    version = F.struct("fetched_at", "fetch_id")
    early = F.col("fetched_at") < F.date_add("batch_date", report_days).cast("timestamp_ntz")
    page = Window.partitionBy("page_cursor")
    marked = P.dedupe_redelivered(pages.where("feed = 'tweets'")).select(
        "*", F.coalesce(version == F.max(F.when(early, version)).over(page), F.lit(False)).alias("first"),
        (version == F.max(version).over(page)).alias("final"))
    return P.classify(marked.where("first or final")).where("status = 'usable'")


def entity_count_restatements(pages: DataFrame, lexicon: DataFrame, report_days: int = 2, lang: str = "en",
                              databases=IN.DEFAULT_DATABASES) -> DataFrame:
    """``batch_date, model, entity, first_mentions, final_mentions``, unchanged counts included.

    A page that both states count is searched for entities once.
    """
    reported = reported_pages(pages, report_days)
    records = IJ.lenient_tweets(P.explode_records(reported), lang, databases)
    tweets = IN.flatten_tweets(records, keep=("batch_date", "fetch_id"))
    mentions = A.with_entity(J.ner(tweets, lexicon, keep=("batch_date", "fetch_id")))
    counts = mentions.groupBy("fetch_id", "batch_date", "model", "entity").agg(F.count(F.lit(1)).alias("n"))
    in_state = lambda state: F.sum(F.when(F.col(state), F.col("n")).otherwise(0)).alias(f"{state}_mentions")
    return counts.join(reported.select("fetch_id", "first", "final"), "fetch_id").groupBy("batch_date", "model", "entity").agg(
        in_state("first"), in_state("final"))
