"""Feed records to flat daily tables.

Lenient flattening keeps every record it can, with ``''`` for absent fields,
and sets broken records aside with a reason; strict flattening fails the run
when a required key is missing.  Inputs are the outputs of
:func:`carepulse.operators.pages.explode_records` (``record`` raw text, ``v``
VARIANT).  JSON null counts as absent in lenient mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions import dates as D
from carepulse.functions import json as J

TWEET_COLUMNS = ["name", "ids", "stakeholder_categories", "contents", "date"]
INFLUENCER_COLUMNS = ["date", "influencer_name", "influencer_rank", "influence_score", "profile_image", "stakeholder_categories"]
URL_COLUMNS = ["date", "url", "resolved_url", "title", "description"]
STRICT_INFLUENCER_COLUMNS = INFLUENCER_COLUMNS[:4]

# Topic databases the daily tweet ingest asks for.
DEFAULT_DATABASES = ("hc-0107", "hc-0212", "hc-0318", "hc-0420")
# Literal the lenient url ingest puts before every description.
DESCRIPTION_PREFIX = "asdffs"


def filter_language(records: DataFrame, lang: str = "en") -> DataFrame:
    """Records whose ``lang`` is exactly the JSON string ``lang``."""
    return records.where(F.coalesce(J.string_at(F.col("v"), "$.lang") == lang, F.lit(False)))


def filter_databases(records: DataFrame, databases=DEFAULT_DATABASES) -> DataFrame:
    """Records whose ``database`` is a JSON string in ``databases`` (case-sensitive)."""
    return records.where(F.coalesce(J.string_at(F.col("v"), "$.database").isin(list(databases)), F.lit(False)))


def _tweet_reject(v: Column) -> Column:
    cats = J.category_array(v, "$.tweet.user.stakeholder_categories")
    return F.when(J.bad_categories(cats), F.lit("bad_category"))


def _influencer_reject(v: Column) -> Column:
    cats = J.category_array(v, "$.user.stakeholder_categories")
    return F.when(~J.is_object(v, "$.user"), F.lit("no_user")).when(J.bad_categories(cats), F.lit("bad_category"))


def _url_reject(v: Column) -> Column:
    return F.when(~J.is_object(v, "$.meta"), F.lit("no_meta"))


def flatten_tweets(records: DataFrame, keep=()) -> DataFrame:
    """Tweet records to ``name, ids, stakeholder_categories, contents, date``."""
    raw, v = F.col("record"), F.col("v")
    return records.where(_tweet_reject(v).isNull()).select(
        *keep,
        J.default_missing(raw, "$.tweet.user.display_name").alias("name"),
        J.prefix_handle(J.text_at(raw, "$.tweet.user.screen_name")).alias("ids"),
        J.join_categories(J.category_array(v, "$.tweet.user.stakeholder_categories")).alias("stakeholder_categories"),
        J.default_missing(raw, "$.tweet.text").alias("contents"),
        J.default_missing(raw, "$.timestamp").alias("date"),
    )


def flatten_influencers(records: DataFrame, keep=()) -> DataFrame:
    """Influencer records to the six-column influencers table."""
    raw, v = F.col("record"), F.col("v")
    return records.where(_influencer_reject(v).isNull()).select(
        *keep,
        D.window_start(F.col("batch_date")).alias("date"),
        J.default_missing(raw, "$.user.display_name").alias("influencer_name"),
        J.default_missing(raw, "$.rank").alias("influencer_rank"),
        J.default_missing(raw, "$.user.influence_score").alias("influence_score"),
        J.default_missing(raw, "$.user.profile_image").alias("profile_image"),
        J.join_categories(J.category_array(v, "$.user.stakeholder_categories")).alias("stakeholder_categories"),
    )


def flatten_urls(records: DataFrame, description_prefix: str = DESCRIPTION_PREFIX, keep=()) -> DataFrame:
    """URL records to ``date, url, resolved_url, title, description``."""
    raw, v = F.col("record"), F.col("v")
    return records.where(_url_reject(v).isNull()).select(
        *keep,
        D.window_start(F.col("batch_date")).alias("date"),
        J.default_missing(raw, "$.url").alias("url"),
        J.default_missing(raw, "$.resolved_url").alias("resolved_url"),
        J.default_missing(raw, "$.meta.title").alias("title"),
        J.prefix_description(J.default_missing(raw, "$.meta.description"), description_prefix).alias("description"),
    )


def strict_violation(feed: str) -> Column:
    """Reason a record fails the strict export of ``feed``, else NULL."""
    v = F.col("v")
    if feed == "influencers":
        return (
            F.when(~J.is_object(v, "$.user"), F.lit("no_user"))
            .when(~J.present(v, "$.user.display_name"), F.lit("no_display_name"))
            .when(~J.present(v, "$.rank"), F.lit("no_rank"))
            .when(~J.present(v, "$.user.influence_score"), F.lit("no_influence_score"))
        )
    if feed == "urls":
        return (
            F.when(~J.present(v, "$.url"), F.lit("no_url"))
            .when(~J.present(v, "$.resolved_url"), F.lit("no_resolved_url"))
            .when(~J.is_object(v, "$.meta"), F.lit("no_meta"))
            .when(~J.present(v, "$.meta.title"), F.lit("no_title"))
            .when(~J.present(v, "$.meta.description"), F.lit("no_description"))
        )
    raise ValueError(feed)


def flatten_influencers_strict(records: DataFrame) -> DataFrame:
    """Four influencer columns; JSON null gives NULL.  Validate first."""
    raw = F.col("record")
    return records.select(
        D.window_start(F.col("batch_date")).alias("date"),
        J.text_at(raw, "$.user.display_name").alias("influencer_name"),
        J.text_at(raw, "$.rank").alias("influencer_rank"),
        J.text_at(raw, "$.user.influence_score").alias("influence_score"),
    )


def flatten_urls_strict(records: DataFrame) -> DataFrame:
    """Five url columns, no prefix; JSON null gives NULL.  Validate first."""
    raw = F.col("record")
    return records.select(
        D.window_start(F.col("batch_date")).alias("date"),
        J.text_at(raw, "$.url").alias("url"),
        J.text_at(raw, "$.resolved_url").alias("resolved_url"),
        J.text_at(raw, "$.meta.title").alias("title"),
        J.text_at(raw, "$.meta.description").alias("description"),
    )
