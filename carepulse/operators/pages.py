"""Raw feed pages: re-deliveries, versions, status and records.

A fetch may be re-delivered (same ``fetch_id``, identical row) and a page may
be re-fetched later (same ``page_cursor``, new ``fetch_id``); the latest
``fetched_at`` (then the larger ``fetch_id``) is the current version.  Both
rules are windows over one shuffle by ``page_cursor``: the de-duplication window
is partitioned by ``(page_cursor, fetch_id)``, which the same hash partitioning
already satisfies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import json as J
from carepulse.session import work_root

PAGE_COLUMNS = ["fetch_id", "feed", "batch_date", "page_cursor", "fetched_at", "http_status", "payload"]
STATUSES = ["usable", "http_error", "invalid_json", "no_feed_array"]


def dedupe_redelivered(pages: DataFrame) -> DataFrame:
    """One row per ``fetch_id`` (re-delivered copies are identical rows)."""
    w = Window.partitionBy("page_cursor", "fetch_id").orderBy("fetched_at")
    return (
        pages.withColumn("_copy", F.row_number().over(w))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def mark_current(pages: DataFrame) -> DataFrame:
    """Adds ``current``: the latest version of its ``page_cursor``."""
    w = Window.partitionBy("page_cursor").orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    return pages.withColumn("current", F.dense_rank().over(w) == 1)


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per ``page_cursor``: its current version, whatever its status."""
    w = Window.partitionBy("page_cursor").orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    return (
        pages.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("page_cursor", "fetch_id", "feed", "batch_date", "fetched_at", "http_status", "payload")
    )


def feed_array(v, feed):
    """The page's record array for its feed, as ``array<variant>``."""
    return (
        F.when(feed == "tweets", F.try_variant_get(v, "$.tweets", "array<variant>"))
        .when(feed == "influencers", F.try_variant_get(v, "$.influencers", "array<variant>"))
        .when(feed == "urls", F.try_variant_get(v, "$.urls", "array<variant>"))
    )


def classify(pages: DataFrame) -> DataFrame:
    """Adds ``status`` and ``n_records`` to page rows (payload kept)."""
    # In a list with an end mark, text after the object leaves no list of two.
    both = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(', "end of page"]')))
    whole = F.coalesce(F.try_variant_get(both, "$[1]", "string") == "end of page", F.lit(False))
    v = F.when(whole, F.variant_get(both, "$[0]", "variant"))
    arr = feed_array(v, F.col("feed"))
    ok_object = J.is_object(v)
    status = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("http_status").isNull(), F.lit("http_error"))
        .when(~ok_object, F.lit("invalid_json"))
        .when(arr.isNull(), F.lit("no_feed_array"))
        .otherwise(F.lit("usable"))
    )
    return (
        pages.withColumn("_v", v)
        .withColumn("status", status.cast("string"))
        .withColumn("n_records", F.when(F.col("status") == "usable", F.size(feed_array(F.col("_v"), F.col("feed"))).cast("bigint")))
        .drop("_v")
    )


def parse_feed_payloads(pages: DataFrame) -> DataFrame:
    """One row per distinct fetch: status, record count and whether it is current."""
    return (
        mark_current(classify(dedupe_redelivered(pages)))
        .select("fetch_id", "feed", "batch_date", "page_cursor", "status", "n_records", "current")
    )


def current_pages(pages: DataFrame, feed: str | None = None, first_day=None, last_day=None) -> DataFrame:
    """Distinct fetches with ``status``, ``n_records`` and ``current`` (payload kept),
    optionally only of ``feed`` and an inclusive batch-day range.

    Versions are judged among all rows sharing a ``page_cursor``.  With a
    filter, the chosen pages are read with pushed-down filters and their
    latest versions come from a narrow (cursor, time, id) projection of all
    pages, semi-joined to the chosen cursors, so the payloads of other days are
    never read.
    """
    sel = pages
    if feed is not None:
        sel = sel.where(F.col("feed") == feed)
    if first_day is not None:
        last_day = last_day or first_day
        sel = sel.where(F.col("batch_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    if sel is pages:
        return mark_current(classify(dedupe_redelivered(pages)))
    latest = (
        pages.select("page_cursor", "fetched_at", "fetch_id")
        .join(sel.select("page_cursor").distinct(), "page_cursor", "left_semi")
        .groupBy("page_cursor")
        .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_top"))
    )
    return (
        classify(dedupe_redelivered(sel))
        .join(latest, "page_cursor")
        .withColumn(
            "current",
            (F.col("fetched_at") == F.col("_top.fetched_at")) & (F.col("fetch_id") == F.col("_top.fetch_id")),
        )
        .drop("_top")
    )


def usable_current(pages: DataFrame, feed: str | None = None, first_day=None, last_day=None) -> DataFrame:
    """The current usable pages (payload kept)."""
    return current_pages(pages, feed, first_day, last_day).where((F.col("status") == "usable") & F.col("current"))


def explode_records(pages: DataFrame) -> DataFrame:
    """One row per element of each page's feed array.

    ``record`` is the element's raw JSON text (``'null'`` for a JSON null) and
    ``v`` its VARIANT value.  Output keeps ``fetch_id, feed, batch_date, pos``.
    """
    parsed = F.from_json("payload", J.FEED_ARRAY_SCHEMA)
    arr = (
        F.when(F.col("feed") == "tweets", parsed["tweets"])
        .when(F.col("feed") == "influencers", parsed["influencers"])
        .when(F.col("feed") == "urls", parsed["urls"])
    )
    # The reader drops the quotes of elements that are strings; their values tell which are.
    # Both arrays are built once per page, whatever its number of records.
    values = F.coalesce(feed_array(F.try_parse_json("payload"), F.col("feed")), F.array().cast("array<variant>"))
    elements = F.zip_with(arr, values, lambda raw, v: F.when(J.is_string(v), F.to_json(v)).otherwise(raw))
    return (
        pages.select("fetch_id", "feed", "batch_date", F.posexplode(elements).alias("pos", "raw"))
        .select(
            "fetch_id", "feed", "batch_date", F.col("pos").cast("int").alias("pos"),
            F.coalesce(F.col("raw"), F.lit("null")).alias("record"),
        )
        .withColumn("v", F.try_parse_json("record"))
    )


def validate_feed_pages(pages: DataFrame) -> DataFrame:
    """Per (batch_date, feed): current pages by status, re-deliveries, re-fetches, records."""
    copies = pages.groupBy("batch_date", "feed", "fetch_id").agg(F.count(F.lit(1)).alias("copies"))
    redelivered = copies.where(F.col("copies") > 1).groupBy("batch_date", "feed").agg(F.count(F.lit(1)).alias("redelivered"))
    refetched = (
        pages.groupBy("batch_date", "feed", "page_cursor")
        .agg(F.countDistinct("fetch_id").alias("versions"))
        .where(F.col("versions") > 1)
        .groupBy("batch_date", "feed")
        .agg(F.count(F.lit(1)).alias("refetched"))
    )
    cur = current_pages(pages).where(F.col("current"))
    counts = cur.groupBy("batch_date", "feed").agg(
        F.count(F.lit(1)).alias("pages"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in STATUSES],
        F.coalesce(F.sum(F.when(F.col("status") == "usable", F.col("n_records"))), F.lit(0)).cast("bigint").alias("records"),
    )
    keys = pages.select("batch_date", "feed").distinct()
    out = (
        keys.join(counts, ["batch_date", "feed"], "left")
        .join(redelivered, ["batch_date", "feed"], "left")
        .join(refetched, ["batch_date", "feed"], "left")
    )
    cols = ["pages", *STATUSES, "redelivered", "refetched", "records"]
    return out.select("batch_date", "feed", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


DECLARED_PATHS = {
    "tweets": [
        "timestamp", "lang", "database", "tweet", "tweet.text", "tweet.user",
        "tweet.user.display_name", "tweet.user.screen_name",
        "tweet.user.stakeholder_categories", "tweet.user.stakeholder_categories[].name",
    ],
    "influencers": [
        "rank", "user", "user.display_name", "user.influence_score", "user.profile_image",
        "user.stakeholder_categories", "user.stakeholder_categories[].name",
    ],
    "urls": ["url", "resolved_url", "meta", "meta.title", "meta.description"],
}


def _children(level: DataFrame) -> DataFrame:
    """Keys of the object nodes of ``level`` as (feed, fetch_id, pos, path, value)."""
    spark = level.sparkSession
    return spark.sql(
        """
        SELECT l.feed, l.fetch_id, l.pos,
               CASE WHEN l.prefix = '' THEN e.key ELSE concat(l.prefix, '.', e.key) END AS path,
               e.value
        FROM {level} AS l, LATERAL variant_explode(l.node) AS e
        WHERE schema_of_variant(l.node) LIKE 'OBJECT%'
        """,
        level=level,
    )


def _array_objects(kids: DataFrame) -> DataFrame:
    """Object elements of array-valued keys, under ``path + '[]'``."""
    spark = kids.sparkSession
    return spark.sql(
        """
        SELECT k.feed, k.fetch_id, k.pos, concat(k.path, '[]') AS prefix, e.value AS node
        FROM {kids} AS k, LATERAL variant_explode(k.value) AS e
        WHERE schema_of_variant(k.value) LIKE 'ARRAY%'
          AND schema_of_variant(e.value) LIKE 'OBJECT%'
        """,
        kids=kids,
    )


def feed_schema_drift(records: DataFrame) -> DataFrame:
    """Undeclared key paths per feed and the number of records holding each.

    ``records`` is the output of :func:`explode_records`.  Objects are walked
    one nesting level per step with ``variant_explode``; a key holding an
    array of objects continues into its elements with ``[]`` added.  Each level
    is checkpointed, so deeper levels never recompute the ones above; the walk
    stops at the first empty level.
    """
    work_root(records.sparkSession)
    level = records.select("feed", "fetch_id", "pos", F.lit("").alias("prefix"), F.col("v").alias("node"))
    found = []
    while True:
        kids = _children(level).checkpoint()
        found.append(kids.select("feed", "fetch_id", "pos", "path"))
        level = kids.where(J.is_object(F.col("value"))).select(
            "feed", "fetch_id", "pos", F.col("path").alias("prefix"), F.col("value").alias("node")
        ).unionByName(_array_objects(kids))
        if level.isEmpty():
            break
    paths = found[0]
    for f in found[1:]:
        paths = paths.unionByName(f)
    declared = paths.sparkSession.createDataFrame(
        [(feed, p) for feed, ps in DECLARED_PATHS.items() for p in ps], "feed string, path string"
    )
    return (
        paths.join(F.broadcast(declared), ["feed", "path"], "left_anti")
        .groupBy("feed", "path")
        .agg(F.countDistinct("fetch_id", "pos").alias("records"))
    )
