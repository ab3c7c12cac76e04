"""Landed CSV export files held as text in a table (one row per file).

Two patterns that never step back cut each body into records and these into fields,
so parsing runs next to the data, in time linear in the body.  Rules: the first
record is the header; a field that starts with a quote is quoted, with ``""`` for a
quote; inside quotes separators and line breaks are content; any other quote is
content too; outside quotes LF or CRLF ends a record; a leading byte-order mark is
ignored; spaces are kept; an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Expected header of each landed feed.
HEADERS = {
    "tweets": ["name", "IDs", "stakeholder_categories", "Contents", "date"],
    "influencers": ["date", "influencer_name", "influencer_rank", "influence_score", "profile_image", "stakeholder_categories"],
    "urls": ["date", "url", "resolved_url", "title", "description"],
    "urls_strict": ["date", "url", "resolved_url", "title", "description"],
    "influencers_strict": ["date", "influencer_name", "influencer_rank", "influence_score"],
}


# A quoted field up to its closing quote, or to the end of the text if it has none.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+'


def _field(sep: str) -> str:
    return f'(?:{_QUOTED}"?+)?+[^{sep}\\n]*+'


def records(text: Column, sep: str) -> Column:
    """Records as raw text with their line terminator."""
    found = F.regexp_extract_all(text, F.lit(f"{_field(sep)}(?:[{sep}]{_field(sep)})*+(?:\\n|\\z)"), F.lit(0))
    # The end of the text always matches once more, as an empty record.
    return F.slice(found, 1, F.size(found) - 1)


def raw_fields(record: Column, sep: str) -> Column:
    """Fields of one record as written."""
    body = F.regexp_replace(record, "\\r?\\n\\z", "")
    return F.regexp_extract_all(F.concat(F.lit(sep), body), F.lit(f"[{sep}]({_field(sep)})"), F.lit(1))


def field_value(raw: Column) -> Column:
    """A field's text without its quotes; empty as NULL."""
    parts = f'(?s)\\A"({_QUOTED[1:]})"?+(.*+)\\z'
    inner = F.replace(F.regexp_extract(raw, parts, 1), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(raw.startswith('"'), F.concat(inner, F.regexp_extract(raw, parts, 2))).otherwise(raw), F.lit(""))


def parse_files(files: DataFrame, sep: str) -> DataFrame:
    """Adds ``truncated_quote`` (the text ends inside a quoted field), ``ends_break``,
    ``header`` and ``recs`` (record field arrays after the header) to export file rows
    of one separator."""
    return (
        files.withColumn("text", F.regexp_replace("body", "^\ufeff", ""))
        .withColumn("ends_break", F.col("text").endswith("\n"))
        .withColumn("_raw", F.transform(records(F.col("text"), sep), lambda r: raw_fields(r, sep)))
        .withColumn("_last", F.get(F.get("_raw", F.size("_raw") - 1), F.size(F.get("_raw", F.size("_raw") - 1)) - 1))
        .withColumn("truncated_quote", F.coalesce(F.col("_last").rlike(f"\\A{_QUOTED}\\z"), F.lit(False)))
        .withColumn("_recs", F.transform("_raw", lambda r: F.transform(r, field_value)))
        .withColumn("header", F.get("_recs", F.lit(0)))
        .withColumn("recs", F.slice("_recs", 2, 1 << 30))
        .drop("_raw", "_last", "_recs")
    )


def header_matches(header: Column, expected: list) -> Column:
    return F.coalesce(header == F.array(*[F.lit(x) for x in expected]), F.lit(False))


def read_exports(files: DataFrame, feed: str, sep: str) -> tuple[DataFrame, DataFrame]:
    """(records, set_aside) of the landed files of ``feed`` written with ``sep``.

    Records carry ``file_id, record_no`` and the feed's columns in header order
    (missing trailing fields NULL); set-aside files carry a ``reason``.
    """
    expected = HEADERS[feed]
    chosen = parse_files(files.where((F.col("feed") == feed) & (F.col("sep") == sep)), sep)
    reason = F.when(F.col("truncated_quote"), F.lit("ends_in_quotes")).when(
        ~header_matches(F.col("header"), expected), F.lit("bad_header")
    )
    tagged = chosen.withColumn("reason", reason)
    aside = tagged.where(F.col("reason").isNotNull()).select("file_id", "path", "reason")
    good = tagged.where(F.col("reason").isNull()).select("file_id", F.posexplode("recs").alias("i", "f"))
    names = [n.lower() if n in ("IDs", "Contents") else n for n in expected]
    rows = good.select(
        "file_id", (F.col("i") + 1).cast("int").alias("record_no"),
        *[F.get(F.col("f"), k).alias(n) for k, n in enumerate(names)],
    )
    return rows, aside


def validate_exports(files: DataFrame) -> DataFrame:
    """``file_id, status, records`` for every landed file."""
    out = None
    for sep in sorted({"|", ","}):
        p = parse_files(files.where(F.col("sep") == sep), sep)
        expected = F.coalesce(
            F.create_map(*[x for feed, h in HEADERS.items() for x in (F.lit(feed), F.array(*[F.lit(c) for c in h]))])[F.col("feed")],
            F.array(),
        )
        status = (
            F.when(F.col("truncated_quote") | ~F.col("ends_break"), F.lit("truncated"))
            .when(~F.coalesce(F.col("header") == expected, F.lit(False)), F.lit("bad_header"))
            .when(F.size("recs") == 0, F.lit("empty"))
            .otherwise(F.lit("ok"))
        )
        v = p.withColumn("status", status).select(
            "file_id", "status",
            F.when(F.col("status").isin("ok", "empty"), F.size("recs").cast("bigint")).alias("records"),
        )
        out = v if out is None else out.unionByName(v)
    other = files.where(~F.col("sep").isin("|", ",")).select("file_id", F.lit("bad_header").alias("status"), F.lit(None).cast("bigint").alias("records"))
    return out.unionByName(other)


def comma_tweet_rows(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``ids, contents`` of comma-separated tweet exports, fields found by header name.

    Returns (rows, bad_headers): files whose header has no field named exactly
    ``Contents`` are listed in ``bad_headers``; files ending inside quotes give
    no rows.
    """
    p = parse_files(files.where((F.col("feed") == "tweets") & (F.col("sep") == ",")), ",")
    p = p.withColumn("_c", F.array_position(F.col("header"), "Contents")).withColumn(
        "_i", F.array_position(F.col("header"), "IDs")
    )
    bad = p.where(F.coalesce(F.col("_c"), F.lit(0)) == 0).select("file_id", "path")
    good = p.where((F.col("_c") > 0) & ~F.col("truncated_quote"))
    rows = good.select("batch_date", "_c", "_i", F.explode("recs").alias("f")).select(
        "batch_date",
        F.when(F.col("_i") > 0, F.get(F.col("f"), (F.col("_i") - 1).cast("int"))).alias("ids"),
        F.get(F.col("f"), (F.col("_c") - 1).cast("int")).alias("contents"),
    )
    return rows, bad


def reconcile(exported: DataFrame, ingested: DataFrame) -> DataFrame:
    """Rows of two tables that pair off one to one, per ``batch_date``.

    Both have ``batch_date`` and the same further columns, of text; null and empty text are
    alike.  Returns ``batch_date, exported_rows, ingested_rows, matched_rows, missing_rows``
    (ingested only) and ``extra_rows`` (exported only), with repeats.
    """
    names = [c for c in ingested.columns if c != "batch_date"]
    # A digest stands for the row's text, so only a few bytes of each distinct row are shuffled.
    row = F.unhex(F.sha2(F.to_json(F.array(*(F.coalesce(c, F.lit("")) for c in names))), 256)).alias("row")
    side = lambda df, e, i: df.select("batch_date", row, F.lit(e).alias("e"), F.lit(i).alias("i"))
    pairs = side(exported, 1, 0).unionByName(side(ingested, 0, 1)).groupBy("batch_date", "row").agg(F.sum("e").alias("e"), F.sum("i").alias("i"))
    days = pairs.groupBy("batch_date").agg(F.sum("e").alias("exported_rows"), F.sum("i").alias("ingested_rows"), F.sum(F.least("e", "i")).alias("matched_rows"))
    return days.select("*", (F.col("ingested_rows") - F.col("matched_rows")).alias("missing_rows"), (F.col("exported_rows") - F.col("matched_rows")).alias("extra_rows"))
