"""Batch-day helpers.

A batch is one UTC day.  Files of a day are named by the SHA-256 of its window
text ``<day>T00:00:00_<day>T23:59:59``; outputs are labelled by ``yyyyMMdd``.
All helpers take the day as a column or literal and never read the clock.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes the daily files of the two non-tweet feeds carry.
FEED_SUFFIXES = {"tweets": "", "influencers": "_influencers", "urls": "_urls"}


def _day(day) -> Column:
    if isinstance(day, Column):
        return day
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return F.lit(day)


def window_start(day) -> Column:
    """``yyyy-MM-ddT00:00:00`` of the batch day (also the influencer/url row date)."""
    return F.concat(F.date_format(_day(day), "yyyy-MM-dd"), F.lit("T00:00:00"))


def window_end(day) -> Column:
    return F.concat(F.date_format(_day(day), "yyyy-MM-dd"), F.lit("T23:59:59"))


def window_text(day) -> Column:
    return F.concat_ws("_", window_start(day), window_end(day))


def batch_key(day, feed: str = "tweets", strict: bool = False) -> Column:
    """Hex SHA-256 key of a day's file.

    Lenient files append the feed suffix after hashing, strict files hash it.
    """
    suffix = FEED_SUFFIXES[feed]
    if strict:
        return F.sha2(F.concat(window_text(day), F.lit(suffix)), 256)
    return F.concat(F.sha2(window_text(day), 256), F.lit(suffix))


def batch_file_name(day, feed: str = "tweets", strict: bool = False) -> Column:
    return F.concat(batch_key(day, feed, strict), F.lit(".csv"))


def run_date_label(day, model) -> Column:
    """``yyyyMMdd`` followed by the model name (a column or text), labelling a result set."""
    return F.concat(F.date_format(_day(day), "yyyyMMdd"), model if isinstance(model, Column) else F.lit(model))


def day_before(run_date) -> str:
    """The batch day that a run on ``run_date`` processes, as ``yyyy-MM-dd``."""
    return (_dt.date.fromisoformat(str(run_date)) - _dt.timedelta(days=1)).isoformat()


_ISO_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
_SPACE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_FRACTION = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\+00:00$"
_DIGITS = r"^[0-9]+$"


def event_micros(ts: Column) -> Column:
    """Epoch microseconds (UTC) of a tweet timestamp text, else NULL.

    Accepted: ``yyyy-MM-ddTHH:mm:ssZ``, ``yyyy-MM-dd HH:mm:ss`` (UTC),
    ``yyyy-MM-ddTHH:mm:ss.SSS+00:00`` and all digits as epoch milliseconds.
    The zone is explicit in every pattern, so the session time zone plays no part.
    """
    return (
        F.when(ts.rlike(_ISO_Z), F.unix_micros(F.try_to_timestamp(ts, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))))
        .when(ts.rlike(_SPACE), F.unix_micros(F.try_to_timestamp(F.concat(ts, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))))
        .when(ts.rlike(_FRACTION), F.unix_micros(F.try_to_timestamp(ts, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))))
        .when(ts.rlike(_DIGITS), _millis_to_micros(ts))
    )


def _millis_to_micros(ts: Column) -> Column:
    ms = ts.try_cast("bigint")
    return F.when(ms <= F.lit(9223372036854775807 // 1000), ms * 1000)


_MICROS_PER_DAY = 86_400_000_000


def micros_to_date(micros: Column) -> Column:
    """UTC calendar date of epoch microseconds."""
    return F.date_add(F.lit(_dt.date(1970, 1, 1)), F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def day_start_micros(day) -> Column:
    """Epoch microseconds of ``day`` 00:00 UTC."""
    return F.datediff(_day(day), F.lit(_dt.date(1970, 1, 1))).cast("bigint") * F.lit(_MICROS_PER_DAY)


def in_utc_day(micros: Column, day) -> Column:
    """Half-open test ``day 00:00 <= t < day+1 00:00`` on epoch microseconds."""
    start = day_start_micros(day)
    return (micros >= start) & (micros < start + F.lit(_MICROS_PER_DAY))
