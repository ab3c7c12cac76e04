"""A Spark data source for the feed API: one input partition per feed and day.

``spark.read.format("carepulse_feed")`` fetches the responses of the chosen
feeds and UTC days in parallel, one task per (feed, day), and yields raw
pages -- ``feed, batch_date, page, fetched_at, http_status, payload`` -- ready
for :mod:`carepulse.operators.pages`.  Two transports:

* ``files`` (default) reads responses already landed as
  ``<root>/<feed>/<yyyy-MM-dd>/<page>.json``;
* ``http`` asks ``url`` for ``feed`` over the day window
  (``<day>T00:00:00`` to ``<day>T23:59:59``) with the ``databases`` and
  ``language`` filters, passing ``token`` as a bearer credential when given.

Options: ``feeds`` (comma list), ``first_day`` and ``last_day`` (inclusive),
``transport``, ``root`` or ``url``, ``databases``, ``language``, ``token``.
"""

from __future__ import annotations

import datetime as dt
import http.client
import os
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "feed string, batch_date date, page int, fetched_at timestamp_ntz, http_status int, payload string"


class FeedDayPartition(InputPartition):
    def __init__(self, feed: str, day: str):
        super().__init__((feed, day))
        self.feed = feed
        self.day = day


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        o = self.options
        first = dt.date.fromisoformat(o["first_day"])
        last = dt.date.fromisoformat(o.get("last_day", o["first_day"]))
        days = [(first + dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]
        feeds = [f.strip() for f in o.get("feeds", "tweets,influencers,urls").split(",") if f.strip()]
        return [FeedDayPartition(f, d) for f in feeds for d in days]

    def read(self, partition: FeedDayPartition):
        day = dt.date.fromisoformat(partition.day)
        if self.options.get("transport", "files") == "http":
            yield from _http_pages(self.options, partition.feed, day)
        else:
            yield from _file_pages(self.options["root"], partition.feed, day)


class FeedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "carepulse_feed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return FeedReader(dict(self.options))


def register(spark) -> None:
    """Make ``format("carepulse_feed")`` available in ``spark``."""
    spark.dataSource.register(FeedSource)


def _file_pages(root: str, feed: str, day: dt.date):
    folder = os.path.join(root, feed, day.isoformat())
    if not os.path.isdir(folder):
        return
    for name in sorted(os.listdir(folder)):
        if not name.endswith(".json"):
            continue
        path = os.path.join(folder, name)
        with open(path, encoding="utf-8") as fh:
            body = fh.read()
        stamp = dt.datetime.fromtimestamp(os.path.getmtime(path), dt.timezone.utc).replace(tzinfo=None)
        yield (feed, day, int(name[:-5]) if name[:-5].isdigit() else 0, stamp, 200, body)


def ask(url: str, feed: str, params: dict, token: str | None = None, timeout: float = 60,
        opener=urllib.request.urlopen) -> tuple[int | None, str | None]:
    """Status and body of one request to the API; a failed connection has neither."""
    req = urllib.request.Request(f"{url.rstrip('/')}/{feed}?{urllib.parse.urlencode(params)}")
    if token:
        req.add_header("Authorization", f"Bearer {token}")
    try:
        with opener(req, timeout=timeout) as resp:
            status, body = resp.status, resp.read()
    except urllib.error.HTTPError as err:
        status, body = err.code, err.read()
    except (OSError, http.client.HTTPException):
        return None, None
    return status, None if status == 204 else body.decode("utf-8", "replace")


def _http_pages(o: dict, feed: str, day: dt.date):
    params = {
        "start": f"{day.isoformat()}T00:00:00",
        "end": f"{day.isoformat()}T23:59:59",
        "databases": o.get("databases", ""),
        "language": o.get("language", "en"),
    }
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    status, body = ask(o["url"], feed, params, o.get("token"), float(o.get("timeout", "60")))
    yield (feed, day, 0, stamp, status, body)
