import datetime as dt
import io
import urllib.error
import urllib.parse

import pytest

from carepulse.sources import crawl as CR

DAYS = [dt.date(2024, 4, 9), dt.date(2024, 4, 10)]


class Answer(io.BytesIO):
    def __init__(self, status, body):
        super().__init__(body.encode())
        self.status = status


def api(folder):
    """An API without a network (its answers are made up): it writes down each request,
    refuses the first for page 1, always refuses page 2 and cannot be reached for page 3."""

    def urlopen(req, timeout):
        url = urllib.parse.urlsplit(req.full_url)
        asked = dict(urllib.parse.parse_qsl(url.query))
        page = int(asked["page"])
        seen = len([p for p in folder.iterdir() if p.name.startswith(f"{page}-")])
        (folder / f"{page}-{seen}").write_text(f"{url.path}?{url.query} {req.get_header('Authorization')}")
        if page == 2 or (page == 1 and not seen):
            raise urllib.error.HTTPError(req.full_url, 429, "slow down", {}, io.BytesIO(b"later"))
        if page == 3:
            raise urllib.error.URLError("no route")
        if page == 4:
            return Answer(204, "")
        return Answer(200, '{"tweets": [{"lang": "é"}], "page": %d}' % page)

    return urlopen


def listed(spark, pages):
    return spark.createDataFrame([(p, "tweets", DAYS[p % 2]) for p in pages], "page_cursor bigint, feed string, batch_date date")


@pytest.mark.parametrize("connections", [1, 5])
def test_pages_are_asked_for_until_usable(spark, tmp_path, connections):
    calls, out = tmp_path / "calls", str(tmp_path / "landed")
    calls.mkdir()
    fetch = CR.http_fetch("http://api.invalid/v1/", "made-up-token", connections=connections, opener=api(calls))
    got = {r.page_cursor: r for r in CR.crawl(listed(spark, range(8)), fetch, out, *DAYS).collect()}
    assert {p: (r.requests, r.http_status, r.usable) for p, r in got.items()} == {
        0: (1, 200, True), 1: (2, 200, True), 2: (3, 429, False), 3: (3, None, False), 4: (3, 204, False),
        5: (1, 200, True), 6: (1, 200, True), 7: (1, 200, True),
    }
    assert got[1].payload == '{"tweets": [{"lang": "é"}], "page": 1}'
    assert got[2].payload == "later" and got[4].payload is None
    assert len(list(calls.iterdir())) == sum(r.requests for r in got.values())
    path, token = (calls / "5-0").read_text().split(" ", 1)
    assert token == "Bearer made-up-token"
    assert urllib.parse.unquote(path) == (
        "/v1/tweets?start=2024-04-10T00:00:00&end=2024-04-10T23:59:59"
        "&databases=hc-0107,hc-0212,hc-0318,hc-0420&language=en&page=5")


def test_rerun_replaces_its_days_only(spark, tmp_path):
    calls, out = tmp_path / "calls", str(tmp_path / "landed")
    calls.mkdir()
    fetch = CR.http_fetch("http://api.invalid", opener=api(calls))
    crawl = lambda pages, *days: sorted(r.page_cursor for r in CR.crawl(listed(spark, pages), fetch, out, *days).collect())
    assert crawl([5, 6, 7], *DAYS) == [5, 6, 7]
    assert crawl([5, 6, 7], *DAYS) == [5, 6, 7]
    assert crawl([6], DAYS[1], DAYS[1]) == []
    assert [r.page_cursor for r in CR.read_landed(spark, out).collect()] == [6]
