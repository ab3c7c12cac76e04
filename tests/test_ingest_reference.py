"""The lenient ingest and the schema-drift walk against plain Python over one
day's raw pages (JSON numbers kept as the text they were sent with)."""

import json
from collections import Counter

import pytest

from carepulse.plans import queries as Q
from carepulse.sources import tables as TB

DAY = "2024-04-10"
DBS = {"hc-0107", "hc-0212", "hc-0318", "hc-0420"}


def loads(s):
    return json.loads(s, parse_float=lambda x: ("num", x), parse_int=lambda x: ("num", x))


def text(v):
    """A leaf as the flat files hold it: strings as is, numbers as sent, others as JSON."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, tuple):
        return v[1]
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(untag(v), separators=(",", ":"), ensure_ascii=False)


def untag(v):
    if isinstance(v, tuple):
        return json.loads(v[1])
    if isinstance(v, dict):
        return {k: untag(x) for k, x in v.items()}
    if isinstance(v, list):
        return [untag(x) for x in v]
    return v


def get(d, *path):
    for p in path:
        if not isinstance(d, dict) or d.get(p) is None:
            return None
        d = d[p]
    return d


def cats(user):
    cs = get(user, "stakeholder_categories")
    if not isinstance(cs, list):
        return False, None
    if any(not isinstance(c, dict) or not isinstance(c.get("name"), str) for c in cs):
        return True, None
    return False, (" , ".join(c["name"] for c in cs) if cs else None)


@pytest.fixture(scope="module")
def day_pages(spark, table_dir):
    rows = TB.feed_pages(spark, table_dir).collect()
    latest = {}
    for r in {r.fetch_id: r for r in rows}.values():
        k = r.page_cursor
        if k not in latest or (r.fetched_at, r.fetch_id) > (latest[k].fetched_at, latest[k].fetch_id):
            latest[k] = r
    out = {}
    for r in latest.values():
        if r.http_status != 200 or r.payload is None:
            continue
        try:
            body = loads(r.payload)
        except ValueError:
            continue
        if isinstance(body, dict) and isinstance(body.get(r.feed), list):
            out.setdefault((r.feed, r.batch_date.isoformat()), []).extend(body[r.feed])
    return out


def test_tweets(spark, table_dir, day_pages):
    want = Counter()
    for rec in day_pages.get(("tweets", DAY), []):
        if not isinstance(rec, dict) or rec.get("lang") != "en" or rec.get("database") not in DBS:
            continue
        user = get(rec, "tweet", "user")
        bad, cs = cats(user)
        if bad:
            continue
        sn = text(get(user, "screen_name"))
        want[(text(get(user, "display_name")) or "", "@" + sn if sn is not None else "", cs,
              text(get(rec, "tweet", "text")) or "", text(get(rec, "timestamp")) or "")] += 1
    got = Counter(tuple(r) for r in Q.ingest_tweets_day(spark, table_dir, DAY).collect())
    assert got == want and sum(want.values()) > 0


def test_influencers(spark, table_dir, day_pages):
    want = Counter()
    for rec in day_pages.get(("influencers", DAY), []):
        user = get(rec, "user")
        if not isinstance(user, dict):
            continue
        bad, cs = cats(user)
        if bad:
            continue
        want[(DAY + "T00:00:00", text(get(user, "display_name")) or "", text(get(rec, "rank")) or "",
              text(get(user, "influence_score")) or "", text(get(user, "profile_image")) or "", cs)] += 1
    got = Counter(tuple(r) for r in Q.ingest_influencers_day(spark, table_dir, DAY).collect())
    assert got == want and sum(want.values()) > 0


def test_urls(spark, table_dir, day_pages):
    want = Counter()
    for rec in day_pages.get(("urls", DAY), []):
        meta = get(rec, "meta")
        if not isinstance(meta, dict):
            continue
        want[(DAY + "T00:00:00", text(get(rec, "url")) or "", text(get(rec, "resolved_url")) or "",
              text(get(meta, "title")) or "", "asdffs" + (text(get(meta, "description")) or ""))] += 1
    got = Counter(tuple(r) for r in Q.ingest_urls_day(spark, table_dir, DAY).collect())
    assert got == want and sum(want.values()) > 0


def test_schema_drift(spark, table_dir, day_pages):
    from carepulse.operators.pages import DECLARED_PATHS

    def paths(obj, prefix=""):
        out = set()
        for k, v in obj.items():
            p = k if not prefix else f"{prefix}.{k}"
            out.add(p)
            if isinstance(v, dict):
                out |= paths(v, p)
            elif isinstance(v, list):
                for e in v:
                    if isinstance(e, dict):
                        out |= paths(e, p + "[]")
        return out

    want = Counter()
    for (feed, _), recs in day_pages.items():
        for rec in recs:
            if isinstance(rec, dict):
                for p in paths(rec):
                    if p not in DECLARED_PATHS[feed]:
                        want[(feed, p)] += 1
    got = {(r.feed, r.path): r.records for r in Q.feed_schema_drift(spark, table_dir).collect()}
    assert got == dict(want)


def _ts_micros(t):
    import datetime as dt
    import re

    if t is None:
        return None
    utc = dt.timezone.utc
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", t):
            d = dt.datetime.strptime(t, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=utc)
        elif re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
            d = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S").replace(tzinfo=utc)
        elif re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\+00:00", t):
            d = dt.datetime.strptime(t[:23], "%Y-%m-%dT%H:%M:%S.%f").replace(tzinfo=utc)
        elif re.fullmatch(r"[0-9]+", t):
            return int(t) * 1000 if len(t) < 16 else None
        else:
            return None
    except ValueError:
        return None
    return int(d.timestamp()) * 1_000_000 + d.microsecond


def test_day_window(spark, table_dir, day_pages):
    import datetime as dt

    lo = int(dt.datetime(2024, 4, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    want = Counter()
    for (feed, _), recs in day_pages.items():
        if feed != "tweets":
            continue
        for rec in recs:
            user = get(rec, "tweet", "user")
            bad, cs = cats(user)
            if bad:
                continue
            ts = text(get(rec, "timestamp"))
            m = _ts_micros(ts)
            if m is None or not (lo <= m < lo + 86_400_000_000):
                continue
            sn = text(get(user, "screen_name"))
            want[(text(get(user, "display_name")) or "", "@" + sn if sn is not None else "", cs,
                  text(get(rec, "tweet", "text")) or "", ts)] += 1
    got = Counter(tuple(r) for r in Q.day_window_filter(spark, table_dir, DAY).collect())
    assert got == want and sum(want.values()) > 0


def test_influencer_ranking(spark, table_dir, day_pages):
    import re

    def dec(s):
        return float(s) if re.fullmatch(r"[ \t\n\x0b\f\r]*[+-]?(\d+(\.\d*)?|\.\d+)[ \t\n\x0b\f\r]*", s) else None

    want = Counter()
    for (feed, day), recs in day_pages.items():
        if feed != "influencers":
            continue
        rows = []
        for rec in recs:
            user = get(rec, "user")
            if not isinstance(user, dict) or cats(user)[0]:
                continue
            rank, score = dec(text(get(rec, "rank")) or ""), dec(text(get(user, "influence_score")) or "")
            if rank is not None:
                rows.append((text(get(user, "display_name")) or "", rank, score))
        for name, rank, score in rows:
            pos = 1 + sum(1 for _, r, _ in rows if r < rank)
            if pos <= 20:
                want[(day, pos, name, rank, score)] += 1
    got = Counter((r.batch_date.isoformat(), r.position, r.influencer_name, r.rank, r.score)
                  for r in Q.influencer_daily_ranking(spark, table_dir).collect())
    assert got == want and sum(want.values()) > 0


def test_link_titles(spark, table_dir, day_pages):
    from tests import brute_force as R

    titles = {}
    for (feed, _), recs in day_pages.items():
        if feed != "urls":
            continue
        for rec in recs:
            u, t = get(rec, "url"), get(rec, "meta", "title")
            if isinstance(u, str) and isinstance(t, str):
                titles.setdefault(u, set()).add(t)
    day = "2024-04-30"
    want = Counter()
    for r in TB.tweets_of_days(spark, table_dir, day).collect():
        if r.contents is None:
            continue
        for tok in R.tokens(r.contents.replace('"', "")):
            link = tok[3]
            if link.startswith(("http://", "https://")):
                for t in titles.get(link, ()):
                    want[(r.ids, link, t)] += 1
    got = Counter(tuple(r) for r in Q.tweets_with_link_titles(spark, table_dir, day).collect())
    assert got == want


def test_quarantine(spark, table_dir):
    rows = {(r.fetch_id, r.pos): (r.feed, r.reason) for r in Q.quarantine_malformed_records(spark, table_dir, DAY).collect()}
    pages = [r for r in Q.parse_feed_payloads(spark, table_dir).collect()
             if r.current and r.batch_date.isoformat() == DAY and r.status != "usable"]
    for p in pages:
        assert rows.get((p.fetch_id, None)) == (p.feed, p.status)
    assert all(reason in ("bad_category", "no_user", "no_meta", "http_error", "invalid_json", "no_feed_array")
               for _, reason in rows.values())
