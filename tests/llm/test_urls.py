"""Captures judged by the list entries of their own time, against a plain loop."""

from __future__ import annotations

import datetime as dt
import random

from paystar.llm import urls


def day(n: int | None) -> dt.datetime | None:
    return None if n is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_matches_a_plain_loop(spark):
    draw = random.Random(2)
    entries = [(draw.choice(["bad.com", "Sub.bad.com ", "ok.org/ads", "evil.net", "com", None, ""]), draw.random() < 0.6,
                day(draw.choice([*range(0, 90, 7), None]))) for _ in range(60)]
    places = ["https://bad.com/x", "http://a.sub.bad.com:80/ads?q", "https://OK.org/Ads/1", "https://ok.org/adsense", "http://evil.net",
              "https://notbad.com/", "http://me@evil.net./x", "mailto:x", None, ""]
    captures = [(i, draw.choice(places), day(draw.choice([*range(100), None]))) for i in range(300)]
    rows = urls.listed_captures(spark.createDataFrame([*captures, captures[0]], "page_id int, url string, fetched_at timestamp"),
                                spark.createDataFrame(entries, "pattern string, listed boolean, since timestamp")).collect()
    assert len(rows) == 300 and {r["page_id"]: r["captures"] for r in rows}[0] == 2
    for r in rows:
        host, _, rest = (r["url"] or "").partition("://")[2].lower().partition("/")
        host = host.split("@")[-1].split(":")[0].rstrip(".")
        names = {host.split(".", i)[-1] for i in range(host.count(".") + 1)} | {f"{host}/{rest.split('/')[0].split('?')[0]}"}
        active = []
        for name in names - {"", "/"}:
            known = [(since, listed) for p, listed, since in entries
                     if since and p and p.strip().lower() == name and r["fetched_at"] and since <= r["fetched_at"]]
            if known and max(known)[1]:
                active.append(name)
        assert (r["blocked"], r["pattern"]) == (bool(active), max(active, key=len, default=None)), r


def test_empty_tables(spark):
    captures = spark.createDataFrame([(1, "https://a.b/", day(1))], "page_id int, url string, fetched_at timestamp")
    entries = spark.createDataFrame([], "pattern string, listed boolean, since timestamp")
    assert [r["blocked"] for r in urls.listed_captures(captures, entries).collect()] == [False]
    assert urls.listed_captures(captures.limit(0), entries).count() == 0
