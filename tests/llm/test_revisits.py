import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from viewpulse.llm import revisits as R

SCHEMA = "record_id long, url string, fetched_at timestamp_ntz, status int, headers map<string,string>, body string, resolution int"


def _expected(rows):
    out = {}
    for rid, url, at, status, headers, body, _ in rows:
        if status != 304:
            out[rid] = (None, None, headers, body)
            continue
        earlier = [r for r in rows if r[3] == 200 and url and at and r[1] and r[2] and r[1].lower() == url.lower() and r[2] < at]
        if not earlier:
            out[rid] = ("missing", None, headers, body)
            continue
        best, mine = max(earlier, key=lambda r: (r[2], r[0])), headers or {}
        theirs = best[4] or {}
        agree = next((mine[k] == theirs[k] for k in ("etag", "last-modified") if mine.get(k) and theirs.get(k)), True)
        if agree:
            merged = theirs | {k: v for k, v in mine.items() if k not in R.CONTENT_HEADERS}
            out[rid] = ("completed", best[0], merged, best[5])
        else:
            out[rid] = ("changed", None, headers, body)
    return out


def test_revisits_match_brute_force(spark):
    rng = random.Random(8)
    start, rows = datetime(2026, 3, 1), []
    for i in range(600):
        url = rng.choice(["http://a.test/x", "http://A.test/x", "http://a.test/x", f"http://b.test/{rng.randint(0, 30)}", None])
        at = start + timedelta(hours=6 * rng.randint(0, 40)) if rng.random() > 0.03 else None
        headers = {"content-length": str(i), "date": str(i)} | ({"etag": rng.choice("ab")} if rng.random() > 0.4 else {})
        headers |= {"last-modified": rng.choice("xy")} if rng.random() > 0.5 else {}
        status = rng.choice([200, 304, 304, 404, None])
        rows.append((i, url, at, status, headers if rng.random() > 0.05 else None, f"body {i}" if status == 200 else None, 1))
    captures = spark.createDataFrame(rows, SCHEMA)
    got = R.resolve_revisits(captures, ["body"])
    assert {r.record_id: (r.resolution, r.refers_to, r.headers, r.body) for r in got.collect()} == _expected(rows)
    assert got.count() == len(rows)
    assert R.resolve_revisits(captures.limit(0), ["body"]).count() == 0


def test_canonical_urls(spark):
    cases = {"HTTP://User@Example.ORG:80/A?b#c": "http://example.org/A?b", "https://x.org:443": "https://x.org/",
             "https://x.org:80/": "https://x.org:80/", "http://x.org?q": "http://x.org/?q", "no address": "no address"}
    table = spark.createDataFrame([(u,) for u in cases], "url string")
    got = table.select("url", R.canonical_url(F.col("url")).alias("c")).collect()
    assert {r.url: r.c for r in got} == cases


def test_repeated_rows_do_not_multiply(spark):
    at = datetime(2026, 3, 1)
    rows = [(1, "http://a.test/", at, 200, {"etag": "x"}, "page", 1), (2, "http://a.test/", at + timedelta(hours=1), 304, {}, None, 1)]
    got = R.resolve_revisits(spark.createDataFrame(rows * 3, SCHEMA), ["body"]).collect()
    assert sorted((r.record_id, r.body, r.refers_to) for r in got if r.record_id == 2) == [(2, "page", 1)] * 3 and len(got) == 6
