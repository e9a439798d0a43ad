"""Not-modified captures against a plain search for the latest earlier response."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id string, url string, captured_at timestamp_ntz, status int, headers map<string,string>, payload string, page int"
START = datetime(2024, 1, 1)


@pytest.mark.parametrize(
    ("url", "want"),
    [
        ("http://WWW.Example.com:80/a/?b=2&a=1#top", "example.com/a?a=1&b=2"),
        ("https://me@example.com/A//", "example.com/A"),
        ("example.com", "example.com"),
        ("http://example.com:8080/", "example.com:8080"),
        (None, None),
    ],
)
def test_canonical_url(spark, url, want):
    assert spark.createDataFrame([(url,)], "url string").select(canonical_url(F.col("url"))).first()[0] == want


def test_outcomes(spark):
    at = lambda h: START + timedelta(hours=h)
    rows = [
        ("r1", "http://a.com/x", at(0), 200, {"ETag": '"1"', "Content-Length": "5", "Date": "d0"}, "first", 0),
        ("r2", "http://a.com/x", at(50), 200, {"etag": 'W/"2"', "ETAG": "ignored?"}, "second", 0),
        ("r3", "http://a.com/y", at(0), 404, {}, "gone", 0),
        ("n1", "https://www.a.com/x/", at(30), 304, {"ETag": 'W/"1"', "Date": "d1", "Content-Length": "0"}, None, 0),
        ("n2", "http://a.com/x", at(60), 304, {"Etag": '"1"'}, None, 0),
        ("n3", "http://a.com/x", at(0), 304, {}, None, 0),
        ("n4", "http://a.com/y", at(9), 304, None, None, 0),
        ("n5", None, at(9), 304, {}, None, 0),
        ("n6", "http://a.com/x", None, 304, {}, None, 0),
        ("n7", "http://a.com/x", at(90), 304, None, None, 0),
    ]
    got = {r["record_id"]: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: (r["resolution"], r["response_id"], r["payload"]) for k, r in got.items()} == {
        "n1": ("resolved", "r1", "first"), "n2": ("changed", "r2", None), "n3": ("missing", None, None),
        "n4": ("missing", None, None), "n5": ("missing", None, None), "n6": ("missing", None, None),
        "n7": ("resolved", "r2", "second"),
    }
    assert got["n1"]["headers"] == {"etag": 'W/"1"', "date": "d1", "content-length": "5"}
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_responses_that_must_not_complete_a_capture(spark):
    at = lambda h: START + timedelta(hours=h)
    rows = [
        ("r1", None, at(0), 200, {}, "no address", 0),
        ("n1", None, at(1), 304, {}, None, 0),
        ("r2", "http://a.com/x", at(0), 200, {"Last-Modified": "d0"}, "dated", 0),
        ("r2", "http://a.com/x", at(0), 200, {"Last-Modified": "d0"}, "dated", 0),
        ("n2", "http://a.com/x", at(1), 304, {"ETag": '"1"'}, None, 0),
        ("n3", "http://a.com/x", at(1), 304, {"Last-Modified": "d0"}, None, 0),
    ]
    got = sorted(tuple(r)[0:1] + (r["resolution"], r["payload"]) for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("n1", "missing", None), ("n2", "changed", None), ("n3", "resolved", "dated")]


def test_many_captures_of_one_page(spark):
    rng = random.Random(3)
    rows = []
    for k in range(600):
        status, hours = rng.choice([200, 304, 304, 500]), rng.randrange(400)
        url = f"http://a.com/{rng.choice('xxxxy')}"
        rows.append((f"{k:04}", url, START + timedelta(hours=hours), status, {}, f"p{k}" if status == 200 else None, 0))
    want = {}
    for r in rows:
        if r[3] == 304:
            earlier = [(x[2], x[0]) for x in rows if x[3] == 200 and x[1] == r[1] and x[2] < r[2]]
            want[r[0]] = max(earlier)[1] if earlier else None
    assert {r["record_id"]: r["response_id"] for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()} == want
