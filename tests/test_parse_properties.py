"""Strict parsers against a plain-Python reading of the same rules, on generated text."""

from __future__ import annotations

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyhouse.functions.parse import parse_double, parse_long, parse_timestamp

INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
TS_RE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}))?")


def expected_long(text):
    t = None if text is None else text.strip(" ")
    if not t or not INT_RE.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def expected_double(text):
    t = None if text is None else text.strip(" ")
    if not t or not DEC_RE.fullmatch(t):
        return None
    return float(t)


def expected_timestamp(text):
    t = None if text is None else text.strip(" ")
    m = TS_RE.fullmatch(t) if t else None
    if not m:
        return None
    parts = [int(p) if p else 0 for p in m.groups()]
    try:
        return datetime.datetime(*parts)
    except ValueError:
        return None


number_like = st.one_of(
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.from_regex(r"[ ]{0,2}[+-]?[0-9]{0,4}[.,]?[0-9]{0,3}([eE][+-]?[0-9]{1,2})?[ ]{0,2}", fullmatch=True),
    st.sampled_from(["", " ", "N/A", "NaN", "--", "$12.50", "12,5", "#7", "1e2", ".5", "5.", "+-1"]),
    st.none(),
)
time_like = st.one_of(
    st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?", fullmatch=True),
    st.sampled_from(["2024-02-30 10:00:00", "11/07/2024 0:00", "2024-02-29", " 2023-01-01 00:00:00 ",
                     "0000-01-01", "0000-06-15 10:00:00", "2024-01-01 24:00:00", "2024-01-01 10:00:60"]),
    st.none(),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(numbers=st.lists(number_like, min_size=1, max_size=200), times=st.lists(time_like, min_size=1, max_size=200))
def test_parsers_follow_the_rules(spark, numbers, times):
    df = spark.createDataFrame([(n,) for n in numbers], "t string")
    got = df.select("t", parse_long("t").alias("l"), parse_double("t").alias("d")).collect()
    for row in got:
        assert row["l"] == expected_long(row["t"]), row
        want = expected_double(row["t"])
        assert (row["d"] is None and want is None) or row["d"] == want, row
    tf = spark.createDataFrame([(t,) for t in times], "t string")
    for row in tf.select("t", parse_timestamp("t").alias("ts")).collect():
        assert row["ts"] == expected_timestamp(row["t"]), row
