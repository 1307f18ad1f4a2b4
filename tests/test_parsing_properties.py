"""Strict text parsing checked against a plain-Python reading of the same rules on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashcast.functions import feed_date, request_date, strict_double, strict_long


def _real_date(y: str, m: str, d: str):
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def python_feed_date(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})\.(\d{1,6})", text, flags=re.ASCII)
    if not m:
        return None
    hour, minute, second = int(m.group(4)), int(m.group(5)), int(m.group(6))
    if hour > 23 or minute > 59 or second > 59:
        return None
    return _real_date(m.group(1), m.group(2), m.group(3))


def python_request_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})([T ](\d{1,2}):(\d{1,2})(:(\d{1,2})(\.\d+)?)?)?", t, flags=re.ASCII)
    if not m:
        return None
    if m.group(4):
        if int(m.group(5)) > 23 or int(m.group(6)) > 59 or (m.group(8) and int(m.group(8)) > 59):
            return None
    return _real_date(m.group(1), m.group(2), m.group(3))


def python_long(text):
    if text is None or not re.fullmatch(r"[+-]?\d+", text, flags=re.ASCII):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def python_double(text):
    if text is None or not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", text, flags=re.ASCII):
        return None
    return float(text)


def _num(lo, hi, width):
    return st.integers(lo, hi).map(lambda v: str(v).zfill(width))


feed_like = st.builds(
    lambda y, mo, d, h, mi, s, frac, sep: f"{y}-{mo}{sep}{d}T{h}:{mi}:{s}.{frac}",
    _num(1990, 2030, 4),
    st.one_of(_num(0, 13, 1), _num(0, 13, 2)),
    st.one_of(_num(0, 32, 1), _num(0, 32, 2)),
    st.one_of(_num(0, 25, 1), _num(0, 25, 2)),
    _num(0, 61, 2),
    _num(0, 62, 2),
    st.text("0123456789", min_size=0, max_size=8),
    st.sampled_from(["-", "-", "/"]),
)
noise = st.text("0123456789-T:. /+x", max_size=28)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(feed_like, noise, st.none()), min_size=30, max_size=80))
def test_feed_date_matches_python(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select("v", feed_date(F.col("v")).alias("d")).collect()
    for r in rows:
        assert r.d == python_feed_date(r.v), r.v


request_like = st.builds(
    lambda pad, y, mo, d, tail: f"{pad}{y}-{mo}-{d}{tail}{pad}",
    st.sampled_from(["", " ", "  "]),
    _num(2020, 2027, 4),
    st.one_of(_num(0, 13, 1), _num(0, 13, 2)),
    st.one_of(_num(0, 32, 1), _num(0, 32, 2)),
    st.sampled_from(["", "T00:00:00", " 10:30", "T23:59:59.5", "T24:00", "T10", "x"]),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(request_like, noise, st.none()), min_size=30, max_size=80))
def test_request_date_matches_python(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select("v", request_date(F.col("v")).alias("d")).collect()
    for r in rows:
        assert r.d == python_request_date(r.v), r.v


numbers = st.one_of(
    st.integers(-(2**65), 2**65).map(str),
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
    st.text("0123456789+-.e x", max_size=12),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(numbers, st.none()), min_size=30, max_size=80))
def test_numbers_match_python(spark, texts):
    rows = (
        spark.createDataFrame([(t,) for t in texts], "v string")
        .select("v", strict_long(F.col("v")).alias("n"), strict_double(F.col("v")).alias("x"))
        .collect()
    )
    for r in rows:
        assert r.n == python_long(r.v), r.v
        assert r.x == python_double(r.v), r.v
