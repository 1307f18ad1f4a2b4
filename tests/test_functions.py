import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashcast.functions import (
    feed_date,
    forecast_delta,
    forecast_residual,
    parse_day,
    request_date,
    round_count,
    severity_label,
    strict_double,
    strict_long,
    utc_day,
    zero_if_null,
)
from crashcast.functions.dates import check_range


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-01-01T00:00:00.000", dt.date(2025, 1, 1)),
        ("2025-01-01T23:59:59.123456", dt.date(2025, 1, 1)),
        ("2025-1-2T3:4:5.6", dt.date(2025, 1, 2)),
        (None, None),
        ("2025-01-01", None),
        ("2025-01-01T00:00:00", None),
        ("2025-02-30T00:00:00.000", None),
        ("", None),
        ("2025-01-01T00:00:00.1234567", None),
    ],
)
def test_feed_date(spark, text, expected):
    assert _one(spark, feed_date, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-03-04", dt.date(2025, 3, 4)),
        ("  2025-03-04 ", dt.date(2025, 3, 4)),
        ("2025-3-4", dt.date(2025, 3, 4)),
        ("2025-03-04T10:00:00", dt.date(2025, 3, 4)),
        ("2025-03-04 10:00", dt.date(2025, 3, 4)),
        ("2025/03/04", None),
        ("tomorrow", None),
        ("", None),
        (None, None),
        ("2025-02-30", None),
        ("10:00:00", None),
    ],
)
def test_request_date(spark, text, expected):
    assert _one(spark, request_date, text) == expected


def test_parse_day(spark):
    assert _one(spark, parse_day, "2025-01-09") == dt.date(2025, 1, 9)
    assert _one(spark, parse_day, "2025-13-01") is None


@pytest.mark.parametrize(
    "text, expected", [("12", 12), ("-3", -3), ("+4", 4), ("x123", None), ("123.0", None), ("99999999999999999999", None)]
)
def test_strict_long(spark, text, expected):
    assert _one(spark, strict_long, text) == expected


@pytest.mark.parametrize("text, expected", [("41.5", 41.5), ("-72.9", -72.9), ("0", 0.0), ("1e3", None), ("abc", None)])
def test_strict_double(spark, text, expected):
    assert _one(spark, strict_double, text) == expected


def test_severity_label(spark):
    rows = [(2, 0), (1, 1), (0, 1), (0, 0), (1, None), (None, 1), (None, None)]
    df = spark.createDataFrame(rows, "i long, k long").select(severity_label("i", "k").alias("label"))
    assert [r.label for r in df.collect()] == [
        "Injury",
        "Injury+Death",
        "Death",
        "Unspecified",
        "Unspecified",
        "Unspecified",
        "Unspecified",
    ]


def test_rounding_ties_go_away_from_zero(spark):
    df = spark.createDataFrame([(7.0, 4.5), (1.0, 3.5), (0.0, 0.3), (3.0, 5.5)], "a double, y double")
    out = df.select(round_count("y").alias("r"), forecast_delta("a", "y").alias("d"), forecast_residual("y", "a").alias("x"))
    assert [(r.r, r.d) for r in out.collect()] == [(5, 3), (4, -3), (0, 0), (6, -3)]
    assert [r.x for r in out.collect()] == [-2.5, 2.5, 0.3, 2.5]


def test_zero_if_null(spark):
    df = spark.createDataFrame([(None,), (4,)], "v long").select(zero_if_null("v").alias("z"))
    assert [r.z for r in df.collect()] == [0, 4]


def test_utc_day_ignores_session_zone(spark):
    df = spark.sql("SELECT TIMESTAMP'2025-01-01 23:30:00+00:00' AS ts")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(utc_day("ts").alias("d")).first().d == dt.date(2025, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_inverted_range_is_an_error():
    with pytest.raises(ValueError):
        check_range("2025-02-01", "2025-01-01")


def test_day_conversions(spark):
    from crashcast.functions import format_day, shift_days, to_day, to_midnight

    df = spark.sql("SELECT DATE'2025-03-09' AS d, TIMESTAMP_NTZ'2025-03-09 17:45:00' AS ts")
    row = df.select(
        format_day("d").alias("text"),
        shift_days("d", 1).alias("next"),
        shift_days("d", -6).alias("lagged"),
        shift_days("d", -61).alias("settled"),
        to_day("ts").alias("day"),
        to_midnight("d").alias("midnight"),
    ).first()
    assert row.text == "2025-03-09"
    assert (row.next, row.lagged, row.settled) == (dt.date(2025, 3, 10), dt.date(2025, 3, 3), dt.date(2025, 1, 7))
    assert row.day == dt.date(2025, 3, 9)
    assert row.midnight == dt.datetime(2025, 3, 9, 0, 0)


def test_series_size_and_order(spark):
    from crashcast.operators.aggregates import series_size
    from crashcast.operators.ranking import chronological

    df = spark.createDataFrame([("b", dt.date(2025, 1, 2), 1), ("a", dt.date(2025, 1, 3), 2), ("a", dt.date(2025, 1, 1), 3)],
                               "series string, ds date, y long")
    assert sorted(tuple(r) for r in series_size(df, ["series"]).collect()) == [("a", 2), ("b", 1)]
    assert [r.y for r in chronological(df, ["series"]).collect()] == [3, 2, 1]
    assert [r.y for r in chronological(df).collect()] == [3, 1, 2]
