"""Hand-worked report cases over four days, D1 to D4.

The collisions, people and forecasts below are made up for the test.
"""

import datetime as dt

import pytest

from crashcast.operators.aggregates import daily_distinct_crashes, daily_people_and_crashes, daily_series
from crashcast.plans.reports import (
    actual_vs_forecast,
    crash_points,
    day_scorecard,
    forecast_accuracy,
    residual_report,
    scorecard_all_days,
)

D1, D2, D3, D4 = (dt.date(2025, 1, d) for d in range(1, 5))
CUT = dt.date(2024, 12, 31)


@pytest.fixture(scope="module")
def crashes(spark):
    rows = [
        (1, D1, "0:05", 40.70, -73.90, 2, 0),
        (1, D1, "0:05", 40.70, -73.90, 2, 0),
        (2, D1, "8:30", 40.71, -73.91, 1, 1),
        (3, D1, "9:00", 40.72, None, 0, 1),
        (4, D1, "12:00", 40.73, -73.93, 0, 0),
        (5, D1, "13:00", 40.74, -73.94, 1, None),
        (6, D1, "14:00", 0.0, 0.0, 0, 0),
        (7, D1, "15:00", None, None, 1, 0),
        (8, D2, "7:00", 40.75, -73.95, 0, 0),
        (9, D4, "7:00", 40.76, -73.96, 0, 0),
    ]
    schema = (
        "collision_id long, crash_date date, crash_time string, latitude double, longitude double, "
        "number_of_persons_injured long, number_of_persons_killed long"
    )
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def person(spark):
    rows = [(1, D1), (1, D1), (2, D1), (6, D1), (None, D1), (3, D2), (8, D2), (9, D4)]
    return spark.createDataFrame(rows, "collision_id long, crash_date date")


@pytest.fixture(scope="module")
def predictions(spark):
    rows = [(CUT, D1, 4.5, 2.25, 6.75), (CUT, D2, 3.5, 1.25, 5.75), (CUT, D3, 2.4, 0.5, 4.5)]
    return spark.createDataFrame(rows, "cutoff date, ds date, yhat double, yhat_lower double, yhat_upper double")


def test_daily_counts(crashes, person):
    assert sorted(map(tuple, daily_series(crashes).collect())) == [(D1, 8), (D2, 1), (D4, 1)]
    assert sorted(map(tuple, daily_distinct_crashes(crashes).collect())) == [(D1, 7), (D2, 1), (D4, 1)]
    assert sorted(map(tuple, daily_people_and_crashes(person).collect())) == [(D1, 5, 3), (D2, 2, 2), (D4, 1, 1)]


def test_day_scorecard(crashes, predictions):
    assert [tuple(r) for r in day_scorecard(crashes, predictions, D1).collect()] == [(7, 5, 3)]
    assert [tuple(r) for r in day_scorecard(crashes, predictions, D2).collect()] == [(1, 4, -3)]
    assert [tuple(r) for r in day_scorecard(crashes, predictions, D3).collect()] == [(None, 2, None)]
    assert day_scorecard(crashes, predictions, D4).collect() == []


def test_scorecard_all_days(crashes, predictions):
    got = sorted(tuple(r) for r in scorecard_all_days(crashes, predictions).collect())
    assert got == [(CUT, D1, 7, 5, 3), (CUT, D2, 1, 4, -3), (CUT, D3, None, 2, None)]


def test_actual_vs_forecast(person, predictions):
    got = [tuple(r) for r in actual_vs_forecast(person, predictions, D1, D4).collect()]
    assert got == [(D1, 5, 3, 5, 2.25, 6.75), (D2, 2, 2, 4, 1.25, 5.75), (D4, 1, 1, 0, 0.0, 0.0)]


def test_actual_vs_forecast_rejects_inverted_range(person, predictions):
    with pytest.raises(ValueError):
        actual_vs_forecast(person, predictions, D4, D1)


def test_actual_vs_forecast_fans_out_repeated_forecast_days(spark, person, predictions):
    again = spark.createDataFrame([(D1, D1, 9.0, 8.0, 10.0)], predictions.schema)
    got = actual_vs_forecast(person, predictions.unionByName(again), D1, D1).collect()
    assert sorted(r.yhat for r in got) == [5, 9]


def test_crash_points(crashes, person):
    got = sorted((r.collision_id, r.people_involved, r.person_injury) for r in crash_points(crashes, person, D1).collect())
    assert got == [
        (1, 2, "Injury"),
        (1, 2, "Injury"),
        (2, 1, "Injury+Death"),
        (3, 0, "Death"),
        (4, 0, "Unspecified"),
        (5, 0, "Unspecified"),
    ]


def test_residual_report(crashes, predictions):
    got = sorted((r.ds, r.diff) for r in residual_report(predictions, crashes).collect())
    assert got == [(D1, -3.5), (D2, 2.5)]
    assert [r.ds for r in residual_report(predictions, crashes, last_n=1).collect()] == [D2]


def test_forecast_accuracy(crashes, predictions):
    row = forecast_accuracy(predictions, crashes).first()
    assert row.month == dt.date(2025, 1, 1)
    assert row.days == 2
    assert row.mae == pytest.approx(3.0)
    assert row.bias == pytest.approx(-0.5)
    assert row.coverage == pytest.approx(0.0)


def test_dashboard_defaults_to_the_settled_day(crashes, person, predictions):
    from crashcast.plans.reports import dashboard

    frames = dashboard(crashes, person, predictions, today=D2 + dt.timedelta(days=61), start=D1)
    assert [tuple(r) for r in frames["scorecard"].collect()] == [(1, 4, -3)]
    assert [r.crash_date for r in frames["series"].collect()] == [D1, D2]
    assert [r.collision_id for r in frames["map"].collect()] == [8]
    with pytest.raises(ValueError):
        dashboard(crashes, person, predictions, today=D1, start=D4)
