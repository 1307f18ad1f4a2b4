"""Forecasts that add up, and forecasts that read their history once."""

import datetime as dt
import os

import numpy as np

from crashcast.plans import hierarchy, training


def test_boroughs_add_up_to_the_city(spark, data_root):
    rows = hierarchy.run_coherent_forecasts(spark, os.path.join(data_root, "sf0.01")).collect()
    city = next(r for r in rows if r.level == "city")
    boroughs = [r for r in rows if r.level == "borough"]
    assert len({r.ds for r in rows}) == 1 and None in {r.borough for r in boroughs} and len(boroughs) == 6
    assert abs(sum(r.yhat for r in boroughs) - city.yhat) < 1e-6
    assert abs(sum(r.separate_yhat for r in boroughs) - city.separate_yhat) > 1e-6
    assert all(r.yhat_lower < r.yhat < r.yhat_upper for r in rows)


def test_reconciled_forecasts_are_the_weighted_least_squares_solution(spark):
    # Made-up forecasts of a city and three boroughs, with 80% half widths.
    yhat, half = np.array([100.0, 50.0, 30.0, 26.0]), np.array([5.0, 4.0, 3.0, 1.0])
    day = dt.date(2025, 1, 1)
    rows = [(day, "borough" if i else "city", f"b{i}" if i else None, day, y, y - h, y + h) for i, (y, h) in enumerate(zip(yhat.tolist(), half.tolist()))]
    table = spark.createDataFrame(rows, "cutoff date, level string, borough string, ds date, yhat double, yhat_lower double, yhat_upper double")
    adds = np.vstack([np.ones(3), np.eye(3)])
    inverse = np.diag(1 / half**2)
    covariance = np.linalg.inv(adds.T @ inverse @ adds)
    expected = adds @ covariance @ adds.T @ inverse @ yhat
    widths = np.sqrt(np.diag(adds @ covariance @ adds.T))
    found = sorted(hierarchy.reconcile(table).collect(), key=lambda r: r.borough or "")
    assert np.allclose([r.yhat for r in found], expected)
    assert np.allclose([(r.yhat_upper - r.yhat_lower) / 2 for r in found], widths)


def test_adding_up_does_not_cost_accuracy(spark, data_root):
    rows = {r.level: r for r in hierarchy.run_coherence_gain(spark, os.path.join(data_root, "sf0.1"), "2025-08-22", "2025-09-10").collect()}
    assert rows["city"].forecasts == 20 and rows["borough"].forecasts == 120
    error = lambda name: sum(getattr(r, name) * r.forecasts for r in rows.values())
    assert error("coherent_mae") <= error("separate_mae")


def test_a_single_day_has_no_forecast(spark):
    crashes = spark.createDataFrame([(dt.date(2025, 1, 1), "A")], "crash_date date, borough string")
    assert hierarchy.coherent_forecasts(crashes, "2025-01-05", "2025-01-05").count() == 0
    assert hierarchy.coherent_forecasts(crashes.limit(0), "2025-01-05", "2025-01-05").count() == 0


def test_published_forecast_follows_the_last_settled_day(spark, scratch):
    # A made-up city: rows on a rising line with a gap before the cutoff, and one row that is not settled yet.
    start = dt.date(2025, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(40)]
    rows = [(d,) for i, d in enumerate(days) for _ in range(10 + i)] + [(dt.date(2025, 3, 1),)]
    crashes = spark.createDataFrame(rows, "crash_date date")
    today = days[-1] + dt.timedelta(days=61 + 2)
    found = training.train_and_forecast(crashes, today, f"{scratch}/models", f"{scratch}/published").collect()
    assert [(r.cutoff, r.ds) for r in found] == [(days[-1] + dt.timedelta(days=2), days[-1] + dt.timedelta(days=1))]
    assert abs(found[0].yhat - 50) < 1.5 and found[0].yhat_lower <= found[0].yhat <= found[0].yhat_upper


def test_keyed_forecasts_scan_their_input_once(spark, data_root, capsys):
    for job in (training.run_borough_forecast, training.run_zip_forecast, training.run_series_forecasts):
        job(spark, os.path.join(data_root, "sf0.001")).explain("formatted")
        plan = capsys.readouterr().out
        assert plan.count(") Scan parquet") == 1 and "Join" not in plan
