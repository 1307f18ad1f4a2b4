"""Forecast model: solver optimality, least-squares equivalence, planted signals and keyed fits."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashcast.forecast.config import ForecastConfig
from crashcast.forecast.features import changepoint_dates, fit_plan, future_frame
from crashcast.forecast.fit import fit_forecaster
from crashcast.forecast.score import forecast, forecast_components, predict
from crashcast.forecast.solver import changepoint_positions, fit_arrays, solve_l1_qp

EPOCH = dt.date(1970, 1, 1)
START = dt.date(2022, 1, 1)

OLS = ForecastConfig(
    n_changepoints=0,
    changepoint_prior_scale=None,
    seasonality_prior_scale=None,
    trend_prior_scale=None,
    sigma_prior_scale=None,
    weekly=False,
    yearly=False,
)


def series_rows(name, values, start=START, step=1):
    return [(name, start + dt.timedelta(days=i * step), None if v is None else int(v)) for i, v in enumerate(values)]


def seasonal_values(n=1061, seed=7):
    rng = np.random.default_rng(seed)
    d = np.arange((START - EPOCH).days, (START - EPOCH).days + n)
    level = np.linspace(290, 245, n)
    friday = ((d + 3) % 7) == 4
    return np.round(level + 25 * friday + 15 * np.sin(2 * np.pi * d / 365.25) + rng.normal(0, 25, n))


def test_l1_solver_matches_proximal_gradient():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(120, 20))
    q = x.T @ x + 0.1 * np.eye(20)
    c = x.T @ rng.normal(size=120)
    pen = np.zeros(20, dtype=bool)
    pen[4:15] = True
    lam = 4.0
    got, optimal = solve_l1_qp(q, c, pen, lam)
    assert optimal
    z = np.zeros(20)
    step = 1.0 / np.linalg.eigvalsh(q).max()
    for _ in range(50000):
        z = z - step * (q @ z - c)
        z[pen] = np.sign(z[pen]) * np.maximum(np.abs(z[pen]) - lam * step, 0.0)
    grad = q @ got - c
    assert np.abs(got - z).max() < 1e-6
    assert np.abs(grad[~pen]).max() < 1e-8
    nz = pen & (got != 0)
    assert np.abs(grad[nz] + lam * np.sign(got[nz])).max() < 1e-8
    assert (np.abs(grad[pen & (got == 0)]) <= lam + 1e-8).all()


def test_default_fit_finds_both_seasonalities():
    y = seasonal_values()
    days = np.arange((START - EPOCH).days, (START - EPOCH).days + len(y))
    row = fit_arrays(days, y, ForecastConfig())
    assert row["status"] == "ok"
    assert len(row["changepoints"]) == 25 and len(row["delta"]) == 25
    assert len(row["weekly"]) == 6 and len(row["yearly"]) == 20
    assert 0.05 < row["sigma"] < 0.1


def test_changepoint_positions_rule():
    assert changepoint_positions(1, ForecastConfig()) == []
    assert changepoint_positions(10, ForecastConfig()) == [1, 2, 3, 4, 5, 6, 7]
    pos = changepoint_positions(1061, ForecastConfig())
    assert len(pos) == 25 and pos == sorted(pos) and pos[-1] == 847


def test_fit_without_priors_is_least_squares(spark):
    rng = np.random.default_rng(1)
    values = 50 + 0.3 * np.arange(60) + rng.normal(0, 3, 60)
    df = spark.createDataFrame(series_rows("a", values), "series string, ds date, y long")
    models = fit_forecaster(df, ["series"], OLS)
    scored = predict(models, df.select("series", "ds"), ["series"]).join(df, ["series", "ds"])
    x = F.datediff("ds", F.lit(START)).cast("double")
    fit = df.agg(F.regr_slope(F.col("y").cast("double"), x).alias("b"), F.regr_intercept(F.col("y").cast("double"), x).alias("a")).first()
    for r in scored.collect():
        expected = fit.a + fit.b * (r.ds - START).days
        assert r.yhat == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_planted_slope_change_is_recovered(spark):
    values = [100 + 2 * i if i < 200 else 500 - (i - 200) for i in range(300)]
    df = spark.createDataFrame(series_rows("line", values), "series string, ds date, y long")
    models = fit_forecaster(df, ["series"], ForecastConfig(weekly=False, yearly=False))
    dates = future_frame(df, 2, ["series"]).drop("is_future")
    got = {r.ds: r.yhat for r in predict(models, dates, ["series"]).collect()}
    for i in (10, 150, 250, 299):
        assert got[START + dt.timedelta(days=i)] == pytest.approx(values[i], rel=0.02)
    last = START + dt.timedelta(days=299)
    assert got[last + dt.timedelta(days=1)] - got[last] == pytest.approx(-1.0, abs=0.1)


@pytest.mark.parametrize("level", [0, 7])
def test_constant_series_forecast_is_flat(spark, level):
    df = spark.createDataFrame(series_rows("c", [level] * 40), "series string, ds date, y long")
    models = fit_forecaster(df, ["series"])
    dates = future_frame(df, 1, ["series"]).drop("is_future")
    rows = forecast(models, dates, ["series"]).collect()
    for r in rows:
        assert r.yhat == pytest.approx(level, abs=1e-3)
        assert r.yhat_upper - r.yhat_lower < 1e-3 + 1e-6 * level


def test_seasonality_switches_with_span(spark):
    rows = (
        series_rows("s13", range(14))
        + series_rows("s14", range(15))
        + series_rows("s729", range(730))
        + series_rows("s730", range(731))
        + series_rows("weekly_gap", range(10), step=7)
    )
    df = spark.createDataFrame(rows, "series string, ds date, y long")
    plan = {r.series: (r.weekly_on, r.yearly_on) for r in fit_plan(df, ["series"]).collect()}
    assert plan == {"s13": (False, False), "s14": (True, False), "s729": (True, False), "s730": (True, True),
                    "weekly_gap": (False, False)}
    models = {r.series: (len(r.weekly), len(r.yearly)) for r in fit_forecaster(df, ["series"]).collect()}
    assert models == {"s13": (0, 0), "s14": (6, 0), "s729": (6, 0), "s730": (6, 20), "weekly_gap": (0, 0)}


def test_short_series_fail_alone(spark):
    rows = series_rows("one", [5]) + series_rows("nulls", [None, None]) + series_rows("ok", range(30))
    rows += [("same_day", START, 3), ("same_day", START, 4)]
    df = spark.createDataFrame(rows, "series string, ds date, y long")
    status = {r.series: r.status for r in fit_forecaster(df, ["series"]).collect()}
    assert status == {"one": "too_short", "nulls": "too_short", "ok": "ok", "same_day": "too_short"}


def test_keyed_fit_equals_separate_fits_and_ignores_partitioning(spark):
    a = series_rows("a", seasonal_values(200, 1))
    b = series_rows("b", seasonal_values(300, 2), start=dt.date(2023, 3, 1))
    both = spark.createDataFrame(a + b, "series string, ds date, y long")
    together = {r.series: r for r in fit_forecaster(both.repartition(5), ["series"]).collect()}
    for name, rows in (("a", a), ("b", b)):
        alone = fit_forecaster(spark.createDataFrame(rows, both.schema).coalesce(1), ["series"]).first()
        assert together[name].k == pytest.approx(alone.k, rel=1e-9, abs=1e-12)
        assert together[name].delta == pytest.approx(alone.delta, rel=1e-9, abs=1e-12)
        assert together[name].sigma == pytest.approx(alone.sigma, rel=1e-9)


def test_components_sum_and_coverage(spark):
    values = seasonal_values(800, 5)
    df = spark.createDataFrame(series_rows("s", values), "series string, ds date, y long")
    models = fit_forecaster(df, ["series"])
    parts = forecast_components(models, df.select("series", "ds"), ["series"]).collect()
    for r in parts:
        assert r.trend + r.weekly + r.yearly == pytest.approx(r.yhat, rel=1e-12, abs=1e-9)
    scored = forecast(models, df.select("series", "ds"), ["series"]).join(df, ["series", "ds"])
    inside = scored.select(F.avg(((F.col("yhat_lower") <= F.col("y")) & (F.col("y") <= F.col("yhat_upper"))).cast("double"))).first()[0]
    assert 0.72 < inside < 0.88


def test_forecast_day_follows_last_observed_day(spark):
    rows = series_rows("gappy", range(40), step=2)
    df = spark.createDataFrame(rows, "series string, ds date, y long")
    future = [r.ds for r in future_frame(df, 1, ["series"]).where("is_future").collect()]
    assert future == [START + dt.timedelta(days=79)]
    assert future_frame(df, 0, ["series"]).where("is_future").count() == 0
    assert future_frame(df, 1, ["series"]).where("not is_future").count() == 40


def test_changepoint_dates_match_solver_positions(spark):
    rows = series_rows("a", range(61)) + [("a", START + dt.timedelta(days=3), 1)] + series_rows("tiny", [1, 2])
    df = spark.createDataFrame(rows, "series string, ds date, y long")
    got = {(r.series, r.j): r.changepoint for r in changepoint_dates(df, ["series"]).collect()}
    ordered = sorted(r[1] for r in rows if r[0] == "a")
    positions = changepoint_positions(len(ordered), ForecastConfig())
    assert {("a", j + 1): ordered[p] for j, p in enumerate(positions)} == got
    dates = [got[("a", j)] for j in range(1, len(positions) + 1)]
    assert dates == sorted(dates)
    assert max(dates) <= ordered[math.floor(0.8 * len(ordered)) - 1]


def test_repeated_days_fit_as_separate_rows(spark):
    rng = np.random.default_rng(11)
    base = seasonal_values(120, 4)
    rows = series_rows("r", base)
    rows += [("r", START + dt.timedelta(days=i), int(base[i] + rng.integers(-20, 20))) for i in range(0, 120, 3)]
    rows += [("r", START + dt.timedelta(days=5), None)]
    df = spark.createDataFrame(rows, "series string, ds date, y long")
    spark_fit = fit_forecaster(df.repartition(3), ["series"]).first()
    days = np.array([(r[1] - EPOCH).days for r in rows])
    values = np.array([np.nan if r[2] is None else float(r[2]) for r in rows])
    local = fit_arrays(days, values, ForecastConfig())
    assert spark_fit.n == local["n"] == 160
    assert spark_fit.changepoints == pytest.approx(local["changepoints"])
    assert spark_fit.delta == pytest.approx(local["delta"], abs=1e-9)
    assert spark_fit.sigma == pytest.approx(local["sigma"], rel=1e-9)


def test_fit_input_is_aggregated_before_python(spark):
    df = spark.createDataFrame(series_rows("a", range(30)), "series string, ds date, y long")
    text = fit_forecaster(df, ["series"])._jdf.queryExecution().executedPlan().toString()
    assert text.index("FlatMapGroupsInPandas") < text.index("HashAggregate")


def test_keyed_forecasts_keep_short_series(spark):
    from crashcast.plans.training import keyed_forecasts

    rows = series_rows("one", [5]) + series_rows("nulls", [None, None]) + series_rows("ok", range(30))
    df = spark.createDataFrame(rows, "series string, ds date, y long")
    got = {r.series: r for r in keyed_forecasts(df, ["series"]).collect()}
    assert got["ok"].status == "ok" and got["ok"].ds == START + dt.timedelta(days=30)
    assert got["ok"].yhat == pytest.approx(30.0, abs=0.5)
    assert got["one"].status == "too_short" and got["one"].yhat is None
    assert got["nulls"].status == "too_short" and got["nulls"].yhat is None


def test_requests_scored_with_a_stored_model(spark, scratch):
    from crashcast import schemas
    from crashcast.forecast.score import forecast
    from crashcast.plans.training import score_with_stored_model
    from crashcast.sources.models import save_models

    df = spark.createDataFrame(series_rows("a", seasonal_values(100, 3)) + series_rows("b", range(40)), "series string, ds date, y long")
    models = fit_forecaster(df, ["series"])
    save_models(models, f"{scratch}/models", "2025-01-31")
    at = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    asked = START + dt.timedelta(days=105)
    requests = spark.createDataFrame([(1, at, f" {asked.isoformat()} "), (2, at, "later")], schemas.SCORE_REQUESTS)
    got = {r.request_id: r for r in score_with_stored_model(spark, requests, f"{scratch}/models", "2025-01-31", "a").collect()}
    want = forecast(models, spark.createDataFrame([("a", asked)], "series string, ds date"), ["series"]).first()
    assert got[1].ds == asked and got[1].yhat == pytest.approx(want.yhat, rel=1e-12)
    assert got[1].yhat_upper == pytest.approx(want.yhat_upper, rel=1e-12)
    assert got[2].ds is None and got[2].yhat is None


def test_interval_added_to_scored_rows_matches_one_pass(spark):
    from crashcast.forecast.score import prediction_interval

    df = spark.createDataFrame(series_rows("a", seasonal_values(90, 8)), "series string, ds date, y long")
    models = fit_forecaster(df, ["series"])
    dates = future_frame(df, 10, ["series"]).drop("is_future")
    two_step = {r.ds: r for r in prediction_interval(predict(models, dates, ["series"]), models, ["series"]).collect()}
    one_pass = {r.ds: r for r in forecast(models, dates, ["series"]).collect()}
    assert set(two_step) == set(one_pass)
    for ds, r in one_pass.items():
        assert two_step[ds].yhat_lower == pytest.approx(r.yhat_lower, rel=1e-12)
        assert two_step[ds].yhat_upper == pytest.approx(r.yhat_upper, rel=1e-12)
    late = max(one_pass)
    assert one_pass[late].yhat_upper - one_pass[late].yhat_lower >= one_pass[min(one_pass)].yhat_upper - one_pass[min(one_pass)].yhat_lower


def test_fit_stage_keeps_one_task_per_core(spark):
    df = spark.createDataFrame(series_rows("a", range(30)) + series_rows("b", range(20)), "series string, ds date, y long")
    fitted = fit_forecaster(df, ["series"])
    fitted.count()
    text = fitted._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in text
    slots = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    assert fitted.rdd.getNumPartitions() == slots
