"""Held-out accuracy of the forecast on the stored collision series, and approximate counts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crashcast.forecast.features import future_frame
from crashcast.forecast.fit import fit_forecaster
from crashcast.forecast.score import forecast
from crashcast.operators.aggregates import (
    approx_daily_distinct_crashes,
    approx_people_and_crashes,
    daily_distinct_crashes,
    daily_people_and_crashes,
    daily_series,
)
from crashcast.plans.training import backtest_accuracy
from crashcast.sources.tables import read_table

CUTOFF = dt.date(2025, 6, 30)
HELD_OUT_DAYS = 56


def test_forecast_beats_trailing_mean_on_held_out_days(spark, data_root):
    crashes = read_table(spark, os.path.join(data_root, "sf0.1"), "crashes")
    daily = daily_series(crashes).withColumn("series", F.lit("citywide"))
    train = daily.where(F.col("ds") <= F.lit(CUTOFF))
    test = daily.where(F.col("ds").between(F.lit(CUTOFF + dt.timedelta(days=1)), F.lit(CUTOFF + dt.timedelta(days=HELD_OUT_DAYS))))
    dates = future_frame(train, HELD_OUT_DAYS, ["series"], include_history=False).drop("is_future")
    scored = forecast(fit_forecaster(train, ["series"]), dates, ["series"]).join(test, ["series", "ds"])
    model = scored.agg(
        F.avg(F.abs(F.col("yhat") - F.col("y"))).alias("mae"),
        F.avg(((F.col("yhat_lower") <= F.col("y")) & (F.col("y") <= F.col("yhat_upper"))).cast("double")).alias("coverage"),
        F.count(F.lit(1)).alias("days"),
    ).first()
    level = train.where(F.col("ds") > F.lit(CUTOFF - dt.timedelta(days=28))).agg(F.avg("y")).first()[0]
    baseline = test.agg(F.avg(F.abs(F.col("y") - F.lit(level)))).first()[0]
    assert model.days == HELD_OUT_DAYS
    assert model.mae <= 1.05 * baseline
    assert 0.65 <= model.coverage <= 0.97


def test_backtest_reports_each_horizon(spark, data_root):
    crashes = read_table(spark, os.path.join(data_root, "sf0.01"), "crashes")
    rows = backtest_accuracy(crashes, "2025-08-01", "2025-08-10", horizon_days=3).orderBy("horizon").collect()
    assert [r.horizon for r in rows] == [1, 2, 3]
    assert all(r.forecasts == 10 and r.mae >= 0 and 0 <= r.coverage <= 1 for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_counts_within_five_percent(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    crashes = read_table(spark, base, "crashes")
    person = read_table(spark, base, "person")
    approx = approx_daily_distinct_crashes(crashes).join(daily_distinct_crashes(crashes).withColumnRenamed("crashes", "exact"), "ds", "full")
    assert approx.where(F.col("crashes").isNull() | F.col("exact").isNull()).count() == 0
    assert approx.where(F.abs(F.col("crashes") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    both = approx_people_and_crashes(person).join(
        daily_people_and_crashes(person).select("ds", F.col("people").alias("p"), F.col("crashes").alias("exact")), "ds", "full"
    )
    assert both.where(F.col("people") != F.col("p")).count() == 0
    assert both.where(F.abs(F.col("crashes") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    doubled = approx_daily_distinct_crashes(crashes.unionByName(crashes)).join(approx_daily_distinct_crashes(crashes).withColumnRenamed("crashes", "once"), "ds")
    assert doubled.where(F.col("crashes") != F.col("once")).count() == 0
