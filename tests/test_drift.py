"""Drift alerts: against the statement, for planted shifts, late rows and restarts."""

import datetime as dt
import os

import pytest

from crashcast.streaming import drift
from crashcast.streaming.ingest import run_until_caught_up
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_alerts_match_statement(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    assert_same(drift.run_forecast_drift_alerts(spark, sf_dir), sf_dir, drift.FORECAST_DRIFT_ALERTS_SQL)


def test_late_rows_correct_alerts_after_a_restart(spark, scratch):
    # Made-up days: 10 collisions are forecast each day with bounds 10 apart; from the fifth day on 20 happen.
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(i)
    forecasts = spark.createDataFrame([(day(i - 1), day(i), 10.0, 5.0, 15.0) for i in range(10)], drift.schemas.PREDICTIONS)
    schema = "collision_id long, crash_date date"

    def arrive(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/rows")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/rows")
        run_until_caught_up([drift.start_drift_alerts(stream, forecasts, f"{scratch}/work", 0.5, 1.2)])
        return sorted(tuple(r) for r in drift.current_alerts(spark, f"{scratch}/work").collect())

    usual = [(i * 100 + n, day(i)) for i in range(10) for n in range(10)]
    assert arrive(usual) == []
    more = [(i * 100 + n, day(i)) for i in range(4, 10) for n in range(10, 20)]
    assert arrive(more) == [(day(6), "above", day(4), 1.5), (day(9), "above", day(7), 1.5)]
    assert arrive(more[:15]) == [(day(6), "above", day(4), 1.5), (day(9), "above", day(7), 1.5)]
    late = [(i * 100 + n, day(i)) for i in (3,) for n in range(20, 40)]
    assert arrive(late) == [(day(3), "above", day(3), 1.5), (day(6), "above", day(4), 1.5), (day(9), "above", day(7), 1.5)]


def test_parameters_must_be_positive(spark):
    with pytest.raises(ValueError):
        drift.drift_alerts(None, None, 0, 1)
