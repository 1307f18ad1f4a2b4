"""Training jobs: fit, store, forecast and publish.

The daily job counts settled crash rows per day, fits the citywide series,
stores the model under its cutoff, reloads it and publishes the forecast of
the day after the last observed day.  The same steps run keyed by borough, by
uploaded series, or by cutoff to rebuild a forecast history, as one Spark job
each: one shuffle to daily counts, one to series groups for the solve, and
native expressions for scoring.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.forecast.config import DEFAULT, ForecastConfig
from crashcast.forecast.features import fit_plan, future_frame
from crashcast.forecast.fit import fit_forecaster
from crashcast.forecast.score import forecast, join_on_keys, last_day, next_days, score_joined
from crashcast.functions.dates import as_date, check_range
from crashcast.operators.aggregates import daily_series
from crashcast.operators.filters import settled_cutoff, settled_history
from crashcast.plans.daily import TRAINING_TODAY
from crashcast.session import fresh_path
from crashcast.sources.forecast_files import read_predictions, write_predictions
from crashcast.sources.models import load_models, save_models
from crashcast.sources.tables import read_table

# Name of the single citywide series.
CITYWIDE = "citywide"

# Default cutoffs rebuilt by the forecast history job.
BACKFILL_FIRST_CUTOFF = dt.date(2025, 8, 22)
BACKFILL_LAST_CUTOFF = dt.date(2025, 9, 20)


def citywide_series(crashes: DataFrame, today: dt.date | str) -> DataFrame:
    """Settled crash rows per day as the single series ``citywide``."""
    return daily_series(settled_history(crashes, today)).select(F.lit(CITYWIDE).alias("series"), "ds", "y")


def next_day_forecast(models: DataFrame, keys: Sequence[str], periods: int = 1, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Forecasts of the ``periods`` days after the last day that each usable model was fitted on."""
    return score_joined(next_days(models.where("status = 'ok'"), periods), keys, cfg=cfg)


def train_and_forecast(
    crashes: DataFrame,
    today: dt.date | str,
    model_base: str,
    predictions_base: str,
    cfg: ForecastConfig = DEFAULT,
) -> DataFrame:
    """The daily job: fit settled history, store the model, publish the next day's forecast.

    Returns the published rows read back from the predictions files.
    """
    spark = crashes.sparkSession
    cutoff = settled_cutoff(today)
    series = citywide_series(crashes, today)
    save_models(fit_forecaster(series, ["series"], cfg), model_base, cutoff)
    models = load_models(spark, model_base, cutoff)
    published = next_day_forecast(models, ["series"], 1, cfg).select(
        F.lit(cutoff).alias("cutoff"), "ds", "yhat", "yhat_lower", "yhat_upper"
    )
    write_predictions(published, predictions_base)
    return read_predictions(spark, predictions_base).where(F.col("cutoff") == F.lit(cutoff))


def forecast_backfill(
    crashes: DataFrame,
    first_cutoff: dt.date | str,
    last_cutoff: dt.date | str,
    predictions_base: str,
    cfg: ForecastConfig = DEFAULT,
) -> DataFrame:
    """Reruns the daily job for every cutoff in a range, each on data up to its own cutoff.

    Each day's count is copied once to every cutoff on or after it (a generator,
    not a join), the copies are fitted as one keyed job, and each cutoff's
    forecast is published to its own folder.
    """
    first, last = check_range(first_cutoff, last_cutoff)
    daily = daily_series(crashes.where(F.col("crash_date") <= F.lit(last)))
    per_cutoff = daily.select(
        F.explode(F.sequence(F.greatest(F.col("ds"), F.lit(first)), F.lit(last))).alias("cutoff"), "ds", "y"
    )
    models = fit_forecaster(per_cutoff, ["cutoff"], cfg)
    published = next_day_forecast(models, ["cutoff"], 1, cfg).select(
        "cutoff", "ds", "yhat", "yhat_lower", "yhat_upper"
    )
    write_predictions(published, predictions_base)
    return read_predictions(crashes.sparkSession, predictions_base).where(
        F.col("cutoff").between(F.lit(first), F.lit(last))
    )


def keyed_forecasts(
    series: DataFrame, keys: Sequence[str], periods: int = 1, cfg: ForecastConfig = DEFAULT
) -> DataFrame:
    """Fits every series and forecasts its next days; series that cannot fit keep a status row.

    Columns: keys, ``status``, ``n``, ``ds``, ``yhat``, ``yhat_lower``, ``yhat_upper``.
    """
    keys = list(keys)
    scored = score_joined(next_days(fit_forecaster(series, keys, cfg), periods), keys, ["status", "n"], cfg)
    return scored.select(*keys, "status", "n", "ds", "yhat", "yhat_lower", "yhat_upper")


def in_sample_forecast(series: DataFrame, keys: Sequence[str] = ("series",), cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Every history day plus one future day with estimate, bounds, components and the actual."""
    keys = list(keys)
    models = fit_forecaster(series, keys, cfg)
    dates = future_frame(series, 1, keys)
    scored = forecast(models, dates, keys, cfg, with_components=True)
    actual = series.where(F.col("y").isNotNull()).groupBy(*keys, "ds").agg(F.sum("y").alias("y"))
    return join_on_keys(scored, actual, [*keys, "ds"], "left")


def run_fit_forecaster(spark: SparkSession, base: str) -> DataFrame:
    """One model row per uploaded series."""
    return fit_forecaster(read_table(spark, base, "series_points"), ["series"])


def run_fit_plan(spark: SparkSession, base: str) -> DataFrame:
    """Fit settings of each uploaded series."""
    return fit_plan(read_table(spark, base, "series_points"), ["series"])


def run_train_series_model(
    spark: SparkSession, base: str, model_base: str | None = None, cutoff: dt.date | str = TRAINING_TODAY
) -> DataFrame:
    """Fits and stores one model per uploaded series under ``cutoff``; returns the stored rows."""
    model_base = model_base or fresh_path(spark, "series-models")
    save_models(fit_forecaster(read_table(spark, base, "series_points"), ["series"]), model_base, cutoff)
    return load_models(spark, model_base, cutoff)


def run_series_forecasts(spark: SparkSession, base: str, periods: int = 1) -> DataFrame:
    """Fits and forecasts every uploaded series."""
    return keyed_forecasts(read_table(spark, base, "series_points"), ["series"], periods)


def run_borough_forecast(spark: SparkSession, base: str, today: dt.date | str = TRAINING_TODAY) -> DataFrame:
    """Next-day forecast per borough from settled daily crash rows."""
    crashes = settled_history(read_table(spark, base, "crashes"), today)
    return keyed_forecasts(daily_series(crashes, ["borough"]), ["borough"])


def run_train_and_forecast(
    spark: SparkSession,
    base: str,
    today: dt.date | str = TRAINING_TODAY,
    model_base: str | None = None,
    predictions_base: str | None = None,
) -> DataFrame:
    """The daily training job over the stored crashes table."""
    return train_and_forecast(
        read_table(spark, base, "crashes"),
        as_date(today),
        model_base or fresh_path(spark, "models"),
        predictions_base or fresh_path(spark, "predictions"),
    )


def run_forecast_backfill(
    spark: SparkSession,
    base: str,
    first_cutoff: dt.date | str = BACKFILL_FIRST_CUTOFF,
    last_cutoff: dt.date | str = BACKFILL_LAST_CUTOFF,
    predictions_base: str | None = None,
) -> DataFrame:
    """Rebuilds the published forecasts of a range of cutoffs."""
    return forecast_backfill(
        read_table(spark, base, "crashes"),
        first_cutoff,
        last_cutoff,
        predictions_base or fresh_path(spark, "predictions-history"),
    )


def run_in_sample_forecast(spark: SparkSession, base: str, today: dt.date | str = TRAINING_TODAY) -> DataFrame:
    """In-sample forecast of the settled citywide series."""
    return in_sample_forecast(citywide_series(read_table(spark, base, "crashes"), today), ["series"]).drop("series")


def run_changepoint_dates(spark: SparkSession, base: str) -> DataFrame:
    """Changepoint dates of each uploaded series."""
    from crashcast.forecast.features import changepoint_dates

    return changepoint_dates(read_table(spark, base, "series_points"), ["series"])


def run_future_frame(spark: SparkSession, base: str, periods: int = 1) -> DataFrame:
    """History and next days of each uploaded series."""
    return future_frame(read_table(spark, base, "series_points"), periods, ["series"])


_HIST = "(SELECT * FROM series_points WHERE y IS NOT NULL)"

# Fit settings of each series.
FIT_PLAN_SQL = f"""
WITH days AS (SELECT series, ds, count(*) AS rows, max(abs(y)) AS absmax FROM {_HIST} GROUP BY 1, 2),
gaps AS (SELECT series, ds, rows, absmax, ds - lag(ds) OVER (PARTITION BY series ORDER BY ds) AS gap FROM days),
stats AS (SELECT series, sum(rows)::BIGINT AS n, count(*) AS distinct_days, min(ds) AS start,
                 CAST(max(ds) - min(ds) AS INTEGER) AS span_days, max(absmax)::DOUBLE AS absmax, min(gap) AS min_gap
          FROM gaps GROUP BY 1),
names AS (SELECT DISTINCT series FROM series_points)
SELECT n.series, coalesce(s.n, 0) AS n, coalesce(s.distinct_days, 0) AS distinct_days, s.start, s.span_days,
       CASE WHEN s.absmax = 0 THEN 1.0 ELSE s.absmax END AS y_scale,
       CAST(greatest(0, least(25, floor(0.8 * coalesce(s.n, 0)) - 1)) AS INTEGER) AS n_changepoints,
       coalesce(s.span_days >= 14 AND s.min_gap < 7, false) AS weekly_on,
       coalesce(s.span_days >= 730, false) AS yearly_on,
       CASE WHEN coalesce(s.distinct_days, 0) >= 2 THEN 'ok' ELSE 'too_short' END AS status
FROM names n LEFT JOIN stats s ON n.series IS NOT DISTINCT FROM s.series
"""

# Changepoint dates of each series.
CHANGEPOINT_DATES_SQL = f"""
WITH ranked AS (SELECT series, ds, row_number() OVER (PARTITION BY series ORDER BY ds) - 1 AS pos,
                       count(*) OVER (PARTITION BY series) AS n FROM {_HIST}),
sizes AS (SELECT DISTINCT series, n, CAST(floor(0.8 * n) AS BIGINT) AS h,
                 CAST(greatest(0, least(25, floor(0.8 * n) - 1)) AS BIGINT) AS s FROM ranked),
js AS (SELECT series, h, s, unnest(range(1, s + 1)) AS j FROM sizes WHERE s > 0),
pos AS (SELECT series, j, (j * (h - 1)) // s AS q, (j * (h - 1)) % s AS r, s FROM js)
SELECT p.series, CAST(p.j AS INTEGER) AS j, r.ds AS changepoint
FROM pos p JOIN ranked r ON r.series = p.series
 AND r.pos = p.q + CASE WHEN 2 * p.r > p.s OR (2 * p.r = p.s AND p.q % 2 = 1) THEN 1 ELSE 0 END
"""

# History days and the next day of each series.
FUTURE_FRAME_SQL = f"""
SELECT DISTINCT series, ds, false AS is_future FROM {_HIST}
UNION ALL
SELECT series, CAST(max(ds) + 1 AS DATE) AS ds, true AS is_future FROM {_HIST} GROUP BY series
"""


def run_write_predictions(spark: SparkSession, base: str, predictions_base: str | None = None) -> DataFrame:
    """Publishes the stored forecast runs, one folder per cutoff, and reads all folders back."""
    target = predictions_base or fresh_path(spark, "published-predictions")
    write_predictions(read_table(spark, base, "predictions"), target)
    return read_predictions(spark, target)


# Every stored forecast row, as read back from the published folders.
WRITE_PREDICTIONS_SQL = "SELECT cutoff, ds, yhat, yhat_lower, yhat_upper FROM predictions"


def backtest_accuracy(
    crashes: DataFrame,
    first_cutoff: dt.date | str,
    last_cutoff: dt.date | str,
    horizon_days: int = 1,
    cfg: ForecastConfig = DEFAULT,
) -> DataFrame:
    """Rolling-origin error of refitted forecasts against actual daily crash rows.

    For every cutoff in the range the model is refitted on rows up to that
    cutoff (all cutoffs in one keyed job) and forecasts the next
    ``horizon_days`` days after the last observed day; each forecast day with
    actual rows is scored.  One row per horizon step: the number of scored
    forecasts, mean absolute error, mean error and interval coverage.
    """
    first, last = check_range(first_cutoff, last_cutoff)
    daily = daily_series(crashes.where(F.col("crash_date").isNotNull()))
    per_cutoff = daily.where(F.col("ds") <= F.lit(last)).select(
        F.explode(F.sequence(F.greatest(F.col("ds"), F.lit(first)), F.lit(last))).alias("cutoff"), "ds", "y"
    )
    models = fit_forecaster(per_cutoff, ["cutoff"], cfg)
    ahead = next_days(models.where("status = 'ok'"), horizon_days)
    predicted = score_joined(ahead, ["cutoff"], [F.datediff("ds", last_day()).alias("horizon")], cfg)
    scored = predicted.join(daily.withColumnRenamed("y", "actual"), "ds", "inner")
    err = F.col("yhat") - F.col("actual")
    inside = (F.col("yhat_lower") <= F.col("actual")) & (F.col("actual") <= F.col("yhat_upper"))
    return scored.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.avg(inside.cast("double")).alias("coverage"),
    )


def run_zip_forecast(spark: SparkSession, base: str, today: dt.date | str = TRAINING_TODAY) -> DataFrame:
    """Next-day forecast per zip code from settled daily crash rows: many small series in one job."""
    crashes = settled_history(read_table(spark, base, "crashes"), today)
    return keyed_forecasts(daily_series(crashes, ["zip_code"]), ["zip_code"])


def run_backtest_accuracy(
    spark: SparkSession,
    base: str,
    first_cutoff: dt.date | str = BACKFILL_FIRST_CUTOFF,
    last_cutoff: dt.date | str = BACKFILL_LAST_CUTOFF,
    horizon_days: int = 7,
) -> DataFrame:
    """Rolling-origin accuracy of the citywide forecast over the default cutoffs, one to seven days ahead."""
    return backtest_accuracy(read_table(spark, base, "crashes"), first_cutoff, last_cutoff, horizon_days)


def score_with_stored_model(
    spark: SparkSession,
    requests: DataFrame,
    model_base: str,
    cutoff: dt.date | str,
    series: str,
    cfg: ForecastConfig = DEFAULT,
) -> DataFrame:
    """Scores date requests against the stored model of one series and cutoff.

    The model row is loaded from the model store (one partition) and inlined
    into the scoring expression, so the requests are scored by a projection.
    """
    from crashcast.forecast.score import score_requests, single_model

    models = load_models(spark, model_base, cutoff).where(F.col("series") == F.lit(series))
    return score_requests(requests, single_model(models), cfg)
