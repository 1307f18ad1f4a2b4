"""The daily job behind the dashboard: merge the feed, then renew the stored tables that the dashboard shows.

Under one folder lie the merged tables ``crashes`` and ``person``, the
dashboard's ``daily`` figures and map ``points``, and a ``journal``.  Days that
a merge is about to change are noted in the journal first, and noted again once
the dashboard tables show them.  A run that dies in between leaves its days
open, and the next run takes them up.  Dashboard tables have a folder per month,
and only months with open days or new forecasts are worked out again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashcast import schemas
from crashcast.functions.numbers import forecast_delta, round_count, zero_if_null
from crashcast.operators.aggregates import daily_distinct_crashes, daily_series
from crashcast.operators.dedupe import latest_forecast_per_day
from crashcast.plans.ingest import merge_changed_days
from crashcast.plans.reports import located_points
from crashcast.session import stage_table
from crashcast.sources.warehouse import clear_days, overwrite_days, read_or_empty, read_warehouse

JOURNAL = "crash_date DATE, shown BOOLEAN, at TIMESTAMP"
MONTH = T.StructField("month", T.DateType())


def daily_figures(crashes: DataFrame, person: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per day with rows in either table: distinct collisions, people, and the latest forecast with its difference."""
    people = daily_series(person).withColumnRenamed("y", "people")
    forecasts = latest_forecast_per_day(predictions).drop("cutoff")
    days = daily_distinct_crashes(crashes).join(people, "ds", "full").join(forecasts, "ds", "left")
    return days.select(
        F.col("ds").alias("crash_date"),
        "crashes",
        zero_if_null("people").cast("long").alias("people_involved"),
        zero_if_null(round_count("yhat")).cast("long").alias("yhat"),
        zero_if_null("yhat_lower").cast("double").alias("lower_bound"),
        zero_if_null("yhat_upper").cast("double").alias("upper_bound"),
        forecast_delta("crashes", "yhat").alias("delta"),
    )


def _note(spark: SparkSession, days: DataFrame, folder: str, shown: bool) -> None:
    noted = days.select("crash_date", F.lit(shown).alias("shown"), F.current_timestamp().alias("at"))
    noted.where("crash_date IS NOT NULL").write.mode("append").parquet(f"{folder}/journal")


def _open_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days changed since the dashboard tables last showed them."""
    last = read_or_empty(spark, f"{folder}/journal", JOURNAL).groupBy("crash_date").agg(F.max_by("shown", "at").alias("shown"))
    return last.where("NOT shown").select("crash_date")


def _reforecast_days(stored: DataFrame, predictions: DataFrame) -> DataFrame:
    """Stored days whose forecast is no longer the one published."""
    forecast = latest_forecast_per_day(predictions).select(F.col("ds").alias("crash_date"), "yhat", "yhat_lower", "yhat_upper")
    now = forecast.withColumnRenamed("yhat", "_yhat")
    same = (
        F.col("yhat").eqNullSafe(zero_if_null(round_count("_yhat")))
        & F.col("lower_bound").eqNullSafe(zero_if_null("yhat_lower"))
        & F.col("upper_bound").eqNullSafe(zero_if_null("yhat_upper"))
        & F.col("delta").eqNullSafe(forecast_delta("crashes", "_yhat"))
    )
    return stored.join(now, "crash_date", "left").where(~same).select("crash_date")


def refresh_dashboard(spark: SparkSession, pages: DataFrame, predictions: DataFrame, folder: str, quarantine: str) -> DataFrame:
    """Merges the feed into the tables under ``folder``, renews what the dashboard shows and returns its daily figures.

    Refused records are appended under ``quarantine``.  The first run works out
    every month.  A second run over the same feed and forecasts writes nothing.
    """
    for dataset in schemas.DATASET_SCHEMAS:
        note = lambda days: _note(spark, days, folder, shown=False)
        merge_changed_days(spark, pages, dataset, f"{folder}/{dataset}", f"{quarantine}/{dataset}", before_write=note)
    crashes, person = (read_warehouse(spark, f"{folder}/{d}", s) for d, s in schemas.DATASET_SCHEMAS.items())
    daily_schema = T.StructType([*schemas.DASHBOARD_DAILY.fields, MONTH])
    stored = read_or_empty(spark, f"{folder}/daily", daily_schema)
    if stored.isEmpty():
        stale = crashes.select("crash_date").union(person.select("crash_date")).distinct()
    else:
        stale = _open_days(spark, folder).union(_reforecast_days(stored, predictions)).distinct()
    stale = stage_table(spark, stale.where("crash_date IS NOT NULL"), "stale-days")
    month = F.trunc("crash_date", "month")
    months = [r[0] for r in stale.select(month).distinct().collect()]
    if months:
        # A list of months prunes the day folders that are read.
        crashes, person = (t.where(month.isin(months)) for t in (crashes, person))
        points = located_points(crashes, person).withColumn("month", month)
        daily = stage_table(spark, daily_figures(crashes, person, predictions).withColumn("month", month), "daily-figures")
        for name, rows in (("points", stage_table(spark, points, "map-points")), ("daily", daily)):
            filled = {r[0] for r in rows.select("month").distinct().collect()}
            overwrite_days(rows, f"{folder}/{name}", "month")
            clear_days(spark, f"{folder}/{name}", rows.schema, set(months) - filled, "month")
        _note(spark, stale, folder, shown=True)
    return read_or_empty(spark, f"{folder}/daily", daily_schema).select(*schemas.DASHBOARD_DAILY.names)
