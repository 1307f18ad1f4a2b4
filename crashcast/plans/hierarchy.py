"""Forecasts for the city and its boroughs that add up.

Separate models for the city and for each borough never agree exactly.  Here
all are fitted in one keyed job, and their forecasts are then moved by weighted
least squares to the nearest ones that add up: each takes its part of the gap
in proportion to its own variance, so that sure forecasts move least.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashcast.forecast.config import DEFAULT, ForecastConfig
from crashcast.forecast.fit import fit_forecaster
from crashcast.forecast.score import join_on_keys, next_days, score_joined
from crashcast.functions.dates import check_range
from crashcast.operators.aggregates import daily_series
from crashcast.operators.filters import settled_cutoff
from crashcast.plans.daily import TRAINING_TODAY
from crashcast.plans.training import BACKFILL_FIRST_CUTOFF, BACKFILL_LAST_CUTOFF
from crashcast.sources.tables import read_table

CITY, BOROUGH = "city", "borough"
KEYS = ["cutoff", "level", "borough"]


def level_series(crashes: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``(cutoff, level, borough, ds, y)``: daily crash rows of the city and each borough, up to each cutoff.

    Rows without a borough count as a borough of their own, with a NULL name.  A
    borough has a zero on days on which only others have rows, so that boroughs
    add up to the city on every day.
    """
    daily = daily_series(crashes.where(F.col("crash_date") <= F.lit(last)), ["borough"])
    cutoffs = F.explode(F.sequence(F.greatest(F.col("ds"), F.lit(first)), F.lit(last)))
    daily = daily.select(cutoffs.alias("cutoff"), "borough", "ds", "y")
    city = daily.groupBy("cutoff", "ds").agg(F.sum("y").alias("y"))
    boroughs = daily.select("cutoff", "borough").distinct()
    zeros = city.select("cutoff", "ds").join(boroughs, "cutoff").withColumn("y", F.lit(0).cast("long"))
    filled = daily.unionByName(zeros).groupBy("cutoff", "borough", "ds").agg(F.sum("y").alias("y"))
    city = city.select("cutoff", F.lit(CITY).alias("level"), F.lit(None).cast("string").alias("borough"), "ds", "y")
    return city.unionByName(filled.withColumn("level", F.lit(BOROUGH)))


def reconcile(forecasts: DataFrame) -> DataFrame:
    """Moves the forecasts of each (cutoff, ds) so that the boroughs add up to the city.

    Keeps the original estimate as ``separate_yhat``.  Bounds narrow, as every
    forecast gains from the others.
    """
    together = Window.partitionBy("cutoff", "ds")  # the city and its boroughs
    half = (F.col("yhat_upper") - F.col("yhat_lower")) / 2
    weight = F.greatest(half * half, F.lit(1e-12))
    is_city = F.col("level") == CITY
    gap = F.sum(F.when(is_city, F.col("yhat")).otherwise(-F.col("yhat"))).over(together)
    share = F.col("_weight") / F.sum("_weight").over(together)
    moved = forecasts.withColumn("_weight", weight).withColumns({"_gap": gap, "_share": share})
    yhat = F.col("yhat") + F.when(is_city, -F.col("_gap")).otherwise(F.col("_gap")) * F.col("_share")
    half = F.sqrt(F.col("_weight") * (1 - F.col("_share")))
    return moved.select(
        *KEYS, "ds", yhat.alias("yhat"), (yhat - half).alias("yhat_lower"), (yhat + half).alias("yhat_upper"),
        F.col("yhat").alias("separate_yhat"),
    )


def coherent_forecasts(
    crashes: DataFrame, first_cutoff: dt.date | str, last_cutoff: dt.date | str, cfg: ForecastConfig = DEFAULT
) -> DataFrame:
    """Next-day forecasts of the city and every borough for each cutoff, each on rows up to its cutoff.

    The day is the one after the last day with rows.  A cutoff with rows on
    fewer than two days has no forecast.
    """
    first, last = check_range(first_cutoff, last_cutoff)
    models = fit_forecaster(level_series(crashes, first, last), KEYS, cfg)
    return reconcile(score_joined(next_days(models.where("status <> 'too_short'")), KEYS, cfg=cfg))


def coherence_gain(crashes: DataFrame, first_cutoff: dt.date | str, last_cutoff: dt.date | str) -> DataFrame:
    """Mean absolute error per level over a range of cutoffs, of separate forecasts and of those that add up.

    A day without rows of the whole city is not scored; a borough without rows
    on a scored day had zero.
    """
    found = coherent_forecasts(crashes, first_cutoff, last_cutoff)
    daily = daily_series(crashes, ["borough"])
    city = daily.groupBy("ds").agg(F.sum("y").alias("_city"))
    scored = join_on_keys(found.join(city, "ds"), daily, ["ds", "borough"], "left")
    actual = F.when(F.col("level") == CITY, F.col("_city")).otherwise(F.coalesce("y", F.lit(0)))
    return scored.groupBy("level").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(F.abs(F.col("separate_yhat") - actual)).alias("separate_mae"),
        F.avg(F.abs(F.col("yhat") - actual)).alias("coherent_mae"),
    )


def run_coherent_forecasts(spark: SparkSession, base: str, today: dt.date | str = TRAINING_TODAY) -> DataFrame:
    """Next-day forecasts that add up, from settled rows."""
    cutoff = settled_cutoff(today)
    return coherent_forecasts(read_table(spark, base, "crashes"), cutoff, cutoff)


def run_coherence_gain(
    spark: SparkSession, base: str, first_cutoff=BACKFILL_FIRST_CUTOFF, last_cutoff=BACKFILL_LAST_CUTOFF
) -> DataFrame:
    """What adding up does to the error, over the default cutoffs."""
    return coherence_gain(read_table(spark, base, "crashes"), first_cutoff, last_cutoff)
