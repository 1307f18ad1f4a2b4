"""What recent numbers will be worth once late records and past errors are taken into account."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashcast.functions.dates import as_date
from crashcast.operators.aggregates import daily_series
from crashcast.operators.dedupe import latest_forecast_per_day
from crashcast.plans.ingest import delivered_ids
from crashcast.sources.feed import fetch_outcomes
from crashcast.sources.tables import read_feed_pages, read_table

DAY_KEYS = ["dataset", "request_day"]
#: Default day on which recent counts are looked at.
AS_OF = dt.date(2025, 12, 20)


def estimate_final_counts(pages: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per dataset and day: distinct records delivered by ``as_of``, and how many there will be in the end.

    From the days so far follows, for each number of days after a day's first
    successful fetch, what part of the records known by then came just then.
    Days that are too young to tell are left out of each part, so that recent
    days do not make late records look rare.  The parts still to come tell how
    much a day of some age will grow.  Fetches after ``as_of`` are not used.
    """
    outcomes = fetch_outcomes(pages).where("succeeded").where(F.col("fetch_day") <= F.lit(as_date(as_of)))
    days = outcomes.groupBy(*DAY_KEYS).agg(F.min("fetch_day").alias("_first"))
    days = days.withColumn("_age", F.datediff(F.lit(as_date(as_of)), "_first"))
    seen = delivered_ids(pages, outcomes).groupBy(*DAY_KEYS, "record_id").agg(F.min("fetch_day").alias("_seen"))
    arrived = seen.groupBy(*DAY_KEYS, "_seen").agg(F.count(F.lit(1)).alias("_n")).join(days, DAY_KEYS)
    arrived = arrived.withColumn("_delay", F.datediff("_seen", "_first"))
    longest = Window.partitionBy("dataset")  # a few rows per day asked for
    arrived = arrived.withColumn("_longest", F.max("_delay").over(longest))
    until = F.explode(F.sequence("_delay", F.least("_age", "_longest")))
    parts = arrived.select("dataset", "_delay", "_n", until.alias("_until")).groupBy("dataset", "_until").agg(
        (F.sum(F.when(F.col("_delay") == F.col("_until"), F.col("_n")).otherwise(0)) / F.sum("_n")).alias("_part")
    )
    # A day grows by every part that is still to come.
    later = Window.partitionBy("dataset").orderBy(F.desc("_until")).rowsBetween(Window.unboundedPreceding, -1)
    growth = F.exp(F.coalesce(F.sum(-F.log1p(-F.least("_part", F.lit(0.9)))).over(later), F.lit(0.0)))
    growth = parts.select("dataset", F.col("_until").alias("_at"), growth.alias("_growth"))
    records = arrived.groupBy(*DAY_KEYS).agg(F.sum("_n").alias("records"), F.max("_longest").alias("_longest"))
    counted = days.join(records, DAY_KEYS, "left").withColumn("_at", F.least("_age", "_longest"))
    return counted.join(growth, ["dataset", "_at"], "left").select(
        *DAY_KEYS,
        F.coalesce("records", F.lit(0)).alias("records"),
        (F.coalesce("records", F.lit(0)) * F.greatest(F.coalesce("_growth", F.lit(1.0)), F.lit(1.0))).alias("expected"),
    )


def calibrated_bounds(predictions: DataFrame, crashes: DataFrame) -> DataFrame:
    """Published forecasts with bounds from the errors that were known when each was made.

    The half width is the error that four in five known ones do not exceed,
    counting the forecast itself as one more; it is NULL until enough errors
    are known.  A day without crash rows has no error.
    """
    forecasts = latest_forecast_per_day(predictions).select("cutoff", "ds", "yhat")
    errors = forecasts.join(daily_series(crashes), "ds").select(F.col("ds").alias("_day"), F.abs(F.col("yhat") - F.col("y")).alias("_error"))
    known_by = F.least("cutoff", F.date_sub("ds", 1))
    events = errors.unionByName(forecasts.withColumn("_day", known_by), allowMissingColumns=True)
    upto = Window.orderBy(F.unix_date("_day")).rangeBetween(Window.unboundedPreceding, 0)  # one row per forecast day
    known = events.withColumn("_known", F.collect_list("_error").over(upto)).where("ds IS NOT NULL")
    n = F.size("_known")
    rank = F.floor((4 * (n + 1) + 4) / 5).cast("int")
    half = F.try_element_at(F.sort_array("_known"), rank)
    return known.withColumn("_half", half).select(
        "cutoff", "ds", "yhat",
        (F.col("yhat") - F.col("_half")).alias("yhat_lower"),
        (F.col("yhat") + F.col("_half")).alias("yhat_upper"),
        n.cast("long").alias("known_errors"),
    )


def run_estimate_final_counts(spark: SparkSession, base: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Final record counts of the stored feed's days, as seen on ``as_of``."""
    return estimate_final_counts(read_feed_pages(spark, base), as_of)


def run_calibrated_bounds(spark: SparkSession, base: str) -> DataFrame:
    """All stored forecasts with bounds from their own track record."""
    return calibrated_bounds(read_table(spark, base, "predictions"), read_table(spark, base, "crashes"))


# One forecast per day with the error that four in five of those known when it was made do not exceed.
CALIBRATED_BOUNDS_SQL = """
WITH p AS (SELECT ds, max((cutoff, yhat, yhat_lower, yhat_upper)) AS v FROM predictions GROUP BY ds),
f AS (SELECT v[1] AS cutoff, ds, v[2] AS yhat FROM p),
e AS (SELECT f.ds, abs(f.yhat - count(*)) AS error FROM f JOIN crashes c ON c.crash_date = f.ds GROUP BY f.ds, f.yhat),
k AS (SELECT f.cutoff, f.ds, f.yhat, coalesce(list(e.error ORDER BY e.error) FILTER (WHERE e.ds IS NOT NULL), []) AS errors
      FROM f LEFT JOIN e ON e.ds <= f.cutoff AND e.ds < f.ds GROUP BY ALL)
SELECT cutoff, ds, yhat, yhat - errors[CAST(ceil(4 * (len(errors) + 1) / 5) AS INTEGER)] AS yhat_lower,
       yhat + errors[CAST(ceil(4 * (len(errors) + 1) / 5) AS INTEGER)] AS yhat_upper, len(errors) AS known_errors
FROM k
"""
