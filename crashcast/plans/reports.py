"""Dashboard reports: actual against forecast, one day's tiles and map points.

All reports filter on the date column first, so the filter reaches the
Parquet scan (and partition pruning on date-partitioned tables), aggregate
before joining, and leave the choice of join strategy to Spark: the forecast
table holds one row per day and is broadcast when small, the per-collision
head counts are shuffled on the collision key otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.functions.dates import as_date, check_range
from crashcast.functions.labels import severity_label
from crashcast.functions.numbers import forecast_delta, forecast_residual, round_count
from crashcast.operators.aggregates import (
    daily_distinct_crashes,
    daily_people_and_crashes,
    daily_series,
    people_per_crash_day,
)
from crashcast.operators.dedupe import latest_forecast_per_day
from crashcast.operators.filters import in_date_range, on_day, with_location
from crashcast.operators.ranking import latest_rows
from crashcast.sources.tables import read_table

# Default dashboard parameters: the report day and the date range of the series chart.
REPORT_DAY = dt.date(2025, 7, 15)
REPORT_START = dt.date(2025, 1, 1)
REPORT_END = dt.date(2025, 7, 31)


def day_scorecard(crashes: DataFrame, predictions: DataFrame, day: dt.date | str) -> DataFrame:
    """Tiles for one day: distinct collisions, rounded forecast and rounded actual minus forecast.

    One row per forecast of that day; none when there is no forecast, and NULL
    ``crashes`` and ``delta`` when the day has no collisions.
    """
    d = as_date(day)
    actual = daily_distinct_crashes(on_day(crashes, d))
    return (
        predictions.where(F.col("ds") == F.lit(d))
        .join(actual, "ds", "left")
        .select(
            F.col("crashes"),
            round_count("yhat").alias("yhat"),
            forecast_delta("crashes", "yhat").alias("delta"),
        )
    )


def scorecard_all_days(crashes: DataFrame, predictions: DataFrame) -> DataFrame:
    """The day tiles for every published forecast at once."""
    actual = daily_distinct_crashes(crashes)
    return predictions.join(actual, "ds", "left").select(
        "cutoff",
        "ds",
        "crashes",
        round_count("yhat").alias("yhat"),
        forecast_delta("crashes", "yhat").alias("delta"),
    )


def actual_vs_forecast(
    person: DataFrame, predictions: DataFrame, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Daily people and distinct collisions in [start, end] beside the forecast and its bounds.

    Days without a forecast show zeros; a day forecast more than once repeats.
    """
    s, e = check_range(start, end)
    daily = daily_people_and_crashes(in_date_range(person, s, e))
    return (
        daily.join(predictions, "ds", "left")
        .select(
            F.col("ds").alias("crash_date"),
            F.col("people").alias("people_involved"),
            F.col("crashes"),
            F.coalesce(round_count("yhat"), F.lit(0).cast("long")).alias("yhat"),
            F.coalesce("yhat_lower", F.lit(0.0)).alias("lower_bound"),
            F.coalesce("yhat_upper", F.lit(0.0)).alias("upper_bound"),
        )
        .orderBy("crash_date")
    )


def located_points(crashes: DataFrame, person: DataFrame) -> DataFrame:
    """Located collisions of every day with their head count that day and a severity label."""
    return with_location(crashes).join(people_per_crash_day(person), ["collision_id", "crash_date"], "left").select(
        "crash_date",
        "collision_id",
        "crash_time",
        "latitude",
        "longitude",
        F.coalesce("people_involved", F.lit(0).cast("long")).alias("people_involved"),
        "number_of_persons_injured",
        "number_of_persons_killed",
        severity_label("number_of_persons_injured", "number_of_persons_killed").alias("person_injury"),
    )


def crash_points(crashes: DataFrame, person: DataFrame, day: dt.date | str) -> DataFrame:
    """One day's located collisions with their head count that day and a severity label."""
    d = as_date(day)
    return located_points(on_day(crashes, d), on_day(person, d)).drop("crash_date")


def crash_people_counts(crashes: DataFrame, person: DataFrame) -> DataFrame:
    """Every collision row with the head count of its own collision and day."""
    heads = people_per_crash_day(person)
    return crashes.join(heads, ["collision_id", "crash_date"], "left").select(
        "collision_id",
        "crash_date",
        F.coalesce("people_involved", F.lit(0).cast("long")).alias("people_involved"),
        severity_label("number_of_persons_injured", "number_of_persons_killed").alias("person_injury"),
    )


def crash_severity(crashes: DataFrame) -> DataFrame:
    """Severity label of every collision row."""
    return crashes.select(
        "collision_id",
        "crash_date",
        severity_label("number_of_persons_injured", "number_of_persons_killed").alias("person_injury"),
    )


def daily_severity_counts(crashes: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Located collision rows per day and severity label over [start, end]."""
    located = with_location(in_date_range(crashes, start, end))
    return located.groupBy(
        "crash_date",
        severity_label("number_of_persons_injured", "number_of_persons_killed").alias("person_injury"),
    ).agg(F.count(F.lit(1)).alias("crashes"))


def crash_density_map(crashes: DataFrame, person: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Distinct collisions and people involved per map cell of 0.01 by 0.01 degrees over [start, end].

    A cell is named by its lower corner.  Coordinates are rounded down as the
    decimal numbers they are shown as, so 41.36 lies in cell 41.36.
    """
    cell = [
        F.floor(F.col(c).cast("decimal(30,15)"), F.lit(2)).cast("double").alias(f"cell_{c}") for c in ("latitude", "longitude")
    ]
    located = with_location(in_date_range(crashes, start, end)).where(F.col("longitude").isNotNull())
    located = located.select(*cell, "collision_id", "crash_date").distinct()
    heads = people_per_crash_day(in_date_range(person, start, end))
    return (
        located.join(heads, ["collision_id", "crash_date"], "left")
        .groupBy("cell_latitude", "cell_longitude")
        .agg(
            F.count_distinct("collision_id").alias("crashes"),
            F.coalesce(F.sum("people_involved"), F.lit(0)).cast("long").alias("people_involved"),
        )
    )


def residual_report(forecast: DataFrame, crashes: DataFrame, last_n: int | None = None) -> DataFrame:
    """Forecast against actual daily collision rows with forecast minus actual.

    Only forecast days with collisions appear; with ``last_n``, only the
    latest ``last_n`` distinct days of that result.
    """
    actual = daily_series(crashes)
    joined = forecast.join(actual, "ds", "inner").select(
        "ds", "yhat", "yhat_lower", "yhat_upper", "y", forecast_residual("yhat", "y").alias("diff")
    )
    if last_n is None:
        return joined
    return latest_rows(joined, last_n)


def forecast_accuracy(predictions: DataFrame, crashes: DataFrame) -> DataFrame:
    """Monthly absolute error, bias and interval coverage of the published forecasts."""
    matched = latest_forecast_per_day(predictions).join(daily_series(crashes), "ds", "inner")
    err = F.col("yhat") - F.col("y")
    inside = (F.col("yhat_lower") <= F.col("y")) & (F.col("y") <= F.col("yhat_upper"))
    return matched.groupBy(F.trunc("ds", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.avg(inside.cast("double")).alias("coverage"),
    )


# First day of the dashboard's series chart unless another is chosen.
DASHBOARD_START = dt.date(2025, 1, 1)


def dashboard(
    crashes: DataFrame,
    person: DataFrame,
    predictions: DataFrame,
    today: dt.date | str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> dict[str, DataFrame]:
    """The three result sets of the dashboard page for a chosen range.

    The range defaults to ``DASHBOARD_START`` through the last settled day
    (``today`` minus 61 days, since later days are still filling in); a start
    after the end is an error.  The tiles and the map show the range's last day.
    """
    from crashcast.operators.filters import settled_cutoff

    last = as_date(end) if end is not None else settled_cutoff(today)
    first = as_date(start) if start is not None else DASHBOARD_START
    check_range(first, last)
    return {
        "scorecard": day_scorecard(crashes, predictions, last),
        "series": actual_vs_forecast(person, predictions, first, last),
        "map": crash_points(crashes, person, last),
    }


def run_day_scorecard(spark: SparkSession, base: str, day: dt.date | str = REPORT_DAY) -> DataFrame:
    """Day tiles from the stored crashes and predictions tables."""
    return day_scorecard(read_table(spark, base, "crashes"), read_table(spark, base, "predictions"), day)


def run_scorecard_all_days(spark: SparkSession, base: str) -> DataFrame:
    """Tiles for every stored prediction."""
    return scorecard_all_days(read_table(spark, base, "crashes"), read_table(spark, base, "predictions"))


def run_actual_vs_forecast(
    spark: SparkSession, base: str, start: dt.date | str = REPORT_START, end: dt.date | str = REPORT_END
) -> DataFrame:
    """Series chart data from the stored person and predictions tables."""
    return actual_vs_forecast(read_table(spark, base, "person"), read_table(spark, base, "predictions"), start, end)


def run_crash_points(spark: SparkSession, base: str, day: dt.date | str = REPORT_DAY) -> DataFrame:
    """Map points of one day from the stored crashes and person tables."""
    return crash_points(read_table(spark, base, "crashes"), read_table(spark, base, "person"), day)


def run_crash_people_counts(spark: SparkSession, base: str) -> DataFrame:
    """Head counts of every stored collision row."""
    return crash_people_counts(read_table(spark, base, "crashes"), read_table(spark, base, "person"))


def run_crash_severity(spark: SparkSession, base: str) -> DataFrame:
    """Severity labels of the stored collision rows."""
    return crash_severity(read_table(spark, base, "crashes"))


def run_daily_severity_counts(
    spark: SparkSession, base: str, start: dt.date | str = REPORT_START, end: dt.date | str = REPORT_END
) -> DataFrame:
    """Map legend counts over the default range."""
    return daily_severity_counts(read_table(spark, base, "crashes"), start, end)


def run_crash_density_map(
    spark: SparkSession, base: str, start: dt.date | str = REPORT_START, end: dt.date | str = REPORT_END
) -> DataFrame:
    """Map cells of the stored crashes and person tables."""
    return crash_density_map(read_table(spark, base, "crashes"), read_table(spark, base, "person"), start, end)


def run_residual_report(spark: SparkSession, base: str, last_n: int | None = None) -> DataFrame:
    """Published forecasts against actual daily rows."""
    return residual_report(read_table(spark, base, "predictions"), read_table(spark, base, "crashes"), last_n)


def run_forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Monthly accuracy of the stored forecasts."""
    return forecast_accuracy(read_table(spark, base, "predictions"), read_table(spark, base, "crashes"))


_D = f"DATE '{REPORT_DAY.isoformat()}'"
_S = f"DATE '{REPORT_START.isoformat()}'"
_E = f"DATE '{REPORT_END.isoformat()}'"

# Day tiles of the default report day.
DAY_SCORECARD_SQL = f"""
WITH day_rows AS (SELECT collision_id FROM crashes WHERE crash_date = {_D}),
actual AS (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE count(DISTINCT collision_id) END AS n FROM day_rows),
forecasts AS (SELECT yhat FROM predictions WHERE ds = {_D})
SELECT actual.n AS crashes, CAST(round(forecasts.yhat) AS BIGINT) AS yhat,
       CAST(round(actual.n - forecasts.yhat) AS BIGINT) AS delta
FROM forecasts CROSS JOIN actual
"""

# Tiles of every prediction.
SCORECARD_ALL_DAYS_SQL = """
SELECT p.cutoff, p.ds, c.crashes, CAST(round(p.yhat) AS BIGINT) AS yhat,
       CAST(round(c.crashes - p.yhat) AS BIGINT) AS delta
FROM predictions p
LEFT JOIN (SELECT crash_date, count(DISTINCT collision_id) AS crashes FROM crashes
           WHERE crash_date IS NOT NULL GROUP BY crash_date) c ON p.ds = c.crash_date
"""

# Daily people and collisions beside the forecast over the default range.
ACTUAL_VS_FORECAST_SQL = f"""
WITH in_range AS (SELECT crash_date, collision_id FROM person WHERE crash_date >= {_S} AND crash_date <= {_E}),
per_day AS (SELECT crash_date AS day, count(*) AS people, count(DISTINCT collision_id) AS collisions
            FROM in_range GROUP BY crash_date)
SELECT d.day AS crash_date, d.people AS people_involved, d.collisions AS crashes,
       CASE WHEN f.yhat IS NULL THEN 0 ELSE CAST(round(f.yhat) AS BIGINT) END AS yhat,
       CASE WHEN f.yhat_lower IS NULL THEN 0.0 ELSE f.yhat_lower END AS lower_bound,
       CASE WHEN f.yhat_upper IS NULL THEN 0.0 ELSE f.yhat_upper END AS upper_bound
FROM per_day d LEFT JOIN predictions f ON f.ds = d.day
ORDER BY d.day
"""

# Located collisions of the default report day.
CRASH_POINTS_SQL = f"""
WITH located AS (SELECT * FROM crashes
                 WHERE crash_date = {_D} AND latitude IS NOT NULL AND latitude <> 0),
heads AS (SELECT collision_id AS id, count(*) AS n FROM person WHERE crash_date = {_D} GROUP BY collision_id)
SELECT l.collision_id, l.crash_time, l.latitude, l.longitude, CASE WHEN h.n IS NULL THEN 0 ELSE h.n END AS people_involved,
       l.number_of_persons_injured, l.number_of_persons_killed,
       CASE WHEN l.number_of_persons_injured > 0 AND l.number_of_persons_killed = 0 THEN 'Injury'
            WHEN l.number_of_persons_injured > 0 AND l.number_of_persons_killed > 0 THEN 'Injury+Death'
            WHEN l.number_of_persons_injured = 0 AND l.number_of_persons_killed > 0 THEN 'Death'
            ELSE 'Unspecified' END AS person_injury
FROM located l LEFT JOIN heads h ON h.id = l.collision_id
"""

# Head count of every collision row.
CRASH_PEOPLE_COUNTS_SQL = """
SELECT c.collision_id, c.crash_date, coalesce(p.people_involved, 0) AS people_involved,
       CASE WHEN number_of_persons_injured > 0 AND number_of_persons_killed = 0 THEN 'Injury'
            WHEN number_of_persons_injured > 0 AND number_of_persons_killed > 0 THEN 'Injury+Death'
            WHEN number_of_persons_injured = 0 AND number_of_persons_killed > 0 THEN 'Death'
            ELSE 'Unspecified' END AS person_injury
FROM crashes c
LEFT JOIN (SELECT collision_id, crash_date, count(*) AS people_involved FROM person
           WHERE collision_id IS NOT NULL AND crash_date IS NOT NULL
           GROUP BY collision_id, crash_date) p
  ON c.collision_id = p.collision_id AND c.crash_date = p.crash_date
"""

# Severity label of every collision row.
CRASH_SEVERITY_SQL = """
SELECT collision_id, crash_date,
       CASE WHEN number_of_persons_injured > 0 AND number_of_persons_killed = 0 THEN 'Injury'
            WHEN number_of_persons_injured > 0 AND number_of_persons_killed > 0 THEN 'Injury+Death'
            WHEN number_of_persons_injured = 0 AND number_of_persons_killed > 0 THEN 'Death'
            ELSE 'Unspecified' END AS person_injury
FROM crashes
"""

# Located collisions per day and label over the default range.
DAILY_SEVERITY_COUNTS_SQL = f"""
SELECT crash_date,
       CASE WHEN number_of_persons_injured > 0 AND number_of_persons_killed = 0 THEN 'Injury'
            WHEN number_of_persons_injured > 0 AND number_of_persons_killed > 0 THEN 'Injury+Death'
            WHEN number_of_persons_injured = 0 AND number_of_persons_killed > 0 THEN 'Death'
            ELSE 'Unspecified' END AS person_injury,
       count(*) AS crashes
FROM crashes
WHERE crash_date BETWEEN {_S} AND {_E} AND latitude IS NOT NULL AND latitude <> 0
GROUP BY 1, 2
"""

# Collisions and people per map cell over the default range.
CRASH_DENSITY_MAP_SQL = f"""
WITH located AS (SELECT DISTINCT
                        CAST(floor(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(30, 15)) * 100) / 100 AS DOUBLE) AS cell_latitude,
                        CAST(floor(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(30, 15)) * 100) / 100 AS DOUBLE) AS cell_longitude,
                        collision_id, crash_date
                 FROM crashes
                 WHERE crash_date BETWEEN {_S} AND {_E} AND latitude <> 0 AND longitude IS NOT NULL)
SELECT cell_latitude, cell_longitude, count(DISTINCT l.collision_id) AS crashes, count(p.crash_date) AS people_involved
FROM located l LEFT JOIN person p ON p.collision_id = l.collision_id AND p.crash_date = l.crash_date
GROUP BY 1, 2
"""

# Forecasts against actual daily collision rows.
RESIDUAL_REPORT_SQL = """
SELECT p.ds, p.yhat, p.yhat_lower, p.yhat_upper, a.y, p.yhat - a.y AS diff
FROM predictions p
JOIN (SELECT crash_date, count(*) AS y FROM crashes WHERE crash_date IS NOT NULL GROUP BY crash_date) a
  ON p.ds = a.crash_date
"""

# Monthly accuracy of the latest forecast per day.
FORECAST_ACCURACY_SQL = """
WITH best AS (
  SELECT ds, arg_max(yhat, (cutoff, yhat, yhat_lower, yhat_upper)) AS yhat,
         arg_max(yhat_lower, (cutoff, yhat, yhat_lower, yhat_upper)) AS yhat_lower,
         arg_max(yhat_upper, (cutoff, yhat, yhat_lower, yhat_upper)) AS yhat_upper
  FROM predictions GROUP BY ds),
actual AS (SELECT crash_date AS ds, count(*) AS y FROM crashes WHERE crash_date IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', b.ds) AS DATE) AS month, count(*) AS days,
       avg(abs(b.yhat - a.y)) AS mae, avg(b.yhat - a.y) AS bias,
       avg(CASE WHEN b.yhat_lower <= a.y AND a.y <= b.yhat_upper THEN 1.0 ELSE 0.0 END) AS coverage
FROM best b JOIN actual a ON a.ds = b.ds
GROUP BY 1
"""
