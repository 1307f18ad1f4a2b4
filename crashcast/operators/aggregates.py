"""Daily counts: the training series and the dashboard's counters.

Exact distinct counts are written as two aggregations, first by
(day, collision) and then by day, so the partial aggregation collapses
repeated rows before any shuffle and a mixed count / distinct count needs no
row expansion.  A collision id shared by a large share of rows (the feed's
placeholder for unlinked people) is spread over its days by the first key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of a distinct-count sketch as a power of two; 14 keeps the error near one percent on days of any size.
SKETCH_LOG_SIZE = 14


def daily_series(df: DataFrame, keys: Sequence[str] = (), date_col: str = "crash_date") -> DataFrame:
    """Rows per day as ``(*keys, ds, y)``; NULL dates are left out and gaps stay absent."""
    return (
        df.where(F.col(date_col).isNotNull())
        .groupBy(*keys, F.col(date_col).alias("ds"))
        .agg(F.count(F.lit(1)).alias("y"))
    )


def daily_distinct_crashes(crashes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL ``collision_id`` per day as ``(*keys, ds, crashes)``."""
    per_id = (
        crashes.where(F.col("crash_date").isNotNull())
        .select(*keys, F.col("crash_date").alias("ds"), "collision_id")
        .distinct()
    )
    return per_id.groupBy(*keys, "ds").agg(F.count("collision_id").alias("crashes"))


def daily_people_and_crashes(person: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Person rows and distinct non-NULL collisions per day, in one pass."""
    per_id = (
        person.where(F.col("crash_date").isNotNull())
        .groupBy(*keys, F.col("crash_date").alias("ds"), "collision_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return per_id.groupBy(*keys, "ds").agg(
        F.sum("rows").cast("long").alias("people"),
        F.count("collision_id").alias("crashes"),
    )


def people_per_crash(person: DataFrame) -> DataFrame:
    """Person rows per non-NULL collision id, over all days."""
    return (
        person.where(F.col("collision_id").isNotNull())
        .groupBy("collision_id")
        .agg(F.count(F.lit(1)).alias("people"))
    )


def people_per_crash_day(person: DataFrame) -> DataFrame:
    """Person rows per collision id and day; NULL ids and days never match anything."""
    return (
        person.where(F.col("collision_id").isNotNull() & F.col("crash_date").isNotNull())
        .groupBy("collision_id", "crash_date")
        .agg(F.count(F.lit(1)).alias("people_involved"))
    )


def series_size(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Number of rows of each series."""
    return series.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def group_daily_counts(crashes: DataFrame, group_col: str) -> DataFrame:
    """Rows per group value and day; a NULL group value is its own group."""
    return (
        crashes.where(F.col("crash_date").isNotNull())
        .groupBy(group_col, F.col("crash_date").alias("ds"))
        .agg(F.count(F.lit(1)).alias("y"))
    )


def _distinct_estimate(id_col: str) -> Column:
    """Estimated distinct non-NULL values, from one small sketch per group and task."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(id_col, SKETCH_LOG_SIZE)), F.lit(0)).cast("double")


def approx_daily_distinct_crashes(crashes: DataFrame) -> DataFrame:
    """Estimated distinct collisions per day, within a few percent."""
    dated = crashes.where(F.col("crash_date").isNotNull())
    return dated.groupBy(F.col("crash_date").alias("ds")).agg(_distinct_estimate("collision_id").alias("crashes"))


def approx_people_and_crashes(person: DataFrame) -> DataFrame:
    """Exact person rows and estimated distinct collisions per day."""
    dated = person.where(F.col("crash_date").isNotNull())
    return dated.groupBy(F.col("crash_date").alias("ds")).agg(
        F.count(F.lit(1)).alias("people"), _distinct_estimate("collision_id").alias("crashes")
    )
