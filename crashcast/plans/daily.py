"""Daily series jobs: the forecaster's target and the dashboard counters.

Each is a single aggregation keyed by day (and by a grouping column for the
per-area series); partial aggregation collapses each task's rows before the
shuffle, so the shuffled volume is bounded by days x groups, not by rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crashcast.operators.aggregates import (
    approx_daily_distinct_crashes,
    approx_people_and_crashes,
    daily_distinct_crashes,
    daily_people_and_crashes,
    daily_series,
    group_daily_counts,
    people_per_crash,
)
from crashcast.operators.filters import in_date_range, settled_cutoff, settled_history
from crashcast.plans.reports import REPORT_END, REPORT_START
from crashcast.sources.tables import read_table

# Default "today" of the daily training job; the settled cutoff is 61 days earlier.
TRAINING_TODAY = dt.date(2025, 11, 20)


def settled_daily_series(crashes: DataFrame, today: dt.date | str) -> DataFrame:
    """Crash rows per day up to the settled cutoff (``today`` minus 61 days)."""
    return daily_series(settled_history(crashes, today))


def run_daily_crash_rows(spark: SparkSession, base: str) -> DataFrame:
    """Crash rows per day over the stored table."""
    return daily_series(read_table(spark, base, "crashes"))


def run_daily_distinct_crashes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct collisions per day over the stored table."""
    return daily_distinct_crashes(read_table(spark, base, "crashes"))


def run_daily_people_and_crashes(spark: SparkSession, base: str) -> DataFrame:
    """People and distinct collisions per day from the stored person table."""
    return daily_people_and_crashes(read_table(spark, base, "person"))


def run_people_per_crash(spark: SparkSession, base: str) -> DataFrame:
    """Person rows per collision id."""
    return people_per_crash(read_table(spark, base, "person"))


def run_settled_daily_series(spark: SparkSession, base: str, today: dt.date | str = TRAINING_TODAY) -> DataFrame:
    """The training input of the daily job run on ``today``."""
    return settled_daily_series(read_table(spark, base, "crashes"), today)


def run_borough_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Crash rows per borough and day."""
    return group_daily_counts(read_table(spark, base, "crashes"), "borough")


def run_zip_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Crash rows per zip code and day."""
    return group_daily_counts(read_table(spark, base, "crashes"), "zip_code")


def run_approx_daily_distinct_crashes(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct collisions per day."""
    return approx_daily_distinct_crashes(read_table(spark, base, "crashes"))


def run_approx_people_and_crashes(
    spark: SparkSession, base: str, start: dt.date | str = REPORT_START, end: dt.date | str = REPORT_END
) -> DataFrame:
    """Exact people and estimated distinct collisions per day over a range."""
    return approx_people_and_crashes(in_date_range(read_table(spark, base, "person"), start, end))


# Crash rows per day.
DAILY_CRASH_ROWS_SQL = """
SELECT crash_date AS ds, count(*) AS y FROM crashes WHERE crash_date IS NOT NULL GROUP BY 1
"""

# Distinct collisions per day.
DAILY_DISTINCT_CRASHES_SQL = """
SELECT crash_date AS ds, count(DISTINCT collision_id) AS crashes FROM crashes
WHERE crash_date IS NOT NULL GROUP BY 1
"""

# People and distinct collisions per day.
DAILY_PEOPLE_AND_CRASHES_SQL = """
SELECT crash_date AS ds, count(*) AS people, count(DISTINCT collision_id) AS crashes FROM person
WHERE crash_date IS NOT NULL GROUP BY 1
"""

# Person rows per collision.
PEOPLE_PER_CRASH_SQL = """
SELECT collision_id, count(*) AS people FROM person WHERE collision_id IS NOT NULL GROUP BY 1
"""

# Training input up to the settled cutoff of the default day.
SETTLED_DAILY_SERIES_SQL = f"""
SELECT crash_date AS ds, count(*) AS y FROM crashes
WHERE crash_date <= DATE '{settled_cutoff(TRAINING_TODAY).isoformat()}' GROUP BY 1
"""

# Crash rows per borough and day.
BOROUGH_DAILY_COUNTS_SQL = """
SELECT borough, crash_date AS ds, count(*) AS y FROM crashes WHERE crash_date IS NOT NULL GROUP BY 1, 2
"""

# Crash rows per zip code and day.
ZIP_DAILY_COUNTS_SQL = """
SELECT zip_code, crash_date AS ds, count(*) AS y FROM crashes WHERE crash_date IS NOT NULL GROUP BY 1, 2
"""
