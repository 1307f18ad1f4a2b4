"""Row filters on dates and locations; all push down to the Parquet scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.functions.dates import as_date, check_range

# Days between a date and the last day considered settled (late records have arrived).
SETTLED_LAG_DAYS = 61


def on_day(df: DataFrame, day: dt.date | str, col: str = "crash_date") -> DataFrame:
    """Rows of one day."""
    return df.where(F.col(col) == F.lit(as_date(day)))


def in_date_range(df: DataFrame, start: dt.date | str, end: dt.date | str, col: str = "crash_date") -> DataFrame:
    """Rows in the inclusive range; a start after the end is an error."""
    s, e = check_range(start, end)
    return df.where(F.col(col).between(F.lit(s), F.lit(e)))


def settled_cutoff(today: dt.date | str, lag_days: int = SETTLED_LAG_DAYS) -> dt.date:
    """The last settled day: ``today`` minus the lag."""
    return as_date(today) - dt.timedelta(days=lag_days)


def settled_history(
    df: DataFrame, today: dt.date | str, lag_days: int = SETTLED_LAG_DAYS, col: str = "crash_date"
) -> DataFrame:
    """Rows up to and including ``today - lag_days``."""
    return df.where(F.col(col) <= F.lit(settled_cutoff(today, lag_days)))


def with_location(df: DataFrame) -> DataFrame:
    """Rows with a latitude that is neither NULL nor zero (longitude is not tested)."""
    return df.where(F.col("latitude").isNotNull() & (F.col("latitude") != 0))
