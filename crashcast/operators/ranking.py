"""Ordering and per-series first / last days.

Ranks are computed on the distinct (series, day) pairs, whose size is
bounded by the calendar, and the chosen days are joined back, so repeated
rows of a kept day all stay and no task ever holds a whole series' raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chronological(df: DataFrame, keys: Sequence[str] = (), date_col: str = "ds") -> DataFrame:
    """Sorts ascending by key and date."""
    return df.orderBy(*keys, date_col)


def _edge_days(df: DataFrame, n: int, keys: Sequence[str], date_col: str, latest: bool) -> DataFrame:
    if n < 0:
        raise ValueError("n must be non-negative")
    days = df.select(*keys, date_col).where(F.col(date_col).isNotNull()).distinct()
    order = F.col(date_col).desc() if latest else F.col(date_col).asc()
    if not keys:
        return days.orderBy(order).limit(n)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return days.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def latest_rows(df: DataFrame, n: int, keys: Sequence[str] = (), date_col: str = "ds") -> DataFrame:
    """Rows whose date is among the ``n`` latest distinct dates of their series."""
    return df.join(_edge_days(df, n, keys, date_col, latest=True), [*keys, date_col], "left_semi")


def earliest_rows(df: DataFrame, n: int = 5, keys: Sequence[str] = (), date_col: str = "ds") -> DataFrame:
    """Rows whose date is among the ``n`` earliest distinct dates of their series."""
    return df.join(_edge_days(df, n, keys, date_col, latest=False), [*keys, date_col], "left_semi")
