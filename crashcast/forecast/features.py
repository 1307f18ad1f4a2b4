"""Per-series fit settings, changepoint dates and forecast dates, as Spark plans.

Everything here works on the distinct (series, day) pairs of the history, so
windows run over at most one row per calendar day of a series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashcast.forecast.config import DEFAULT, ForecastConfig


def history(points: DataFrame) -> DataFrame:
    """Rows usable for fitting: those with a value."""
    return points.where(F.col("y").isNotNull())


def half_even_div(num: Column, den: Column) -> Column:
    """``num / den`` rounded to the nearest integer, halves to even, in exact integer arithmetic."""
    q = F.floor(num / den).cast("long")
    rem = num - q * den
    up = (rem * 2 > den) | ((rem * 2 == den) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(up, q + 1).otherwise(q)


def changepoint_count(n: Column, cfg: ForecastConfig = DEFAULT) -> Column:
    """``max(0, min(n_changepoints, floor(range * n) - 1))``."""
    h = F.floor(n * F.lit(cfg.changepoint_range))
    return F.greatest(F.lit(0), F.least(F.lit(cfg.n_changepoints), h - 1)).cast("int")


def _day_stats(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per (series, day): value count, largest |y|, gap to the previous history day, rows before."""
    per_day = points.groupBy(*keys, "ds").agg(
        F.count("y").alias("rows"), F.max(F.abs("y")).alias("absmax")
    )
    w = Window.partitionBy(*keys).orderBy("ds")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    previous_history_day = F.last(F.when(F.col("rows") > 0, F.col("ds")), ignorenulls=True).over(earlier)
    return per_day.withColumn(
        "gap", F.when(F.col("rows") > 0, F.datediff("ds", previous_history_day))
    ).withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0).cast("long")))


def fit_plan(points: DataFrame, keys: Sequence[str] = ("series",), cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The settings a fit would use for each series.

    ``n`` counts history rows (rows with a value; repeated days count
    separately), ``start`` and ``span_days`` locate the history, ``y_scale`` is
    the largest absolute value (1 when that is 0), and the seasonality flags
    follow the history's span and spacing.  A series needs two distinct days
    to fit; one without history gets zero counts and NULL settings.  One
    aggregation by (series, day), one window and one aggregation by series.
    """
    keys = list(keys)
    history_day = F.col("rows") > 0
    first = F.min(F.when(history_day, F.col("ds")))
    last = F.max(F.when(history_day, F.col("ds")))
    stats = _day_stats(points, keys).groupBy(*keys).agg(
        F.sum("rows").cast("long").alias("n"),
        F.count(F.when(history_day, True)).alias("distinct_days"),
        first.alias("start"),
        F.datediff(last, first).alias("span_days"),
        F.max("absmax").cast("double").alias("_absmax"),
        F.min("gap").alias("_min_gap"),
    )
    span = F.col("span_days")
    weekly = (
        F.lit(cfg.weekly)
        if cfg.weekly is not None
        else (span >= cfg.weekly_min_span_days) & (F.col("_min_gap") < cfg.weekly_max_gap_days)
    )
    yearly = F.lit(cfg.yearly) if cfg.yearly is not None else span >= cfg.yearly_min_span_days
    days = F.col("distinct_days")
    return stats.select(
        *keys,
        "n",
        "distinct_days",
        "start",
        "span_days",
        F.when(F.col("_absmax") == 0, F.lit(1.0)).otherwise(F.col("_absmax")).alias("y_scale"),
        changepoint_count(F.col("n"), cfg).alias("n_changepoints"),
        F.coalesce(weekly, F.lit(False)).alias("weekly_on"),
        F.coalesce(yearly, F.lit(False)).alias("yearly_on"),
        F.when(days >= 2, F.lit("ok")).otherwise(F.lit("too_short")).alias("status"),
    )


def changepoint_dates(points: DataFrame, keys: Sequence[str] = ("series",), cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Candidate changepoint dates of each series.

    With the history sorted by day (repeated days as separate rows), ``n`` rows,
    ``H = floor(range * n)`` and ``S`` changepoints, changepoint ``j`` is the day
    of the row at zero-based position ``round_half_even(j * (H - 1) / S)``.  Each
    distinct day covers a block of positions; it emits only the few ``j`` whose
    position can fall in its block, so no (day, changepoint) pairs are formed.
    """
    keys = list(keys)
    # The series total is a window over the same partitioning as the running
    # count, so it needs no second aggregation and join.
    days = (
        _day_stats(points, keys)
        .where(F.col("rows") > 0)
        .withColumn("n", F.sum("rows").over(Window.partitionBy(*keys)))
    )
    h = F.floor(F.col("n") * F.lit(cfg.changepoint_range)).cast("long")
    s = changepoint_count(F.col("n"), cfg).cast("long")
    sized = (
        days.withColumn("H", h)
        .withColumn("S", s)
        .where(F.col("S") > 0)
        .withColumn("lo", F.col("before"))
        .withColumn("hi", F.col("before") + F.col("rows") - 1)
    )
    # Positions grow by (H - 1) / S >= 1 per changepoint, so j lies within
    # [(lo - 0.5) * S / (H - 1), (hi + 0.5) * S / (H - 1)].
    step = F.try_divide((F.col("H") - 1).cast("double"), F.col("S").cast("double"))
    j_lo = F.greatest(F.lit(1).cast("long"), F.ceil((F.col("lo") - 0.5) / step))
    j_hi = F.least(F.col("S"), F.floor((F.col("hi") + 0.5) / step))
    candidates = sized.where(j_lo <= j_hi).select(
        *keys, "ds", "lo", "hi", "H", "S", F.explode(F.sequence(j_lo, j_hi)).alias("j")
    )
    pos = half_even_div(F.col("j") * (F.col("H") - 1), F.col("S"))
    return candidates.where(pos.between(F.col("lo"), F.col("hi"))).select(
        *keys, F.col("j").cast("int").alias("j"), F.col("ds").alias("changepoint")
    )


def future_frame(
    points: DataFrame, periods: int = 1, keys: Sequence[str] = ("series",), include_history: bool = True
) -> DataFrame:
    """History days of each series plus ``periods`` days after its last history day.

    Gaps are not filled; series without history give no rows.
    """
    if periods < 0:
        raise ValueError("periods must be >= 0")
    keys = list(keys)
    hist = history(points).select(*keys, "ds").distinct()
    last = hist.groupBy(*keys).agg(F.max("ds").alias("_last"))
    future = last.select(
        *keys,
        F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", periods))).alias("ds"),
    ).where(F.lit(periods) > 0)
    parts = future.withColumn("is_future", F.lit(True))
    if include_history:
        parts = hist.withColumn("is_future", F.lit(False)).unionByName(parts)
    return parts
