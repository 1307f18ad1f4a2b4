"""Alerts when daily collisions stay above or below the published forecasts.

Distinct collisions per day are counted as rows stream in.  Each batch writes
the days it changed and then a new version of the alerts, worked out from all
days, so a late row also corrects alerts of later days.  Both tables have one
folder per batch, which a repeated batch writes again: a restart loses and
repeats nothing.

The test for a lasting shift is a two-sided cumulative sum over the days.  It
goes from day to day, so one task takes all of them; there is one row per day.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashcast import schemas
from crashcast.operators.dedupe import latest_forecast_per_day
from crashcast.session import fresh_path
from crashcast.sources.tables import read_table
from crashcast.sources.warehouse import read_or_empty
from crashcast.streaming.daily_counts import BATCH, current_counts, start_daily_count, write_batch
from crashcast.streaming.ingest import run_until_caught_up, stored_stream

ALERTS = "ds DATE, direction STRING, since DATE, score DOUBLE"

#: Errors are in widths of the forecast's bounds, so an ordinary day's is about 0.4.  An error below SLACK
#: counts as none; an alert needs LIMIT in sum, as five days with twice the ordinary error give.
SLACK, LIMIT = 0.2, 3.0


def drift_alerts(counts: DataFrame, predictions: DataFrame, slack: float, limit: float) -> DataFrame:
    """Alerts for daily ``counts`` (ds, crashes) against the latest forecast of each day.

    Days without a count or with bounds that leave no room are skipped.  A sum
    starts again at 0 after each alert.
    """
    if not (slack > 0 and limit > 0):
        raise ValueError("slack and limit must be above 0")

    def follow(days: pd.DataFrame) -> pd.DataFrame:
        sums, since, alerts = {"above": 0.0, "below": 0.0}, {}, []
        for ds, error in days.sort_values("ds")[["ds", "error"]].itertuples(index=False):
            for direction, sign in (("above", 1), ("below", -1)):
                if sums[direction] == 0:
                    since[direction] = ds
                sums[direction] = max(0.0, sums[direction] + sign * error - slack)
            for direction, score in sums.items():
                if score > limit:
                    alerts.append((ds, direction, since[direction], score))
                    sums = dict.fromkeys(sums, 0.0)
        return pd.DataFrame(alerts, columns=["ds", "direction", "since", "score"])

    width = F.col("yhat_upper") - F.col("yhat_lower")
    errors = latest_forecast_per_day(predictions).where(width > 0).join(counts, "ds")
    return errors.select("ds", ((F.col("crashes") - F.col("yhat")) / width).alias("error")).groupBy().applyInPandas(follow, ALERTS)


def start_drift_alerts(
    crashes: DataFrame, predictions: DataFrame, work: str, slack: float = SLACK, limit: float = LIMIT, available_now: bool = True
) -> StreamingQuery:
    """Starts a query that keeps the alerts under ``work`` current from a stream of collision rows."""
    spark = crashes.sparkSession

    def renew(batch_id: int) -> None:
        alerts = drift_alerts(current_counts(spark, f"{work}/counts", "crashes"), predictions, slack, limit)
        # A row without a day marks a version, so that one without alerts counts too.
        marker = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in alerts.schema])
        write_batch(alerts.unionByName(marker), batch_id, f"{work}/alerts")

    return start_daily_count(crashes, "crashes", f"{work}/counts", f"{work}/checkpoint", "collision_id", available_now, renew)


def current_alerts(spark: SparkSession, work: str) -> DataFrame:
    """The latest version of the alerts under ``work``."""
    stored = read_or_empty(spark, f"{work}/alerts", f"{ALERTS}, {BATCH} BIGINT")
    last = stored.agg(F.max(BATCH)).first()[0]
    return stored.where((F.col(BATCH) == F.lit(last)) & F.col("ds").isNotNull()).drop(BATCH)


def run_forecast_drift_alerts(
    spark: SparkSession, base: str, work: str | None = None, slack: float = SLACK, limit: float = LIMIT
) -> DataFrame:
    """Streams the stored crashes table and returns the alerts once all rows have arrived."""
    work = work or fresh_path(spark, "drift-alerts")
    rows = stored_stream(spark, base, "crashes", schemas.CRASHES)
    run_until_caught_up([start_drift_alerts(rows, read_table(spark, base, "predictions"), work, slack, limit)])
    return current_alerts(spark, work)


# The same alerts, one recursion step per day.
FORECAST_DRIFT_ALERTS_SQL = f"""
WITH RECURSIVE forecasts AS (
  SELECT ds, max((cutoff, yhat, yhat_lower, yhat_upper)) AS f FROM predictions GROUP BY ds),
actual AS (SELECT crash_date AS ds, count(DISTINCT collision_id) AS n FROM crashes GROUP BY 1),
errors AS (SELECT row_number() OVER (ORDER BY ds) AS i, ds, (n - f[2]) / (f[4] - f[3]) AS e
           FROM forecasts JOIN actual USING (ds) WHERE f[4] > f[3]),
steps AS (
  SELECT CAST(0 AS BIGINT) AS i, CAST(NULL AS DATE) AS ds, 0.0::DOUBLE AS high, 0.0::DOUBLE AS low,
         CAST(NULL AS DATE) AS high_since, CAST(NULL AS DATE) AS low_since
  UNION ALL
  SELECT e.i, e.ds, greatest(0, h + e.e - {SLACK}), greatest(0, l - e.e - {SLACK}),
         CASE WHEN h = 0 THEN e.ds ELSE high_since END, CASE WHEN l = 0 THEN e.ds ELSE low_since END
  FROM (SELECT *, CASE WHEN greatest(high, low) > {LIMIT} THEN 0 ELSE high END AS h,
                  CASE WHEN greatest(high, low) > {LIMIT} THEN 0 ELSE low END AS l FROM steps) s
  JOIN errors e ON e.i = s.i + 1)
SELECT ds, CASE WHEN high > {LIMIT} THEN 'above' ELSE 'below' END AS direction,
       CASE WHEN high > {LIMIT} THEN high_since ELSE low_since END AS since, greatest(high, low) AS score
FROM steps WHERE greatest(high, low) > {LIMIT}
"""
