"""Quality and cleanup jobs: repeats, orphans, republished forecasts, series checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast import schemas
from crashcast.functions.dates import request_date
from crashcast.operators.dedupe import distinct_rows, first_delivery, latest_forecast_per_day
from crashcast.operators.quality import (
    casualty_mismatches,
    duplicate_forecast_days,
    reloaded_days,
    series_profile,
    unmatched_people,
)
from crashcast.operators.ranking import earliest_rows, latest_rows
from crashcast.session import fresh_path
from crashcast.sources.tables import read_table
from crashcast.sources.warehouse import overwrite_days, read_warehouse, write_new_table

# Default number of days kept by the latest / earliest day views.
EDGE_DAYS = 5


def dedupe_table(spark: SparkSession, table: DataFrame, schema, target: str) -> DataFrame:
    """Writes the distinct rows of a table to ``target``, partitioned by day, and reads it back."""
    write_new_table(distinct_rows(table.select(*schema.names)), target)
    return read_warehouse(spark, target, schema)


def dedupe_days_in_place(spark: SparkSession, path: str, schema) -> DataFrame:
    """Removes repeated rows from a day-partitioned table by rewriting only the affected days.

    Days (including the NULL-date partition) that hold a row more than once are
    found with one aggregation, their distinct rows are staged under the work
    folder (so the table is never read and overwritten by the same job), and
    those days alone are replaced with dynamic partition overwrite.  Other
    days' files are not touched.  Returns the table read back.
    """
    table = read_warehouse(spark, path, schema)
    copies = table.groupBy(*schema.names).agg(F.count(F.lit(1)).alias("_copies"))
    affected = copies.where(F.col("_copies") > 1).select("crash_date").distinct()
    repaired = table.join(affected, table["crash_date"].eqNullSafe(affected["crash_date"]), "left_semi").distinct()
    staging = fresh_path(spark, "dedupe-staging")
    repaired.write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(schema).parquet(staging).select(*schema.names)
    overwrite_days(staged, path)
    return read_warehouse(spark, path, schema)


def unreadable_requests(requests: DataFrame) -> DataFrame:
    """Scoring requests whose date text cannot be read."""
    return requests.where(request_date("feature_1").isNull()).select(*schemas.SCORE_REQUESTS.names)


def quarantine_unreadable_requests(spark: SparkSession, requests: DataFrame, quarantine: str) -> DataFrame:
    """Appends unreadable requests to the quarantine table and returns them read back."""
    unreadable_requests(requests).write.mode("append").parquet(quarantine)
    return spark.read.schema(schemas.SCORE_REQUESTS).parquet(quarantine)


def run_reloaded_days(spark: SparkSession, base: str) -> DataFrame:
    """Days of the stored crashes table with repeated rows."""
    return reloaded_days(read_table(spark, base, "crashes"))


def run_unmatched_people(spark: SparkSession, base: str) -> DataFrame:
    """Person rows whose collision is missing from crashes on that day."""
    return unmatched_people(read_table(spark, base, "person"), read_table(spark, base, "crashes"))


def run_casualty_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Collisions whose casualty counts disagree with the person table."""
    return casualty_mismatches(read_table(spark, base, "crashes"), read_table(spark, base, "person"))


def run_duplicate_forecast_days(spark: SparkSession, base: str) -> DataFrame:
    """Forecast days published more than once."""
    return duplicate_forecast_days(read_table(spark, base, "predictions"))


def run_load_predictions(spark: SparkSession, base: str) -> DataFrame:
    """One stored forecast per day."""
    return latest_forecast_per_day(read_table(spark, base, "predictions"))


def run_series_profile(spark: SparkSession, base: str) -> DataFrame:
    """Checks of each uploaded series."""
    return series_profile(read_table(spark, base, "series_points"))


def run_latest_days(spark: SparkSession, base: str, n: int = EDGE_DAYS) -> DataFrame:
    """Rows of each series' latest ``n`` days."""
    return latest_rows(read_table(spark, base, "series_points"), n, keys=["series"])


def run_earliest_days(spark: SparkSession, base: str, n: int = EDGE_DAYS) -> DataFrame:
    """Rows of each series' earliest ``n`` days."""
    return earliest_rows(read_table(spark, base, "series_points"), n, keys=["series"])


def run_dedupe_score_requests(spark: SparkSession, base: str) -> DataFrame:
    """First delivery of each scoring request."""
    return first_delivery(read_table(spark, base, "score_requests"))


def run_unreadable_score_requests(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Quarantines the unreadable scoring requests (to a new folder unless one is given)."""
    target = quarantine or fresh_path(spark, "unreadable-score-requests")
    return quarantine_unreadable_requests(spark, read_table(spark, base, "score_requests"), target)


def run_dedupe_crashes(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Rewrites the crashes table without repeated rows."""
    target = target or fresh_path(spark, "crashes-deduped")
    return dedupe_table(spark, read_table(spark, base, "crashes"), schemas.CRASHES, target)


def run_dedupe_person(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Rewrites the person table without repeated rows."""
    target = target or fresh_path(spark, "person-deduped")
    return dedupe_table(spark, read_table(spark, base, "person"), schemas.PERSON, target)


# Days with repeated crash rows.
RELOADED_DAYS_SQL = """
WITH copies AS (SELECT crash_date, count(*) AS n FROM crashes WHERE crash_date IS NOT NULL
                GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT crash_date, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS extra_rows
FROM copies GROUP BY crash_date HAVING max(n) > 1
""".replace(
    "ALL_COLUMNS_PLACEHOLDER", ", ".join(schemas.CRASHES.names)
)

# Collisions whose casualty counts differ from those of their person rows.
CASUALTY_MISMATCHES_SQL = """
SELECT c.collision_id, c.crash_date, c.number_of_persons_injured, p.injured_people,
       c.number_of_persons_killed, p.killed_people
FROM (SELECT DISTINCT * FROM crashes) c
JOIN (SELECT collision_id, count(*) FILTER (WHERE person_injury = 'Injured') AS injured_people,
             count(*) FILTER (WHERE person_injury = 'Killed') AS killed_people
      FROM (SELECT DISTINCT * FROM person) GROUP BY collision_id) p ON c.collision_id = p.collision_id
WHERE c.number_of_persons_injured <> p.injured_people OR c.number_of_persons_killed <> p.killed_people
"""

# Person rows without their collision on that day.
UNMATCHED_PEOPLE_SQL = """
SELECT p.crash_date, count(*) AS people, count(DISTINCT p.collision_id) AS collisions
FROM person p
WHERE p.crash_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM crashes c WHERE c.collision_id = p.collision_id AND c.crash_date = p.crash_date)
GROUP BY p.crash_date
"""

# Forecast days published more than once.
DUPLICATE_FORECAST_DAYS_SQL = """
SELECT ds, count(*) AS n_rows, count(DISTINCT cutoff) AS n_cutoffs, max(cutoff) AS latest_cutoff
FROM predictions GROUP BY ds HAVING count(*) >= 2
"""

# Latest forecast per day.
LOAD_PREDICTIONS_SQL = """
SELECT cutoff, ds, yhat, yhat_lower, yhat_upper FROM (
  SELECT *, row_number() OVER (PARTITION BY ds ORDER BY cutoff DESC, yhat DESC, yhat_lower DESC, yhat_upper DESC) AS rn
  FROM predictions) WHERE rn = 1
"""

# Checks of each uploaded series.
SERIES_PROFILE_SQL = """
SELECT series, count(*) AS rows,
       count(DISTINCT CASE WHEN y IS NOT NULL THEN ds END) AS days,
       count(*) - count(y) AS null_y,
       (SELECT count(*) FROM (SELECT ds FROM series_points q WHERE q.series = s.series GROUP BY ds HAVING count(*) > 1)) AS repeated_days,
       min(CASE WHEN y IS NOT NULL THEN ds END) AS first_day,
       max(CASE WHEN y IS NOT NULL THEN ds END) AS last_day,
       CAST(max(CASE WHEN y IS NOT NULL THEN ds END) - min(CASE WHEN y IS NOT NULL THEN ds END) AS INTEGER) AS span_days,
       count(DISTINCT CASE WHEN y IS NOT NULL THEN ds END) >= 2 AS fittable
FROM series_points s GROUP BY series
"""

# Rows of each series' latest days.
LATEST_DAYS_SQL = f"""
SELECT s.series, s.ds, s.y FROM series_points s
JOIN (SELECT series, ds FROM (SELECT series, ds, row_number() OVER (PARTITION BY series ORDER BY ds DESC) AS r
                              FROM (SELECT DISTINCT series, ds FROM series_points)) WHERE r <= {EDGE_DAYS}) k
  ON s.series = k.series AND s.ds = k.ds
"""

# Rows of each series' earliest days.
EARLIEST_DAYS_SQL = f"""
SELECT s.series, s.ds, s.y FROM series_points s
JOIN (SELECT series, ds FROM (SELECT series, ds, row_number() OVER (PARTITION BY series ORDER BY ds ASC) AS r
                              FROM (SELECT DISTINCT series, ds FROM series_points)) WHERE r <= {EDGE_DAYS}) k
  ON s.series = k.series AND s.ds = k.ds
"""

# First delivery of each request.
DEDUPE_SCORE_REQUESTS_SQL = """
SELECT request_id, received_at, feature_1 FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, feature_1 NULLS LAST) AS rn
  FROM score_requests) WHERE rn = 1
"""

# Distinct crash rows.
DEDUPE_CRASHES_SQL = "SELECT DISTINCT * FROM crashes"

# Distinct person rows.
DEDUPE_PERSON_SQL = "SELECT DISTINCT * FROM person"

# Date asked for by each scoring request: trimmed text, year-month-day with dashes,
# optionally followed by a time; NULL unless it names a real date.
REQUEST_DATE_SQL = r"""
CASE WHEN regexp_matches(trim(feature_1),
       '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ]([01]?[0-9]|2[0-3]):[0-5]?[0-9](:[0-5]?[0-9](\.[0-9]+)?)?)?$')
     THEN CAST(try_strptime(regexp_extract(trim(feature_1), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}', 0), '%Y-%m-%d') AS DATE)
END"""

# Requests whose date text cannot be read.
UNREADABLE_SCORE_REQUESTS_SQL = (
    "SELECT request_id, received_at, feature_1 FROM score_requests WHERE (" + REQUEST_DATE_SQL + ") IS NULL"
)
