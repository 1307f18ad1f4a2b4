"""Where collisions happened: filling in what their records lack about the place, and where they crowd together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.operators.clusters import cluster_places
from crashcast.operators.filters import with_location
from crashcast.operators.nearest import nearest_labels
from crashcast.session import stage_table
from crashcast.sources.tables import read_table

#: By default, collisions crowd together where 20 of them lie within 100 m.
RADIUS_M, MIN_CRASHES = 100.0, 20


def fill_missing_boroughs(crashes: DataFrame) -> DataFrame:
    """Every crash row with its borough, or else that of the nearest located row that has one.

    ``filled`` marks boroughs found that way and ``distance_m`` tells how far
    away that row is.  Rows without a location keep their NULL.  Filled rows
    never serve as a source for others, and of boroughs equally near the
    alphabetically first wins.
    """
    at = ["latitude", "longitude"]
    rows = crashes.select("collision_id", "crash_date", "borough", *at)
    located = with_location(rows).where(F.col("longitude").isNotNull())
    found = nearest_labels(located.where("borough IS NULL"), located, "borough")
    lacking = F.col("borough").isNull() & F.col("latitude").isNotNull() & (F.col("latitude") != 0) & F.col("longitude").isNotNull()
    filled = rows.where(lacking).drop("borough").join(found, at, "left")
    kept = rows.where(~lacking).withColumn("distance_m", F.lit(None).cast("double"))
    columns = ["collision_id", "crash_date", "borough"]
    return kept.select(*columns, F.lit(False).alias("filled"), "distance_m").unionByName(
        filled.select(*columns, F.col("borough").isNotNull().alias("filled"), "distance_m")
    )


def run_fill_missing_boroughs(spark: SparkSession, base: str) -> DataFrame:
    """All stored crash rows with their boroughs filled in."""
    return fill_missing_boroughs(read_table(spark, base, "crashes"))


def crash_clusters(crashes: DataFrame, radius_m: float = RADIUS_M, min_crashes: int = MIN_CRASHES) -> DataFrame:
    """Each located collision, whether it is in the midst of others, and the cluster it belongs to.

    ``core`` collisions have ``min_crashes`` within ``radius_m``, themselves
    included.  A cluster is named by its smallest core collision.  A collision
    with several locations has the southernmost, then westernmost one.
    """
    at = ["latitude", "longitude"]
    rows = with_location(crashes).where("longitude IS NOT NULL AND collision_id IS NOT NULL")
    located = rows.groupBy("collision_id").agg(F.min(F.struct(*at)).alias("at")).select("collision_id", "at.*")
    located = stage_table(crashes.sparkSession, located, "located-crashes")
    places = located.groupBy(*at).agg(F.count("*").alias("n"), F.min("collision_id").alias("name"))
    found = cluster_places(places, radius_m, min_crashes)
    return located.join(found, at).select("collision_id", *at, "core", "cluster")


def run_crash_clusters(
    spark: SparkSession, base: str, radius_m: float = RADIUS_M, min_crashes: int = MIN_CRASHES
) -> DataFrame:
    """Clusters over the whole stored history."""
    return crash_clusters(read_table(spark, base, "crashes"), radius_m, min_crashes)


# Each crash row with its own borough or that of the nearest row that has one, by comparing all places.
FILL_MISSING_BOROUGHS_SQL = """
WITH places AS (SELECT latitude, longitude, min(borough) AS borough, bool_or(borough IS NULL) AS lacking
                FROM crashes WHERE latitude <> 0 AND longitude IS NOT NULL GROUP BY 1, 2),
distances AS (
  SELECT p.latitude, p.longitude, q.borough,
         2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(q.latitude - p.latitude) / 2), 2)
           + cos(radians(p.latitude)) * cos(radians(q.latitude)) * pow(sin(radians(q.longitude - p.longitude) / 2), 2)))) AS m
  FROM places p, places q WHERE p.lacking AND q.borough IS NOT NULL),
nearest AS (SELECT latitude, longitude, min((m, borough)) AS best FROM distances GROUP BY 1, 2)
SELECT c.collision_id, c.crash_date, coalesce(c.borough, n.best[2]) AS borough,
       c.borough IS NULL AND n.best IS NOT NULL AS filled,
       CASE WHEN c.borough IS NULL THEN n.best[1] END AS distance_m
FROM crashes c LEFT JOIN nearest n ON c.latitude = n.latitude AND c.longitude = n.longitude
"""
