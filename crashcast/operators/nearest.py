"""Exact nearest neighbours on the globe, by a grid whose cells grow until nothing nearer can exist.

Each place looks for neighbours in its own grid cell and the eight around it.
What it finds is final if it is no farther than the edge of these nine cells;
places without such a find look again in a grid of coarser cells.  Where places
are dense the finest grid settles almost all of them, so that few are left for
cells that hold many neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.session import stage_table

EARTH_RADIUS_M = 6_371_000.0
#: The globe is cut into 2 ** LEVEL cells around, about 38 m wide at the equator; each new round has cells 2 ** STEP times as wide.
LEVEL, STEP = 20, 2


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres; 0 for equal coordinates."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(level: int) -> tuple[Column, Column]:
    size = 360.0 / 2**level
    x = F.floor(F.pmod(F.col("longitude"), F.lit(360.0)) / size)
    return F.pmod(x, F.lit(2**level)).alias("x"), F.floor((F.col("latitude") + 90) / size).alias("y")


def _certain_m(level: int) -> Column:
    """How far a place can see: any place nearer than this lies in its cell or one of the eight around."""
    width = F.radians(F.lit(360.0 / 2**level))
    if level == 0:
        return F.lit(float("inf"))  # one cell holds all
    if level <= 2:
        return F.lit(0.0)
    # A meridian that is ``width`` away comes nearest on a great circle that bends towards the pole.
    return EARTH_RADIUS_M * F.asin(F.greatest(F.cos(F.radians("latitude")), F.lit(0.0)) * F.sin(width))


def nearest_labels(places: DataFrame, labelled: DataFrame, label: str) -> DataFrame:
    """``(latitude, longitude, label, distance_m)`` of the nearest labelled place for each distinct place.

    Both tables have latitude and longitude; rows that lack one are left out.
    Of labels equally near, the alphabetically first wins.  Without labelled
    places there are no rows.
    """
    spark, at = places.sparkSession, ["latitude", "longitude"]
    targets = labelled.where(F.col(label).isNotNull()).dropna(subset=at).groupBy(*at).agg(F.min(label).alias("_label"))
    targets = stage_table(spark, targets, "labelled-places")
    rest = stage_table(spark, places.select(*at).dropna().distinct(), "places")
    targets = targets.select(F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "_label", *at)
    settled, level = [], LEVEL
    while not rest.isEmpty() and (settled or not targets.isEmpty()):
        x, y = _cell(level)
        around = [F.struct(F.pmod(x + i, F.lit(2**level)).alias("x"), (y + j).alias("y")) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        cells = [F.struct(x, y)] if level == 0 else around
        near = rest.select(*at, F.explode(F.array_distinct(F.array(*cells))).alias("_cell"))
        found = near.join(targets.select("_lat", "_lon", "_label", F.struct(x, y).alias("_cell")), "_cell")
        metres = distance_m(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
        best = found.groupBy(*at).agg(F.min(F.struct(metres.alias("m"), F.col("_label").alias("l"))).alias("_best"))
        best = stage_table(spark, best.where(F.col("_best.m") <= _certain_m(level)), f"nearest-{level}")
        settled.append(best)
        rest = stage_table(spark, rest.join(best, at, "left_anti"), f"places-{level}")
        level = max(level - STEP, 0)
    if not settled:
        return rest.select(*at, F.lit(None).cast("string").alias(label), F.lit(None).cast("double").alias("distance_m")).limit(0)
    every = settled[0]
    for more in settled[1:]:
        every = every.unionByName(more)
    return every.select(*at, F.col("_best.l").alias(label), F.col("_best.m").alias("distance_m"))
