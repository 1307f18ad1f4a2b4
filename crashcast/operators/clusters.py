"""Density-based clusters of places on the globe.

Places are put into cubes so small that all places of one cube are neighbours.
A cube with enough rows settles its places without comparing them, so only
places in thin cubes look at the cubes around.  Cubes are linked by their
outermost core places first; other pairs of places are compared only where that
leaves neighbouring cubes in different clusters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.operators.components import connected
from crashcast.operators.nearest import EARTH_RADIUS_M, distance_m
from crashcast.session import stage_table

#: Radii from which on cubes no longer fit the curved surface.
WIDEST_M = 100_000


def _cube(radius_m: float) -> Column:
    edge = radius_m / 3**0.5 * 0.999  # a little less, as the way over the surface is longer than straight through
    lat, lon = F.radians("latitude"), F.radians("longitude")
    at = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*[F.floor(c * EARTH_RADIUS_M / edge).alias(name) for name, c in at.items()])


def cluster_places(places: DataFrame, radius_m: float, least: int) -> DataFrame:
    """Adds ``core`` and ``cluster`` to distinct ``places`` (latitude, longitude, n rows, name).

    A place is core if places up to ``radius_m`` away, itself included, have
    ``least`` rows.  Core places linked by steps of that length form a cluster,
    called by its smallest name.  Others join the nearest core place in reach;
    of those equally near, the one with the smallest cluster name.
    """
    if not 0 < radius_m <= WIDEST_M:
        raise ValueError(f"radius_m must be above 0 and at most {WIDEST_M}")
    spark, at = places.sparkSession, ["latitude", "longitude"]
    places = stage_table(spark, places.withColumn("cube", _cube(radius_m)), "places")
    cubes = places.groupBy("cube").agg(F.sum("n").alias("crowd"))
    steps = F.array(*[F.struct(*[F.lit(i).alias(n) for n, i in zip("xyz", s)]) for s in ((a, b, c) for a in range(-2, 3) for b in range(-2, 3) for c in range(-2, 3))])
    around = cubes.select("cube", F.explode(steps).alias("s"))
    around = around.select("cube", F.struct(*[(F.col(f"cube.{n}") + F.col(f"s.{n}")).alias(n) for n in "xyz"]).alias("other"))
    near = stage_table(spark, around.join(cubes.select(F.col("cube").alias("other")), "other").select("cube", "other"), "near-cubes")

    def reach(some: DataFrame, others: DataFrame, pairs: DataFrame = near) -> DataFrame:
        """Pairs of places at most ``radius_m`` apart; columns of the second have a line before their name."""
        renamed = others.select(*[F.col(c).alias("other" if c == "cube" else f"_{c}") for c in others.columns])
        metres = distance_m(F.col("latitude"), F.col("longitude"), F.col("_latitude"), F.col("_longitude"))
        return some.join(pairs, "cube").join(renamed, "other").withColumn("m", metres).where(F.col("m") <= radius_m)

    thin = places.join(cubes.where(F.col("crowd") < least), "cube")
    lone = reach(thin.select(*at, "cube"), places.select(*at, "n", "cube")).groupBy(*at).agg(F.sum("_n").alias("found"))
    lone = lone.where(F.col("found") < least).select(*at, F.lit(False).alias("core"))
    marked = places.join(lone, at, "left").withColumn("core", F.coalesce("core", F.lit(True)))
    marked = stage_table(spark, marked, "core-places")
    core = marked.where("core")

    place, turned = F.struct(*at), F.struct("longitude", "latitude")
    ends = [F.min(place), F.max(place), F.min_by(place, turned), F.max_by(place, turned)]
    outer = core.groupBy("cube").agg(F.array_distinct(F.array(*ends)).alias("p")).select("cube", F.inline("p"))
    half = near.where("cube < other")
    edges = reach(outer, outer, half).select(F.col("cube").alias("a"), F.col("other").alias("b"))
    roots = connected(core.select(F.col("cube").alias("node")).distinct(), edges)
    a, b = (roots.select(F.col("node").alias(c), F.col("root").alias(r)) for c, r in (("cube", "a"), ("other", "b")))
    apart = half.join(a, "cube").join(b, "other").where("a <> b")
    edges = reach(core.select(*at, "cube"), core.select(*at, "cube"), apart).select("a", "b")
    joined = connected(roots.select(F.col("root").alias("node")).distinct(), edges)
    roots = roots.select(F.col("node").alias("cube"), F.col("root").alias("node")).join(joined, "node")
    named = core.join(roots.select("cube", "root"), "cube")
    names = named.groupBy("root").agg(F.min("name").alias("cluster"))
    named = stage_table(spark, named.join(names, "root").select(*at, "cube", "cluster"), "named-places")

    edge = reach(marked.where("NOT core").select(*at, "cube"), named)
    best = edge.groupBy(*at).agg(F.min(F.struct("m", "_cluster")).getField("_cluster").alias("cluster"))
    found = named.select(*at, "cluster").unionByName(best)
    return marked.drop("cube").join(found, at, "left")
