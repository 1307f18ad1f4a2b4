"""Filling in boroughs: against brute force on stored and made-up places."""

import math
import os
import random

import pytest

from crashcast.operators import nearest
from crashcast.plans import places
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_boroughs_match_statement(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    assert_same(places.run_fill_missing_boroughs(spark, sf_dir), sf_dir, places.FILL_MISSING_BOROUGHS_SQL)


def metres(a, b):
    h = math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    h += math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * nearest.EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1)))


def test_nearest_anywhere_on_the_globe(spark):
    # Made-up places: crowds, lone ones on the other side of the globe, at the poles and at the date line.
    rng = random.Random(3)
    crowd = lambda lat, lon, spread, n: [(lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread)) for _ in range(n)]
    labelled = [*crowd(41, -73, 0.01, 60), *crowd(41.5, -73.4, 0.2, 40), (-20.0, 179.99), (89.5, 10.0), (0.5, 3.0)]
    asked = [*crowd(41, -73, 0.01, 40), *crowd(41.2, -73.2, 0.5, 40), *crowd(0, 0, 60, 60), (-20.0, -179.99), (89.5, -170.0), labelled[5]]
    rows = [(*p, rng.choice("abc")) for p in labelled]
    found = nearest.nearest_labels(
        spark.createDataFrame(asked, "latitude double, longitude double"),
        spark.createDataFrame(rows, "latitude double, longitude double, name string"),
        "name",
    ).collect()
    assert len(found) == len(set(asked))
    for r in found:
        best = min((metres((r.latitude, r.longitude), p), name) for *p, name in rows)
        assert abs(r.distance_m - best[0]) < 1e-3 and r.name == best[1]


def test_ties_missing_places_and_empty_tables(spark):
    # Made-up rows: two boroughs at one corner, a row on it, one without a place, one at latitude 0, one that is itself located.
    schema = "collision_id long, crash_date date, borough string, latitude double, longitude double"
    rows = [(1, None, "B", 41.0, -73.0), (2, None, "A", 41.0, -73.0), (3, None, None, 41.0, -73.0), (4, None, None, None, -73.0),
            (5, None, None, 0.0, 0.0), (6, None, "C", None, None), (7, None, None, 41.001, -73.0), (7, None, None, 41.001, -73.0)]
    found = sorted(tuple(r)[:1] + tuple(r)[2:4] for r in places.fill_missing_boroughs(spark.createDataFrame(rows, schema)).collect())
    assert found == [(1, "B", False), (2, "A", False), (3, "A", True), (4, None, False), (5, None, False), (6, "C", False), (7, "A", True), (7, "A", True)]
    lacking = spark.createDataFrame(rows[2:5], schema)
    assert {(r.borough, r.filled, r.distance_m) for r in places.fill_missing_boroughs(lacking).collect()} == {(None, False, None)}
    assert places.fill_missing_boroughs(lacking.limit(0)).count() == 0
