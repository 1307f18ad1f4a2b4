"""Collision clusters against brute force, on stored and made-up places."""

import os
import random

import pytest

from crashcast.operators.components import connected
from crashcast.plans import places
from crashcast.sources.tables import read_table
from tests.test_places import metres


def brute(rows, radius, least):
    """Clusters of rows (id, latitude, longitude) by comparing all pairs."""
    at = {}
    for i, lat, lon in rows:
        if i is not None and lat and lon is not None:
            at[i] = min(at.get(i, (lat, lon)), (lat, lon))
    near = {i: [j for j in at if abs(at[i][0] - at[j][0]) * 111_000 <= radius and metres(at[i], at[j]) <= radius] for i in at}
    core, name = {i for i in at if len(near[i]) >= least}, {}
    for i in sorted(core):
        todo = [] if i in name else [i]
        while todo:
            j = todo.pop()
            if j not in name:
                name[j] = i
                todo += [k for k in near[j] if k in core]
    edge = {i: min((metres(at[i], at[j]), name[j]) for j in near[i] if j in core)[1] for i in at if i not in core and core & set(near[i])}
    return {(i, *at[i], i in core, name.get(i, edge.get(i))) for i in at}


@pytest.mark.parametrize("folder, radius, least", [("sf0.001", 400.0, 4), ("odd", 900.0, 3)])
def test_stored_collisions(spark, data_root, folder, radius, least):
    crashes = read_table(spark, os.path.join(data_root, folder), "crashes")
    wanted = brute([tuple(r) for r in crashes.select("collision_id", "latitude", "longitude").collect()], radius, least)
    found = [tuple(r) for r in places.crash_clusters(crashes, radius, least).collect()]
    assert len(found) == len(wanted) and set(found) == wanted
    assert len({r[4] for r in wanted}) > 2


def test_shapes_and_odd_rows(spark):
    # Made-up places: a long chain, a crowd at one spot, loose ones over the date line and at the pole, rows without a place.
    rng = random.Random(1)
    rows = [(1000 - i, 41 + i * 0.0004, -73.0) for i in range(60)] + [(2000 + i, 42.0, -73.0) for i in range(30)]
    rows += [(3000 + i, 42 + rng.uniform(-0.002, 0.002), -73 + rng.uniform(-0.002, 0.002)) for i in range(80)]
    rows += [(4000 + i, 10.0, lon) for i, lon in enumerate((179.9998, -179.9998, 179.9995, 179.999))]
    rows += [(5000 + i, 89.9999, lon) for i, lon in enumerate((0.0, 90.0, 180.0, -90.0))]
    rows += [(6000, 0.0, 0.0), (6001, None, -73.0), (6002, 41.0, None), (2000, 42.0, -73.0), (2001, 43.0, -73.0)]
    df = spark.createDataFrame(rows, "collision_id long, latitude double, longitude double")
    found = [tuple(r) for r in places.crash_clusters(df, 60.0, 3).collect()]
    assert len(found) == len(set(found)) and set(found) == brute(rows, 60.0, 3)
    assert places.crash_clusters(df.limit(0), 60.0, 3).count() == 0


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(300) if i not in (99, 200)] + [(5, 5), (7, 3)]
    nodes = spark.createDataFrame([(i,) for i in range(302)], "node long")
    groups = {}
    for r in connected(nodes, spark.createDataFrame(edges, "a long, b long")).collect():
        groups.setdefault(r.root, []).append(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(100)), list(range(100, 201)), list(range(201, 301)), [301]]
