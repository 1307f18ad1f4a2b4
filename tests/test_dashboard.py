"""The dashboard refresh: correct after a run that died, and without effect the second time."""

import datetime as dt
import json

import pytest

from crashcast import schemas
from crashcast.plans import dashboard, ingest, reports
from crashcast.sources.warehouse import read_warehouse, write_new_table

DAY = dt.date(2024, 1, 30)
NEXT = dt.date(2024, 2, 1)


def table(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)


def page(dataset, day, *records):
    return ("%s" % dataset, day, 0, dt.datetime(2024, 3, 1, 12), 200, json.dumps(records))


def test_refresh_resumes_and_settles(spark, scratch, monkeypatch):
    # Made-up rows: the feed moves collision 3, alone in February, to 30 January and adds a person to collision 1.
    place = {"latitude": 41.0, "longitude": -73.0}
    crashes = [{"collision_id": i, "crash_date": d, **place} for i, d in ((1, DAY), (2, DAY), (3, NEXT))]
    write_new_table(table(spark, schemas.CRASHES, *crashes), f"{scratch}/d/crashes")
    write_new_table(table(spark, schemas.PERSON, {"unique_id": 7, "collision_id": 1, "crash_date": DAY}), f"{scratch}/d/person")
    forecasts = table(spark, schemas.PREDICTIONS, {"cutoff": DAY, "ds": DAY, "yhat": 1.5, "yhat_lower": 1.0, "yhat_upper": 2.0})
    moved = {"collision_id": "3", "crash_date": "2024-01-30T00:00:00.000", "latitude": "41.0", "longitude": "-73.0"}
    joined = {"unique_id": "8", "collision_id": "1", "crash_date": "2024-01-30T00:00:00.000"}
    none = spark.createDataFrame([], schemas.FEED_PAGES)
    feed = spark.createDataFrame([page("crashes", DAY, moved), page("person", DAY, joined)], schemas.FEED_PAGES)
    run = lambda pages, known=forecasts: sorted(
        tuple(r) for r in dashboard.refresh_dashboard(spark, pages, known, f"{scratch}/d", f"{scratch}/rejects").collect()
    )
    assert run(none) == [(DAY, 2, 1, 2, 1.0, 2.0, 1), (NEXT, 1, 0, 0, 0.0, 0.0, None)]

    def die(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(dashboard, "daily_figures", die)
        with pytest.raises(RuntimeError):
            run(feed)
    wanted = [(DAY, 3, 2, 2, 1.0, 2.0, 2)]
    assert run(feed) == wanted
    points = spark.read.parquet(f"{scratch}/d/points").drop("month", "crash_date")
    stored = [read_warehouse(spark, f"{scratch}/d/{d}", s) for d, s in schemas.DATASET_SCHEMAS.items()]
    assert sorted(map(tuple, points.collect())) == sorted(map(tuple, reports.crash_points(*stored, DAY).select(points.columns).collect()))
    with monkeypatch.context() as broken:
        broken.setattr(dashboard, "daily_figures", die)  # would fail if anything were worked out again
        assert run(feed) == wanted
    later = table(spark, schemas.PREDICTIONS, {"cutoff": NEXT, "ds": DAY, "yhat": 4.0, "yhat_lower": 3.0, "yhat_upper": 5.0})
    assert run(feed, later) == [(DAY, 3, 2, 4, 3.0, 5.0, -1)]


def test_merge_compares_only_days_that_can_change(spark, scratch):
    # Made-up rows: day 1 is left alone, 2 has a repeated row, the feed moves collision 4 from day 3 to day 4; one row has no date.
    day = lambda n: dt.date(2024, 1, n)
    rows = [(1, day(1)), (None, day(1)), (2, day(2)), (2, day(2)), (3, day(2)), (4, day(3)), (5, day(3)), (6, None), (6, None)]
    stored = table(spark, schemas.CRASHES, *[{"collision_id": i, "crash_date": d} for i, d in rows])
    fed = table(spark, schemas.CRASHES, {"collision_id": 4, "crash_date": day(4)})
    at_stake = {r[0] for r in ingest.days_at_stake(stored, fed, "crashes").collect()}
    assert at_stake == {day(2), day(3), day(4), None}
    write_new_table(stored, f"{scratch}/crashes")
    moved = {"collision_id": "4", "crash_date": "2024-01-04T00:00:00.000"}
    feed = spark.createDataFrame([page("crashes", day(4), moved)], schemas.FEED_PAGES)
    merge = lambda: {tuple(r) for r in ingest.merge_changed_days(spark, feed, "crashes", f"{scratch}/crashes").collect()}
    assert merge() == {(day(2), 3, 2, 0, 0), (day(3), 2, 1, 0, 1), (day(4), 0, 1, 1, 0), (None, 2, 1, 0, 0)}
    left = read_warehouse(spark, f"{scratch}/crashes", schemas.CRASHES).select("collision_id", "crash_date").collect()
    assert len(left) == 7
    assert set(left) == ({*rows} - {(4, day(3))}) | {(4, day(4))}
    assert merge() == set()
