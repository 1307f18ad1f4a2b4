"""Streaming jobs: restarts neither lose nor repeat rows, and late rows update old days."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from crashcast import schemas
from crashcast.operators.aggregates import daily_people_and_crashes
from crashcast.plans.ingest import conform_feed_records
from crashcast.streaming.daily_counts import stream_daily_people
from crashcast.streaming.ingest import ingest_feed_stream, landed_stream
from crashcast.streaming.scoring import stream_score_requests

D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
MODEL = {"start": D1, "span_days": 100, "y_scale": 10.0, "k": 1.0, "m": 0.5, "sigma": 0.1,
         "changepoints": [0.5], "delta": [0.2], "weekly": [], "yearly": []}


def _land(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, "staging", name))
    staged = os.path.join(folder, "staging", name)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.link(os.path.join(staged, part), os.path.join(folder, "landing", f"{name}.parquet"))


def _pages(spark, day, ids, fetched_hour):
    # Made-up feed records for the test.
    body = json.dumps([{"collision_id": str(i), "crash_date": f"{day.isoformat()}T00:00:00.000"} for i in ids] + [{"collision_id": "bad"}])
    fetched = dt.datetime(2025, 1, 10, fetched_hour, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([("crashes", day, 0, fetched, 200, body)], schemas.FEED_PAGES)


def test_feed_stream_survives_restart(spark, scratch):
    os.makedirs(os.path.join(scratch, "landing"))
    args = (os.path.join(scratch, "landing"), "crashes", f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck")
    first = _pages(spark, D1, [1, 2], 1)
    _land(first, scratch, "a")
    assert ingest_feed_stream(spark, *args).count() == 2
    late = _pages(spark, D1, [3], 5).unionByName(_pages(spark, D2, [4], 6))
    _land(late, scratch, "b")
    out = ingest_feed_stream(spark, *args)
    again = ingest_feed_stream(spark, *args)
    expected = conform_feed_records(first.unionByName(late), "crashes", D1, D2)
    assert sorted(r.collision_id for r in out.collect()) == sorted(r.collision_id for r in expected.collect()) == [1, 2, 3, 4]
    assert again.count() == 4
    assert spark.read.schema(schemas.REJECTED_RECORD).parquet(f"{scratch}/q").count() == 3


def test_daily_people_stream_takes_late_rows(spark, scratch):
    os.makedirs(os.path.join(scratch, "landing"))
    cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.PERSON.fields if f.name not in ("unique_id", "collision_id", "crash_date")]
    def rows(data):
        return spark.createDataFrame(data, "unique_id long, collision_id long, crash_date date").select(
            "unique_id", "collision_id", "crash_date", *cols).select(*schemas.PERSON.names)
    early = rows([(1, 10, D1), (2, 10, D1), (3, 11, D2), (4, None, D2)])
    late = rows([(5, 12, D1), (6, 10, D1), (7, 11, D2), (8, 13, None)])
    _land(early, scratch, "a")
    stream = lambda: stream_daily_people(spark, landed_stream(spark, f"{scratch}/landing", schemas.PERSON), f"{scratch}/work")
    stream()
    _land(late, scratch, "b")
    got = sorted(tuple(r) for r in stream().collect())
    again = sorted(tuple(r) for r in stream().collect())
    want = sorted(tuple(r) for r in daily_people_and_crashes(early.unionByName(late)).collect())
    assert got == want == again == [(D1, 4, 2), (D2, 3, 1)]


def test_score_stream_writes_each_request_once(spark, scratch):
    os.makedirs(os.path.join(scratch, "landing"))
    at = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    reqs = spark.createDataFrame([(1, at, "2025-01-11"), (2, at, "nope"), (3, at, None)], schemas.SCORE_REQUESTS)
    _land(reqs, scratch, "a")
    run = lambda: stream_score_requests(
        spark, landed_stream(spark, f"{scratch}/landing", schemas.SCORE_REQUESTS), MODEL, f"{scratch}/s", f"{scratch}/ck")
    run()
    out = {r.request_id: r for r in run().collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[2].ds is None and out[2].yhat is None
    assert out[1].yhat == pytest.approx(10.0 * (0.5 + 0.1))


def test_daily_rows_stream_updates_old_days(spark, scratch):
    from crashcast.streaming.daily_counts import stream_daily_crash_rows

    os.makedirs(os.path.join(scratch, "landing"))
    cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.CRASHES.fields if f.name not in ("collision_id", "crash_date")]

    def rows(data):
        return spark.createDataFrame(data, "collision_id long, crash_date date").select(
            "collision_id", "crash_date", *cols).select(*schemas.CRASHES.names)

    run = lambda: sorted(tuple(r) for r in stream_daily_crash_rows(
        spark, landed_stream(spark, f"{scratch}/landing", schemas.CRASHES), f"{scratch}/work").collect())
    _land(rows([(1, D1), (1, D1), (2, D2)]), scratch, "a")
    assert run() == [(D1, 2), (D2, 1)]
    _land(rows([(3, D1), (4, None)]), scratch, "b")
    assert run() == [(D1, 3), (D2, 1)]
    assert run() == [(D1, 3), (D2, 1)]


def test_streams_with_nothing_landed_read_as_empty(spark, scratch):
    from crashcast.streaming.daily_counts import stream_daily_crash_rows

    os.makedirs(os.path.join(scratch, "landing"))
    out = ingest_feed_stream(spark, f"{scratch}/landing", "crashes", f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck")
    assert out.count() == 0 and out.columns == schemas.CRASHES.names
    counts = stream_daily_crash_rows(spark, landed_stream(spark, f"{scratch}/landing", schemas.CRASHES), f"{scratch}/w")
    assert counts.count() == 0
