"""Feed ingestion on small feed pages built here.

The records below are made up for the test: they imitate the feed's shape
(quoted numbers, timestamps with fractions, extra keys) with invented values.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from crashcast import schemas
from crashcast.plans.ingest import (
    backfill,
    backfill_plan,
    conform_feed_records,
    feed_records,
    fetch_failures,
    ingest_lagged_day,
    late_feed_records,
    load_report,
    merge_latest,
    split_feed_rejects,
)
from crashcast.sources.warehouse import delete_days, read_warehouse, write_new_table

D1, D2, D3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)


def ts(day: dt.date, hour: int = 3) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc)


def crash(cid, day="2025-01-01T00:00:00.000", **extra):
    rec = {"collision_id": cid, "crash_date": day, "crash_time": "8:15", "latitude": "40.7", "longitude": "-73.9",
           "number_of_persons_injured": "1", "number_of_persons_killed": "0"}
    rec.update(extra)
    return {k: v for k, v in rec.items() if v is not None}


def page(dataset, day, fetched, body, status=200, page_no=0):
    text = body if isinstance(body, str) else json.dumps(body)
    return (dataset, day, page_no, fetched, status, text)


@pytest.fixture()
def pages(spark):
    rows = [
        # D1: first fetch misses collision 12; a later fetch has it and revises 11.
        page("crashes", D1, ts(D1 + dt.timedelta(days=6)), [crash("11"), crash("x13")]),
        page("crashes", D1, ts(D1 + dt.timedelta(days=9)), [crash("11", number_of_persons_injured="2"), crash("12")]),
        page("crashes", D1, ts(D1 + dt.timedelta(days=9)), [crash("11", number_of_persons_injured="2"), crash("12")]),
        # D2: a successful fetch with no records, then a failed fetch.
        page("crashes", D2, ts(D2 + dt.timedelta(days=6)), []),
        page("crashes", D2, ts(D2 + dt.timedelta(days=8)), "Too Many Requests", status=429),
        # D3: only a failed fetch, whose second page failed.
        page("crashes", D3, ts(D3 + dt.timedelta(days=6)), [crash("31", "2025-01-03T00:00:00.000")]),
        page("crashes", D3, ts(D3 + dt.timedelta(days=6)), "Server Error", status=500, page_no=3),
    ]
    return spark.createDataFrame(rows, schemas.FEED_PAGES)


def test_conform_cases(spark):
    records = [
        crash("1", "2025-01-01T00:00:00.000"),
        crash("2", "2025-01-01T23:59:59.123456"),
        {"collision_id": "3"},
        {"collision_id": "4", "crash_date": None},
        crash("5", "2025-01-01"),
        crash("6", "2025-01-01T00:00:00"),
        crash("7", "2025-02-30T00:00:00.000"),
        crash("8", ""),
        crash("x"),
        crash("1.0"),
        crash("12", zz_region_ref="7", CRASH_TIME="9:99", location={"latitude": "1"}),
    ]
    pages = spark.createDataFrame([page("crashes", D1, ts(D2), records)], schemas.FEED_PAGES)
    ok = {r.collision_id: r for r in conform_feed_records(pages, "crashes", D1, D1).collect()}
    assert sorted(ok) == [1, 2, 3, 4, 12]
    assert ok[1].crash_date == D1 and ok[2].crash_date == D1
    assert ok[3].crash_date is None and ok[4].crash_date is None
    assert ok[12].crash_time == "8:15" and ok[12].latitude == 40.7
    bad = sorted(
        (r.record_no, list(r.failed_columns)) for r in split_feed_rejects(pages, "crashes", D1, D1).collect()
    )
    assert bad == [(4, ["crash_date"]), (5, ["crash_date"]), (6, ["crash_date"]), (7, ["crash_date"]),
                   (8, ["collision_id"]), (9, ["collision_id"])]


def test_records_count_repeated_pages(pages):
    got = feed_records(pages, "crashes", D1, D1).groupBy("record_no").count().collect()
    assert sorted(tuple(r) for r in got) == [(0, 3), (1, 3)]
    assert feed_records(pages, "crashes", D2, D1).count() == 0


def _seed(spark, scratch, rows):
    target = f"{scratch}/crashes"
    df = spark.createDataFrame(rows, "collision_id long, crash_date date").select(
        *[F.col(c) if c in ("collision_id", "crash_date") else F.lit(None).cast(t).alias(c)
          for c, t in [(f.name, f.dataType) for f in schemas.CRASHES.fields]]
    )
    write_new_table(df, target)
    return target


def test_backfill_append_twice_doubles(spark, scratch, pages):
    target = _seed(spark, scratch, [(1, D1), (2, D2), (3, D3)])
    for _ in range(2):
        result = backfill(spark, pages, target, "crashes", D1, D3, "append", f"{scratch}/rejects")
    got = sorted(r.collision_id for r in read_warehouse(spark, target, schemas.CRASHES).collect())
    assert got == [1, 2, 3, 11, 11, 12, 12]
    report = {r.request_day: tuple(r)[1:] for r in result.report.collect()}
    assert report == {D1: (True, 2, 0, None), D2: (True, 0, 0, None), D3: (False, 0, 0, 500)}
    rejects = spark.read.schema(schemas.REJECTED_RECORD).parquet(f"{scratch}/rejects").count()
    assert rejects == 0


def test_backfill_replace_is_idempotent(spark, scratch, pages):
    target = _seed(spark, scratch, [(1, D1), (2, D2), (3, D3), (4, dt.date(2024, 12, 31))])
    for _ in range(2):
        backfill(spark, pages, target, "crashes", D1, D3, "replace")
    got = sorted((r.collision_id, r.crash_date) for r in read_warehouse(spark, target, schemas.CRASHES).collect())
    # D1 replaced by its latest fetch, D2 cleared by an empty successful fetch, D3 (failed) untouched.
    assert got == [(3, D3), (4, dt.date(2024, 12, 31)), (11, D1), (12, D1)]
    revised = [r for r in read_warehouse(spark, target, schemas.CRASHES).collect() if r.collision_id == 11]
    assert revised[0].number_of_persons_injured == 2


def test_inverted_range_plans_nothing(spark, scratch, pages):
    assert backfill_plan(spark, D3, D1).count() == 0
    target = _seed(spark, scratch, [(1, D1)])
    backfill(spark, pages, target, "crashes", D3, D1, "append")
    assert read_warehouse(spark, target, schemas.CRASHES).count() == 1


def test_load_report(pages):
    got = {r.request_day: tuple(r)[1:] for r in load_report(pages, "crashes", D1, dt.date(2025, 1, 4)).collect()}
    assert got == {
        D1: (True, 2, 0, None),
        D2: (True, 0, 0, None),
        D3: (False, 0, 0, 500),
        dt.date(2025, 1, 4): (False, 0, 0, None),
    }


def test_fetch_failures(pages):
    got = sorted((r.dataset, r.request_day, r.last_status) for r in fetch_failures(pages, D1, D3).collect())
    assert got == [("crashes", D2, 429), ("crashes", D3, 500), ("person", D1, None), ("person", D2, None),
                   ("person", D3, None)]


def test_late_records(pages):
    got = [(r.request_day, r.record_id) for r in late_feed_records(pages).collect()]
    assert got == [(D1, "12")]


def test_lagged_day_ignores_fetches_after_today(spark, scratch, pages):
    target = f"{scratch}/collisions"
    early = ingest_lagged_day(spark, pages, target, D1 + dt.timedelta(days=6), dataset="crashes")
    assert [r.rows_valid for r in early.report.collect()] == [1]
    assert sorted(r.collision_id for r in read_warehouse(spark, target, schemas.CRASHES).collect()) == [11]


def test_merge_latest_is_idempotent(spark, pages):
    table = spark.createDataFrame([(11, D1), (11, D1), (99, D2), (None, D2)], "collision_id long, crash_date date")
    table = table.select(*[F.col(f.name) if f.name in ("collision_id", "crash_date") else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in schemas.CRASHES.fields])
    once = merge_latest(table, pages, "crashes")
    twice = merge_latest(once, pages, "crashes")
    key = lambda rows: sorted((tuple(r) for r in rows), key=str)
    assert key(once.collect()) == key(twice.collect())
    got = {r.collision_id: r.number_of_persons_injured for r in once.collect()}
    assert got == {11: 2, 12: 1, 31: 1, 99: None, None: None}


def test_delete_days(spark, scratch):
    target = _seed(spark, scratch, [(1, D1), (1, D1), (2, D2), (3, None)])
    after = delete_days(spark, target, schemas.CRASHES, [D1, dt.date(2030, 1, 1)])
    assert sorted((r.collision_id, r.crash_date) for r in after.collect()) == [(2, D2), (3, None)]
