"""Reloads that repeat, tables stored as folders, and text that only looks well formed."""

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import functions as F

from crashcast import schemas
from crashcast.functions.dates import feed_date
from crashcast.functions.numbers import strict_long
from crashcast.plans.ingest import backfill, merge_changed_days, read_load_log
from crashcast.sources.warehouse import read_warehouse, write_new_table
from crashcast.streaming.daily_counts import run_stream_daily_crash_rows
from crashcast.operators.aggregates import approx_daily_distinct_crashes, daily_series


def test_replacing_twice_keeps_stray_records_once(spark, scratch):
    # Made-up records: one of the day asked for, one of another day, one of that day twice, one without a date.
    record = lambda i, day: {"collision_id": str(i)} | ({"crash_date": f"{day}T00:00:00.000"} if day else {})
    body = json.dumps([record(1, "2025-11-14"), record(2, "2025-12-01"), record(3, "2025-12-01"), record(3, "2025-12-01"), record(4, None)])
    page = ("crashes", dt.date(2025, 11, 14), 0, dt.datetime(2025, 11, 20, 8), 200, body)
    pages = spark.createDataFrame([page], schemas.FEED_PAGES)
    target = f"{scratch}/crashes"
    found = []
    for _ in range(2):
        backfill(spark, pages, target, "crashes", "2025-11-14", "2025-11-14", mode="replace")
        found.append(sorted(r.collision_id for r in read_warehouse(spark, target, schemas.CRASHES).collect()))
    assert found == [[1, 2, 3, 3, 4]] * 2


def test_stream_reads_a_table_stored_as_a_folder(spark, data_root, scratch):
    crashes = spark.read.parquet(f"{data_root}/sf0.001/crashes.parquet")
    crashes.repartition(3).write.parquet(f"{scratch}/crashes.parquet")
    streamed = {(r[0], r[1]) for r in run_stream_daily_crash_rows(spark, scratch).collect()}
    assert streamed == {(r.ds, r.y) for r in daily_series(crashes).collect()}


def test_text_with_a_trailing_newline_is_refused(spark):
    rows = spark.createDataFrame([("12\n", "2025-01-01T00:00:00.0\n"), ("12", "2025-01-01T00:00:60.0")], "n string, d string")
    assert [tuple(r) for r in rows.select(strict_long("n"), feed_date("d")).collect()] == [(None, None), (12, None)]


def test_distinct_estimates_hold_on_small_and_large_days(spark):
    days = spark.range(300_000).select(
        F.when(F.col("id") < 5, dt.date(2025, 1, 1)).otherwise(dt.date(2025, 1, 2)).alias("crash_date"),
        F.col("id").alias("collision_id"),
    )
    found = {r.ds.day: r.crashes for r in approx_daily_distinct_crashes(days).collect()}
    assert found[1] == 5 and abs(found[2] / 299_995 - 1) < 0.05


def _page(spark, day, records, status=200):
    body = json.dumps(records) if status == 200 else "error"
    return spark.createDataFrame([("crashes", day, 0, dt.datetime(2025, 1, 20, 8), status, body)], schemas.FEED_PAGES)


def test_load_log_keeps_every_planned_day(spark, scratch):
    # Made-up records: one good, one whose id is no number.
    day = dt.date(2025, 1, 1)
    pages = _page(spark, day, [{"collision_id": "1"}, {"collision_id": "x"}]).union(_page(spark, dt.date(2025, 1, 2), [], 503))
    for _ in range(2):
        backfill(spark, pages, f"{scratch}/t", "crashes", day, "2025-01-03", log=f"{scratch}/log")
    log = read_load_log(spark, f"{scratch}/log")
    found = sorted((r.request_day.day, r.loaded, r.rows_valid, r.rows_rejected, r.http_status) for r in log.collect())
    assert found == [(1, True, 1, 1, None)] * 2 + [(2, False, 0, 0, 503)] * 2 + [(3, False, 0, 0, None)] * 2


def test_merge_writes_changed_days_only(spark, scratch):
    # Made-up rows: 1 is revised, 2 moves to another day, 3 stays, 4 is stored twice, 5 gets a date.
    days = {1: 1, 2: 2, 3: 3, 4: 4, 5: None}
    date = lambda d: d and dt.date(2025, 1, d)
    rows = [(i, date(d), 0) for i, d in days.items()] + [(4, date(4), 0)]
    stored = spark.createDataFrame(rows, "collision_id long, crash_date date, number_of_persons_injured long")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.CRASHES if f.name not in stored.columns]
    target = f"{scratch}/crashes"
    write_new_table(stored.select("*", *missing).select(*schemas.CRASHES.names), target)
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(target).glob("crash_date=2025-01-03/*.parquet")}
    untouched = files()
    record = lambda i, d, n: {"collision_id": str(i), "crash_date": f"2025-01-0{d}T00:00:00.0", "number_of_persons_injured": str(n)}
    pages = _page(spark, date(1), [record(1, 1, 7), record(2, 5, 0), record(3, 3, 0), record(5, 5, 0)])
    changes = {tuple(r) for r in merge_changed_days(spark, pages, "crashes", target).collect()}
    assert changes == {(date(1), 1, 1, 1, 1), (date(2), 1, 0, 0, 1), (date(4), 2, 1, 0, 0), (None, 1, 0, 0, 1), (date(5), 0, 2, 2, 0)}
    found = sorted((r.collision_id, r.crash_date.day, r.number_of_persons_injured) for r in read_warehouse(spark, target, schemas.CRASHES).collect())
    assert found == [(1, 1, 7), (2, 5, 0), (3, 3, 0), (4, 4, 0), (5, 5, 0)]
    assert files() == untouched and untouched
    assert merge_changed_days(spark, pages, "crashes", target).isEmpty()
