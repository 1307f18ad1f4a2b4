"""Loading only what is new: against a statement, in many runs, and after a crash."""

import datetime as dt
import json
import os
from pathlib import Path

import pytest

from crashcast import schemas
from crashcast.plans import fetch_log
from crashcast.plans.ingest import conform_feed_records
from crashcast.sources.tables import read_feed_pages
from tests.oracle import assert_same, rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_log_matches_statement(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    assert_same(fetch_log.run_load_new_fetches(spark, sf_dir), sf_dir, fetch_log.LOAD_NEW_FETCHES_SQL)


def files(folder):
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_many_runs_give_what_one_run_gives(spark, data_root, scratch):
    pages = read_feed_pages(spark, os.path.join(data_root, "sf0.001"))
    fetch_log.load_new_fetches(spark, pages, f"{scratch}/once")
    for until in ("2025-12-20", "2025-11-30", "2026-01-01", "2027-01-01"):
        fetch_log.load_new_fetches(spark, pages.where(f"fetched_at < '{until}'"), f"{scratch}/often")
    assert rows(fetch_log.read_fetch_log(spark, f"{scratch}/once")) == rows(fetch_log.read_fetch_log(spark, f"{scratch}/often"))
    for dataset in schemas.DATASET_SCHEMAS:
        one, many = (rows(fetch_log.read_loaded(spark, f"{scratch}/{name}", dataset)) for name in ("once", "often"))
        assert one == many and one[1]
    before = files(f"{scratch}/often")
    fetch_log.load_new_fetches(spark, pages, f"{scratch}/often")
    assert files(f"{scratch}/often") == before


DAY = dt.date(2025, 1, 1)


def page(spark, fetched, ids, status=200, no=0):
    """A made-up page of crash records with these ids."""
    body = json.dumps([{"collision_id": str(i), "crash_date": "2025-01-01T00:00:00.0"} for i in ids]) if status == 200 else "busy"
    return spark.createDataFrame([("crashes", DAY, no, dt.datetime(2025, 1, fetched, 8), status, body)], schemas.FEED_PAGES)


def loaded(spark, folder):
    return sorted(r.collision_id for r in fetch_log.read_loaded(spark, folder, "crashes").collect())


def test_a_run_that_dies_before_the_log_is_repeated(spark, scratch, monkeypatch):
    fetch_log.load_new_fetches(spark, page(spark, 7, [1, 2]), scratch)
    both = page(spark, 7, [1, 2]).union(page(spark, 9, [1, 2, 3, "x"]))
    with monkeypatch.context() as patched:
        patched.setattr(fetch_log, "_log_fetches", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            fetch_log.load_new_fetches(spark, both, scratch)
    assert fetch_log.read_fetch_log(spark, scratch).count() == 1
    log = fetch_log.load_new_fetches(spark, both, scratch)
    assert sorted((r.fetched_on.day, r.rows_inserted, r.rows_rejected) for r in log.collect()) == [(7, 2, 0), (9, 3, 1)]
    assert loaded(spark, scratch) == [1, 2, 3]
    assert spark.read.parquet(f"{scratch}/rejected").count() == 1


def test_failed_empty_and_late_fetches(spark, scratch):
    take = lambda *pages: fetch_log.load_new_fetches(spark, pages[0] if len(pages) == 1 else pages[0].union(pages[1]), scratch)
    take(page(spark, 8, [5, 6]))
    log = take(page(spark, 9, [7]), page(spark, 9, [], 503, no=1))
    assert [(r.loaded, r.rows_inserted, r.http_status, r.error) for r in log.where("NOT loaded").collect()] == [(False, 0, 503, "busy")]
    assert loaded(spark, scratch) == [5, 6]
    take(page(spark, 7, [4]))  # an earlier fetch that comes in late is logged only
    assert loaded(spark, scratch) == [5, 6]
    take(page(spark, 10, []))
    assert loaded(spark, scratch) == [] and fetch_log.read_fetch_log(spark, scratch).count() == 4


def test_loaded_rows_are_those_of_the_feed(spark, scratch):
    pages = page(spark, 8, [1, 1, 2])
    fetch_log.load_new_fetches(spark, pages, scratch)
    expected = conform_feed_records(pages, "crashes", DAY, DAY)
    assert rows(fetch_log.read_loaded(spark, scratch, "crashes").drop("request_day")) == rows(expected)
