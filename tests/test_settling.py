"""Counts still filling in, and bounds from known errors."""

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from crashcast import schemas
from crashcast.plans import settling
from crashcast.plans.ingest import delivered_ids
from crashcast.sources.feed import fetch_outcomes
from crashcast.sources.tables import read_feed_pages
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bounds_match_statement(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    assert_same(settling.run_calibrated_bounds(spark, sf_dir), sf_dir, settling.CALIBRATED_BOUNDS_SQL)


def test_bounds_hold_for_four_in_five_days(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    found = settling.run_calibrated_bounds(spark, base).where("known_errors >= 50")
    counts = spark.read.parquet(f"{base}/crashes.parquet").groupBy("crash_date").count()
    inside = found.join(counts, found["ds"] == counts["crash_date"]).selectExpr("avg(double(count BETWEEN yhat_lower AND yhat_upper))")
    assert 0.75 < inside.first()[0] < 0.87


def test_estimates_come_nearer_to_the_final_counts(spark, data_root):
    pages = read_feed_pages(spark, os.path.join(data_root, "sf0.1")).cache()
    outcomes = fetch_outcomes(pages).where("succeeded").cache()
    last = {(r.dataset, r.request_day): r.day for r in outcomes.groupBy("dataset", "request_day").agg({"fetch_day": "max"}).toDF("dataset", "request_day", "day").collect()}
    final = delivered_ids(pages, outcomes).select("dataset", "request_day", "record_id").distinct().groupBy("dataset", "request_day").count()
    final = {(r.dataset, r.request_day): r["count"] for r in final.collect()}
    raw, estimated = defaultdict(float), defaultdict(float)
    for days in range(0, 44, 6):
        as_of = dt.date(2025, 11, 20) + dt.timedelta(days=days)
        for r in settling.estimate_final_counts(pages, as_of).collect():
            assert r.expected >= r.records
            key = r.dataset, r.request_day
            if last[key] > as_of:
                raw[r.dataset] += abs(r.records - final[key])
                estimated[r.dataset] += abs(r.expected - final[key])
    assert set(raw) == {"crashes", "person"} and all(estimated[d] < raw[d] for d in raw)


def test_growth_follows_from_older_days(spark):
    # A made-up feed: every day is fetched on the next day with 8 records, and two days later with 2 more.
    def page(day, after, ids):
        at = dt.datetime.combine(day + dt.timedelta(days=after), dt.time(8))
        return "crashes", day, 0, at, 200, json.dumps([{"collision_id": f"{day}-{i}"} for i in ids])

    first = dt.date(2025, 1, 1)
    days = [first + dt.timedelta(days=i) for i in range(20)]
    rows = [page(d, 1, range(8)) for d in days] + [page(d, 3, range(10)) for d in days]
    pages = spark.createDataFrame([*rows, rows[0]], schemas.FEED_PAGES)
    found = {r.request_day: (r.records, round(r.expected, 6)) for r in settling.estimate_final_counts(pages, days[9]).collect()}
    assert found == {d: (10, 10) if i < 7 else (8, 10) for i, d in enumerate(days[:9])}
    assert settling.estimate_final_counts(pages, "2024-12-31").count() == 0
