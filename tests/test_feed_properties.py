"""Fetch selection and load reports against plain-Python brute force on generated feed pages.

The pages and records are made up for the test.
"""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from crashcast import schemas
from crashcast.plans.ingest import fetch_failures, load_report

DAYS = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(3)]

page_strategy = st.tuples(
    st.integers(0, 2),  # day index
    st.integers(0, 2),  # fetch number (fetched 6 + fetch days later)
    st.integers(0, 2),  # page number
    st.sampled_from([200, 200, 200, 429, 500]),
    st.lists(st.sampled_from(["1", "2", "3", "x4", "5"]), max_size=4),
    st.booleans(),  # land the page twice
)


def build(spec):
    rows = []
    for day_i, fetch, page, status, ids, twice in spec:
        day = DAYS[day_i]
        at = dt.datetime(day.year, day.month, day.day, 3, page, tzinfo=dt.timezone.utc) + dt.timedelta(days=6 + fetch)
        body = json.dumps([{"collision_id": i, "crash_date": f"{day.isoformat()}T00:00:00.000"} for i in ids]) if status == 200 else "error"
        row = ("crashes", day, page, at, status, body)
        rows += [row, row] if twice else [row]
    return rows


def expected(rows):
    fetches = {}
    for ds, day, page, at, status, body in set(rows):
        key = (day, at.date())
        fetches.setdefault(key, []).append((page, status, body))
    report, failures = {}, {}
    for day in DAYS:
        mine = sorted((k[1], v) for k, v in fetches.items() if k[0] == day)
        ok = [(f, pages) for f, pages in mine if all(s == 200 for _, s, _ in pages)]
        valid = rejected = 0
        if ok:
            for _, status, body in ok[-1][1]:
                for rec in json.loads(body):
                    if rec["collision_id"].isdigit():
                        valid += 1
                    else:
                        rejected += 1
        status = None
        if mine and not all(s == 200 for _, s, _ in mine[-1][1]):
            status = min((p, s) for p, s, _ in mine[-1][1] if s != 200)[1]
        report[day] = (bool(ok), valid, rejected, None if ok else status)
        if not mine or status is not None:
            failures[day] = status
    return report, failures


@settings(max_examples=12, deadline=None)
@given(st.lists(page_strategy, max_size=12))
def test_load_report_and_failures(spark, spec):
    rows = build(spec)
    pages = spark.createDataFrame(rows, schemas.FEED_PAGES)
    want_report, want_failures = expected(rows)
    got = {r.request_day: tuple(r)[1:] for r in load_report(pages, "crashes", DAYS[0], DAYS[-1]).collect()}
    assert got == want_report
    failed = {r.request_day: r.last_status for r in fetch_failures(pages, DAYS[0], DAYS[-1]).collect() if r.dataset == "crashes"}
    assert failed == want_failures


@settings(max_examples=5, deadline=None)
@given(st.lists(page_strategy, max_size=8), st.lists(st.tuples(st.integers(100, 105), st.integers(0, 3)), max_size=6))
def test_replace_backfill_matches_brute_force(spark, spec, prior):
    import tempfile

    from pyspark.sql import functions as F

    from crashcast.plans.ingest import backfill
    from crashcast.sources.warehouse import read_warehouse, write_new_table

    rows = build(spec)
    pages = spark.createDataFrame(rows, schemas.FEED_PAGES)
    prior_rows = [(cid, dt.date(2025, 1, 1) + dt.timedelta(days=d)) for cid, d in prior]
    target = tempfile.mkdtemp(prefix="crashcast-replace-") + "/crashes"
    seed = spark.createDataFrame(prior_rows, "collision_id long, crash_date date").select(
        *[F.col(f.name) if f.name in ("collision_id", "crash_date") else F.lit(None).cast(f.dataType).alias(f.name)
          for f in schemas.CRASHES.fields]
    )
    write_new_table(seed, target)
    for _ in range(2):
        backfill(spark, pages, target, "crashes", DAYS[0], DAYS[-1], "replace")
    got = sorted((r.collision_id, r.crash_date) for r in read_warehouse(spark, target, schemas.CRASHES).collect())

    fetches = {}
    for _, day, page, at, status, body in set(rows):
        fetches.setdefault((day, at.date()), []).append((status, body))
    want = []
    loaded = set()
    for day in DAYS:
        ok = sorted(f for (d, f), pages_ in fetches.items() if d == day and all(s == 200 for s, _ in pages_))
        if ok:
            loaded.add(day)
            for _, body in fetches[(day, ok[-1])]:
                want += [(int(rec["collision_id"]), day) for rec in json.loads(body) if rec["collision_id"].isdigit()]
    want += [r for r in prior_rows if r[1] not in loaded]
    assert got == sorted(want)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(1, 4), st.one_of(st.none(), st.integers(0, 3))), max_size=10),
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 2)), max_size=8),
)
def test_merge_latest_matches_brute_force(spark, versions, table_rows):
    from pyspark.sql import functions as F

    from crashcast.plans.ingest import merge_latest

    day = DAYS[0]
    pages = []
    for hour, cid, injured in versions:
        rec = {"collision_id": str(cid), "crash_date": f"{day.isoformat()}T00:00:00.000"}
        if injured is not None:
            rec["number_of_persons_injured"] = str(injured)
        at = dt.datetime(2025, 1, 8, hour, tzinfo=dt.timezone.utc)
        pages.append(("crashes", day, hour, at, 200, json.dumps([rec])))
    feed = spark.createDataFrame(pages, schemas.FEED_PAGES)
    table = spark.createDataFrame([(c, DAYS[d]) for c, d in table_rows], "collision_id long, crash_date date").select(
        *[F.col(f.name) if f.name in ("collision_id", "crash_date") else F.lit(None).cast(f.dataType).alias(f.name)
          for f in schemas.CRASHES.fields]
    )
    got = sorted((r.collision_id, r.crash_date, r.number_of_persons_injured) for r in merge_latest(table, feed, "crashes").collect())

    best = {}
    for hour, cid, injured in versions:
        key = (hour, -1 if injured is None else injured)
        if cid not in best or key > best[cid][0]:
            best[cid] = (key, injured)
    want = [(cid, day, inj) for cid, (_, inj) in best.items()]
    want += sorted({(c, DAYS[d], None) for c, d in table_rows if c not in best})
    assert got == sorted(want, key=lambda r: (r[0], r[1]))


@settings(max_examples=10, deadline=None)
@given(st.lists(page_strategy, max_size=12))
def test_late_records_match_brute_force(spark, spec):
    from crashcast.plans.ingest import late_feed_records

    rows = build(spec)
    pages = spark.createDataFrame(rows, schemas.FEED_PAGES)
    got = sorted((r.request_day, r.record_id, r.first_seen_at.timestamp()) for r in late_feed_records(pages).collect())

    fetches = {}
    for _, day, page, at, status, body in set(rows):
        fetches.setdefault((day, at.date()), []).append((status, body, at))
    want = []
    for day in DAYS:
        ok = sorted(f for (d, f), p in fetches.items() if d == day and all(s == 200 for s, _, _ in p))
        if not ok:
            continue
        first = {rec["collision_id"] for _, body, _ in fetches[(day, ok[0])] for rec in json.loads(body)}
        seen = {}
        for f in ok[1:]:
            for _, body, at in fetches[(day, f)]:
                for rec in json.loads(body):
                    rid = rec["collision_id"]
                    if rid not in first:
                        seen[rid] = min(seen.get(rid, at), at)
        want += [(day, rid, at.timestamp()) for rid, at in seen.items()]
    assert got == sorted(want)
