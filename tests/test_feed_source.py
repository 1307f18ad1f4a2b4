"""The feed data source, replaying stored responses from files.

The responses written here are made up for the test.
"""

import datetime as dt
import io
import json
import os

from crashcast.plans.ingest import backfill, conform_feed_records
from crashcast.sources.feed_source import FeedReader, land_feed, read_feed


def _write(folder, dataset, day, page, records):
    path = os.path.join(folder, dataset, day)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, f"page-{page}.json"), "w", encoding="utf-8") as handle:
        json.dump(records, handle)


def test_pages_until_short_page(spark, scratch):
    def rec(i, day):
        return {"collision_id": str(i), "crash_date": f"{day}T00:00:00.000"}

    _write(scratch, "crashes", "2025-01-01", 0, [rec(1, "2025-01-01"), rec(2, "2025-01-01")])
    _write(scratch, "crashes", "2025-01-01", 1, [rec(3, "2025-01-01")])
    _write(scratch, "crashes", "2025-01-02", 0, [])
    pages = read_feed(spark, "crashes", "2025-01-01", "2025-01-03", scratch, transport="files", page_size=2)
    got = sorted((r.request_day, r.page, r.status) for r in pages.collect())
    assert got == [
        (dt.date(2025, 1, 1), 0, 200),
        (dt.date(2025, 1, 1), 1, 200),
        (dt.date(2025, 1, 2), 0, 200),
        (dt.date(2025, 1, 3), 0, 404),
    ]
    assert pages.rdd.getNumPartitions() == 3
    ids = sorted(r.collision_id for r in conform_feed_records(pages, "crashes", "2025-01-01", "2025-01-03").collect())
    assert ids == [1, 2, 3]


def test_backfill_from_source(spark, scratch):
    _write(scratch, "person", "2025-01-05", 0, [{"unique_id": "7", "collision_id": "70", "crash_date": "2025-01-05T00:00:00.000"}])
    pages = land_feed(spark, "person", "2025-01-05", "2025-01-06", scratch, os.path.join(scratch, "landed"), transport="files")
    assert pages.count() == 2
    result = backfill(spark, pages, os.path.join(scratch, "person_table"), "person", "2025-01-05", "2025-01-06")
    report = sorted((r.request_day, r.loaded, r.rows_valid, r.http_status) for r in result.report.collect())
    assert report == [(dt.date(2025, 1, 5), True, 1, None), (dt.date(2025, 1, 6), False, 0, 404)]


def _read_day(monkeypatch, answers, page_size=3):
    """Rows of one day when the server gives ``answers`` (status and body, or an error) in turn."""
    asked, left = [], iter(answers)

    def answer(request, timeout):
        asked.append(request.full_url)
        found = next(left)
        if isinstance(found, Exception):
            raise found
        return found

    monkeypatch.setattr("urllib.request.urlopen", answer)
    options = {"dataset": "crashes", "start": "2025-01-01", "end": "2025-01-01", "url": "http://feed", "page_size": page_size}
    reader = FeedReader(options)
    return list(reader.read(reader.partitions()[0])), asked


class _Answer(io.BytesIO):
    status = 200


def test_server_that_caps_pages_is_read_to_the_end(monkeypatch):
    rows, asked = _read_day(monkeypatch, [_Answer(b"[{}, {}]"), _Answer(b"[{}, {}]"), _Answer(b"[{}]"), _Answer(b"[]")])
    assert [(r[2], r[4], r[5]) for r in rows] == [(0, 200, "[{}, {}]"), (1, 200, "[{}, {}]"), (2, 200, "[{}]")]
    assert [url.split("offset=")[1].split("&")[0] for url in asked] == ["0", "2", "4", "5"]
    assert len({r[3] for r in rows}) == 1, "pages of one fetch carry one time, also across midnight"


def test_page_without_a_complete_answer_fails_the_fetch(monkeypatch):
    for broken in (TimeoutError("timed out"), _Answer(b'[{"a": 1'), _Answer(b'{"error": true}'), _Answer(b"\xff")):
        rows, _ = _read_day(monkeypatch, [_Answer(b"[{}]"), broken])
        assert [r[4] for r in rows] == [200, 0]
