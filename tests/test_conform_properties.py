"""Conforming feed records against a plain-Python reading of the typing rules.

The records are generated for the test and are not real feed data.
"""

import datetime as dt
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from crashcast import schemas
from crashcast.plans.ingest import conform_feed_records, split_feed_rejects

DAY = dt.date(2025, 1, 1)

values = {
    "collision_id": st.one_of(st.integers(-3, 10**6).map(str), st.integers(0, 99), st.sampled_from(["x1", "1.0", "", " 7"])),
    "crash_date": st.sampled_from(
        ["2025-01-01T00:00:00.000", "2025-1-1T1:2:3.45", "2025-01-01", "2025-02-30T00:00:00.000", "", "2025-01-01T00:00:00.1234567"]
    ),
    "latitude": st.one_of(st.floats(-90, 90, allow_nan=False).map(lambda v: round(v, 5)), st.sampled_from(["41.1", "-0.5", "abc", ".5", "1e3"])),
    "number_of_persons_injured": st.one_of(st.integers(0, 9), st.integers(0, 9).map(str), st.just(True)),
    "on_street_name": st.one_of(st.text("AB c", max_size=5), st.integers(0, 5)),
}
record_strategy = st.fixed_dictionaries(
    {},
    optional={
        **values,
        "CRASH_DATE": st.just("2025-01-01T00:00:00.000"),
        "zz_region_ref": st.integers(0, 9).map(str),
        "borough": st.none(),
    },
)


def as_text(v):
    if v is None:
        return None
    if v is True:
        return "true"
    if isinstance(v, float):
        return json.dumps(v)
    return str(v)


def typed(name, text):
    kind = schemas.CRASHES[name].dataType.simpleString()
    if text is None or kind == "string":
        return text, True
    if kind == "bigint":
        ok = re.fullmatch(r"[+-]?\d+", text, flags=re.ASCII) is not None
        return (int(text) if ok else None), ok
    if kind == "double":
        ok = re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", text, flags=re.ASCII) is not None
        return (float(text) if ok else None), ok
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})\.\d{1,6}", text, flags=re.ASCII)
    if not m or int(m.group(4)) > 23 or int(m.group(5)) > 59 or int(m.group(6)) > 61:
        return None, False
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3))), True
    except ValueError:
        return None, False


@settings(max_examples=10, deadline=None)
@given(st.lists(record_strategy, min_size=1, max_size=25))
def test_conform_matches_python(spark, records):
    at = dt.datetime(2025, 1, 7, 3, tzinfo=dt.timezone.utc)
    pages = spark.createDataFrame([("crashes", DAY, 0, at, 200, json.dumps(records))], schemas.FEED_PAGES)
    want_ok, want_bad = [], []
    for no, rec in enumerate(records):
        row, failed = [], []
        for name in schemas.CRASHES.names:
            value, ok = typed(name, as_text(rec.get(name)))
            row.append(value)
            if not ok:
                failed.append(name)
        (want_bad if failed else want_ok).append((no, failed) if failed else tuple(row))
    got_ok = [tuple(r) for r in conform_feed_records(pages, "crashes", DAY, DAY).collect()]
    got_bad = [(r.record_no, list(r.failed_columns)) for r in split_feed_rejects(pages, "crashes", DAY, DAY).collect()]
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(got_ok, key=key) == sorted(want_ok, key=key)
    assert sorted(got_bad) == sorted(want_bad)
