"""Series operators against plain-Python brute force on generated tables with repeats, gaps and NULLs."""

import datetime as dt
import math
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from crashcast.forecast.config import ForecastConfig
from crashcast.forecast.features import changepoint_dates, fit_plan, future_frame
from crashcast.forecast.solver import changepoint_positions
from crashcast.operators.dedupe import first_delivery
from crashcast.operators.ranking import earliest_rows, latest_rows

BASE = dt.date(2024, 1, 1)
NAMES = ["a", "A", "a ", "b", "c"]

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(NAMES),
        st.integers(0, 900).map(lambda d: BASE + dt.timedelta(days=d)),
        st.one_of(st.none(), st.integers(-5, 400)),
    ),
    min_size=1,
    max_size=120,
)


def by_series(rows):
    out = defaultdict(list)
    for r in rows:
        out[r[0]].append(r)
    return out


@settings(max_examples=8, deadline=None)
@given(rows_strategy)
def test_fit_plan_and_changepoints(spark, rows):
    df = spark.createDataFrame(rows, "series string, ds date, y long")
    plan = {r.series: r for r in fit_plan(df, ["series"]).collect()}
    cps = defaultdict(dict)
    for r in changepoint_dates(df, ["series"]).collect():
        cps[r.series][r.j] = r.changepoint
    cfg = ForecastConfig()
    assert set(plan) == set(by_series(rows))
    for name, items in by_series(rows).items():
        hist = sorted(r[1] for r in items if r[2] is not None)
        p = plan[name]
        assert p.n == len(hist)
        assert p.distinct_days == len(set(hist))
        assert p.status == ("ok" if len(set(hist)) >= 2 else "too_short")
        if hist:
            days = sorted(set(hist))
            span = (days[-1] - days[0]).days
            assert (p.start, p.span_days) == (days[0], span)
            top = max(abs(r[2]) for r in items if r[2] is not None)
            assert p.y_scale == (float(top) if top else 1.0)
            gaps = [(b - a).days for a, b in zip(days, days[1:])]
            assert p.weekly_on == (span >= 14 and bool(gaps) and min(gaps) < 7)
            assert p.yearly_on == (span >= 730)
        else:
            assert p.start is None and p.y_scale is None and not p.weekly_on
        expected = {j + 1: hist[pos] for j, pos in enumerate(changepoint_positions(len(hist), cfg))}
        assert p.n_changepoints == len(expected)
        assert cps.get(name, {}) == expected


@settings(max_examples=8, deadline=None)
@given(rows_strategy, st.integers(0, 6), st.integers(0, 3))
def test_edge_days_and_future_frame(spark, rows, n, periods):
    df = spark.createDataFrame(rows, "series string, ds date, y long")
    latest = sorted(tuple(r) for r in latest_rows(df, n, ["series"]).collect())
    earliest = sorted(tuple(r) for r in earliest_rows(df, n, ["series"]).collect())
    future = sorted(tuple(r) for r in future_frame(df, periods, ["series"]).collect())
    want_latest, want_earliest, want_future = [], [], []
    for name, items in by_series(rows).items():
        days = sorted({r[1] for r in items})
        keep_late, keep_early = set(days[-n:]) if n else set(), set(days[:n])
        want_latest += [r for r in items if r[1] in keep_late]
        want_earliest += [r for r in items if r[1] in keep_early]
        hist = sorted({r[1] for r in items if r[2] is not None})
        want_future += [(name, d, False) for d in hist]
        if hist:
            want_future += [(name, hist[-1] + dt.timedelta(days=k), True) for k in range(1, periods + 1)]
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(latest, key=key) == sorted(want_latest, key=key)
    assert sorted(earliest, key=key) == sorted(want_earliest, key=key)
    assert sorted(future, key=key) == sorted(want_future, key=key)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 6),
            st.integers(0, 4).map(lambda s: dt.datetime(2025, 3, 1, 12, 0, s, tzinfo=dt.timezone.utc)),
            st.one_of(st.none(), st.sampled_from(["2025-01-01", "x", "", "2025-01-02"])),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_first_delivery(spark, rows):
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, feature_1 string")
    got = {r.request_id: (r.received_at, r.feature_1) for r in first_delivery(df).collect()}
    want = {}
    for rid, at, text in rows:
        candidate = (at, text is None, text or "")
        if rid not in want or candidate < want[rid][0]:
            want[rid] = (candidate, (at, text))
    assert set(got) == set(want)
    for rid, (_, (at, text)) in want.items():
        assert got[rid][1] == text
        assert got[rid][0].replace(tzinfo=None) == at.astimezone(dt.timezone.utc).replace(tzinfo=None) or math.isclose(
            got[rid][0].timestamp(), at.timestamp()
        )
