"""Distinct counts over ranges: near the exact counts, and only changed days are summarised again."""

import os

import pytest

from crashcast.plans import ranges
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_are_near_exact_counts(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    found = {tuple(str(x) for x in r[:3]): r[3:] for r in ranges.run_range_distinct_counts(spark, sf_dir).collect()}
    _, exact = duck(sf_dir, ranges.EXACT_RANGE_COUNTS_SQL)
    assert len(found) == len(exact) > 10
    for *key, crashes, with_people, everyone in exact:
        got = found[tuple(str(x) for x in key)]
        assert abs(got[0] - crashes) <= 0.05 * crashes
        assert abs(got[1] - with_people) <= 0.05 * everyone


def test_only_changed_days_are_renewed(spark, scratch):
    # Made-up rows: collision 1 on two days, a repeated row, a day that changes and a day that disappears.
    crash = "crash_date string, borough string, collision_id long"
    dated = lambda rows, schema: spark.createDataFrame(rows, schema).withColumn("crash_date", ranges.F.to_date("crash_date"))
    first = [("2024-01-01", "A", 1), ("2024-01-02", "A", 1), ("2024-01-02", "A", 2), ("2024-01-02", "A", 2), ("2024-02-01", None, 3), (None, "A", 9)]
    person = dated([("2024-01-02", 1), ("2024-01-03", 3)], "crash_date string, collision_id long")
    path, asked = f"{scratch}/summaries", [("2024-01-01", "2024-12-31"), ("2024-01-02", "2024-01-02"), ("2024-01-02", "2024-01-02")]
    days = lambda df: sorted(str(r.crash_date) for r in df.collect())
    answer = lambda: sorted(((str(r[0])[5:], str(r[1])[5:], r[2] or "", r[3], r[4]) for r in ranges.range_distinct_counts(spark, path, asked).collect()))
    assert days(ranges.renew_summaries(spark, dated(first, crash), person, path)) == ["2024-01-01", "2024-01-02", "2024-01-03", "2024-02-01"]
    assert answer() == [("01-01", "12-31", "", 1, 1), ("01-01", "12-31", "A", 2, 1), ("01-02", "01-02", "A", 2, 1)]
    assert days(ranges.renew_summaries(spark, dated(first, crash), person, path)) == []
    later = [*first[:4], ("2024-01-01", "B", 4)]
    assert days(ranges.renew_summaries(spark, dated(later, crash), person, path)) == ["2024-01-01", "2024-02-01"]
    assert answer() == [("01-01", "12-31", "A", 2, 1), ("01-01", "12-31", "B", 1, 0), ("01-02", "01-02", "A", 2, 1)]
    assert days(ranges.renew_summaries(spark, dated(later, crash), person, path)) == []
    with pytest.raises(ValueError):
        ranges.range_distinct_counts(spark, path, [("2024-02-01", "2024-01-01")])
