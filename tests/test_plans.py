"""Physical plans: filters reach the scans and reports run without Python."""

import os

import pytest

from crashcast.plans import daily, quality, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize(
    "job",
    [reports.run_actual_vs_forecast, reports.run_crash_points, reports.run_day_scorecard, reports.run_daily_severity_counts,
     daily.run_settled_daily_series],
)
def test_date_filters_are_pushed_to_the_scan(spark, base, job):
    text = plan_text(job(spark, base))
    assert "PushedFilters: [" in text
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("crash_date" in line and ("EqualTo" in line or "LessThan" in line) for line in pushed)


@pytest.mark.parametrize(
    "job",
    [reports.run_actual_vs_forecast, reports.run_crash_points, reports.run_crash_people_counts,
     reports.run_scorecard_all_days, daily.run_daily_people_and_crashes, quality.run_unmatched_people,
     quality.run_reloaded_days],
)
def test_reports_stay_in_the_jvm(spark, base, job):
    text = plan_text(job(spark, base))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_scan_reads_only_needed_columns(spark, base):
    text = plan_text(daily.run_daily_people_and_crashes(spark, base))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("person_age" not in line and "complaint" not in line for line in schemas)


def test_distinct_count_has_no_row_expansion(spark, base):
    text = plan_text(daily.run_daily_people_and_crashes(spark, base))
    assert "Expand" not in text


def test_reports_prune_day_partitions(spark, base, scratch):
    from crashcast import schemas
    from crashcast.plans.reports import REPORT_DAY, crash_points
    from crashcast.sources.tables import read_table
    from crashcast.sources.warehouse import read_warehouse, write_new_table

    crashes_path, person_path = f"{scratch}/crashes", f"{scratch}/person"
    recent = "crash_date >= DATE'2025-07-01' AND crash_date <= DATE'2025-07-31'"
    write_new_table(read_table(spark, base, "crashes").where(recent), crashes_path)
    write_new_table(read_table(spark, base, "person").where(recent), person_path)
    df = crash_points(read_warehouse(spark, crashes_path, schemas.CRASHES), read_warehouse(spark, person_path, schemas.PERSON), REPORT_DAY)
    text = plan_text(df)
    partition_filters = [line for line in text.splitlines() if "PartitionFilters: [" in line]
    assert len(partition_filters) == 2
    assert all("crash_date" in line and REPORT_DAY.isoformat() in line for line in partition_filters)
