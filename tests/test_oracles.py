"""Every exact query against its DuckDB statement, on the small tables and on the odd ones."""

import os

import pytest

from crashcast.plans import daily, ingest, quality, reports, training
from crashcast.streaming import daily_counts, ingest as stream_ingest
from tests.oracle import assert_same

CASES = [
    (reports.run_actual_vs_forecast, reports.ACTUAL_VS_FORECAST_SQL),
    (reports.run_day_scorecard, reports.DAY_SCORECARD_SQL),
    (reports.run_scorecard_all_days, reports.SCORECARD_ALL_DAYS_SQL),
    (reports.run_crash_points, reports.CRASH_POINTS_SQL),
    (reports.run_crash_people_counts, reports.CRASH_PEOPLE_COUNTS_SQL),
    (reports.run_crash_severity, reports.CRASH_SEVERITY_SQL),
    (reports.run_daily_severity_counts, reports.DAILY_SEVERITY_COUNTS_SQL),
    (reports.run_crash_density_map, reports.CRASH_DENSITY_MAP_SQL),
    (reports.run_residual_report, reports.RESIDUAL_REPORT_SQL),
    (reports.run_forecast_accuracy, reports.FORECAST_ACCURACY_SQL),
    (daily.run_daily_crash_rows, daily.DAILY_CRASH_ROWS_SQL),
    (daily.run_daily_distinct_crashes, daily.DAILY_DISTINCT_CRASHES_SQL),
    (daily.run_daily_people_and_crashes, daily.DAILY_PEOPLE_AND_CRASHES_SQL),
    (daily.run_people_per_crash, daily.PEOPLE_PER_CRASH_SQL),
    (daily.run_settled_daily_series, daily.SETTLED_DAILY_SERIES_SQL),
    (daily.run_borough_daily_counts, daily.BOROUGH_DAILY_COUNTS_SQL),
    (daily.run_zip_daily_counts, daily.ZIP_DAILY_COUNTS_SQL),
    (quality.run_reloaded_days, quality.RELOADED_DAYS_SQL),
    (quality.run_unmatched_people, quality.UNMATCHED_PEOPLE_SQL),
    (quality.run_casualty_mismatches, quality.CASUALTY_MISMATCHES_SQL),
    (quality.run_duplicate_forecast_days, quality.DUPLICATE_FORECAST_DAYS_SQL),
    (quality.run_load_predictions, quality.LOAD_PREDICTIONS_SQL),
    (quality.run_series_profile, quality.SERIES_PROFILE_SQL),
    (quality.run_latest_days, quality.LATEST_DAYS_SQL),
    (quality.run_earliest_days, quality.EARLIEST_DAYS_SQL),
    (quality.run_dedupe_score_requests, quality.DEDUPE_SCORE_REQUESTS_SQL),
    (quality.run_unreadable_score_requests, quality.UNREADABLE_SCORE_REQUESTS_SQL),
    (training.run_fit_plan, training.FIT_PLAN_SQL),
    (training.run_changepoint_dates, training.CHANGEPOINT_DATES_SQL),
    (training.run_future_frame, training.FUTURE_FRAME_SQL),
    (ingest.run_feed_records, ingest.FEED_RECORDS_SQL),
    (ingest.run_conform_feed_records, ingest.CONFORM_FEED_RECORDS_SQL),
    (ingest.run_conform_person_records, ingest.CONFORM_PERSON_RECORDS_SQL),
    (ingest.run_split_feed_rejects, ingest.SPLIT_FEED_REJECTS_SQL),
    (ingest.run_load_report, ingest.LOAD_REPORT_SQL),
    (ingest.run_fetch_failures, ingest.FETCH_FAILURES_SQL),
    (ingest.run_late_feed_records, ingest.LATE_FEED_RECORDS_SQL),
    (ingest.run_arrival_delays, ingest.ARRIVAL_DELAYS_SQL),
    (ingest.run_reconcile_feed_days, ingest.RECONCILE_FEED_DAYS_SQL),
    (ingest.run_revised_feed_crashes, ingest.REVISED_FEED_CRASHES_SQL),
    (ingest.run_ingest_lagged_day, ingest.INGEST_LAGGED_DAY_SQL),
    (stream_ingest.run_ingest_feed_stream, ingest.INGEST_FEED_STREAM_SQL),
    (daily_counts.run_stream_daily_crash_rows, daily.DAILY_CRASH_ROWS_SQL),
    (daily_counts.run_stream_daily_people, daily.DAILY_PEOPLE_AND_CRASHES_SQL),
]

# Jobs that rewrite a whole date-partitioned table: checked on the smallest tables only.
REWRITES = [
    (quality.run_dedupe_crashes, quality.DEDUPE_CRASHES_SQL),
    (quality.run_dedupe_person, quality.DEDUPE_PERSON_SQL),
    (ingest.run_upsert_feed_crashes, ingest.UPSERT_FEED_CRASHES_SQL),
    (ingest.run_upsert_feed_person, ingest.UPSERT_FEED_PERSON_SQL),
    (training.run_write_predictions, training.WRITE_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_statement(spark, data_root, folder, job, sql):
    sf_dir = os.path.join(data_root, folder)
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job, sql", REWRITES, ids=[c[0].__name__ for c in REWRITES])
def test_rewrite_matches_statement(spark, data_root, job, sql):
    sf_dir = os.path.join(data_root, "sf0.001")
    assert_same(job(spark, sf_dir), sf_dir, sql)
