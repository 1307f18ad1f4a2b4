import os

from crashcast.__main__ import jobs, main


def test_every_run_function_is_a_job():
    names = jobs()
    assert {"actual_vs_forecast", "backfill", "train_and_forecast"} - set(names) == {"backfill"}
    assert {"day_scorecard", "series_forecasts", "ingest_feed_stream", "stream_daily_people"} <= set(names)


def test_job_writes_its_result(spark, data_root, scratch):
    out = os.path.join(scratch, "scorecard")
    assert main(["day_scorecard", os.path.join(data_root, "sf0.001"), out, "--day", "2025-07-15"]) == 0
    assert spark.read.parquet(out).columns == ["crashes", "yhat", "delta"]
