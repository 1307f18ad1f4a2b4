"""Scoring date requests as they arrive, against one fixed model.

The model's coefficients are inlined as literals, so each micro-batch is a
narrow projection; the file sink's commit log writes every request once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashcast.forecast.config import DEFAULT, ForecastConfig
from crashcast.forecast.score import score_requests
from crashcast.sources.warehouse import read_or_empty
from crashcast.streaming.ingest import run_until_caught_up

SCORED_SCHEMA = (
    "request_id BIGINT, received_at TIMESTAMP, ds DATE, yhat DOUBLE, yhat_lower DOUBLE, yhat_upper DOUBLE"
)


def stream_score_requests(
    spark: SparkSession, requests: DataFrame, model_row, sink: str, checkpoint: str, cfg: ForecastConfig = DEFAULT
) -> DataFrame:
    """Scores every request that has arrived and returns the sink read back."""
    query = (
        score_requests(requests, model_row, cfg)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up([query])
    return read_or_empty(spark, sink, SCORED_SCHEMA)
