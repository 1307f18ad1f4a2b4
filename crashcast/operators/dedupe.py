"""Removing repeats: reloaded rows, retried requests and republished forecasts.

Choices of one row per key use a ``max`` / ``min`` over a struct, which Spark
aggregates partially before the shuffle, so a key holding a large share of
the rows never gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, all columns compared and NULLs equal."""
    return df.distinct()


def first_delivery(requests: DataFrame) -> DataFrame:
    """One request per id: earliest ``received_at``, then least ``feature_1`` with NULL last."""
    first = F.min(
        F.struct(
            F.col("received_at").alias("received_at"),
            F.col("feature_1").isNull().alias("_null_text"),
            F.col("feature_1").alias("feature_1"),
        )
    )
    return (
        requests.groupBy("request_id")
        .agg(first.alias("_first"))
        .select("request_id", "_first.received_at", "_first.feature_1")
    )


def latest_forecast_per_day(predictions: DataFrame) -> DataFrame:
    """One published forecast per ``ds``: latest cutoff, then greatest yhat and bounds."""
    best = F.max(
        F.struct(
            F.col("cutoff").alias("cutoff"),
            F.col("yhat").alias("yhat"),
            F.col("yhat_lower").alias("yhat_lower"),
            F.col("yhat_upper").alias("yhat_upper"),
        )
    )
    return (
        predictions.groupBy("ds")
        .agg(best.alias("_best"))
        .select("_best.cutoff", "ds", "_best.yhat", "_best.yhat_lower", "_best.yhat_upper")
    )
