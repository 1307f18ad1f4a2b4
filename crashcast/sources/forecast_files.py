"""Published forecasts: one headed text file per training cutoff.

Files live in folders ``cutoff=YYYY-MM-DD`` holding ``ds, yhat, yhat_lower,
yhat_upper``; publishing a cutoff again replaces its folder.  Reading them
back presents all folders as one table with the cutoff taken from the folder
name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashcast import schemas
from crashcast.operators.dedupe import latest_forecast_per_day

FILE_SCHEMA = "ds DATE, yhat DOUBLE, yhat_lower DOUBLE, yhat_upper DOUBLE, cutoff DATE"


def write_predictions(forecasts: DataFrame, base: str) -> None:
    """Publishes rows ``(cutoff, ds, yhat, yhat_lower, yhat_upper)``, one folder per cutoff.

    All cutoffs present are written in one job; each one's folder is replaced
    as a whole, other cutoffs are untouched.
    """
    (
        forecasts.select(*schemas.PREDICTIONS.names)
        .repartition("cutoff")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy("cutoff")
        .csv(base)
    )


def read_predictions(spark: SparkSession, base: str) -> DataFrame:
    """All published files as ``(cutoff, ds, yhat, yhat_lower, yhat_upper)``."""
    return (
        spark.read.option("header", True)
        .schema(FILE_SCHEMA)
        .csv(base)
        .select(*schemas.PREDICTIONS.names)
    )


def predictions_table(spark: SparkSession, base: str) -> DataFrame:
    """The published files as a table with one forecast per day (the latest cutoff wins)."""
    return latest_forecast_per_day(read_predictions(spark, base))
