"""The model store: one set of model rows per training cutoff.

Models are a Parquet table partitioned by ``cutoff``; saving a cutoff again
replaces that partition only (dynamic partition overwrite), and loading reads
one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.functions.dates import as_date


def save_models(models: DataFrame, base: str, cutoff: dt.date | str) -> None:
    """Stores model rows under ``cutoff``, replacing any earlier models of that cutoff."""
    (
        models.withColumn("cutoff", F.lit(as_date(cutoff)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("cutoff")
        .parquet(base)
    )


def load_models(spark: SparkSession, base: str, cutoff: dt.date | str) -> DataFrame:
    """The model rows saved under ``cutoff``; a cutoff never saved is an error."""
    day = as_date(cutoff)
    try:
        return spark.read.parquet(f"{base.rstrip('/')}/cutoff={day.isoformat()}")
    except Exception as exc:
        raise FileNotFoundError(f"no models saved under cutoff {day}") from exc
