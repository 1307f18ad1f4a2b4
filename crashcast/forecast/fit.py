"""Fitting one model per series with ``applyInPandas``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashcast.forecast.config import DEFAULT, ForecastConfig
from crashcast.forecast.solver import fit_daily
from crashcast.schemas import MODEL_FIELDS, model_schema
from crashcast.session import ship_package

EPOCH = dt.date(1970, 1, 1)
CITYWIDE = "_series"


def _fit_group(keys: list[str], cfg: ForecastConfig):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        days = pd.to_datetime(pdf["ds"]).values.astype("datetime64[D]").astype(np.int64)
        row = fit_daily(
            days,
            pdf["c"].to_numpy(dtype=float),
            pdf["s"].fillna(0.0).to_numpy(dtype=float),
            pdf["q"].fillna(0.0).to_numpy(dtype=float),
            pdf["a"].fillna(0.0).to_numpy(dtype=float),
            cfg,
        )
        if row["start"] is not None:
            row["start"] = EPOCH + dt.timedelta(days=int(row["start"]))
        out = {k: [pdf[k].iloc[0]] for k in keys}
        for name in MODEL_FIELDS.names:
            out[name] = [row[name]]
        return pd.DataFrame(out)

    return fit


def fit_forecaster(series: DataFrame, keys: Sequence[str] = ("series",), cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """One model row per series of ``(*keys, ds, y)``.

    Rows with NULL ``y`` are ignored; a series with fewer than two distinct
    days gets status ``too_short``.  With no keys the whole input is one series.
    Spark shuffles the rows by series key and each group is solved in a task.
    """
    keys = list(keys)
    ship_package(series.sparkSession)
    y = F.col("y").cast("double")
    group = keys
    data = series
    if not keys:
        data = data.withColumn(CITYWIDE, F.lit(0))
        group = [CITYWIDE]
    data = data.groupBy(*group, "ds").agg(
        F.count(y).cast("double").alias("c"),
        F.sum(y).alias("s"),
        F.sum(y * y).alias("q"),
        F.max(F.abs(y)).alias("a"),
    )
    key_schema = T.StructType([data.schema[k] for k in group])
    # The solve is CPU-bound and the shuffled data is small, so adaptive
    # execution would merge it into a few tasks; an explicit hash partitioning
    # on the series key (reused by the grouping, no extra shuffle) keeps one
    # task per core busy.
    spark = series.sparkSession
    slots = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    fitted = data.repartition(slots, *group).groupBy(*group).applyInPandas(
        _fit_group(group, cfg), model_schema(key_schema)
    )
    return fitted.drop(CITYWIDE) if not keys else fitted
