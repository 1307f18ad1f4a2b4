"""Stored forms: series files, the model store and published forecast folders."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from crashcast import schemas
from crashcast.sources.forecast_files import predictions_table, read_predictions, write_predictions
from crashcast.sources.models import load_models, save_models
from crashcast.sources.tables import read_series_csv

C1, C2 = dt.date(2025, 5, 1), dt.date(2025, 5, 2)


def test_series_csv_round_trip(spark, scratch):
    rows = [(dt.date(2024, 1, 1), 5), (dt.date(2024, 1, 2), None), (dt.date(2024, 1, 4), 7)]
    df = spark.createDataFrame(rows, "ds date, y long")
    df.coalesce(1).write.option("header", True).csv(os.path.join(scratch, "series"))
    back = read_series_csv(spark, os.path.join(scratch, "series"))
    assert sorted((tuple(r) for r in back.collect()), key=str) == sorted(rows, key=str)


def test_model_store_replaces_a_cutoff(spark, scratch):
    def models(k):
        return spark.createDataFrame(
            [("a", "ok", 10, C1, 9, 1.0, k, 0.5, 0.1, [0.5], [0.2], [], [])],
            schemas.model_schema(T.StructType([T.StructField("series", T.StringType())])),
        )

    base = os.path.join(scratch, "models")
    save_models(models(1.0), base, C1)
    save_models(models(2.0), base, C1)
    save_models(models(3.0), base, C2)
    assert [r.k for r in load_models(spark, base, C1).collect()] == [2.0]
    assert [r.k for r in load_models(spark, base, C2).collect()] == [3.0]
    with pytest.raises(FileNotFoundError):
        load_models(spark, base, dt.date(2030, 1, 1))


def test_publishing_a_cutoff_again_replaces_its_folder(spark, scratch):
    base = os.path.join(scratch, "predictions")
    first = spark.createDataFrame(
        [(C1, C1 + dt.timedelta(days=1), 10.1, 8.0, 12.0), (C2, C2 + dt.timedelta(days=1), 11.0, 9.0, 13.0)],
        schemas.PREDICTIONS,
    )
    write_predictions(first, base)
    rerun = spark.createDataFrame([(C1, C1 + dt.timedelta(days=1), 20.5, 18.0, 23.0)], schemas.PREDICTIONS)
    write_predictions(rerun, base)
    got = sorted(tuple(r) for r in read_predictions(spark, base).collect())
    assert got == [(C1, C1 + dt.timedelta(days=1), 20.5, 18.0, 23.0), (C2, C2 + dt.timedelta(days=1), 11.0, 9.0, 13.0)]
    assert sorted(d for d in os.listdir(base) if d.startswith("cutoff=")) == ["cutoff=2025-05-01", "cutoff=2025-05-02"]
    assert predictions_table(spark, base).count() == 2


def test_dedupe_in_place_rewrites_only_repeated_days(spark, scratch):
    from pyspark.sql import functions as F

    from crashcast.plans.quality import dedupe_days_in_place
    from crashcast.sources.warehouse import write_new_table

    d1, d2, d3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)
    rows = [(1, d1), (1, d1), (2, d1), (3, d2), (4, None), (4, None), (5, d3)]
    df = spark.createDataFrame(rows, "collision_id long, crash_date date").select(
        *[F.col(f.name) if f.name in ("collision_id", "crash_date") else F.lit(None).cast(f.dataType).alias(f.name)
          for f in schemas.CRASHES.fields]
    )
    path = os.path.join(scratch, "crashes")
    write_new_table(df, path)
    untouched = sorted(os.listdir(os.path.join(path, "crash_date=2025-01-02")))
    out = dedupe_days_in_place(spark, path, schemas.CRASHES)
    assert sorted((r.collision_id, r.crash_date) for r in out.collect()) == [(1, d1), (2, d1), (3, d2), (4, None), (5, d3)]
    assert sorted(os.listdir(os.path.join(path, "crash_date=2025-01-02"))) == untouched
