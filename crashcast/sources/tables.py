"""Scans of the stored tables (one Parquet dataset per table under a base folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashcast import schemas


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scans ``crashes``, ``person``, ``predictions`` or any other stored table."""
    return spark.read.parquet(table_path(base, name))


def read_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a headed ``ds,y`` text file of daily counts with an explicit schema."""
    return spark.read.csv(path, header=True, schema="ds DATE, y BIGINT", mode="PERMISSIVE")


def read_feed_pages(spark: SparkSession, base: str) -> DataFrame:
    """Raw feed responses, one row per fetched page."""
    return read_table(spark, base, "feed_pages").select(*schemas.FEED_PAGES.names)
