"""Date-partitioned warehouse tables stored as Parquet.

Rows are appended, whole days are replaced, and days are cleared with Spark's
own partition overwrite, so a rerun of a day never leaves stale files behind
and other days are never rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

PARTITION_COLUMN = "crash_date"


def read_warehouse(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a partitioned table back with its columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Reads a table that a stream may not have created yet; a missing folder reads as no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def _balanced(df: DataFrame, partition_col: str) -> DataFrame:
    # REBALANCE lets adaptive execution split a day that holds a large share of
    # the rows into several files and merge small days, instead of one task per day.
    return df.hint("rebalance", partition_col)


def append_records(df: DataFrame, path: str, partition_col: str = PARTITION_COLUMN) -> None:
    """Appends rows without deduplication, partitioned by day."""
    _balanced(df, partition_col).write.mode("append").partitionBy(partition_col).parquet(path)


def overwrite_days(df: DataFrame, path: str, partition_col: str = PARTITION_COLUMN) -> None:
    """Replaces exactly the days present in ``df``; other days are untouched."""
    (
        _balanced(df, partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_new_table(df: DataFrame, path: str, partition_col: str = PARTITION_COLUMN) -> None:
    """Writes a table to a new location, partitioned by day."""
    _balanced(df, partition_col).write.mode("errorifexists").partitionBy(partition_col).parquet(path)


def clear_days(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    days: Iterable[dt.date | None],
    partition_col: str = PARTITION_COLUMN,
) -> None:
    """Removes every row of the given days from the table at ``path``.

    Each day is cleared with an empty static ``INSERT OVERWRITE ... PARTITION``
    on a temporary external table over the path, so Spark itself drops the
    day's files.  Days with no rows are left as they are; None is the day of
    rows without a date.
    """
    days = set(days)
    if not days:
        return
    name = f"crashcast_clear_{uuid.uuid4().hex}"
    data_fields = [f for f in schema.fields if f.name != partition_col]
    part_field = schema[partition_col]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_fields + [part_field])
    empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_fields)
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY (`{partition_col}`) LOCATION '{location}'"
    )
    try:
        for day in days:
            value = "NULL" if day is None else f"DATE '{day.isoformat()}'"
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}` = {value}) "
                f"SELECT {empty} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def delete_days(spark: SparkSession, path: str, schema: T.StructType, days: Iterable[dt.date | str]) -> DataFrame:
    """Deletes the rows of ``days`` from the stored table and returns the table read back."""
    from crashcast.functions.dates import as_date

    clear_days(spark, path, schema, [as_date(d) for d in days])
    return read_warehouse(spark, path, schema)
