"""A load that carries on where the last one stopped.

A stored log with one row per fetch says what has been taken.  Each run takes
the fetches that the log lacks: it writes their records first and logs them
last, so the log is the commit point.  A run that dies in between is simply
repeated, as it replaces whole days and writes the same days again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashcast import schemas
from crashcast.operators.conform import FAILED, conform_records, rejected
from crashcast.plans.ingest import conformed_sql, fetches_sql
from crashcast.session import fresh_path, stage_table
from crashcast.sources.feed import explode_records, with_fetch_day
from crashcast.sources.tables import read_feed_pages
from crashcast.sources.warehouse import clear_days, overwrite_days, read_or_empty

LOG = (
    "dataset string, request_day date, fetched_on date, loaded boolean, "
    "rows_inserted long, rows_rejected long, http_status int, error string"
)
FETCH = ["dataset", "request_day", "fetched_on"]


def target_schema(dataset: str) -> T.StructType:
    """Columns of a loaded table: those of the records, and the day that was asked for."""
    return T.StructType([*schemas.DATASET_SCHEMAS[dataset].fields, T.StructField("request_day", T.DateType())])


def read_fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fetch taken so far."""
    return read_or_empty(spark, f"{folder}/load_log", LOG)


def read_loaded(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """The loaded records: of every day asked for, those of its latest successful fetch."""
    return read_or_empty(spark, f"{folder}/{dataset}", target_schema(dataset))


def _put_records(spark: SparkSession, folder: str, dataset: str, records: DataFrame, latest: DataFrame) -> None:
    """Replaces the days of ``latest`` (request_day, fetched_on) by the accepted records of those fetches."""
    schema, path = target_schema(dataset), f"{folder}/{dataset}"
    chosen = records.where(F.size(FAILED) == 0).join(latest, ["request_day", "fetched_on"], "left_semi")
    overwrite_days(chosen.select(*schema.names), path, "request_day")
    filled = chosen.select("request_day").distinct()
    emptied = [r[0] for r in latest.join(filled, "request_day", "left_anti").select("request_day").collect()]
    clear_days(spark, path, schema, emptied, "request_day")


def _log_fetches(rows: DataFrame, folder: str) -> None:
    """Adds rows to the log as one file, which is there as a whole or not at all."""
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/load_log")


def load_new_fetches(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Loads every fetch in ``pages`` that the log in ``folder`` lacks, and returns the whole log.

    ``folder`` gets one table per dataset, partitioned by the day asked for,
    the records they refuse in ``rejected``, and ``load_log``.  A failed fetch
    is logged with its first error and loads nothing; identical copies of a
    page count once.  A day is replaced only by a later fetch than the one it
    holds, in whatever order fetches come in.
    """
    log = read_fetch_log(spark, folder)
    new = with_fetch_day(pages).withColumnRenamed("fetch_day", "fetched_on").join(log.select(*FETCH), FETCH, "left_anti")
    ok = F.col("status") == 200
    failing = F.min(F.when(~ok, F.struct("page", "status", "body")))
    fetches = stage_table(spark, new.groupBy(*FETCH).agg(F.bool_and(ok).alias("loaded"), failing.alias("_failed")), "new-fetches")
    if fetches.isEmpty():
        return log
    good = new.join(fetches.where("loaded"), FETCH, "left_semi").dropDuplicates()
    before = log.select(*FETCH, "loaded").unionByName(fetches.select(*FETCH, "loaded")).where("loaded")
    latest = before.groupBy("dataset", "request_day").agg(F.max("fetched_on").alias("fetched_on"))
    latest = latest.join(fetches.where("loaded"), FETCH, "left_semi")
    counts = []
    for dataset, schema in schemas.DATASET_SCHEMAS.items():
        records = conform_records(explode_records(good.where(F.col("dataset") == dataset)), schema)
        records = with_fetch_day(records).withColumnRenamed("fetch_day", "fetched_on")
        records = stage_table(spark, records, f"{dataset}-new-records")
        _put_records(spark, folder, dataset, records, latest.where(F.col("dataset") == dataset).drop("dataset"))
        refused = with_fetch_day(rejected(records)).withColumnRenamed("fetch_day", "fetched_on")
        refused.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*FETCH).parquet(f"{folder}/rejected")
        accepted = F.count_if(F.size(FAILED) == 0)
        counts.append(records.groupBy(*FETCH).agg(accepted.alias("_in"), F.count_if(F.size(FAILED) > 0).alias("_out")))
    rows = fetches.join(counts[0].unionByName(counts[1]), FETCH, "left").select(
        *FETCH,
        "loaded",
        F.coalesce("_in", F.lit(0)).alias("rows_inserted"),
        F.coalesce("_out", F.lit(0)).alias("rows_rejected"),
        F.col("_failed.status").alias("http_status"),
        F.col("_failed.body").alias("error"),
    )
    _log_fetches(rows, folder)
    return read_fetch_log(spark, folder)


def run_load_new_fetches(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Loads what the stored feed has brought since the last run into ``folder``, a new one by default."""
    return load_new_fetches(spark, read_feed_pages(spark, base), folder or fresh_path(spark, "feed-tables"))


def _counts_sql(dataset: str) -> str:
    return f"""SELECT dataset, request_day, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day,
       count(*) FILTER (WHERE len(failed_columns) = 0) AS inserted, count(*) FILTER (WHERE len(failed_columns) > 0) AS refused
FROM ({conformed_sql(f"SELECT DISTINCT * FROM feed_pages WHERE dataset = '{dataset}'", dataset)}) GROUP BY 1, 2, 3"""


# One row per fetch of either dataset: its outcome, its record counts and its first error.
LOAD_NEW_FETCHES_SQL = f"""
WITH c AS ({_counts_sql("crashes")} UNION ALL {_counts_sql("person")}),
e AS (SELECT dataset, request_day, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day, min((page, status, body)) AS first
      FROM feed_pages WHERE status <> 200 GROUP BY 1, 2, 3)
SELECT f.dataset, f.request_day, f.fetch_day AS fetched_on, f.ok AS loaded,
       CASE WHEN f.ok THEN coalesce(c.inserted, 0) ELSE 0 END AS rows_inserted,
       CASE WHEN f.ok THEN coalesce(c.refused, 0) ELSE 0 END AS rows_rejected,
       e.first[2] AS http_status, e.first[3] AS error
FROM ({fetches_sql("SELECT * FROM feed_pages")}) f
LEFT JOIN c USING (dataset, request_day, fetch_day) LEFT JOIN e USING (dataset, request_day, fetch_day)
"""
