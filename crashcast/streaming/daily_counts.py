"""Daily counts kept current as rows stream in, late rows included.

Each count is a stateful streaming aggregation in update mode; every
micro-batch writes the days it changed to a changelog table partitioned by
batch id.  A replayed batch overwrites its own partition (dynamic partition
overwrite), so the changelog is exact after restarts, and the current value
of a day is its row in the highest batch.  Exact distinct collisions per day
use a streaming deduplication of (day, collision) pairs before counting; its
state is keyed by the pair, so it spreads over all shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashcast.streaming.ingest import run_until_caught_up

BATCH = "batch_id"


def write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Writes the rows of one micro-batch to a folder of their own, replacing those of an earlier try."""
    (
        rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def start_daily_count(
    rows: DataFrame,
    value: str,
    changelog: str,
    checkpoint: str,
    distinct_col: str | None = None,
    available_now: bool = True,
    after: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Starts a query that counts rows (or distinct ``distinct_col``) per ``crash_date``.

    ``after`` is called with the batch id once a batch has written the days it changed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, changelog)
        if after is not None:
            after(batch_id)

    dated = rows.where(F.col("crash_date").isNotNull())
    if distinct_col is not None:
        dated = dated.where(F.col(distinct_col).isNotNull()).dropDuplicates(["crash_date", distinct_col])
    counts = dated.groupBy(F.col("crash_date").alias("ds")).agg(F.count(F.lit(1)).alias(value))
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def current_counts(spark: SparkSession, changelog: str, value: str) -> DataFrame:
    """The latest value of each day in a changelog."""
    from crashcast.sources.warehouse import read_or_empty

    latest = F.max(F.struct(F.col(BATCH), F.col(value)))
    return (
        read_or_empty(spark, changelog, f"ds DATE, {value} BIGINT, {BATCH} BIGINT")
        .groupBy("ds")
        .agg(latest.getField(value).alias(value))
    )


def stream_daily_crash_rows(spark: SparkSession, crashes: DataFrame, work: str) -> DataFrame:
    """Keeps crash rows per day current from a stream of collision rows."""
    run_until_caught_up([start_daily_count(crashes, "y", f"{work}/rows", f"{work}/checkpoint-rows")])
    return current_counts(spark, f"{work}/rows", "y")


def stream_daily_people(spark: SparkSession, person: DataFrame, work: str) -> DataFrame:
    """Keeps person rows and distinct collisions per day current from a stream of person rows."""
    run_until_caught_up(
        [
            start_daily_count(person, "people", f"{work}/people", f"{work}/checkpoint-people"),
            start_daily_count(person, "crashes", f"{work}/crashes", f"{work}/checkpoint-crashes", "collision_id"),
        ]
    )
    people = current_counts(spark, f"{work}/people", "people")
    crashes = current_counts(spark, f"{work}/crashes", "crashes")
    return people.join(crashes, "ds", "left").select(
        "ds", "people", F.coalesce("crashes", F.lit(0).cast("long")).alias("crashes")
    )


def run_stream_daily_crash_rows(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Streams the stored crashes table into a daily row count."""
    from crashcast import schemas
    from crashcast.session import fresh_path
    from crashcast.streaming.ingest import stored_stream

    work = work or fresh_path(spark, "daily-rows-stream")
    rows = stored_stream(spark, base, "crashes", schemas.CRASHES)
    return stream_daily_crash_rows(spark, rows, work)


def run_stream_daily_people(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Streams the stored person table into daily people and distinct collision counts."""
    from crashcast import schemas
    from crashcast.session import fresh_path
    from crashcast.streaming.ingest import stored_stream

    work = work or fresh_path(spark, "daily-people-stream")
    rows = stored_stream(spark, base, "person", schemas.PERSON)
    return stream_daily_people(spark, rows, work)
