"""Conforming and appending feed pages as they land.

Two queries read the same landing folder: one appends accepted records to the
date-partitioned target, the other appends rejected records to the
quarantine.  Both use the file sink, whose commit log makes every micro-batch
land exactly once, and ``availableNow`` triggers that process what has
arrived and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashcast import schemas
from crashcast.operators.conform import accepted, conform_records, rejected
from crashcast.sources.feed import explode_records
from crashcast.sources.warehouse import read_or_empty


def landed_stream(spark: SparkSession, landing: str, schema, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``landing`` (names matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def stored_stream(spark: SparkSession, base: str, table: str, schema) -> DataFrame:
    """A stored table as a stream, whether it is one file or a folder of part files."""
    return landed_stream(spark, table_glob(base, table), schema)


def table_glob(base: str, table: str) -> str:
    """A pattern that only matches the stored table; streams list a folder's files, or the one file, behind it."""
    return f"{base.rstrip('/')}/{table}.parque[t]"


def start_feed_ingest(
    pages: DataFrame, dataset: str, target: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Starts the two queries that conform a stream of feed pages of ``dataset``."""
    schema = schemas.DATASET_SCHEMAS[dataset]
    conformed = conform_records(explode_records(pages.where(F.col("dataset") == dataset)), schema)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    valid = (
        accepted(conformed, schema)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", f"{checkpoint}/valid")
        .partitionBy("crash_date")
        .trigger(**trigger)
        .start()
    )
    bad = (
        rejected(conformed)
        .writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/rejects")
        .partitionBy("request_day")
        .trigger(**trigger)
        .start()
    )
    return [valid, bad]


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Waits for ``availableNow`` queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def ingest_feed_stream(
    spark: SparkSession,
    landing: str,
    dataset: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    pattern: str = "*.parquet",
) -> DataFrame:
    """Processes every feed page landed so far and returns the target read back."""
    pages = landed_stream(spark, landing, schemas.FEED_PAGES, pattern)
    run_until_caught_up(start_feed_ingest(pages, dataset, target, quarantine, checkpoint))
    schema = schemas.DATASET_SCHEMAS[dataset]
    return read_or_empty(spark, target, schema).select(*schema.names)


def run_ingest_feed_stream(spark: SparkSession, base: str, dataset: str = "crashes", work: str | None = None) -> DataFrame:
    """Streams the stored feed pages of ``dataset`` into a new table under the work folder."""
    from crashcast.session import fresh_path

    work = work or fresh_path(spark, f"{dataset}-feed-stream")
    return ingest_feed_stream(
        spark, table_glob(base, "feed_pages"), dataset, f"{work}/table", f"{work}/rejects", f"{work}/checkpoint"
    )


def run_ingest_person_stream(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Streams the stored person feed pages into a new table."""
    return run_ingest_feed_stream(spark, base, "person", work)
