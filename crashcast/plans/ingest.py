"""Loading the collision feed into the warehouse.

A backfill plans its days, picks each day's latest successful fetch,
explodes the pages into records, conforms them to the target schema, stages
the parsed records once (so the valid rows, the quarantine and the load
report all read the same parse instead of re-reading the feed), appends or
replaces days in the date-partitioned target, and reports every planned day.
Days are input partitions of one Spark job, not a driver-side loop.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashcast import schemas
from crashcast.functions.dates import as_date
from crashcast.operators.conform import FAILED, accepted, conform_records, rejected
from crashcast.session import fresh_path, stage_table
from crashcast.sources.feed import (
    day_fetch_summary,
    explode_records,
    fetch_outcomes,
    latest_successful_pages,
    pages_in_window,
    with_fetch_day,
)
from crashcast.sources.tables import read_feed_pages, read_table
from crashcast.sources.warehouse import (
    read_or_empty,
    append_records,
    clear_days,
    overwrite_days,
    read_warehouse,
    write_new_table,
)

# Days between a collision and the daily load of its person records.
INGEST_LAG_DAYS = 6

# Default window of the feed jobs and the default "today" of the daily load.
FEED_FIRST_DAY = dt.date(2025, 11, 14)
FEED_LAST_DAY = dt.date(2025, 12, 31)
INGEST_TODAY = dt.date(2025, 11, 26)

# One row per planned day of a load.
LOAD_LOG = (
    "dataset string, logged_at timestamp, request_day date, loaded boolean, "
    "rows_valid long, rows_rejected long, http_status int"
)


@dataclass
class LoadResult:
    """Outcome of a load: the per-day report and where the rows went."""

    report: DataFrame
    target: str
    quarantine: str | None


def backfill_plan(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every day from ``start`` to ``end``, both included; empty when start is after end."""
    s, e = as_date(start), as_date(end)
    n = max((e - s).days + 1, 0)
    return spark.range(n).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias("request_day"))


def failed_pages(pages: DataFrame, dataset: str, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Pages of one dataset and day range that brought an error instead of records."""
    return pages_in_window(pages, dataset, as_date(first), as_date(last)).where(~F.col("status").eqNullSafe(200))


def feed_records(pages: DataFrame, dataset: str, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """One row per record delivered by the status-200 pages of one dataset and day range."""
    return explode_records(pages_in_window(pages, dataset, as_date(first), as_date(last)))


def conformed_feed(pages: DataFrame, dataset: str, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Feed records of the range with typed target columns and failing column names."""
    return conform_records(feed_records(pages, dataset, first, last), schemas.DATASET_SCHEMAS[dataset])


def conform_feed_records(pages: DataFrame, dataset: str, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Records of the range that the target schema accepts, as typed target rows."""
    return accepted(conformed_feed(pages, dataset, first, last), schemas.DATASET_SCHEMAS[dataset])


def split_feed_rejects(pages: DataFrame, dataset: str, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Records of the range that the target schema refuses, with the failing columns."""
    return rejected(conformed_feed(pages, dataset, first, last))


def quarantine_rejects(spark: SparkSession, rejects: DataFrame, quarantine: str) -> DataFrame:
    """Appends rejected records to the quarantine table and returns it read back."""
    rejects.select(*schemas.REJECTED_RECORD.names).write.mode("append").partitionBy("request_day").parquet(quarantine)
    return spark.read.schema(schemas.REJECTED_RECORD).parquet(quarantine).select(*schemas.REJECTED_RECORD.names)


def _report(plan: DataFrame, outcomes: DataFrame, conformed: DataFrame) -> DataFrame:
    summary = day_fetch_summary(outcomes).drop("dataset")
    counts = conformed.groupBy("request_day").agg(
        F.count(F.when(F.size(FAILED) == 0, True)).alias("rows_valid"),
        F.count(F.when(F.size(FAILED) > 0, True)).alias("rows_rejected"),
    )
    loaded = F.col("loaded_fetch_day").isNotNull()
    return (
        plan.join(summary, "request_day", "left")
        .join(counts, "request_day", "left")
        .select(
            "request_day",
            loaded.alias("loaded"),
            F.coalesce("rows_valid", F.lit(0).cast("long")).alias("rows_valid"),
            F.coalesce("rows_rejected", F.lit(0).cast("long")).alias("rows_rejected"),
            F.when(loaded, F.lit(None).cast("int")).otherwise(F.col("latest.failed_status")).alias("http_status"),
        )
    )


def _chosen_records(pages: DataFrame, dataset: str, outcomes: DataFrame) -> DataFrame:
    """Conformed records of each day's latest successful fetch among ``outcomes``."""
    schema = schemas.DATASET_SCHEMAS[dataset]
    return conform_records(explode_records(latest_successful_pages(pages, outcomes=outcomes)), schema)


def load_report(
    pages: DataFrame, dataset: str, start: dt.date | str, end: dt.date | str, fetched_by: dt.date | None = None
) -> DataFrame:
    """Per planned day: loaded or not, accepted and rejected records, and the failing status."""
    s, e = as_date(start), as_date(end)
    window = pages_in_window(pages, dataset, s, e)
    outcomes = fetch_outcomes(window)
    if fetched_by is not None:
        outcomes = outcomes.where(F.col("fetch_day") <= F.lit(fetched_by))
    plan = backfill_plan(pages.sparkSession, s, e)
    return _report(plan, outcomes, _chosen_records(window, dataset, outcomes))


def _replace_days(spark: SparkSession, target: str, schema, valid: DataFrame, days: list[dt.date]) -> None:
    """Replaces ``days`` of the table with the valid records.

    Days that receive records are swapped by dynamic partition overwrite, days
    whose successful fetch brought no records are cleared.  Records dated
    outside the replaced days join their own day, in place of the equal rows
    that an earlier run put there.
    """
    if not days:
        append_records(valid, target)
        return
    in_days = F.col("crash_date").isin(days)
    replacing = valid.where(in_days)
    present = {r[0] for r in replacing.select("crash_date").distinct().collect()}
    overwrite_days(replacing, target)
    clear_days(spark, target, schema, set(days) - present)
    stray = valid.where(~in_days | F.col("crash_date").isNull())
    touched = stray.select("crash_date").distinct()
    there = read_or_empty(spark, target, schema).select(*schema.names).alias("there")
    there = there.join(touched.alias("t"), F.col("there.crash_date").eqNullSafe(F.col("t.crash_date")), "left_semi")
    overwrite_days(stage_table(spark, there.exceptAll(stray).unionAll(stray), "stray-days"), target)


def backfill(
    spark: SparkSession,
    pages: DataFrame,
    target: str,
    dataset: str,
    start: dt.date | str,
    end: dt.date | str,
    mode: str = "append",
    quarantine: str | None = None,
    fetched_by: dt.date | None = None,
    log: str | None = None,
) -> LoadResult:
    """Loads every day of [start, end] from the feed into the table at ``target``.

    ``mode="append"`` adds the accepted records without deduplication (a rerun
    adds them again); ``mode="replace"`` first removes the prior rows of every
    day whose fetch succeeded, so reruns are idempotent; days whose fetch
    failed keep their rows.  Rejected records go to ``quarantine``.  One row per
    planned day is appended to the load log at ``log`` (see ``read_load_log``).
    """
    if mode not in ("append", "replace"):
        raise ValueError("mode must be 'append' or 'replace'")
    schema = schemas.DATASET_SCHEMAS[dataset]
    s, e = as_date(start), as_date(end)
    window = pages_in_window(pages, dataset, s, e)
    outcomes = fetch_outcomes(window)
    if fetched_by is not None:
        outcomes = outcomes.where(F.col("fetch_day") <= F.lit(fetched_by))
    staged = stage_table(spark, _chosen_records(window, dataset, outcomes), f"{dataset}-feed-staging")
    valid = accepted(staged, schema)
    if mode == "replace":
        loaded = day_fetch_summary(outcomes).where(F.col("loaded_fetch_day").isNotNull())
        days = [r[0] for r in loaded.select("request_day").collect()]
        _replace_days(spark, target, schema, valid, days)
    else:
        append_records(valid, target)
    if quarantine is not None:
        rejected(staged).write.mode("append").partitionBy("request_day").parquet(quarantine)
    report = _report(backfill_plan(spark, s, e), outcomes, staged)
    if log is not None:
        stamped = report.select(F.lit(dataset).alias("dataset"), F.current_timestamp().alias("logged_at"), *report.columns)
        stamped.write.mode("append").parquet(log)
    return LoadResult(report=report, target=target, quarantine=quarantine)


def read_load_log(spark: SparkSession, log: str) -> DataFrame:
    """The outcome of every planned day of every logged load."""
    return read_or_empty(spark, log, LOAD_LOG)


def ingest_lagged_day(
    spark: SparkSession,
    pages: DataFrame,
    target: str,
    today: dt.date | str,
    lag_days: int = INGEST_LAG_DAYS,
    dataset: str = "person",
    quarantine: str | None = None,
    log: str | None = None,
) -> LoadResult:
    """The daily job: loads the records of ``today - lag_days`` fetched on or before ``today``.

    A day without a successful fetch loads nothing; its report row carries the
    failing status.
    """
    t = as_date(today)
    day = t - dt.timedelta(days=lag_days)
    return backfill(spark, pages, target, dataset, day, day, "append", quarantine, fetched_by=t, log=log)


def fetch_failures(pages: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Days of the window whose latest fetch failed or that were never fetched, per dataset."""
    s, e = as_date(start), as_date(end)
    spark = pages.sparkSession
    plan = backfill_plan(spark, s, e).select(
        F.explode(F.array(*[F.lit(d) for d in schemas.DATASET_SCHEMAS])).alias("dataset"), "request_day"
    )
    summary = day_fetch_summary(fetch_outcomes(pages_in_window(pages, None, s, e)))
    return (
        plan.join(summary, ["dataset", "request_day"], "left")
        .where(F.col("latest").isNull() | ~F.col("latest.succeeded"))
        .select(
            "dataset",
            "request_day",
            "last_fetched_at",
            F.col("latest.failed_status").alias("last_status"),
        )
    )


def delivered_ids(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The id of every record that the successful fetches in ``outcomes`` delivered, with the fetch's day."""
    good_pages = with_fetch_day(pages).join(
        outcomes.select("dataset", "request_day", "fetch_day"), ["dataset", "request_day", "fetch_day"], "left_semi"
    )
    ids = F.from_json("record", "collision_id string, unique_id string")
    records = explode_records(good_pages.drop("fetch_day")).select(
        "dataset",
        "request_day",
        "fetched_at",
        F.when(F.col("dataset") == "crashes", ids.getField("collision_id"))
        .when(F.col("dataset") == "person", ids.getField("unique_id"))
        .alias("record_id"),
    ).where(F.col("record_id").isNotNull())
    return with_fetch_day(records)


def arrival_delays(pages: DataFrame) -> DataFrame:
    """Per dataset and delay in days: records that arrived then, and the count and share that had arrived by then.

    A record arrives with the first successful fetch of its day that holds it.
    """
    first = (
        delivered_ids(pages, fetch_outcomes(pages).where("succeeded"))
        .groupBy("dataset", "request_day", "record_id")
        .agg(F.min("fetch_day").alias("_day"))
    )
    delays = first.groupBy("dataset", F.datediff("_day", "request_day").alias("delay_days")).agg(
        F.count(F.lit(1)).alias("records")
    )
    whole = Window.partitionBy("dataset")  # one row per delay, so a window is small
    arrived = F.sum("records").over(whole.orderBy("delay_days")).alias("arrived")
    share = (arrived / F.sum("records").over(whole)).alias("share")
    return delays.select("dataset", "delay_days", "records", arrived, share)


def reconcile_feed_days(pages: DataFrame, table: DataFrame, dataset: str) -> DataFrame:
    """Per day, how a warehouse table differs from the day's latest successful fetch.

    Of the ids in the feed's accepted records, ``missing`` are nowhere in the
    table and ``changed`` have other rows there; ``surplus`` are ids that the
    table has on that day and the feed has not.  Repeated rows change nothing.
    """
    names, key = schemas.DATASET_SCHEMAS[dataset].names, schemas.DATASET_KEYS[dataset]
    # A struct equals another if all fields do, NULLs included, so whole rows can be joined on.
    row, known = F.struct(*names).alias("_row"), F.col(key).isNotNull()
    pages = pages_in_window(pages, dataset)
    outcomes = fetch_outcomes(pages)
    conformed = stage_table(pages.sparkSession, _chosen_records(pages, dataset, outcomes), f"{dataset}-reconcile-staging")
    fed = conformed.where((F.size(FAILED) == 0) & known).select("request_day", F.col(key).alias("_id"), row).distinct()
    stored = table.where(known).select(F.col(key).alias("_id"), row).distinct()
    found = stored.withColumn("_found", F.lit(1))
    versions = stored.groupBy("_id").agg(F.count(F.lit(1)).alias("_stored"))
    ids = (
        fed.join(found, ["_id", "_row"], "left")
        .groupBy("request_day", "_id")
        .agg(F.count(F.lit(1)).alias("_fed"), F.count("_found").alias("_same"))
        .join(versions, "_id", "left")
    )
    differs = (F.col("_same") != F.col("_fed")) | (F.col("_same") != F.col("_stored"))
    per_day = ids.groupBy("request_day").agg(
        F.count(F.lit(1)).alias("feed_records"),
        F.count_if(F.col("_stored").isNull()).alias("missing"),
        F.count_if(F.col("_stored").isNotNull() & differs).alias("changed"),
    )
    on_day = table.where(known).select(F.col("crash_date").alias("request_day"), F.col(key).alias("_id")).distinct()
    surplus = (
        on_day.join(fed.select("request_day", "_id"), ["request_day", "_id"], "left_anti")
        .groupBy("request_day")
        .agg(F.count(F.lit(1)).alias("surplus"))
    )
    days = outcomes.where("succeeded").select("dataset", "request_day").distinct()
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("feed_records", "missing", "changed", "surplus")]
    return (
        days.join(per_day, "request_day", "left")
        .join(surplus, "request_day", "left")
        .select("dataset", "request_day", *counts)
    )


def late_feed_records(pages: DataFrame) -> DataFrame:
    """Records missing from a day's first successful fetch but delivered by a later one."""
    outcomes = fetch_outcomes(pages).where("succeeded")
    first_ok = outcomes.groupBy("dataset", "request_day").agg(F.min("fetch_day").alias("first_fetch_day"))
    per_record = (
        delivered_ids(pages, outcomes)
        .join(first_ok, ["dataset", "request_day"], "inner")
        .groupBy("dataset", "request_day", "record_id")
        .agg(
            F.max((F.col("fetch_day") == F.col("first_fetch_day")).cast("int")).alias("_in_first"),
            F.min("fetched_at").alias("first_seen_at"),
        )
    )
    return per_record.where(F.col("_in_first") == 0).select("dataset", "request_day", "record_id", "first_seen_at")


def revised_feed_crashes(pages: DataFrame) -> DataFrame:
    """Collisions whose accepted feed records differ between fetches."""
    schema = schemas.CRASHES
    conformed = conform_records(explode_records(pages_in_window(pages, "crashes")), schema)
    versions = (
        conformed.where((F.size(FAILED) == 0) & F.col("collision_id").isNotNull())
        .groupBy(*schema.names)
        .agg(F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last"))
    )
    return (
        versions.groupBy("collision_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("_first").alias("first_fetched_at"),
            F.max("_last").alias("last_fetched_at"),
        )
        .where(F.col("versions") >= 2)
    )


def latest_versions(conformed: DataFrame, dataset: str) -> DataFrame:
    """Per record key, the accepted record from the most recently fetched page.

    Different records fetched at the same instant are ordered by the larger
    injured count (for collisions) and then by their values, so the choice is
    deterministic; it is a partial aggregation, safe for keys with many versions.
    """
    schema = schemas.DATASET_SCHEMAS[dataset]
    key = schemas.DATASET_KEYS[dataset]
    good = conformed.where((F.size(FAILED) == 0) & F.col(key).isNotNull())
    order = [F.col("fetched_at").alias("_fetched_at")]
    if dataset == "crashes":
        order.append(F.col("number_of_persons_injured").alias("_injured"))
    best = F.max(F.struct(*order, *[F.col(c).alias(c) for c in schema.names]))
    return good.groupBy(key).agg(best.alias("_v")).select(*[F.col(f"_v.{c}").alias(c) for c in schema.names])


def merge_latest(table: DataFrame, pages: DataFrame, dataset: str) -> DataFrame:
    """The table with each fed record replaced by its latest feed version."""
    records = explode_records(pages_in_window(pages, dataset))
    fed = latest_versions(conform_records(records, schemas.DATASET_SCHEMAS[dataset]), dataset)
    return put_in_place(table, fed, dataset)


def put_in_place(table: DataFrame, fed: DataFrame, dataset: str) -> DataFrame:
    """The table with each record in ``fed`` (one row per key) put in place of its stored versions.

    Rows whose key never appears in the feed are kept once each.
    """
    schema = schemas.DATASET_SCHEMAS[dataset]
    key = schemas.DATASET_KEYS[dataset]
    kept = table.select(*schema.names).join(fed.select(key), key, "left_anti")
    return fed.unionByName(kept.select(*schema.names).distinct())


def _parsed_feed(spark: SparkSession, pages: DataFrame, dataset: str, quarantine: str | None) -> DataFrame:
    """All records of the feed, parsed once into a staged table; rejects go to the quarantine."""
    records = explode_records(pages_in_window(pages, dataset))
    staged = stage_table(spark, conform_records(records, schemas.DATASET_SCHEMAS[dataset]), f"{dataset}-merge-staging")
    if quarantine is not None:
        rejected(staged).write.mode("append").partitionBy("request_day").parquet(quarantine)
    return staged


def upsert_feed(
    spark: SparkSession, table: DataFrame, pages: DataFrame, dataset: str, target: str, quarantine: str | None = None
) -> DataFrame:
    """Writes the merged table to ``target`` (partitioned by day) and reads it back."""
    schema = schemas.DATASET_SCHEMAS[dataset]
    fed = latest_versions(_parsed_feed(spark, pages, dataset, quarantine), dataset)
    write_new_table(put_in_place(table, fed, dataset), target)
    return read_warehouse(spark, target, schema)


def days_at_stake(stored: DataFrame, fed: DataFrame, dataset: str) -> DataFrame:
    """Days that merging ``fed`` into ``stored`` can change; all others keep their rows and need no comparison.

    These are the days of fed records, of their stored versions, and of
    repeated rows.  Repeats are looked for by a hash of each row, so whole rows
    are not moved; rows that only share a hash add a day that turns out unchanged.
    """
    key = schemas.DATASET_KEYS[dataset]
    hashed = stored.select(key, "crash_date", F.xxhash64(*stored.columns).alias("_hash"))
    hashed = hashed.join(fed.select(key, F.lit(True).alias("_fed")), key, "left")
    alike = hashed.groupBy("crash_date", "_hash").agg(F.count("*").alias("_n"), F.max("_fed").alias("_fed"))
    return fed.select("crash_date").union(alike.where("_n > 1 OR _fed").select("crash_date")).distinct()


def merge_changed_days(
    spark: SparkSession, pages: DataFrame, dataset: str, target: str, quarantine: str | None = None, before_write=None
) -> DataFrame:
    """Merges the latest feed versions into the stored table, writing only the days whose rows change.

    Returns one row per changed day: its rows before and after, and the distinct
    rows that it gained and lost.  Rows without a date are a day of their own.
    Running it again over the same feed changes and reports nothing.  ``before_write``
    is called with these rows before the stored table is touched.
    """
    schema = schemas.DATASET_SCHEMAS[dataset]
    fed = stage_table(spark, latest_versions(_parsed_feed(spark, pages, dataset, quarantine), dataset), f"{dataset}-fed")
    stored = read_warehouse(spark, target, schema)
    at_stake = stage_table(spark, days_at_stake(stored, fed, dataset), f"{dataset}-days-at-stake")

    def of_days(rows: DataFrame, days: DataFrame) -> DataFrame:
        days = days.select(F.col("crash_date").alias("_day"))
        return rows.join(days, F.col("crash_date").eqNullSafe(F.col("_day")), "left_semi")

    # Of equal stored rows one stays, unless the feed replaces their record.
    replaced = fed.select(schemas.DATASET_KEYS[dataset], F.lit(0).alias("_after"))
    before = of_days(stored, at_stake).join(replaced, schemas.DATASET_KEYS[dataset], "left")
    before = before.select(*schema.names, F.lit(1).alias("_before"), F.coalesce("_after", F.lit(1)).alias("_after"))
    after = fed.withColumns({"_before": F.lit(0), "_after": F.lit(1)})
    copies = before.unionByName(after).groupBy(*schema.names).agg(F.sum("_before").alias("_b"), F.max("_after").alias("_a"))
    changes = copies.groupBy("crash_date").agg(
        F.sum("_b").alias("rows_before"),
        F.sum("_a").alias("rows_after"),
        F.count_if(F.col("_b") == 0).alias("added"),
        F.count_if(F.col("_a") == 0).alias("removed"),
        F.bool_or(F.col("_a") != F.col("_b")).alias("_changed"),
    )
    changes = stage_table(spark, changes.where("_changed").drop("_changed"), f"{dataset}-changes")

    # A stored row whose record moved to another day is dropped by its key, so the key list stays whole.
    kept = of_days(stored, changes).join(fed.select(schemas.DATASET_KEYS[dataset]), schemas.DATASET_KEYS[dataset], "left_anti")
    merged = of_days(fed, changes).unionByName(kept.select(*schema.names).distinct())
    merged = stage_table(spark, merged, f"{dataset}-changed-days")
    if before_write is not None:
        before_write(changes)
    overwrite_days(merged, target)
    clear_days(spark, target, schema, [r[0] for r in changes.where("rows_after = 0").select("crash_date").collect()])
    return changes


def run_feed_records(
    spark: SparkSession,
    base: str,
    dataset: str = "crashes",
    first=FEED_FIRST_DAY,
    last=FEED_LAST_DAY,
    failures: str | None = None,
) -> DataFrame:
    """Records of the stored feed pages; pages that brought an error go to a table of failures."""
    pages = read_feed_pages(spark, base)
    failed_pages(pages, dataset, first, last).write.mode("append").parquet(failures or fresh_path(spark, "failed-pages"))
    return feed_records(pages, dataset, first, last)


def run_conform_feed_records(spark: SparkSession, base: str, first=FEED_FIRST_DAY, last=FEED_LAST_DAY) -> DataFrame:
    """Accepted collision records of the stored feed pages."""
    return conform_feed_records(read_feed_pages(spark, base), "crashes", first, last)


def run_conform_person_records(spark: SparkSession, base: str, first=FEED_FIRST_DAY, last=FEED_LAST_DAY) -> DataFrame:
    """Accepted person records of the stored feed pages."""
    return conform_feed_records(read_feed_pages(spark, base), "person", first, last)


def run_split_feed_rejects(
    spark: SparkSession,
    base: str,
    dataset: str = "crashes",
    first=FEED_FIRST_DAY,
    last=FEED_LAST_DAY,
    quarantine: str | None = None,
) -> DataFrame:
    """Quarantines the refused records of the stored feed pages and returns them."""
    target = quarantine or fresh_path(spark, f"{dataset}-rejects")
    return quarantine_rejects(spark, split_feed_rejects(read_feed_pages(spark, base), dataset, first, last), target)


def run_load_report(
    spark: SparkSession, base: str, dataset: str = "crashes", start=FEED_FIRST_DAY, end=FEED_LAST_DAY
) -> DataFrame:
    """Load report of the stored feed pages."""
    return load_report(read_feed_pages(spark, base), dataset, start, end)


def run_fetch_failures(spark: SparkSession, base: str, start=FEED_FIRST_DAY, end=FEED_LAST_DAY) -> DataFrame:
    """Days of the feed window to fetch again."""
    return fetch_failures(read_feed_pages(spark, base), start, end)


def run_late_feed_records(spark: SparkSession, base: str) -> DataFrame:
    """Records delivered only by a re-fetch."""
    return late_feed_records(read_feed_pages(spark, base))


def run_arrival_delays(spark: SparkSession, base: str) -> DataFrame:
    """How long the records of the stored feed pages took to arrive."""
    return arrival_delays(read_feed_pages(spark, base))


def run_reconcile_feed_days(spark: SparkSession, base: str) -> DataFrame:
    """Both stored tables against the stored feed."""
    pages = read_feed_pages(spark, base)
    crashes, person = (reconcile_feed_days(pages, read_table(spark, base, d), d) for d in ("crashes", "person"))
    return crashes.union(person)


def run_revised_feed_crashes(spark: SparkSession, base: str) -> DataFrame:
    """Collisions revised between fetches."""
    return revised_feed_crashes(read_feed_pages(spark, base))


def run_ingest_lagged_day(
    spark: SparkSession,
    base: str,
    today=INGEST_TODAY,
    target: str | None = None,
    quarantine: str | None = None,
    log: str | None = None,
) -> DataFrame:
    """The daily person load into a new collisions table; returns the table read back."""
    target = target or fresh_path(spark, "collisions")
    quarantine = quarantine or fresh_path(spark, "collisions-rejects")
    log = log or fresh_path(spark, "load-log")
    ingest_lagged_day(spark, read_feed_pages(spark, base), target, today, quarantine=quarantine, log=log)
    return read_warehouse(spark, target, schemas.PERSON)


def run_upsert(spark: SparkSession, base: str, dataset: str, target: str | None = None) -> DataFrame:
    """Merges the latest feed versions into a copy of the stored table."""
    target = target or fresh_path(spark, f"{dataset}-merged")
    quarantine = fresh_path(spark, f"{dataset}-merge-rejects")
    return upsert_feed(
        spark, read_table(spark, base, dataset), read_feed_pages(spark, base), dataset, target, quarantine
    )


def run_upsert_feed_crashes(spark: SparkSession, base: str) -> DataFrame:
    """Collisions table with the latest feed versions merged in."""
    return run_upsert(spark, base, "crashes")


def run_upsert_feed_person(spark: SparkSession, base: str) -> DataFrame:
    """Person table with the latest feed versions merged in."""
    return run_upsert(spark, base, "person")


# DuckDB SQL stating what the feed jobs return, over the ``feed_pages`` (and
# warehouse) views.  The fragments below spell out the same rules as the Spark
# code: strict typing of feed text, fetches identified by the UTC date of
# ``fetched_at``, and the latest successful fetch of each day.

_FEED_DATE_RE = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([01]?[0-9]|2[0-3]):([0-5]?[0-9]):[0-5]?[0-9]\.[0-9]{1,6}$"
)
_LONG_RE = r"^[+-]?[0-9]+$"
_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _typed_sql(name: str, data_type) -> str:
    raw = f"(rec->>'{name}')"
    kind = data_type.simpleString()
    if kind == "bigint":
        return f"CASE WHEN regexp_matches({raw}, '{_LONG_RE}') THEN TRY_CAST({raw} AS BIGINT) END"
    if kind == "double":
        return f"CASE WHEN regexp_matches({raw}, '{_DECIMAL_RE}') THEN TRY_CAST({raw} AS DOUBLE) END"
    if kind == "date":
        return (
            f"CASE WHEN regexp_matches({raw}, '{_FEED_DATE_RE}') THEN CAST(try_strptime("
            f"regexp_extract({raw}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}', 0), '%Y-%m-%d') AS DATE) END"
        )
    return raw


def _records_sql(pages_sql: str) -> str:
    return f"""
SELECT dataset, request_day, page, fetched_at, CAST(ord - 1 AS INTEGER) AS record_no, rec
FROM (SELECT p.dataset, p.request_day, p.page, p.fetched_at, unnest(p.arr) AS rec, generate_subscripts(p.arr, 1) AS ord
      FROM (SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
                           THEN CAST(TRY_CAST(body AS JSON) AS JSON[]) END AS arr
            FROM ({pages_sql}) WHERE status = 200) p)"""


def conformed_sql(pages_sql: str, dataset: str) -> str:
    schema = schemas.DATASET_SCHEMAS[dataset]
    typed = ",\n       ".join(f"{_typed_sql(f.name, f.dataType)} AS {f.name}" for f in schema.fields)
    fails = ", ".join(
        f"CASE WHEN (rec->>'{f.name}') IS NOT NULL AND ({_typed_sql(f.name, f.dataType)}) IS NULL THEN '{f.name}' END"
        for f in schema.fields
    )
    return f"""
SELECT dataset, request_day, page, fetched_at, record_no, CAST(rec AS VARCHAR) AS record,
       {typed},
       list_filter([{fails}], lambda x: x IS NOT NULL) AS failed_columns
FROM ({_records_sql(pages_sql)})"""


def _window_sql(dataset: str | None, first: dt.date | None = None, last: dt.date | None = None) -> str:
    cond = ["true"]
    if dataset is not None:
        cond.append(f"dataset = '{dataset}'")
    if first is not None:
        cond.append(f"request_day >= DATE '{first.isoformat()}'")
    if last is not None:
        cond.append(f"request_day <= DATE '{last.isoformat()}'")
    return f"SELECT * FROM feed_pages WHERE {' AND '.join(cond)}"


def fetches_sql(pages_sql: str) -> str:
    return f"""
SELECT dataset, request_day, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day,
       bool_and(status = 200) AS ok, max(fetched_at) AS last_at,
       arg_min(status, page) FILTER (WHERE status <> 200) AS failed_status
FROM ({pages_sql}) GROUP BY 1, 2, 3"""


def _chosen_pages_sql(pages_sql: str, fetched_by: dt.date | None = None) -> str:
    by = "" if fetched_by is None else f" AND fetch_day <= DATE '{fetched_by.isoformat()}'"
    return f"""
SELECT DISTINCT p.* FROM ({pages_sql}) p
JOIN (SELECT dataset, request_day, max(fetch_day) AS fetch_day FROM ({fetches_sql(pages_sql)})
      WHERE ok{by} GROUP BY 1, 2) c
  ON p.dataset = c.dataset AND p.request_day = c.request_day
 AND CAST(timezone('UTC', p.fetched_at) AS DATE) = c.fetch_day"""


def accepted_sql(pages_sql: str, dataset: str) -> str:
    """Accepted records of the given pages as target rows."""
    cols = ", ".join(schemas.DATASET_SCHEMAS[dataset].names)
    return f"SELECT {cols} FROM ({conformed_sql(pages_sql, dataset)}) WHERE len(failed_columns) = 0"


def latest_load_sql(dataset: str, first: dt.date, last: dt.date, fetched_by: dt.date | None = None) -> str:
    """Accepted records of each day's latest successful fetch in the range."""
    return accepted_sql(_chosen_pages_sql(_window_sql(dataset, first, last), fetched_by), dataset)


# Records of the default feed window.
FEED_RECORDS_SQL = (
    "SELECT dataset, request_day, page, fetched_at, record_no, CAST(rec AS VARCHAR) AS record FROM ("
    + _records_sql(_window_sql("crashes", FEED_FIRST_DAY, FEED_LAST_DAY))
    + ")"
)

# Accepted collision records of the default window.
CONFORM_FEED_RECORDS_SQL = accepted_sql(_window_sql("crashes", FEED_FIRST_DAY, FEED_LAST_DAY), "crashes")

# Accepted person records of the default window.
CONFORM_PERSON_RECORDS_SQL = accepted_sql(_window_sql("person", FEED_FIRST_DAY, FEED_LAST_DAY), "person")

# Refused collision records of the default window with their failing columns.
SPLIT_FEED_REJECTS_SQL = (
    "SELECT dataset, request_day, page, fetched_at, record_no, record, failed_columns FROM ("
    + conformed_sql(_window_sql("crashes", FEED_FIRST_DAY, FEED_LAST_DAY), "crashes")
    + ") WHERE len(failed_columns) > 0"
)

_PLAN_SQL = (
    f"SELECT CAST(unnest(generate_series(DATE '{FEED_FIRST_DAY.isoformat()}', "
    f"DATE '{FEED_LAST_DAY.isoformat()}', INTERVAL 1 DAY)) AS DATE) AS request_day"
)

# Per planned day of the default window: loaded, accepted and rejected counts, failing status.
LOAD_REPORT_SQL = f"""
WITH f AS ({fetches_sql(_window_sql("crashes", FEED_FIRST_DAY, FEED_LAST_DAY))}),
latest AS (SELECT request_day, arg_max(ok, fetch_day) AS latest_ok, arg_max(failed_status, fetch_day) AS latest_status,
                  max(fetch_day) FILTER (WHERE ok) AS loaded_day FROM f GROUP BY 1),
recs AS (SELECT request_day, count(*) FILTER (WHERE len(failed_columns) = 0) AS rows_valid,
                count(*) FILTER (WHERE len(failed_columns) > 0) AS rows_rejected
         FROM ({conformed_sql(_chosen_pages_sql(_window_sql("crashes", FEED_FIRST_DAY, FEED_LAST_DAY)), "crashes")})
         GROUP BY 1)
SELECT p.request_day, l.loaded_day IS NOT NULL AS loaded, coalesce(r.rows_valid, 0) AS rows_valid,
       coalesce(r.rows_rejected, 0) AS rows_rejected,
       CASE WHEN l.loaded_day IS NOT NULL THEN NULL ELSE l.latest_status END AS http_status
FROM ({_PLAN_SQL}) p LEFT JOIN latest l ON p.request_day = l.request_day LEFT JOIN recs r ON p.request_day = r.request_day
"""

# Days of the default window to fetch again.
FETCH_FAILURES_SQL = f"""
WITH f AS ({fetches_sql(_window_sql(None, FEED_FIRST_DAY, FEED_LAST_DAY))}),
latest AS (SELECT dataset, request_day, arg_max(ok, fetch_day) AS latest_ok,
                  arg_max(failed_status, fetch_day) AS latest_status, max(last_at) AS last_at FROM f GROUP BY 1, 2),
plan AS (SELECT d.dataset, p.request_day FROM ({_PLAN_SQL}) p, (VALUES ('crashes'), ('person')) d(dataset))
SELECT plan.dataset, plan.request_day, l.last_at AS last_fetched_at, l.latest_status AS last_status
FROM plan LEFT JOIN latest l ON plan.dataset = l.dataset AND plan.request_day = l.request_day
WHERE l.latest_ok IS NULL OR NOT l.latest_ok
"""

# Records by the days they took to arrive, from successful fetches only.
ARRIVAL_DELAYS_SQL = f"""
WITH good AS (SELECT p.* FROM feed_pages p JOIN ({fetches_sql("SELECT * FROM feed_pages")}) f
              ON p.dataset = f.dataset AND p.request_day = f.request_day
             AND CAST(timezone('UTC', p.fetched_at) AS DATE) = f.fetch_day WHERE f.ok),
first AS (SELECT dataset, request_day, min(CAST(timezone('UTC', fetched_at) AS DATE)) - request_day AS delay_days,
                 CASE WHEN dataset = 'crashes' THEN rec->>'collision_id' ELSE rec->>'unique_id' END AS id
          FROM ({_records_sql("SELECT * FROM good")}) GROUP BY dataset, request_day, id)
SELECT dataset, CAST(delay_days AS INTEGER) AS delay_days, records,
       CAST(sum(records) OVER (PARTITION BY dataset ORDER BY delay_days) AS BIGINT) AS arrived,
       sum(records) OVER (PARTITION BY dataset ORDER BY delay_days) / sum(records) OVER (PARTITION BY dataset) AS share
FROM (SELECT dataset, delay_days, count(*) AS records FROM first WHERE id IS NOT NULL GROUP BY dataset, delay_days)
"""

# Records missing from a day's first successful fetch and delivered later.
LATE_FEED_RECORDS_SQL = f"""
WITH f AS ({fetches_sql("SELECT * FROM feed_pages")}),
good AS (SELECT p.*, CAST(timezone('UTC', p.fetched_at) AS DATE) AS fetch_day FROM feed_pages p
         JOIN f ON p.dataset = f.dataset AND p.request_day = f.request_day
          AND CAST(timezone('UTC', p.fetched_at) AS DATE) = f.fetch_day WHERE f.ok),
first_ok AS (SELECT dataset, request_day, min(fetch_day) AS first_day FROM f WHERE ok GROUP BY 1, 2),
recs AS (SELECT r.dataset, r.request_day, r.fetched_at,
                CASE WHEN r.dataset = 'crashes' THEN r.rec->>'collision_id' ELSE r.rec->>'unique_id' END AS record_id,
                CAST(timezone('UTC', r.fetched_at) AS DATE) AS fetch_day
         FROM ({_records_sql("SELECT * FROM good")}) r)
SELECT r.dataset, r.request_day, r.record_id, min(r.fetched_at) AS first_seen_at
FROM recs r JOIN first_ok o ON r.dataset = o.dataset AND r.request_day = o.request_day
WHERE r.record_id IS NOT NULL
GROUP BY r.dataset, r.request_day, r.record_id, o.first_day HAVING NOT bool_or(r.fetch_day = o.first_day)
"""

def _reconcile_sql(dataset: str) -> str:
    columns = ", ".join(schemas.DATASET_SCHEMAS[dataset].names)
    key, pages = schemas.DATASET_KEYS[dataset], _window_sql(dataset)
    return f"""
SELECT d.dataset, d.request_day, count(f.id) AS feed_records, count(f.id) FILTER (WHERE t.versions IS NULL) AS missing,
       count(f.id) FILTER (WHERE t.versions <> f.versions) AS changed,
       (SELECT count(DISTINCT {key}) FROM {dataset} s WHERE s.crash_date = d.request_day AND s.{key} NOT IN
          (SELECT id FROM fed_{dataset} x WHERE x.request_day = d.request_day)) AS surplus
FROM (SELECT DISTINCT dataset, request_day FROM ({fetches_sql(pages)}) WHERE ok) d
LEFT JOIN fed_{dataset} f ON f.request_day = d.request_day
LEFT JOIN (SELECT {key} AS id, list_sort(list(DISTINCT CAST(row({columns}) AS VARCHAR))) AS versions
           FROM {dataset} GROUP BY 1) t ON t.id = f.id
GROUP BY 1, 2"""


def _fed_sql(dataset: str) -> str:
    columns = ", ".join(schemas.DATASET_SCHEMAS[dataset].names)
    key, pages = schemas.DATASET_KEYS[dataset], _chosen_pages_sql(_window_sql(dataset))
    return f"""fed_{dataset} AS MATERIALIZED (
SELECT request_day, {key} AS id, list_sort(list(DISTINCT CAST(row({columns}) AS VARCHAR))) AS versions
FROM ({conformed_sql(pages, dataset)}) WHERE len(failed_columns) = 0 AND {key} IS NOT NULL GROUP BY 1, 2)"""


# Differences between the tables and the latest successful fetch of each day.
RECONCILE_FEED_DAYS_SQL = (
    f"WITH {_fed_sql('crashes')}, {_fed_sql('person')} {_reconcile_sql('crashes')} UNION ALL {_reconcile_sql('person')}"
)

# Collisions with two or more distinct accepted versions in the feed.
REVISED_FEED_CRASHES_SQL = f"""
WITH c AS (SELECT * FROM ({conformed_sql(_window_sql("crashes"), "crashes")})
           WHERE len(failed_columns) = 0 AND collision_id IS NOT NULL),
v AS (SELECT {", ".join(schemas.CRASHES.names)}, min(fetched_at) AS f, max(fetched_at) AS l FROM c
      GROUP BY {", ".join(schemas.CRASHES.names)})
SELECT collision_id, count(*) AS versions, min(f) AS first_fetched_at, max(l) AS last_fetched_at
FROM v GROUP BY collision_id HAVING count(*) >= 2
"""


def _upsert_sql(dataset: str) -> str:
    schema = schemas.DATASET_SCHEMAS[dataset]
    key = schemas.DATASET_KEYS[dataset]
    cols = ", ".join(schema.names)
    order = "fetched_at DESC" + (", number_of_persons_injured DESC NULLS LAST" if dataset == "crashes" else "")
    order += ", " + ", ".join(f"{c} DESC NULLS LAST" for c in schema.names)
    return f"""
WITH c AS (SELECT * FROM ({conformed_sql(_window_sql(dataset), dataset)})
           WHERE len(failed_columns) = 0 AND {key} IS NOT NULL),
v AS (SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn FROM c) WHERE rn = 1)
SELECT {cols} FROM v
UNION ALL
SELECT DISTINCT {cols} FROM {dataset} t WHERE t.{key} IS NULL OR t.{key} NOT IN (SELECT {key} FROM v)
"""


# Collisions table with the latest feed version of each collision merged in.
UPSERT_FEED_CRASHES_SQL = _upsert_sql("crashes")

# Person table with the latest feed version of each person record merged in.
UPSERT_FEED_PERSON_SQL = _upsert_sql("person")

# The daily person load of the default day.
INGEST_LAGGED_DAY_SQL = latest_load_sql(
    "person",
    INGEST_TODAY - dt.timedelta(days=INGEST_LAG_DAYS),
    INGEST_TODAY - dt.timedelta(days=INGEST_LAG_DAYS),
    fetched_by=INGEST_TODAY,
)

# Every accepted collision record of every status-200 page, as a stream delivers them.
INGEST_FEED_STREAM_SQL = accepted_sql(_window_sql("crashes"), "crashes")

# Every accepted person record of every status-200 page.
INGEST_PERSON_STREAM_SQL = accepted_sql(_window_sql("person"), "person")
