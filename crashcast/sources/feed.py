"""The raw collision feed: pages, fetches and delivered records.

A fetch is the set of pages of one dataset and requested day that were
fetched on one UTC calendar date; it succeeded when every page returned
HTTP 200.  Identical copies of a page row count once when fetches are
chosen for loading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.functions.dates import utc_day

FETCH_KEYS = ["dataset", "request_day", "fetch_day"]


def pages_in_window(
    pages: DataFrame,
    dataset: str | None = None,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Pages of one dataset (or all) whose requested day lies in [first, last]."""
    cond = F.lit(True)
    if dataset is not None:
        cond = cond & (F.col("dataset") == F.lit(dataset))
    if first is not None:
        cond = cond & (F.col("request_day") >= F.lit(first))
    if last is not None:
        cond = cond & (F.col("request_day") <= F.lit(last))
    return pages.where(cond)


def with_fetch_day(pages: DataFrame) -> DataFrame:
    """Adds the UTC calendar date of ``fetched_at``, which identifies the fetch."""
    return pages.withColumn("fetch_day", utc_day("fetched_at"))


def fetch_outcomes(pages: DataFrame) -> DataFrame:
    """One row per fetch: whether it succeeded, its time span and first failing status.

    Only the small page header columns are shuffled, never the bodies.
    """
    ok = F.col("status") == 200
    failing = F.when(~ok, F.struct(F.col("page").alias("page"), F.col("status").alias("status")))
    return (
        with_fetch_day(pages.select("dataset", "request_day", "page", "fetched_at", "status"))
        .groupBy(*FETCH_KEYS)
        .agg(
            F.bool_and(ok).alias("succeeded"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.min(failing).getField("status").alias("failed_status"),
        )
    )


def day_fetch_summary(outcomes: DataFrame) -> DataFrame:
    """Per dataset and day: the latest fetch, its outcome, and the latest successful fetch."""
    latest = F.max(
        F.struct(
            F.col("fetch_day").alias("fetch_day"),
            F.col("succeeded").alias("succeeded"),
            F.col("failed_status").alias("failed_status"),
        )
    )
    return outcomes.groupBy("dataset", "request_day").agg(
        latest.alias("latest"),
        F.max(F.when(F.col("succeeded"), F.col("fetch_day"))).alias("loaded_fetch_day"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


def latest_successful_pages(
    pages: DataFrame, fetched_by: dt.date | None = None, outcomes: DataFrame | None = None
) -> DataFrame:
    """Distinct page rows of each day's latest successful fetch.

    With ``fetched_by``, only fetches made on or before that date count.  Pass
    the already computed ``fetch_outcomes`` of the same pages to reuse them.
    """
    staged = with_fetch_day(pages)
    outcomes = fetch_outcomes(pages) if outcomes is None else outcomes
    if fetched_by is not None:
        outcomes = outcomes.where(F.col("fetch_day") <= F.lit(fetched_by))
    chosen = (
        outcomes.where("succeeded")
        .groupBy("dataset", "request_day")
        .agg(F.max("fetch_day").alias("fetch_day"))
    )
    return staged.join(chosen, FETCH_KEYS, "left_semi").drop("fetch_day").dropDuplicates()


def explode_records(pages: DataFrame) -> DataFrame:
    """One row per element of each status-200 page whose body is a JSON array.

    ``record_no`` is the element's zero-based position and ``record`` its JSON
    text.  Repeated page rows yield their records again; other bodies yield none.
    """
    return pages.where(F.col("status") == 200).select(
        "dataset",
        "request_day",
        "page",
        "fetched_at",
        F.posexplode(F.from_json("body", "array<string>")).alias("record_no", "record"),
    )
