"""Distinct counts over any range of days, from small stored summaries.

Counts of single days can't be added up, as a collision may have rows on
several days.  So each day keeps a theta sketch of its collisions per borough
and one of the collisions in its person rows.  Sketches can be united over days
and intersected with each other, which answers any range without the rows.

The summaries lie in one folder per month.  Each day also keeps a checksum of
the rows it was made from, so that only days whose rows have changed are
summarised again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.functions.dates import check_range
from crashcast.session import fresh_path, stage_table
from crashcast.sources.tables import read_table
from crashcast.sources.warehouse import overwrite_days, read_or_empty

#: Logarithm of the ids a sketch keeps: estimates are off by 0.8% (standard error), and exact up to that many ids.
SKETCH_LOG_SIZE = 14
SUMMARIES = "crash_date DATE, dataset STRING, borough STRING, ids BINARY, n_rows BIGINT, checksum BIGINT, month DATE"

#: Ranges answered by default: the whole history, its years, and a summer across two months.
RANGES = [("2021-01-01", "2025-12-31"), *((f"{y}-01-01", f"{y}-12-31") for y in range(2021, 2026)), ("2025-06-15", "2025-08-20")]


def renew_summaries(spark: SparkSession, crashes: DataFrame, person: DataFrame, summaries: str) -> DataFrame:
    """Brings the table at ``summaries`` up to date and returns the days that it summarised again.

    A day that has lost all its rows keeps one row without a sketch.
    """
    rows = crashes.select("crash_date", F.lit("crashes").alias("dataset"), "borough", "collision_id").unionByName(
        person.select("crash_date", F.lit("person").alias("dataset"), F.lit(None).cast("string").alias("borough"), "collision_id")
    )
    rows = rows.where("crash_date IS NOT NULL")
    mark = F.xxhash64("dataset", F.coalesce("borough", F.lit("\0")), "collision_id")
    now = rows.groupBy("crash_date").agg(F.count("*").alias("n_rows"), F.sum(F.shiftright(mark, 32)).alias("checksum"))
    stored = read_or_empty(spark, summaries, SUMMARIES)
    before = stored.select("crash_date", F.col("n_rows").alias("_n"), F.col("checksum").alias("_c")).distinct()
    same = F.col("n_rows").eqNullSafe(F.col("_n")) & F.col("checksum").eqNullSafe(F.col("_c"))
    changed = now.join(before, "crash_date", "full").where(~same & (F.col("n_rows").isNotNull() | (F.col("_n") > 0)))
    filled = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_rows", "checksum")]
    changed = stage_table(spark, changed.select("crash_date", *filled), "changed-days")
    if changed.isEmpty():
        return changed
    sketches = (
        rows.join(changed.select("crash_date"), "crash_date", "left_semi")
        .groupBy("crash_date", "dataset", "borough")
        .agg(F.theta_sketch_agg("collision_id", SKETCH_LOG_SIZE).alias("ids"))
    )
    month = F.trunc("crash_date", "month")
    new = changed.join(sketches, "crash_date", "left").withColumn("month", month)
    kept = stored.join(changed.select(month.alias("month")).distinct(), "month", "left_semi")
    kept = kept.join(changed.select("crash_date"), "crash_date", "left_anti")
    overwrite_days(stage_table(spark, kept.unionByName(new), "range-summaries"), summaries, "month")
    return changed


def range_distinct_counts(spark: SparkSession, summaries: str, ranges: Iterable[tuple[dt.date | str, dt.date | str]]) -> DataFrame:
    """Estimated distinct collisions per range and borough, and how many of them have person rows in that range.

    Both ends of a range belong to it.  Only the stored summaries are read.
    """
    asked = spark.createDataFrame(sorted({check_range(*r) for r in ranges}), "range_start DATE, range_end DATE")
    span = ["range_start", "range_end"]
    days = asked.select(*span, F.explode(F.sequence(*span)).alias("crash_date"))
    stored = read_or_empty(spark, summaries, SUMMARIES).where("ids IS NOT NULL")
    united = days.join(stored, "crash_date").groupBy(*span, "dataset", "borough").agg(
        F.theta_union_agg("ids", SKETCH_LOG_SIZE).alias("ids")
    )
    people = united.where("dataset = 'person'").select(*span, F.col("ids").alias("_people"))
    both = F.theta_sketch_estimate(F.theta_intersection("ids", "_people")).cast("double")
    return united.where("dataset = 'crashes'").join(people, span, "left").select(
        *span,
        "borough",
        F.theta_sketch_estimate("ids").cast("double").alias("crashes"),
        F.coalesce(both, F.lit(0.0)).alias("with_people"),
    )


def run_range_distinct_counts(spark: SparkSession, base: str, summaries: str | None = None, ranges=RANGES) -> DataFrame:
    """Summarises the stored tables, then answers the default ranges from the summaries."""
    summaries = summaries or fresh_path(spark, "range-summaries")
    renew_summaries(spark, read_table(spark, base, "crashes"), read_table(spark, base, "person"), summaries)
    return range_distinct_counts(spark, summaries, ranges)


# The exact counts that the default ranges estimate, with all distinct collisions of the range in either table.
EXACT_RANGE_COUNTS_SQL = f"""
WITH ranges(range_start, range_end) AS (VALUES {", ".join(f"(DATE '{a}', DATE '{b}')" for a, b in RANGES)}),
people AS (SELECT DISTINCT range_start, collision_id, range_end FROM ranges JOIN person ON crash_date BETWEEN range_start AND range_end),
hit AS (SELECT DISTINCT range_start, range_end, borough, collision_id FROM ranges JOIN crashes ON crash_date BETWEEN range_start AND range_end),
everyone AS (SELECT range_start, range_end, count(DISTINCT collision_id) AS n
             FROM (SELECT range_start, range_end, collision_id FROM hit UNION ALL SELECT range_start, range_end, collision_id FROM people)
             GROUP BY 1, 2)
SELECT h.range_start, h.range_end, h.borough, count(*) AS crashes, count(p.collision_id) AS with_people, any_value(e.n) AS everyone
FROM hit h JOIN everyone e USING (range_start, range_end)
LEFT JOIN people p ON p.range_start = h.range_start AND p.range_end = h.range_end AND p.collision_id = h.collision_id
GROUP BY 1, 2, 3
"""
