"""Data-quality checks on the warehouse, the forecasts and uploaded series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reloaded_days(crashes: DataFrame) -> DataFrame:
    """Days with at least one row stored more than once, with the surplus row count."""
    copies = crashes.groupBy(*crashes.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.where(F.col("crash_date").isNotNull())
        .groupBy("crash_date")
        .agg(
            F.sum("_copies").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max("_copies").alias("_most"),
        )
        .where(F.col("_most") > 1)
        .select("crash_date", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("extra_rows"))
    )


def unmatched_people(person: DataFrame, crashes: DataFrame) -> DataFrame:
    """Per day, person rows whose collision has no crashes row on that day."""
    crash_days = crashes.select("collision_id", "crash_date").where(
        F.col("collision_id").isNotNull() & F.col("crash_date").isNotNull()
    ).distinct()
    # Counting first leaves one row per collision and day to match, however many people share an id.
    per_id = (
        person.where(F.col("crash_date").isNotNull())
        .groupBy("crash_date", "collision_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    orphans = per_id.join(crash_days, ["collision_id", "crash_date"], "left_anti")
    return orphans.groupBy("crash_date").agg(
        F.sum("_rows").cast("long").alias("people"),
        F.count("collision_id").alias("collisions"),
    )


def casualty_mismatches(crashes: DataFrame, person: DataFrame) -> DataFrame:
    """Collisions whose injured or killed count differs from that of their person rows.

    Repeated rows count once in both tables.  A NULL count differs from
    nothing, and collisions without person rows are left out.
    """
    injury = F.col("person_injury")
    people = (
        person.where(F.col("collision_id").isNotNull())
        .distinct()
        .groupBy("collision_id")
        .agg(F.count_if(injury == "Injured").alias("injured_people"), F.count_if(injury == "Killed").alias("killed_people"))
    )
    injured, killed = F.col("number_of_persons_injured"), F.col("number_of_persons_killed")
    return (
        crashes.distinct()
        .join(people, "collision_id")
        .where((injured != F.col("injured_people")) | (killed != F.col("killed_people")))
        .select("collision_id", "crash_date", injured, "injured_people", killed, "killed_people")
    )


def duplicate_forecast_days(predictions: DataFrame) -> DataFrame:
    """Forecast days published two or more times."""
    per_cutoff = predictions.groupBy("ds", "cutoff").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_cutoff.groupBy("ds")
        .agg(
            F.sum("_rows").cast("long").alias("n_rows"),
            F.count("cutoff").alias("n_cutoffs"),
            F.max("cutoff").alias("latest_cutoff"),
        )
        .where(F.col("n_rows") >= 2)
    )


def series_profile(points: DataFrame) -> DataFrame:
    """Size, span, NULLs and repeated days of each uploaded series."""
    per_day = points.groupBy("series", "ds").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("y").alias("_values"),
    )
    profile = per_day.groupBy("series").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.when(F.col("_values") > 0, True)).alias("days"),
        F.sum(F.col("_rows") - F.col("_values")).cast("long").alias("null_y"),
        F.count(F.when(F.col("_rows") > 1, True)).alias("repeated_days"),
        F.min(F.when(F.col("_values") > 0, F.col("ds"))).alias("first_day"),
        F.max(F.when(F.col("_values") > 0, F.col("ds"))).alias("last_day"),
    )
    return profile.select(
        "series",
        "rows",
        "days",
        "null_y",
        "repeated_days",
        "first_day",
        "last_day",
        F.datediff("last_day", "first_day").alias("span_days"),
        (F.col("days") >= 2).alias("fittable"),
    )
