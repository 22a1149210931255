"""Derive daily delivery and reporting status from the load registry and report run history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    date_add,
    date_sub,
    greatest,
    lead,
    lit,
    raise_error,
    size,
    when,
    xxhash64,
)

from tillwatch.functions.time import date_literal, to_day, moment
from tillwatch.schemas import CATEGORIES


def build_registry_rows(files: DataFrame, run_time: datetime) -> DataFrame:
    """Build registry rows for loaded files. An unknown feed category raises on evaluation."""
    category = col("category_type")
    error = raise_error(concat_ws(" ", lit("not a feed category:"), category))
    return files.select(
        "load_id",
        "branch",
        "file_name",
        when(category.isin(*CATEGORIES), category)
        .otherwise(error)
        .alias("category_type"),
        col("file_date").alias("file_create_dt"),
        moment(run_time).alias("process_dt"),
        "row_count",
    )


def with_load_id(df: DataFrame) -> DataFrame:
    """Add a hashed ``load_id``. A branch loads each file name once, so no counter is needed."""
    return df.withColumn("load_id", xxhash64("branch", "file_name"))


def delivery_days(registry: DataFrame) -> DataFrame:
    """Return the load count, missing feeds and first completion time for each ``file_date``."""
    first_load_times = [
        F.min(when(col("category_type") == category, col("process_dt")))
        for category in CATEGORIES
    ]
    missing_feeds = array_compact(
        array(
            *[when(ts.isNull(), name) for ts, name in zip(first_load_times, CATEGORIES)]
        )
    )
    return registry.groupBy(col("file_create_dt").alias("file_date")).agg(
        count("*").alias("loads"),
        missing_feeds.alias("missing_feeds"),
        when(size(missing_feeds) == 0, greatest(*first_load_times)).alias(
            "completed_at"
        ),
    )


def complete_days(registry: DataFrame) -> DataFrame:
    """Return the days with at least one load for each of the three feeds."""
    return (
        delivery_days(registry).filter(size("missing_feeds") == 0).drop("missing_feeds")
    )


def find_delivery_gaps(registry: DataFrame) -> DataFrame:
    """Return the missing date ranges for each branch and feed since its first delivery.

    A day counts as complete as soon as any branch has sent each feed, and terminals of a branch
    that is missing from a snapshot count as deleted. These gaps show where that happened.
    """
    keys = ("branch", "category_type")
    latest_date = date_literal(registry.agg(F.max("file_create_dt")).first()[0])
    next_date = lead("file_create_dt").over(
        Window.partitionBy(*keys).orderBy("file_create_dt")
    )
    return (
        registry.select(*keys, "file_create_dt")
        .distinct()
        .select(
            *keys,
            date_add("file_create_dt", 1).alias("first_missing"),
            coalesce(date_sub(next_date, 1), latest_date).alias("last_missing"),
            next_date.isNull().alias("still_missing"),
        )
        .filter("first_missing <= last_missing")
    )


def reported_days(runs: DataFrame) -> DataFrame:
    """Return each reported day with ``reported_at``, the timestamp of its latest report."""
    return runs.groupBy("report_period").agg(F.max("process_dt").alias("reported_at"))


def high_water_mark(runs: DataFrame) -> date | None:
    """Return the latest reported day, or None if no day has been reported."""
    return runs.agg(F.max("report_period")).first()[0]


def pending_days(
    registry: DataFrame, runs: DataFrame, after: date | None = None
) -> DataFrame:
    """Return complete days without a report, including those before the high-water mark.

    To skip those earlier days, pass the high-water mark as ``after``.
    """
    pending = complete_days(registry).join(
        runs, col("file_date") == runs.report_period, "anti"
    )
    return pending.filter(col("file_date") > date_literal(after)) if after else pending


def get_report_readiness(registry: DataFrame, runs: DataFrame) -> DataFrame:
    """Classify each delivery day as reported, pending or incomplete.

    ``overtaken`` flags unreported days before the high-water mark.
    """
    watermark = date_literal(high_water_mark(runs))
    is_reported = col("reported_at").isNotNull()
    status = (
        when(is_reported, "reported")
        .when(col("completed_at").isNotNull(), "pending")
        .otherwise("incomplete")
    )
    is_behind_watermark = coalesce(
        ~is_reported & (col("file_date") < watermark), lit(False)
    )
    return (
        delivery_days(registry)
        .join(reported_days(runs), col("file_date") == col("report_period"), "left")
        .drop("report_period")
        .withColumns({"status": status, "overtaken": is_behind_watermark})
    )


def mark_late(facts: DataFrame, registry: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``is_late``: whether a row was loaded after the latest report of its day."""
    is_late = coalesce(col("process_dt") > col("reported_at"), lit(False))
    # Safe to broadcast: at most one row per calendar day.
    cutoffs = broadcast(reported_days(runs))
    return (
        facts.join(registry.select("load_id", "process_dt"), "load_id", "left")
        .join(cutoffs, to_day("trans_date") == col("report_period"), "left")
        .select(*facts.columns, is_late.alias("is_late"))
    )


def late_snapshot_dates(snapshots: DataFrame, registry: DataFrame) -> list[date]:
    """Return the dates of out-of-order snapshots, whose first load followed a newer snapshot's."""
    arrivals = (
        snapshots.select("file_date", "load_id")
        .distinct()
        .join(registry, "load_id")
        .groupBy("file_date")
        .agg(F.min("process_dt"))
    )
    late_dates, min_newer_arrival = [], datetime.max
    # Safe to collect: at most one row per calendar day.
    for day, arrived_at in sorted(arrivals.collect(), reverse=True):
        if min_newer_arrival < arrived_at:
            late_dates.append(day)
        min_newer_arrival = min(min_newer_arrival, arrived_at)
    return sorted(late_dates)
