"""Helpers for feeds delivered as daily full snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    min_by,
    size,
    struct,
    when,
)

from tillwatch.frames import create_literal_df


def with_calendar(
    df: DataFrame, calendar: Sequence[Sequence], schema: str
) -> DataFrame:
    """Join snapshot metadata. Each ``calendar`` row has a ``file_date``, then ``schema`` values."""
    calendar_df = create_literal_df(
        df.sparkSession, calendar, f"file_date date, {schema}"
    )
    # Safe to broadcast: at most one row per calendar day.
    return df.join(broadcast(calendar_df), "file_date")


def first_per_key(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Deduplicate by non-null key and ``file_date``, keeping the row with the lowest ``row_id``."""
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key, "file_date")
        .agg(*[min_by(name, "row_id").alias(name) for name in attributes])
    )


def compare_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Diff two snapshots of a table with a full outer join on their unique key.

    Returns the key, each side's row as the structs ``old`` and ``new``, the ``changed_columns``
    among ``tracked`` (null-safe comparison), and a ``status``: new, deleted, changed or unchanged.
    """
    before, after = col("old"), col("new")
    joined = old_df.select(key, struct(*old_df.drop(key).columns).alias("old")).join(
        new_df.select(key, struct(*new_df.drop(key).columns).alias("new")), key, "full"
    )
    in_both = before.isNotNull() & after.isNotNull()
    changed = [
        when(in_both & ~before[name].eqNullSafe(after[name]), name) for name in tracked
    ]
    status = (
        when(before.isNull(), "new")
        .when(after.isNull(), "deleted")
        .when(size("changed_columns") > 0, "changed")
        .otherwise("unchanged")
    )
    return joined.withColumn(
        "changed_columns", array_compact(array(*changed))
    ).withColumn("status", status)
