"""Join and merge half-open periods defined by non-null ``starts`` and ``ends`` timestamps.

A key may have any number of periods. Cost scales with the output size rather than the product of
the two inputs, and skewed keys are split across multiple tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    stack,
    struct,
    when,
    zeroifnull,
)

from tillwatch.functions.time import TICK, interval
from tillwatch.operators.joins import join_as_of
from tillwatch.operators.ordered import OrderedGroups
from tillwatch.storage.scratch import materialize


def clip(
    periods: DataFrame, start: Column | str, end: Column | str = "ends"
) -> DataFrame:
    """Clip periods to ``[start, end)`` and drop empty results. A null bound is ignored."""
    bounds = {"starts": greatest("starts", start), "ends": least("ends", end)}
    return periods.withColumns(bounds).filter("starts < ends")


def merge_periods(
    periods: DataFrame, keys: Sequence[str], label: str | None = None
) -> DataFrame:
    """Merge overlapping or adjacent periods for each key.

    If ``label`` is given, each merged period has that column's sorted, distinct values in
    ``labels``. The column must have low cardinality.
    """
    label_expr = col(label) if label else lit(None).cast("string")
    endpoints = stack(lit(2), "starts", lit(1), "ends", lit(-1)).alias("at", "step")
    events = (
        periods.select(*keys, label_expr.alias("label"), endpoints)
        .groupBy(*keys, "at")
        .agg(
            F.sum("step").alias("step"),
            sort_array(collect_set("label")).alias("labels"),
        )
    )
    events = materialize(events, "period-borders")
    groups = OrderedGroups.measure(events, keys, ["at"])
    overlap_counts = groups.accumulate(events, sums={"depth": col("step")})
    period_start = when(col("depth") == col("step"), col("at"))
    labels = sort_array(array_distinct(flatten(collect_set("labels"))))
    merged = (
        groups.accumulate(overlap_counts, maxima={"starts": period_start})
        .groupBy(*keys, "starts")
        .agg(F.max("at").alias("ends"), labels.alias("labels"))
    )
    return merged if label else merged.drop("labels")


def intersect_periods(
    periods: DataFrame, disjoint: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Intersect each row of ``periods`` with the overlapping ``disjoint`` periods for its keys.

    Each key's disjoint periods are indexed chronologically. An as-of join finds the indices at a
    row's two endpoints, and only that range is joined. Both inputs are read more than once.
    """
    join_key = struct(*keys).alias("_link")
    lookup = disjoint.select(
        join_key, col("starts").alias("_starts"), col("ends").alias("_ends")
    )
    groups = OrderedGroups.measure(lookup, ["_link"], ["_starts"])
    lookup = materialize(
        groups.accumulate(lookup, sums={"_number": lit(1)}), "numbered-periods"
    )
    endpoints = explode(array("starts", col("ends") - interval(TICK)))
    probes = periods.select("*", join_key, endpoints.alias("_probe"))
    index = zeroifnull("_number")
    candidates = (
        join_as_of(probes, lookup.drop("_ends"), "_link", "_probe", "_starts")
        .groupBy(*periods.columns, "_link")
        .agg(sequence(F.min(index), F.max(index)).alias("_numbers"))
        .withColumn("_number", explode("_numbers"))
        .join(lookup, ["_link", "_number"])
    )
    return clip(candidates, "_starts", "_ends").select(*periods.columns)
