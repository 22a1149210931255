"""Helpers for null-safe, skewed and as-of joins."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from tillwatch.frames import union_all
from tillwatch.operators.ordered import OrderedGroups


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, but treat null join keys as equal."""
    right_keys = {name: f"_other_{name}" for name in on}
    condition = reduce(
        and_, [col(name).eqNullSafe(col(right_keys[name])) for name in on]
    )
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {name: coalesce(name, right_keys[name]) for name in on}
        )
    return joined.drop(*right_keys.values())


def _as_bytes(name: str) -> Column:
    return col(name).cast("string").cast("binary")


def join_skewed(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on string or date keys so that adaptive query execution (AQE) can split hot keys.

    AQE skips skew join optimization if a downstream step could reuse the join's partitioning.
    Comparing the keys as bytes hides that partitioning, so no session config is needed.
    """
    right_keys = {name: f"_other_{name}" for name in on}
    conditions = [_as_bytes(name) == _as_bytes(right_keys[name]) for name in on]
    return df.join(lookup.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_as_of(
    df: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Join each row to the latest version of its key where ``since <= at``.

    The version columns are null if there is no match. Rows and versions are unioned into one
    timeline per key, so the cost scales with the sum of their counts rather than the product. Both
    inputs are read more than once and should be cheap to scan.
    """
    value_columns = [name for name in versions.columns if name not in (key, since)]
    version_starts = versions.filter(col(key).isNotNull()).select(
        col(key).alias("_key"),
        col(since).alias("_at"),
        lit(False).alias("_is_row"),
        struct(since, *value_columns).alias("_version"),
    )
    probes = df.select(
        col(key).alias("_key"),
        col(at).alias("_at"),
        lit(True).alias("_is_row"),
        xxhash64(*df.columns).alias("_spread"),
        struct(*df.columns).alias("_row"),
    )
    timeline = union_all([version_starts, probes])
    groups = OrderedGroups.measure(timeline, ["_key"], ["_at", "_is_row", "_spread"])
    version = when(col("_at").isNotNull(), col("_version"))
    return (
        groups.accumulate(timeline, maxima={"_version": col("_version")})
        .filter("_is_row")
        .select("_row.*", *[version[name].alias(name) for name in value_columns])
    )
