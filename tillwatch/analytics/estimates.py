"""Approximate aggregations using bounded-size, mergeable sketches to minimize shuffling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tillwatch.functions.time import to_day
from tillwatch.operators.joins import join_null_safe
from tillwatch.operators.terminals import TerminalLookup
from tillwatch.storage.scratch import materialize
from tillwatch.storage.warehouse import Table

CARD_SKETCHES = Table(
    "active_card_sketches", "terminal_city string, trans_day date, sketch binary"
)

# 2^14 HyperLogLog registers: a standard error below 1% in at most 16 KB.
SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# At or above this magnitude, amounts with two decimal places may lose precision as doubles.
_DOUBLE_PRECISION_LIMIT = 10**13


def sketch_active_cards(operations: DataFrame, terminals: TerminalLookup) -> DataFrame:
    """Build a HyperLogLog sketch of distinct cards for each city and day."""
    return (
        terminals.attach(operations, "inner")
        .dropna(subset=["card_num", "terminal_city"])
        .groupBy("terminal_city", to_day("trans_date").alias("trans_day"))
        .agg(hll_sketch_agg(xxhash64("card_num"), SKETCH_BITS).alias("sketch"))
    )


def estimate_active_cards(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct cards per city from sketches, daily and over the trailing ``days``."""
    is_current_day = col("age") == 0
    daily_estimate = when(is_current_day, hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn("age", explode(lit(list(range(days)))))
        .groupBy("terminal_city", date_add("trans_day", "age").alias("trans_day"))
        .agg(
            F.max(daily_estimate).alias("cards_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("cards_week"),
        )
        .filter(col("cards_day").isNotNull())
    )


def estimate_amount_quantiles(operations: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate amount ``QUANTILES`` per operation type and result.

    The relative rank error is at most ``1 / accuracy``.
    """
    group_keys = ["oper_type", "oper_result"]
    amounts = operations.filter(col("amt").isNotNull())
    amount_as_double = col("amt").cast("double")
    group_stats = amounts.groupBy(*group_keys).agg(
        count("*").alias("operations"),
        F.min("amt").alias("min_amt"),
        F.max("amt").alias("max_amt"),
        percentile_approx(amount_as_double, list(QUANTILES.values()), accuracy).alias(
            "estimates"
        ),
    )
    group_stats = materialize(group_stats, "quantiles")
    estimates = {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}

    def match_exact_amount(estimate: Column) -> Column:
        return when(amount_as_double == estimate, col("amt"))

    # The sketch stores doubles, so rescan to recover the few amounts that exceed double precision.
    # File statistics usually let this scan skip all data.
    large_amounts = amounts.filter(
        (col("amt") >= _DOUBLE_PRECISION_LIMIT)
        | (col("amt") <= -_DOUBLE_PRECISION_LIMIT)
    )
    exact_amounts = (
        join_null_safe(large_amounts, group_stats, group_keys, "inner")
        .groupBy(*group_keys)
        .agg(
            *[
                F.min(match_exact_amount(estimate)).alias(name)
                for name, estimate in estimates.items()
            ]
        )
    )
    amount_type = operations.schema["amt"].dataType
    return join_null_safe(group_stats, exact_amounts, group_keys, "left").select(
        *group_keys,
        "operations",
        "min_amt",
        *[
            coalesce(name, estimate.try_cast(amount_type)).alias(name)
            for name, estimate in estimates.items()
        ],
        "max_amt",
    )


def find_hot_keys(
    df: DataFrame, columns: Mapping[str, str], share: float = 0.002
) -> DataFrame:
    """Return values that occur in more than ``share`` of a column's non-null rows, with counts.

    ``columns`` maps each ``key_type`` to its column. A frequent-items sketch yields at most
    ``2 / share`` candidates per column with no false negatives; only these are counted exactly.
    """
    keys_df = df.select(
        *[col(column).alias(key_type) for key_type, column in columns.items()]
    )
    key_types = list(columns)
    join_keys = ["key_type", "key_value"]
    frequent_items = (
        keys_df.freqItems(key_types, share / 2)
        .toDF(*key_types)
        .unpivot([], key_types, *join_keys)
    )
    candidates = frequent_items.withColumn("key_value", explode("key_value"))
    non_null_count = F.sum("operations").over(Window.partitionBy("key_type"))
    return (
        keys_df.unpivot([], key_types, *join_keys)
        .dropna()
        .join(
            broadcast(candidates.withColumn("candidate", col("key_value"))),
            join_keys,
            "left",
        )
        .groupBy("key_type", col("candidate").alias("key_value"))
        .agg(count("*").alias("operations"))
        .withColumn("is_busy", col("operations") > share * non_null_count)
        .filter(col("is_busy") & col("key_value").isNotNull())
        .drop("is_busy")
    )
