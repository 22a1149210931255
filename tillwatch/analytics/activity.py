"""Card and terminal activity analytics: velocity, turnover and fraud hotspots."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    lag,
    lit,
    when,
)

from tillwatch.analytics.networks import join_operations_to_hits
from tillwatch.frames import create_literal_df, union_all
from tillwatch.functions.operations import (
    TOTAL_TYPE,
    is_rejected,
    is_successful,
    total_amount,
)
from tillwatch.functions.time import DAY, HOUR, to_day, interval
from tillwatch.operators.joins import join_skewed
from tillwatch.operators.lookback import LookBack
from tillwatch.operators.sequence_rules import AMOUNT_GUESSING, DIFFERENT_CITIES
from tillwatch.operators.terminals import TerminalLookup
from tillwatch.storage.scratch import materialize


def card_velocity(operations: DataFrame) -> DataFrame:
    """Return each operation with its card's trailing 1h and 24h metrics and previous timestamp."""
    lookback = LookBack(
        sums={
            "ops_1h": (lit(1), HOUR),
            "rejects_1h": (is_rejected().cast("int"), HOUR),
            "ops_24h": (lit(1), DAY),
            "spent_24h": (when(is_successful(), col("amt")), DAY),
        },
        maxima={"prev_dt": col("trans_date")},
    )
    return (
        lookback.apply(operations)
        .select("trans_id", "trans_date", "card_num", *lookback.sums, *lookback.maxima)
        .withColumn("spent_24h", col("spent_24h").cast(TOTAL_TYPE))
    )


def turnover_rollup(operations: DataFrame, terminals: TerminalLookup) -> DataFrame:
    """Roll up operations, rejections, distinct cards and turnover by day, city and terminal type.

    ``depth`` is the number of grouping columns for a row. Each card is counted only on its first
    row in a group, so no task has to hold the distinct cards for every group and rollup level.
    """
    rollup_cols = ("trans_day", "terminal_city", "terminal_type")
    card_totals = (
        terminals.attach(operations.filter(col("trans_date").isNotNull()))
        .withColumn("trans_day", to_day("trans_date"))
        .groupBy("card_num", *rollup_cols)
        .agg(
            count("*").alias("operations"),
            count_if(is_rejected()).alias("rejects"),
            F.sum(when(is_successful(), col("amt"))).alias("turnover"),
        )
    )
    # Pre-aggregation limits window skew: each card has at most one row per day, city and type.
    card_window = Window.partitionBy("card_num").orderBy(*rollup_cols)
    new_group_depth = when(lag("trans_day").over(card_window).isNull(), 0)
    for level, column in enumerate(rollup_cols, 1):
        new_group_depth = new_group_depth.when(
            ~lag(column).over(card_window).eqNullSafe(col(column)), level
        )
    marked_totals = card_totals.withColumn(
        "new_from", when(col("card_num").isNotNull(), new_group_depth)
    )
    card_counts = array(
        *[count_if(col("new_from") <= n) for n in range(len(rollup_cols) + 1)]
    )
    depth = len(rollup_cols) - bit_count(grouping_id())
    # A zero-count placeholder row ensures the grand total is emitted even for empty input.
    placeholder_df = create_literal_df(
        operations.sparkSession, [(0, 0)], "operations bigint, rejects bigint"
    )
    return (
        union_all([marked_totals, placeholder_df])
        .rollup(*rollup_cols)
        .agg(
            depth.alias("depth"),
            F.sum("operations").alias("operations"),
            F.sum("rejects").alias("rejects"),
            get(card_counts, depth).alias("cards"),
            total_amount("turnover").alias("turnover"),
        )
        .filter("operations > 0 OR depth = 0")
        .select("depth", *rollup_cols, "operations", "rejects", "cards", "turnover")
    )


def terminal_hotspots(operations: DataFrame, hits: DataFrame) -> DataFrame:
    """Rank terminals with sequence rule hits by the number of distinct cards involved."""
    hit_flags = hits.groupBy("card_num", "event_dt", "trans_id").agg(
        bool_or(col("rule_name") == DIFFERENT_CITIES).alias("is_hop"),
        bool_or(col("rule_name") == AMOUNT_GUESSING).alias("is_guess"),
    )
    hotspots = (
        join_operations_to_hits(operations, hit_flags)
        .groupBy("terminal")
        .agg(
            count("*").alias("hits"),
            count_if("is_hop").alias("city_hits"),
            count_if("is_guess").alias("guessing_hits"),
            count_distinct("card_num").alias("hit_cards"),
        )
        .join(
            operations.groupBy("terminal").agg(count("*").alias("operations")),
            "terminal",
        )
    )
    hotspots = materialize(hotspots, "hotspots")
    # Rank the distinct card counts to keep the global window small: at most sqrt(2n) for n hits.
    preceding_window = Window.orderBy(desc("hit_cards")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        hotspots.groupBy("hit_cards")
        .count()
        .select(
            "hit_cards",
            (coalesce(F.sum("count").over(preceding_window), lit(0)) + 1).alias(
                "place"
            ),
        )
    )
    return hotspots.join(ranks, "hit_cards").select(
        "terminal",
        "operations",
        "city_hits",
        "guessing_hits",
        "hit_cards",
        (col("hits") / col("operations")).alias("hit_rate"),
        "place",
    )


def compromised_terminals(
    operations: DataFrame,
    city_hits: DataFrame,
    max_lookback: timedelta = 7 * DAY,
    min_lookback: timedelta = DAY,
    min_victims: int = 2,
) -> DataFrame:
    """Find terminals used by at least ``min_victims`` cards before those cards were flagged.

    A card's exposure window runs from ``max_lookback`` to ``min_lookback`` before its first
    different-cities hit.
    """
    first_hits = city_hits.groupBy("card_num").agg(F.min("event_dt").alias("onset"))
    trans_time = col("trans_date")
    first_hit_time = col("onset")
    exposure_time = when(
        trans_time.between(
            first_hit_time - interval(max_lookback),
            first_hit_time - interval(min_lookback),
        ),
        trans_time,
    )
    valid_operations = operations.dropna(subset=["card_num", "terminal", "trans_date"])
    return (
        join_skewed(
            valid_operations, materialize(first_hits, "onsets"), ["card_num"], "left"
        )
        .groupBy("terminal", "card_num")
        .agg(
            F.min(exposure_time).alias("first_visit"),
            F.max(exposure_time).alias("last_visit"),
        )
        .groupBy("terminal")
        .agg(
            count("*").alias("visitors"),
            count("first_visit").alias("exposed_victims"),
            (count("first_visit") / count("*")).alias("victim_share"),
            F.min("first_visit").alias("first_visit"),
            F.max("last_visit").alias("last_visit"),
        )
        .filter(col("exposed_victims") >= min_victims)
    )
