"""Unsupervised anomaly scoring of operations against their card's history.

A card's profile holds its behaviour flag counts, amount statistics and terminal usage. The score
is the operation's negative log-likelihood under that profile. Profiles are smoothed towards the
average profile, which also serves as the fallback for cards with little or no history.
"""

from datetime import date, timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, log, log1p, try_divide, when

from tillwatch.functions.operations import null_as_zero
from tillwatch.functions.time import (
    date_literal,
    interval,
    day_start,
    is_within_interval,
)
from tillwatch.models.features import flag, max_score_per_operation, with_base_features
from tillwatch.operators.joins import join_skewed
from tillwatch.operators.lookback import LookBack
from tillwatch.session import run_in_parallel
from tillwatch.storage.warehouse import State, Table, Warehouse

BEHAVIOUR_FLAGS = (
    "is_night",
    "is_quick",
    "is_rejected",
    "is_withdrawal",
    "is_transfer",
)

# Smoothing pseudo-count: the average profile is weighted as this many of a card's own operations.
PRIOR_WEIGHT = 20

_QUICK_THRESHOLD = timedelta(minutes=10)
_AGGREGATE_COLUMNS = (
    "operations",
    "amounts",
    "amount_sum",
    "amount_squares",
    *[f"n_{name}" for name in BEHAVIOUR_FLAGS],
)
_AVERAGE_PROFILE_KEY = "average_card_profile"

CARD_PROFILES = Table(
    "card_profiles",
    ", ".join(["card_num string", *[f"{name} double" for name in _AGGREGATE_COLUMNS]]),
)
CARD_TERMINALS = Table(
    "card_terminals", "card_num string, terminal string, visits bigint"
)


def _with_behaviour_flags(operations: DataFrame) -> DataFrame:
    with_prev_dt = LookBack(sums={}, maxima={"prev_dt": col("trans_date")}).apply(
        operations
    )
    return with_base_features(with_prev_dt).withColumn(
        "is_quick", flag(is_within_interval("prev_dt", "trans_date", _QUICK_THRESHOLD))
    )


def fit_card_profiles(
    warehouse: Warehouse, operations: DataFrame, before: date
) -> None:
    """Save card profiles, terminal counts and the average profile for days prior to ``before``."""
    history = operations.filter(col("trans_date") < day_start(date_literal(before)))
    amount = col("log_amt")
    profiles = (
        _with_behaviour_flags(history)
        .groupBy("card_num")
        .agg(
            F.count("*").alias("operations"),
            F.count(amount).alias("amounts"),
            F.sum(amount).alias("amount_sum"),
            F.sum(amount * amount).alias("amount_squares"),
            *[F.sum(name).alias(f"n_{name}") for name in BEHAVIOUR_FLAGS],
        )
    )
    visits = history.groupBy("card_num", "terminal").agg(F.count("*").alias("visits"))
    with warehouse.change() as change:
        run_in_parallel(
            warehouse.spark,
            lambda: change.replace(CARD_PROFILES, profiles),
            lambda: change.replace(CARD_TERMINALS, visits),
        )
        change.marks[_AVERAGE_PROFILE_KEY] = _compute_average_profile(
            change.read(CARD_PROFILES)
        )


def _sum_squared_deviations() -> Column:
    """Return the sum of squared deviations of a card's log amounts from their mean."""
    return col("amount_squares") - try_divide(F.pow("amount_sum", 2), "amounts")


def _compute_average_profile(profiles: DataFrame) -> dict[str, float]:
    """Average the profiles, weighting cards equally so a high-volume card cannot dominate."""
    rate_sums = {
        name: null_as_zero(F.sum(col(f"n_{name}") / col("operations")))
        for name in BEHAVIOUR_FLAGS
    }
    rates = [
        ((total + 1) / (F.count("*") + 2)).alias(name)
        for name, total in rate_sums.items()
    ]
    variance = avg(try_divide(_sum_squared_deviations(), col("amounts") - 1))
    mean = null_as_zero(avg(try_divide("amount_sum", "amounts")))
    clamped_variance = greatest(variance, lit(0.01))
    return (
        profiles.agg(mean.alias("mean"), clamped_variance.alias("variance"), *rates)
        .first()
        .asDict()
    )


def score(state: State, operations: DataFrame, since: date) -> DataFrame:
    """Score operations on or after ``since``. Low or missing amounts do not raise the score."""
    average = state.marks[_AVERAGE_PROFILE_KEY]

    def smoothed_mean(total: Column | str, count: str, prior: float) -> Column:
        return (null_as_zero(total) + PRIOR_WEIGHT * prior) / (
            null_as_zero(count) + PRIOR_WEIGHT
        )

    score_terms = []
    for name in BEHAVIOUR_FLAGS:
        rate = smoothed_mean(f"n_{name}", "operations", average[name])
        score_terms.append(-log(when(col(name) == 1, rate).otherwise(1 - rate)))
    deviation = col("log_amt") - smoothed_mean("amount_sum", "amounts", average["mean"])
    variance = smoothed_mean(_sum_squared_deviations(), "amounts", average["variance"])
    score_terms.append(log1p(F.pow(greatest(deviation, lit(0.0)), 2) / variance))
    score_terms.append(
        -log((null_as_zero("visits") + 1) / (null_as_zero("operations") + 2))
    )
    event_time = col("trans_date")
    start = day_start(date_literal(since))
    df = _with_behaviour_flags(
        operations.filter(event_time >= start - interval(_QUICK_THRESHOLD))
    ).filter(event_time >= start)
    df = join_skewed(df, state.read(CARD_PROFILES), ["card_num"], "left")
    df = join_skewed(df, state.read(CARD_TERMINALS), ["card_num", "terminal"], "left")
    return max_score_per_operation(df, reduce(add, score_terms))
