"""Sequence-based fraud rules for card operations: city hopping and amount guessing."""

from collections.abc import Callable, Sequence
from copy import copy
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_distinct,
    inline,
    lit,
    make_dt_interval,
    struct,
    when,
    xxhash64,
)

from tillwatch.frames import create_literal_df, union_all
from tillwatch.functions.operations import has_final_result, is_rejected, is_successful
from tillwatch.functions.time import to_day, is_within_interval
from tillwatch.operators.ordered import OrderedGroups
from tillwatch.operators.screening import Screen
from tillwatch.operators.terminals import TerminalLookup
from tillwatch.schemas import REJECT
from tillwatch.storage.scratch import materialize

DIFFERENT_CITIES = "different_cities"
AMOUNT_GUESSING = "amount_guessing"

# The bank's standard thresholds.
CITY_WINDOW = timedelta(hours=1)
GUESSING_WINDOW = timedelta(minutes=20)
MIN_REJECTS = 2


class CardSequences:
    """Each card's operations in time order, within each calendar day or across midnight.

    Timestamp ties are broken by ``trans_id``. Operations with a null card or timestamp are dropped.
    Skewed cards are split into chunks once, and all rules reuse the boundaries. With another
    ``key``, such as a client, one sequence spans several cards.
    """

    def __init__(
        self, operations: DataFrame, cross_midnight: bool = False, key: str = "card_num"
    ):
        valid_df = operations.dropna(subset=[key, "trans_date"])
        self._operations = valid_df.withColumn("trans_day", to_day("trans_date"))
        partition_keys = [key] if cross_midnight else [key, "trans_day"]
        sort_keys = [
            name for name in ("trans_date", "trans_id", "card_num") if name != key
        ]
        self._groups = OrderedGroups.measure(
            self._operations, partition_keys, sort_keys
        )

    def with_previous_city(self, terminals: TerminalLookup) -> DataFrame:
        """Return operations at known terminals, with ``city``, ``prev_city`` and ``prev_dt``."""
        return self._previous_city(terminals, OrderedGroups.lag_every_copy)

    def city_hops(
        self, terminals: TerminalLookup, limit: timedelta = CITY_WINDOW
    ) -> DataFrame:
        """Return operations within ``limit`` of the card's previous one but in a different city."""
        has_multiple_cities = F.min("terminal_city") != F.max("terminal_city")
        return (
            self._having(terminals.attach(self._hashed(), "inner"), has_multiple_cities)
            ._previous_city(terminals, OrderedGroups.shift_folding_copies)
            .filter(
                (col("city") != col("prev_city"))
                & is_within_interval("prev_dt", "trans_date", limit)
            )
            .select(*_hit_columns(), "city", "prev_city", "prev_dt")
        )

    def with_previous_attempts(self, depth: int) -> DataFrame:
        """Return successes and rejections with ``depth`` lag columns: ``back_1``, ``back_2``...

        Operations with any other result are filtered out first, so they do not break a chain.
        """
        return self._previous_attempts(depth, OrderedGroups.lag_every_copy)

    def guessed_amounts(
        self, limit: timedelta = GUESSING_WINDOW, min_rejects: int = MIN_REJECTS
    ) -> DataFrame:
        """Return successes that directly follow ``min_rejects`` rejections.

        Amounts must strictly decrease, and the whole chain must fall within ``limit``.
        """
        first = col(f"back_{min_rejects}")
        return (
            self._having(
                self._hashed().filter(is_rejected()), F.count("*") >= min_rejects
            )
            ._counted_attempts(min_rejects)
            .filter(
                _ends_guessing_sequence(min_rejects)
                & is_within_interval(first.trans_date, "trans_date", limit)
            )
            .select(
                *_hit_columns(),
                "amt",
                first.trans_date.alias("first_dt"),
                first.amt.alias("first_amt"),
            )
        )

    def guessing_chains(
        self, min_rejects: int, limit: timedelta = GUESSING_WINDOW
    ) -> DataFrame:
        """Return guessing chains of any length, truncated to within ``limit`` of the success.

        Consecutive retries at lower amounts form a run. A run contains at most one success, at its
        end, so the join below cannot fan out.
        """
        groups = self._attempt_groups()
        retries = materialize(self._steps_down(limit), "steps")
        runs = groups.accumulate(retries, sums={"run": col("starts_run")})
        run_keys = [*groups.keys, "run"]
        successes = runs.filter(is_successful()).select(
            *run_keys, "trans_id", "trans_date", "amt"
        )
        return (
            runs.select(*run_keys, "reject_dt", "reject_amt")
            .join(successes, run_keys)
            .filter(is_within_interval("reject_dt", "trans_date", limit))
            .groupBy(*successes.columns)
            .agg(
                F.count("*").cast("int").alias("rejects"),
                F.min("reject_dt").alias("first_dt"),
                F.max("reject_amt").alias("first_amt"),
            )
            .filter(col("rejects") >= min_rejects)
            .select(*_hit_columns(), "amt", "rejects", "first_dt", "first_amt")
        )

    def sweep_thresholds(
        self,
        terminals: TerminalLookup,
        city_minutes: Sequence[int],
        guessing_minutes: Sequence[int],
        reject_counts: Sequence[int],
    ) -> DataFrame:
        """Count flagged operations and cards for each threshold, with one window pass per rule."""
        grid = [(DIFFERENT_CITIES, minutes, 0) for minutes in city_minutes] + [
            (AMOUNT_GUESSING, minutes, count)
            for minutes in guessing_minutes
            for count in reject_counts
        ]
        thresholds = create_literal_df(
            self._operations.sparkSession,
            grid,
            "rule_name string, limit_minutes int, min_rejects int",
        )
        hops = self.city_hops(terminals, timedelta(minutes=max(city_minutes))).select(
            "card_num",
            "event_dt",
            lit(0).alias("min_rejects"),
            col("prev_dt").alias("first_dt"),
        )
        starts = [
            struct(
                lit(count).alias("min_rejects"),
                when(
                    _ends_guessing_sequence(count), col(f"back_{count}.trans_date")
                ).alias("first_dt"),
            )
            for count in reject_counts
        ]
        chains = (
            self._counted_attempts(max(reject_counts))
            .filter(_ends_guessing_sequence(min(reject_counts)))
            .select(
                "card_num", col("trans_date").alias("event_dt"), inline(array(*starts))
            )
        )
        limit = make_dt_interval(mins="limit_minutes")
        counts = (
            union_all([hops, chains])
            .join(broadcast(thresholds), "min_rejects")
            .filter(col("event_dt") <= col("first_dt") + limit)
            .groupBy(*thresholds.columns)
            .agg(
                F.count("*").alias("operations"),
                count_distinct("card_num").alias("cards"),
            )
        )
        return thresholds.join(counts, thresholds.columns, "left").fillna(0)

    def _hashed(self) -> DataFrame:
        """Add ``_sequence``, a hash of the partition keys that is cheaper to shuffle."""
        return self._operations.withColumn("_sequence", xxhash64(*self._groups.keys))

    def _having(self, hashed: DataFrame, condition: Column) -> "CardSequences":
        """Prefilter to whole sequences whose ``hashed`` rows meet an aggregate condition.

        False positives are possible. Hashes can collide, so the condition must be monotonic:
        additional rows must never make it false.
        """
        matches = (
            hashed.groupBy("_sequence")
            .agg(condition.alias("is_wanted"))
            .filter("is_wanted")
        )
        sequence_hash = col("_sequence")
        filtered = copy(self)
        is_candidate = Screen.of(matches, sequence_hash).passes(sequence_hash)
        filtered._operations = self._hashed().filter(is_candidate).drop("_sequence")
        return filtered

    def _steps_down(self, limit: timedelta) -> DataFrame:
        """Return lower-amount retries directly after a rejection, with a ``starts_run`` flag."""

        def is_lower_retry(earlier: Column, later: Column) -> Column:
            within_limit = is_within_interval(
                earlier.trans_date, later.trans_date, limit
            )
            return (
                (earlier.oper_result == REJECT)
                & (earlier.amt > later.amt)
                & within_limit
            )

        previous = col("back_1")
        continues_run = is_lower_retry(col("back_2"), previous) & (previous.copies == 1)
        return (
            self._counted_attempts(2)
            .filter(is_lower_retry(previous, struct("trans_date", "amt")))
            .withColumns({"reject_dt": previous.trans_date, "reject_amt": previous.amt})
            .withColumn("starts_run", when(continues_run, 0).otherwise(1))
            .drop("back_1", "back_2", "copies")
        )

    def _previous_city(
        self, terminals: TerminalLookup, lag: Callable[..., DataFrame]
    ) -> DataFrame:
        groups = self._groups.then_by("city")
        enriched = terminals.attach(self._operations, "inner")
        df = enriched.withColumnRenamed("terminal_city", "city").select(
            *groups.keys, *groups.order
        )
        return lag(groups, df, prev_city=("city", -1), prev_dt=("trans_date", -1))

    def _previous_attempts(
        self, depth: int, lag: Callable[..., DataFrame], *extra_columns: str
    ) -> DataFrame:
        groups = self._attempt_groups()
        fields = ("trans_date", "oper_result", "amt", *extra_columns)
        offsets = range(1, depth + 1)
        lags = {
            f"{name}_{offset}": (name, -offset) for name in fields for offset in offsets
        }
        prev_attempts = [
            struct(*[col(f"{name}_{n}").alias(name) for name in fields]).alias(
                f"back_{n}"
            )
            for n in offsets
        ]
        df = self._operations.filter(has_final_result()).select(
            *groups.keys, *groups.order
        )
        return lag(groups, df, **lags).select(
            *df.columns, *extra_columns, *prev_attempts
        )

    def _counted_attempts(self, depth: int) -> DataFrame:
        """Return lagged attempts with a ``copies`` count. Rules flag at most the first copy."""
        return self._previous_attempts(
            depth, OrderedGroups.shift_folding_copies, "copies"
        )

    def _attempt_groups(self) -> OrderedGroups:
        return self._groups.then_by("oper_result", "amt")


def _hit_columns() -> tuple[Column | str, ...]:
    return "trans_id", col("trans_date").alias("event_dt"), "card_num"


def _ends_guessing_sequence(num_rejects: int) -> Column:
    """Match a success directly after ``num_rejects`` rejections at strictly decreasing amounts."""
    if num_rejects < 1:
        raise ValueError("a guessing chain needs at least one rejection")
    prev_attempts = [col(f"back_{offset}") for offset in range(1, num_rejects + 1)]
    next_amounts = [col("amt"), *[attempt.amt for attempt in prev_attempts[:-1]]]
    decreasing_checks = [
        (attempt.oper_result == REJECT) & (attempt.amt > next_amount)
        for attempt, next_amount in zip(prev_attempts, next_amounts, strict=True)
    ]
    # A duplicated rejection repeats the same amount, so it can only start a chain.
    uniqueness_checks = [attempt.copies == 1 for attempt in prev_attempts[:-1]]
    return reduce(and_, decreasing_checks + uniqueness_checks, is_successful())
