"""Aggregate each card's strictly earlier operations over lookback windows of any length.

A sliding window frame is re-aggregated for every row, which is quadratic for a high-volume card.
Both strategies here use running totals instead, so their cost is linear.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from tillwatch.functions.operations import null_as_zero
from tillwatch.functions.time import TICK, interval, micros
from tillwatch.operators.ordered import OrderedGroups

_CARD_TIME_KEY = ["card_num", "trans_date"]


@dataclass(frozen=True)
class LookBack:
    """Lookback aggregates per card. Operations with the same card and time get the same values.

    ``sums`` maps an output column to an expression and the lookback period to sum it over. The
    period's start is inclusive; with no period, the sum covers the full history. ``maxima`` maps
    an output column to an expression whose maximum is taken over all earlier operations.
    """

    sums: Mapping[str, tuple[Column, timedelta | None]]
    maxima: Mapping[str, Column]

    def apply(
        self, operations: DataFrame, spread_like: DataFrame | None = None
    ) -> DataFrame:
        """Add the aggregate columns, dropping operations with a null card number or timestamp.

        ``spread_like`` is an optional cheaper DataFrame with the same cards and timestamps, used
        to detect skewed cards.
        """
        df = operations.dropna(subset=_CARD_TIME_KEY)
        sampling_df = (
            df if spread_like is None else spread_like.dropna(subset=_CARD_TIME_KEY)
        )
        groups = OrderedGroups.measure(sampling_df, ["card_num"], ["trans_date"])
        if not groups.is_split:
            return self._by_differences(df)
        unskewed_df = self._by_differences(df.filter(~groups.is_large))
        return unskewed_df.unionByName(
            self._by_sweep(df.filter(groups.is_large), groups)
        )

    def _by_differences(self, df: DataFrame) -> DataFrame:
        """Aggregate cards that fit in one task, using differences of prefix sums."""
        window = Window.partitionBy("card_num").orderBy("_micros")

        def aggregate_preceding(
            aggregate: Column, offset: timedelta = timedelta()
        ) -> Column:
            return aggregate.over(
                window.rangeBetween(Window.unboundedPreceding, -(offset // TICK) - 1)
            )

        def sum_over_period(value: Column, period: timedelta | None) -> Column:
            total = null_as_zero(aggregate_preceding(F.sum(value)))
            return (
                total - null_as_zero(aggregate_preceding(F.sum(value), period))
                if period
                else total
            )

        aggregates = {name: sum_over_period(*spec) for name, spec in self.sums.items()}
        aggregates |= {
            name: aggregate_preceding(F.max(value))
            for name, value in self.maxima.items()
        }
        return (
            df.withColumn("_micros", micros("trans_date"))
            .withColumns(aggregates)
            .drop("_micros")
        )

    def _by_sweep(self, df: DataFrame, groups: OrderedGroups) -> DataFrame:
        """Aggregate skewed cards with a sweep line that adds values and subtracts them on expiry."""
        per_timestamp = df.groupBy(*_CARD_TIME_KEY).agg(
            *[F.sum(value).alias(name) for name, (value, _) in self.sums.items()],
            *[F.max(value).alias(name) for name, value in self.maxima.items()],
        )
        names = (*self.sums, *self.maxima)

        def make_event(
            phase: int, delay: timedelta, changes: Mapping[str, Column]
        ) -> Column:
            timestamp = col("trans_date")
            return struct(
                (timestamp + interval(delay) if delay else timestamp).alias(
                    "trans_date"
                ),
                lit(phase).alias("_turn"),
                *[changes.get(name, lit(None)).alias(name) for name in names],
            )

        # Order within a timestamp: read totals (0), add new values (1), subtract expired ones (2).
        events = [
            make_event(0, timedelta(), {}),
            make_event(1, timedelta(), {n: col(n) for n in names}),
        ]
        for period in sorted({period for _, period in self.sums.values() if period}):
            expired = {
                name: -col(name)
                for name, (_, lookback) in self.sums.items()
                if lookback == period
            }
            events.append(make_event(2, period, expired))
        totals = groups.then_by("_turn").accumulate(
            per_timestamp.select("card_num", inline(array(*events))),
            sums={name: col(name) for name in self.sums},
            maxima={name: col(name) for name in self.maxima},
        )
        return df.join(totals.filter("_turn = 0").drop("_turn"), _CARD_TIME_KEY)
