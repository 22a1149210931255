"""Detect activity in multiple cities within a time window, including non-consecutive operations."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lead,
    least,
    lit,
    pmod,
    stack,
    when,
)

from tillwatch.frames import union_all
from tillwatch.functions.time import HOUR, TICK, interval, micros
from tillwatch.operators.ordered import OrderedGroups
from tillwatch.storage.scratch import materialize


def find_multi_city_visits(
    visits: DataFrame, key: str, limit: timedelta = HOUR
) -> DataFrame:
    """Return visits whose ``key`` was also in another city in the trailing ``limit`` (inclusive).

    ``visits`` must contain the key, ``event_dt`` and a non-null ``city``, and is scanned twice.
    Adds ``other_cities`` and ``last_other_dt``. To avoid a pairwise self-join, a sweep-line pass
    over each key's timeline counts cities as they enter and exit the trailing window.
    """
    length = limit // TICK
    event_micros = micros("event_dt")
    slotted = visits.withColumn("slot", event_micros - pmod(event_micros, lit(length)))
    multi_city_slots = materialize(
        _find_multi_city_slots(slotted, key, length), "mixed-slots"
    )
    candidates = materialize(
        slotted.join(multi_city_slots, [key, "slot"], "semi"), "visits"
    )

    groups = OrderedGroups.measure(candidates, [key], ["event_dt"])
    entry_exit_events = _build_entry_exit_events(candidates, key, limit)
    timeline = union_all(
        [_find_last_other_city_times(candidates, key, groups), entry_exit_events]
    )
    if groups.is_split:
        timeline = materialize(timeline, "timeline")
    running_totals = groups.then_by("step").accumulate(
        timeline,
        sums={"cities": col("step")},
        maxima={"last_other_dt": col("elsewhere_at")},
    )
    overlaps = running_totals.filter(col("step").isNull() & (col("cities") > 1)).select(
        key,
        "event_dt",
        (col("cities") - 1).cast("int").alias("other_cities"),
        "last_other_dt",
    )
    return candidates.drop("slot").join(overlaps, [key, "event_dt"])


def _explode_adjacent_slots(offset: int) -> Column:
    return explode(array("slot", col("slot") + offset))


def _find_multi_city_slots(visits: DataFrame, key: str, length: int) -> DataFrame:
    """Return candidate slots: those with multiple cities when combined with an adjacent slot."""
    return (
        visits.withColumn("slot", _explode_adjacent_slots(length))
        .groupBy(key, "slot")
        .agg((F.min("city") != F.max("city")).alias("is_mixed"))
        .filter("is_mixed")
        .select(key, _explode_adjacent_slots(-length).alias("slot"))
    )


def _find_last_other_city_times(
    visits: DataFrame, key: str, groups: OrderedGroups
) -> DataFrame:
    """Return each key's event times and, on a city change, its last time in another city."""
    only_city = col("only_city")
    city_by_time = visits.groupBy(key, "event_dt").agg(
        when(F.min("city") == F.max("city"), F.min("city")).alias("only_city")
    )
    other_city_time = when(only_city.isNull(), col("event_dt")).when(
        ~only_city.eqNullSafe(col("city_before")), col("time_before")
    )
    lagged = groups.shift(
        city_by_time, city_before=("only_city", -1), time_before=("event_dt", -1)
    )
    return lagged.select(key, "event_dt", other_city_time.alias("elsewhere_at"))


def _build_entry_exit_events(
    visits: DataFrame, key: str, limit: timedelta
) -> DataFrame:
    """Emit a ``step`` of 1 when a city enters a key's trailing window and -1 when it exits.

    Visits within one slot keep their city in the window continuously, so each slot is aggregated
    to its first and last timestamp. This bounds window partition size by the number of slots.
    """
    intervals = visits.groupBy(key, "city", "slot").agg(
        F.min("event_dt").alias("enters"),
        (F.max("event_dt") + interval(limit + TICK)).alias("leaves"),
    )
    next_entry = lead("enters").over(Window.partitionBy(key, "city").orderBy("enters"))
    return intervals.withColumn("leaves", least("leaves", next_entry)).select(
        key,
        stack(lit(2), "enters", lit(1), "leaves", lit(-1)).alias("event_dt", "step"),
    )
