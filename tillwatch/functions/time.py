"""Date and wall-clock timestamp helpers, all independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from math import ceil

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    last_day,
    lit,
    substring_index,
    trunc,
)

TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def moment(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, such as a run timestamp."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def date_literal(value: date | None) -> Column:
    """Create a date literal. Unlike ``lit``, it accepts any year, to handle mistyped feed dates."""
    return expr(f"DATE '{value.isoformat()}'" if value else "CAST(NULL AS DATE)")


def is_in_days(day: Column | str, days: Iterable[date]) -> Column:
    """Check whether a date is one of the given days."""
    return _to_column(day).isin([date_literal(value) for value in days])


def day_start(day: Column | str) -> Column:
    """Convert a date to its timestamp at 00:00."""
    return _to_column(day).cast("timestamp_ntz")


def to_day(time: Column | str) -> Column:
    """Convert a timestamp to a date."""
    return _to_column(time).cast("date")


def interval(length: timedelta) -> Column:
    """Create an interval literal that can be added to a timestamp."""
    return expr(f"INTERVAL {length // TICK} MICROSECOND")


def is_within_interval(
    earlier: Column | str, later: Column | str, limit: timedelta
) -> Column:
    """Check whether ``later`` is at most ``limit`` after ``earlier`` (inclusive)."""
    return _to_column(later) <= _to_column(earlier) + interval(limit)


def micros(time: Column | str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00."""
    seconds = (_to_column(time) - moment(datetime(1970, 1, 1))).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def is_in_period(time: Column | str, start: Column | str, end: Column | str) -> Column:
    """Check whether a timestamp is in ``[start, end)``. A null ``end`` is unbounded."""
    time, end = _to_column(time), _to_column(end)
    return (_to_column(start) <= time) & (end.isNull() | (time < end))


def month_start(day: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(day, "month")


def next_month_start(day: Column | str) -> Column:
    """Return the first day of the following month."""
    return date_add(last_day(day), 1)


def format_date(day: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd``."""
    return to_day(day).cast("string")


def format_time(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(_to_column(time).cast("string"), ".", 1)


def expand_days(
    days: Iterable[date],
    before: timedelta = timedelta(),
    after: timedelta = timedelta(),
) -> list[date]:
    """Return the sorted dates in ``days`` plus a ``before`` lookback and an ``after`` lookahead."""
    offsets = range(-ceil(before / DAY), ceil(after / DAY) + 1)
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return [
        date.fromordinal(n) for n in sorted(ordinals) if 1 <= n <= date.max.toordinal()
    ]
