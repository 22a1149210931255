"""Build the passport blacklist and its audit log from cumulative month-to-date lists.

Applying the lists sequentially would expire, remove, correct and open rows in turn. A single
window per passport gives the same result: a row is open after a list if and only if the passport
is on that list, so each observation (a passport on one list) needs only the adjacent observations
and the next list's date and month. A passport has at most one observation per day, so window
partition size is bounded by the number of days.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    size,
    stack,
    struct,
    when,
)

from tillwatch.frames import create_literal_df, union_all, with_parsed_columns
from tillwatch.functions.identity import passport_key
from tillwatch.functions.operations import null_as_zero
from tillwatch.functions.parsing import parse_day_first_date
from tillwatch.functions.time import (
    date_literal,
    is_in_period,
    day_start,
    moment,
    month_start,
)
from tillwatch.operators.snapshots import first_per_key, with_calendar
from tillwatch.schemas import DELETED, INSERTED, UPDATED

INTERVAL_COLUMNS = (
    "passport_num",
    "listed_on",
    "received_dt",
    "effective_from",
    "effective_to",
    "deleted_flg",
)
_CALENDAR_SCHEMA = "month date, next_date date, next_month date"


def parse_entries(df: DataFrame, received_dt: Column | None = None) -> DataFrame:
    """Add ``passport_num``, ``received_dt`` and a rejection ``reason`` if either is invalid.

    Unless ``received_dt`` is given, the date is parsed from the day-first string ``entry_date``.
    """
    if received_dt is None:
        received_dt = parse_day_first_date(col("entry_date"))
    reason = when(col("passport_num").isNull(), "missing_key").when(
        col("received_dt").isNull(), "bad_date"
    )
    parsed = with_parsed_columns(
        df, passport_num=passport_key("passport"), received_dt=received_dt
    )
    return parsed.withColumn("reason", reason)


def _is_valid_entry() -> Column:
    return col("passport_num").isNotNull() & col("received_dt").isNotNull()


def summarise_lists(entries: DataFrame) -> DataFrame:
    """Return each list's row counts, latest entry date and the month derived from that date."""
    return (
        entries.groupBy("file_date")
        .agg(
            count("*").alias("rows_read"),
            count_if(~_is_valid_entry()).alias("rows_refused"),
            F.max(when(_is_valid_entry(), col("received_dt"))).alias("max_entry_dt"),
        )
        .withColumn("month_start", month_start(coalesce("max_entry_dt", "file_date")))
    )


def get_month_by_list_date(
    entries: DataFrame, dates: Sequence[date] = ()
) -> dict[date, date]:
    """Map each list's date to its month. Lists in ``dates`` are included even if empty."""
    list_months = summarise_lists(entries).select("file_date", "month_start").collect()
    return {day: day.replace(day=1) for day in dates} | dict(list_months)


def _build_calendar(months: Mapping[date, date]) -> list[tuple]:
    dates = sorted(months)
    month_starts = [months[day] for day in dates]
    return list(zip_longest(dates, month_starts, dates[1:], month_starts[1:]))


def _get_first_entries(entries: DataFrame) -> DataFrame:
    """Return each passport's earliest entry in each list's month. Requires the calendar columns."""
    current = entries.filter(col("received_dt") >= col("month"))
    first_entries = first_per_key(
        current, "passport_num", ["received_dt", "next_date", "next_month"]
    )
    null_dates = dict.fromkeys(
        ("listed_on", "starts_on", "ends_on"), date_literal(None)
    )
    return first_entries.withColumns(null_dates)


@dataclass(frozen=True)
class BlacklistTrace:
    """The observations at which a blacklist row is opened, corrected or last seen.

    ``arrival`` is the change made by the observation, and ``departure`` is the change made by the
    list dated ``next_date``. The row was opened by the list dated ``listed_on`` and is effective
    from ``starts_on``. If ``is_last`` is true, it remains effective until ``ends_on``.
    """

    sightings: DataFrame

    @classmethod
    def of(
        cls,
        entries: DataFrame,
        months: Mapping[date, date] | None = None,
        earlier_events: DataFrame | None = None,
    ) -> "BlacklistTrace":
        """Track each passport across lists, given entries from ``parse_entries``.

        ``months`` specifies the lists to apply, as returned by ``get_month_by_list_date``.
        ``earlier_events`` resumes a stored blacklist from the events before the first list date.
        """
        calendar = _build_calendar(
            get_month_by_list_date(entries) if months is None else months
        )
        observations = _get_first_entries(
            with_calendar(entries, calendar, _CALENDAR_SCHEMA)
        )
        if earlier_events is not None:
            observations = union_all(
                [
                    observations,
                    _carry_forward_last_events(earlier_events, *calendar[0][:2]),
                ]
            )
        return cls(_follow(observations))

    def intervals(self) -> DataFrame:
        """Return each row's final state. ``closed_on`` is the date of the list that closed it."""
        return self.sightings.filter("is_last").select(
            "passport_num",
            "listed_on",
            "received_dt",
            day_start("starts_on").alias("effective_from"),
            day_start("ends_on").alias("effective_to"),
            col("departure").eqNullSafe("removed").alias("deleted_flg"),
            col("next_date").alias("closed_on"),
        )

    def events(self) -> DataFrame:
        """Return listing, correction, removal and expiry events with the resulting row state."""
        reason = col("reason")
        operation = when(reason == "listed", INSERTED).when(
            reason == "corrected", UPDATED
        )
        upsert_cols = ("arrival", "file_date", date_literal(None))
        delete_cols = ("departure", "next_date", "ends_on")
        return (
            self.sightings.select(
                "passport_num",
                "received_dt",
                "listed_on",
                "starts_on",
                stack(lit(2), *upsert_cols, *delete_cols).alias(
                    "reason", "file_date", "ends_on"
                ),
            )
            .filter(reason.isNotNull())
            .withColumn("operation_type", operation.otherwise(DELETED))
        )


def _event_order() -> Column:
    """Return the event sort key. If a list expires and relists a passport, expiry sorts first."""
    return struct("file_date", (col("operation_type") != DELETED).alias("is_listed"))


def _carry_forward_last_events(
    events: DataFrame, first_date: date, first_month: date
) -> DataFrame:
    """Convert each passport's latest stored event to an observation before the first new list."""
    state = struct("file_date", "received_dt", "listed_on", "starts_on", "ends_on")
    is_open = col("ends_on").isNull()
    return (
        events.groupBy("passport_num")
        .agg(max_by(state, _event_order()).alias("state"))
        .select("passport_num", "state.*")
        .withColumn("next_date", when(is_open, date_literal(first_date)))
        .withColumn("next_month", when(is_open, date_literal(first_month)))
    )


def _follow(observations: DataFrame) -> DataFrame:
    """Detect changes between adjacent observations. Carried-forward rows keep their dates."""
    passport_window = Window.partitionBy("passport_num").orderBy("file_date")

    def previous(value: Column | str) -> Column:
        return lag(value).over(passport_window)

    is_new = col("listed_on").isNull()
    was_closed = col("ends_on").isNotNull()
    expires = coalesce(col("received_dt") < col("next_month"), lit(False))
    ends_on = coalesce("ends_on", when(expires, col("next_month")), "next_date")
    renewal_date = when(~expires, col("next_date"))
    is_insert = is_new & ~previous(renewal_date).eqNullSafe(col("file_date"))
    is_correction = is_new & (previous("received_dt") != col("received_dt"))
    is_renewed = coalesce(
        lead("file_date").over(passport_window) == renewal_date, lit(False)
    )
    close_reason = when(expires, "expired").when(
        ~is_renewed & renewal_date.isNotNull(), "removed"
    )
    opening_dates = {
        "listed_on": when(is_insert, col("file_date")),
        "starts_on": when(is_insert, greatest("received_dt", previous(ends_on))),
    }
    return (
        observations.withColumns(
            {
                "arrival": when(is_insert, "listed").when(is_correction, "corrected"),
                "departure": close_reason,
                "is_last": ~is_renewed & ~was_closed,
                "ends_on": ends_on,
                **{
                    name: coalesce(name, value) for name, value in opening_dates.items()
                },
            }
        )
        .filter(
            col("arrival").isNotNull() | col("is_last") | col("listed_on").isNotNull()
        )
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(passport_window)
                for name in opening_dates
            }
        )
    )


def build_intervals(snapshots: DataFrame) -> DataFrame:
    """Build the blacklist table from an archive of raw lists."""
    return (
        BlacklistTrace.of(parse_entries(snapshots))
        .intervals()
        .select(*INTERVAL_COLUMNS)
    )


def get_active_entries(intervals: DataFrame) -> DataFrame:
    """Return the entries that are neither expired nor removed."""
    return intervals.filter(col("effective_to").isNull())


def _select_relevant_lists(
    months: Mapping[date, date], days: Sequence[date]
) -> dict[date, date]:
    """Select the lists needed to determine bans on ``days``, usually those of a single month.

    Bans come from the lists for the months spanned by ``days``, and the following list closes
    their rows. Earlier lists matter only if they close rows within those months.
    """
    first_month, last_month = (day.replace(day=1) for day in (min(days), max(days)))
    dates = sorted(months)
    in_range_indices = [
        i for i, day in enumerate(dates) if first_month <= months[day] <= last_month
    ]
    if not in_range_indices:
        return {}
    first_closing_index = next(
        i
        for i, day in enumerate(dates)
        if day > first_month or months[day] >= first_month
    )
    return {
        day: months[day]
        for day in dates[max(first_closing_index - 1, 0) : in_range_indices[-1] + 2]
    }


def build_view_calendars(
    arrivals: Iterable[tuple[int, date, date | None]],
    days_by_view: Sequence[Sequence[date]],
) -> list[tuple]:
    """Build a calendar for each point-in-time view from the visible lists that affect its days.

    Each item in ``arrivals`` describes a batch of rows as (index of the first view in which they
    are visible, list date, latest entry date).
    """
    arrivals_by_view = defaultdict(list)
    for view, *arrival in arrivals:
        arrivals_by_view[view].append(arrival)
    calendar, max_entry_dates, months = [], {}, {}
    for view, days in enumerate(days_by_view):
        for list_date, entry_date in arrivals_by_view[view]:
            max_entry_dates[list_date] = max(
                filter(None, [max_entry_dates.get(list_date), entry_date]), default=None
            )
            months[list_date] = (max_entry_dates[list_date] or list_date).replace(day=1)
        calendar += [
            (view, *row)
            for row in _build_calendar(_select_relevant_lists(months, days))
        ]
    return calendar


def find_listed_as_of(
    entries: DataFrame, passports: DataFrame, cutoffs: Mapping[date, datetime]
) -> DataFrame:
    """Return the ``passports`` banned on each ``day``, using only rows known at that day's cutoff.

    ``entries`` must have a ``known_at`` column, where null means always known. Each distinct cutoff
    has its own point-in-time view of the blacklist, and all views are computed in a single pass.
    """
    spark = entries.sparkSession
    cutoff_times = sorted(set(cutoffs.values()))
    cutoff_array = array(*map(moment, cutoff_times)).cast("array<timestamp_ntz>")
    view_by_cutoff = {cutoff: view for view, cutoff in enumerate(cutoff_times)}
    day_views = [(day, view_by_cutoff[cutoff]) for day, cutoff in cutoffs.items()]
    days_by_view = [[] for _ in cutoff_times]
    for day, view in day_views:
        days_by_view[view].append(day)
    # Aggregate to one row per list and cutoff at which new entries became visible.
    arrivals = (
        entries.groupBy("known_at", "file_date")
        .agg(F.max(when(_is_valid_entry(), col("received_dt"))).alias("entered"))
        .groupBy(
            size(F.filter(cutoff_array, lambda cutoff: cutoff < col("known_at"))),
            "file_date",
        )
        .agg(F.max("entered"))
    )
    calendar = build_view_calendars(arrivals.collect(), days_by_view)
    calendar_df = create_literal_df(
        spark, calendar, f"view int, file_date date, {_CALENDAR_SCHEMA}"
    )
    visible_entries = (
        entries.join(passports, "passport_num", "semi")
        .join(calendar_df, "file_date")
        .filter(
            col("known_at").isNull() | (col("known_at") <= get(cutoff_array, "view"))
        )
        .withColumn("passport_num", struct("view", "passport_num"))
    )
    is_effective = is_in_period(day_start("day"), "effective_from", "effective_to")
    return (
        BlacklistTrace(_follow(_get_first_entries(visible_entries)))
        .intervals()
        .select("passport_num.*", "received_dt", "effective_from", "effective_to")
        .join(
            broadcast(create_literal_df(spark, day_views, "day date, view int")), "view"
        )
        .filter(is_effective & (month_start("received_dt") == month_start("day")))
        .select("passport_num", "day")
        .distinct()
    )


def to_daily_intervals(listed: DataFrame) -> DataFrame:
    """Convert each (``passport_num``, ``day``) row to a one-day blacklist interval."""
    return listed.select(
        "passport_num",
        col("day").alias("received_dt"),
        day_start("day").alias("effective_from"),
        day_start(date_add("day", 1)).alias("effective_to"),
    )


def get_earliest_affected_dates(events: DataFrame) -> DataFrame:
    """Return the earliest date per passport, ``since``, from which the events can change findings.

    Entries can apply retroactively.
    """
    is_same_month_correction = (col("reason") == "corrected") & (
        month_start("received_dt") == month_start("starts_on")
    )
    since = F.min(coalesce("ends_on", "starts_on"))
    return (
        events.filter(~is_same_month_correction)
        .groupBy("passport_num")
        .agg(since.alias("since"))
    )


def with_validity(events: DataFrame) -> DataFrame:
    """Add ``valid_from`` and ``valid_to``. An event is valid until the passport's next event."""
    passport_window = Window.partitionBy("passport_num").orderBy(_event_order())
    valid_to = day_start(lead("file_date").over(passport_window))
    return events.withColumns(
        {"valid_from": day_start("file_date"), "valid_to": valid_to}
    )


def audit_log(events: DataFrame) -> DataFrame:
    """Format the events as an audit log with validity intervals."""
    return with_validity(events).select(
        "passport_num",
        "received_dt",
        "operation_type",
        "reason",
        "valid_from",
        "valid_to",
    )


def count_changes(entries: DataFrame) -> DataFrame:
    """Return each list's month and its counts of rejected rows, events by reason and open rows."""
    summary = summarise_lists(entries)
    reason_by_metric = {
        "inserted": "listed",
        "corrected": "corrected",
        "removed": "removed",
        "expired": "expired",
    }
    event_counts = (
        BlacklistTrace.of(entries)
        .events()
        .groupBy("file_date")
        .agg(
            *[
                count_if(col("reason") == reason).alias(name)
                for name, reason in reason_by_metric.items()
            ]
        )
    )
    open_counts = entries.groupBy(
        "file_date", month_start("received_dt").alias("month_start")
    ).agg(count_distinct("passport_num").alias("open_rows"))
    return (
        summary.join(event_counts, "file_date", "left")
        .join(open_counts, ["file_date", "month_start"], "left")
        .select(
            *summary.columns,
            *[
                null_as_zero(name).alias(name)
                for name in (*reason_by_metric, "open_rows")
            ],
        )
    )
