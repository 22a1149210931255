"""Merge terminal and blacklist snapshots into the warehouse tables.

New dates, late-arriving dates and another branch's rows for an existing date are handled the same
way: the rows are appended to the stored snapshots, then all snapshots from the earliest changed
date onward are replayed on top of the preceding state. A normal daily run replays one snapshot.
Both merges run inside a larger ``PendingCommit`` and are committed atomically with it.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import dropwhile, product

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit, struct

from tillwatch.frames import collect_distinct_days
from tillwatch.functions.time import DAY, is_in_days, date_literal, to_day
from tillwatch.operators import terminals
from tillwatch.operators.blacklist import (
    BlacklistTrace,
    get_earliest_affected_dates,
    get_month_by_list_date,
)
from tillwatch.operators.joins import join_null_safe
from tillwatch.schemas import (
    BLACKLIST_FEED,
    DELETED,
    INSERTED,
    TERMINAL_FEED,
    UPDATED,
    Feed,
)
from tillwatch.session import run_in_parallel
from tillwatch.storage import catalog, cold
from tillwatch.storage.scratch import materialize
from tillwatch.storage.warehouse import PendingCommit, State, Table, Warehouse

# Each observed date adds three counters per row, so longer replays fall back to a groupBy.
MAX_OBSERVED_DATES = 62

_CHANGE_TYPES = (INSERTED, UPDATED, DELETED)
_LAST_SYNCED_KEY = "terminals_synced_through"
_BLACKLIST_MONTHS_KEY = "blacklist_months"


@dataclass(frozen=True)
class MergeResult:
    """The snapshot dates applied by a merge and the date ranges whose findings may be affected.

    ``changes`` holds the number of terminals inserted, updated and deleted per snapshot date.
    """

    applied: tuple[date, ...] = ()
    periods: tuple[tuple[date, date], ...] = ()
    changes: Mapping[date, dict[str, int]] = field(default_factory=dict)

    def affected(self, days: Iterable[date | None]) -> list[date]:
        """Return the subset of ``days`` whose reports must be rebuilt."""
        return [
            day
            for day in days
            if day and any(start <= day <= end for start, end in self.periods)
        ]


def _append_new_rows(
    change: PendingCommit, table: Table, rows: DataFrame, dates: Sequence[date]
) -> set[date]:
    """Append rows that are not already stored and return the dates that are new or gained rows."""
    if "file_id" not in rows.columns:
        rows = rows.withColumn("file_id", lit(0))
    existing_dates = set(change.days(table))
    if existing_dates and (
        overlap := existing_dates & {*dates, *collect_distinct_days(rows, "file_date")}
    ):
        rows = join_null_safe(rows, change.read(table, overlap), table.columns, "anti")
    return {*change.append(table, rows, dates), *(set(dates) - existing_dates)}


def _require_not_frozen(state: State, feed: Feed, first_day: date) -> None:
    freeze_date = cold.get_snapshot_freeze_dates(state).get(feed.category)
    if freeze_date and first_day <= freeze_date:
        raise ValueError(
            f"{feed.category} of {first_day} would change history in cold storage"
        )


def _read_snapshots_since(
    change: PendingCommit, table: Table, first_day: date
) -> tuple[list[date], DataFrame]:
    dates = [day for day in change.days(table) if day >= first_day]
    return dates, change.read(table, dates).withColumn(
        "row_id", struct("file_id", "row_id")
    )


def merge_terminals(
    change: PendingCommit, rows: DataFrame, dates: Sequence[date] = ()
) -> MergeResult:
    """Merge snapshot rows into the terminal history and the current table.

    Duplicate IDs are resolved by the lowest ``file_id`` (if present), then the lowest ``row_id``.
    ``dates`` lists snapshots to apply even if they are empty.
    """
    changed_dates = _append_new_rows(change, catalog.TERMINAL_SNAPSHOTS, rows, dates)
    if not changed_dates:
        return MergeResult()
    replay_dates, snapshots = _read_snapshots_since(
        change, catalog.TERMINAL_SNAPSHOTS, min(changed_dates)
    )
    return replay_terminals(change, snapshots, replay_dates, changed_dates)


def replay_terminals(
    change: PendingCommit,
    snapshots: DataFrame,
    dates: Sequence[date],
    changed_dates: Collection[date],
) -> MergeResult:
    """Replay the snapshots for the sorted ``dates``, starting at the earliest of ``changed_dates``.

    Versions that ended before that date are neither read nor rewritten.
    """
    _require_not_frozen(change, TERMINAL_FEED, min(changed_dates))
    replay_dates = [day for day in dates if day >= min(changed_dates)]
    existing_history = change.read(catalog.TERMINAL_HISTORY, [*replay_dates, None])
    history = terminals.build_history(
        snapshots.filter(col("file_date") >= date_literal(replay_dates[0])),
        replay_dates,
        carried=existing_history.filter(
            to_day("valid_from") < date_literal(replay_dates[0])
        ),
    )
    change_counts = _write_versions(change, history, replay_dates)
    open_versions = change.read(catalog.TERMINAL_HISTORY, [None])
    change.replace(catalog.TERMINALS, terminals.current_terminals(open_versions))
    end_dates = [*(day - DAY for day in replay_dates[1:]), date.max]
    periods = [
        period
        for period in zip(replay_dates, end_dates, strict=True)
        if period[0] in changed_dates
    ]
    return MergeResult(tuple(replay_dates), tuple(periods), change_counts)


def _write_versions(
    change: PendingCommit, history: DataFrame, replay_dates: Sequence[date]
) -> dict[date, dict[str, int]]:
    """Overwrite the replayed history partitions and return change counts by date and type."""
    table = catalog.TERMINAL_HISTORY
    partitions = [*replay_dates, None]
    if len(replay_dates) > MAX_OBSERVED_DATES:
        change.replace(table, history, partitions)
        return terminal_changes(change, replay_dates)
    valid_from_day = to_day("valid_from")
    operation_type = col("operation_type")
    counters = [
        count_if((valid_from_day == date_literal(day)) & (operation_type == op)).alias(
            f"{day} {op}"
        )
        for day, op in product(replay_dates, _CHANGE_TYPES)
    ]
    # Observe after the last shuffle so that retried tasks are counted only once.
    observed = history.hint("rebalance", table.kept_by).observe(
        observation := Observation(), *counters
    )
    change.replace(table, observed, partitions, presorted=True)
    counts = observation.get
    return {
        day: {op: counts[f"{day} {op}"] for op in _CHANGE_TYPES} for day in replay_dates
    }


def read_terminal_history_since(state: State, first_day: date) -> DataFrame:
    """Read the terminal versions that were still valid after the start of ``first_day``."""
    end_dates = state.days(catalog.TERMINAL_HISTORY)
    return state.read(
        catalog.TERMINAL_HISTORY,
        [end for end in end_dates if not end or end > first_day],
    )


def terminal_changes(state: State, dates: Sequence[date]) -> dict[date, dict[str, int]]:
    """Count the terminals inserted, updated and deleted by each of the latest snapshots."""
    counts = {day: dict.fromkeys(_CHANGE_TYPES, 0) for day in dates}
    versions = state.read(catalog.TERMINAL_HISTORY, [*dates, None])
    daily_counts = versions.groupBy(
        to_day("valid_from").alias("day"), "operation_type"
    ).count()
    for day, op, count in daily_counts.filter(is_in_days("day", dates)).collect():
        counts[day][op] = count
    return counts


def _get_blacklist_months(state: State) -> dict[date, date]:
    return dict(
        map(date.fromisoformat, pair)
        for pair in state.marks.get(_BLACKLIST_MONTHS_KEY, {}).items()
    )


def read_blacklist_since(state: State, first_day: date) -> DataFrame:
    """Read the blacklist, pruning partitions whose rows had all expired by ``first_day``.

    A row expires on the date of the snapshot that closed it, or when that snapshot's month begins.
    """
    months = _get_blacklist_months(state)
    partitions = [
        day
        for day in state.days(catalog.BLACKLIST)
        if day is None or max(day, months.get(day, date.max)) > first_day
    ]
    return state.read(catalog.BLACKLIST, partitions)


def _get_lookback_snapshot_dates(
    months: Mapping[date, date], first_day: date
) -> list[date]:
    """Return the earlier snapshot dates whose events can affect a replay from ``first_day``.

    An open row was received in the previous snapshot's month, and a closed row matters only if it
    ended after the start of a replayed snapshot's month. Snapshots for earlier months are skipped.
    """
    prior_dates = sorted(day for day in months if day < first_day)
    min_month = min(
        month
        for day, month in months.items()
        if day >= max(prior_dates, default=first_day)
    )
    return list(
        dropwhile(lambda day: day <= min_month and months[day] < min_month, prior_dates)
    )


def merge_blacklist(
    change: PendingCommit, entries: DataFrame, dates: Sequence[date] = ()
) -> None:
    """Merge entries into the blacklist and its audit events, and record the affected passports.

    Duplicate passports are resolved by the lowest ``file_id`` (if present), then the lowest
    ``row_id``. ``dates`` lists snapshots to apply even if they are empty.
    """
    changed_dates = _append_new_rows(
        change, catalog.BLACKLIST_SNAPSHOTS, entries, dates
    )
    if not changed_dates:
        return
    _require_not_frozen(change, BLACKLIST_FEED, min(changed_dates))
    replay_dates, snapshots = _read_snapshots_since(
        change, catalog.BLACKLIST_SNAPSHOTS, min(changed_dates)
    )
    months = get_month_by_list_date(snapshots, replay_dates)
    stored_months = change.marks.setdefault(_BLACKLIST_MONTHS_KEY, {})
    stored_months.update(
        (day.isoformat(), month.isoformat()) for day, month in months.items()
    )
    all_months = dict.fromkeys(change.days(catalog.BLACKLIST_EVENTS), date.max)
    all_months |= _get_blacklist_months(change)
    prior_events = change.read(
        catalog.BLACKLIST_EVENTS,
        _get_lookback_snapshot_dates(all_months, replay_dates[0]),
    )
    lazy_trace = BlacklistTrace.of(snapshots, months, prior_events)
    trace = BlacklistTrace(materialize(lazy_trace.sightings, "blacklist-trace"))
    new_and_replaced_events = trace.events().unionByName(
        change.read(catalog.BLACKLIST_EVENTS, replay_dates)
    )
    steps = [
        lambda: change.replace(catalog.BLACKLIST_EVENTS, trace.events(), replay_dates),
        lambda: change.replace(
            catalog.BLACKLIST, trace.intervals(), [*replay_dates, None]
        ),
    ]
    if change.has(catalog.REPORT_RUNS):
        affected_passports = get_earliest_affected_dates(new_and_replaced_events)
        steps.append(
            lambda: change.append(catalog.CHANGED_PASSPORTS, affected_passports)
        )
    run_in_parallel(change.spark, *steps)


def sync_current_terminals(
    warehouse: Warehouse, snapshot: DataFrame, file_date: date
) -> None:
    """Sync the current terminal table with a snapshot, without keeping history.

    Out-of-order snapshots are rejected because they cannot be applied without history.
    """
    with warehouse.change() as change:
        if file_date.isoformat() < change.marks.get(_LAST_SYNCED_KEY, ""):
            raise ValueError(f"a snapshot later than {file_date} was applied already")
        current = change.read(catalog.TERMINALS)
        change.replace(
            catalog.TERMINALS, terminals.merge_snapshot(current, snapshot, file_date)
        )
        change.marks[_LAST_SYNCED_KEY] = file_date.isoformat()
