"""Track late-arriving changes to already reported days until they are reprocessed.

For days whose report is in the mart, changes are tracked per card and terminal so that only the
affected findings are recomputed. Any other day is marked for full reprocessing.
"""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_add, date_sub, explode, sequence

from tillwatch.functions.time import DAY
from tillwatch.operators.joins import join_skewed
from tillwatch.operators.registry import high_water_mark
from tillwatch.operators.terminals import find_moved_terminals
from tillwatch.plans.merging import MergeResult, read_terminal_history_since
from tillwatch.storage import catalog
from tillwatch.storage.scratch import materialize
from tillwatch.storage.warehouse import PendingCommit, Day, State

_CHANGED_DAYS_KEY = "days_changed_since_report"
_MART_DAYS_KEY = "days_held_by_mart"


def get_changed_days(state: State) -> set[date]:
    """Return the days marked for full reprocessing since they were last reported."""
    return set(map(date.fromisoformat, state.marks.get(_CHANGED_DAYS_KEY, [])))


def set_changed_days(change: PendingCommit, days: set[date]) -> None:
    """Overwrite the set of days returned by ``get_changed_days``."""
    if days != get_changed_days(change):
        change.marks[_CHANGED_DAYS_KEY] = sorted(day.isoformat() for day in days)


def mark_days_changed(change: PendingCommit, days: Iterable[Day]) -> None:
    """Mark ``days`` for full reprocessing until they are next reported."""
    set_changed_days(change, get_changed_days(change) | set(filter(None, days)))


def _master_fingerprint(state: State) -> str:
    return state.fingerprint(catalog.DIMENSIONS.values())


def record_mart_days(change: PendingCommit, days: Iterable[date]) -> None:
    """Record that the mart has all findings for ``days``, computed from the current master data."""
    fingerprints = dict.fromkeys(map(date.isoformat, days), _master_fingerprint(change))
    change.marks.setdefault(_MART_DAYS_KEY, {}).update(fingerprints)


def get_mart_days(state: State) -> set[date]:
    """Return the days whose full report is in the mart, as opposed to days reported elsewhere."""
    return set(map(date.fromisoformat, state.marks.get(_MART_DAYS_KEY, {})))


def find_days_with_stale_owners(state: State, days: Iterable[date]) -> list[date]:
    """Filter the given mart days to those reported before the latest master data change."""
    fingerprint = _master_fingerprint(state)
    return [
        day
        for day in days
        if state.marks[_MART_DAYS_KEY][day.isoformat()] != fingerprint
    ]


def track_new_operations(change: PendingCommit, days: Sequence[Day]) -> None:
    """Record the cards or whole days affected by the facts just appended to ``days``."""
    late_days = get_mart_days(change).intersection(days)
    mark_days_changed(change, set(days) - late_days)
    if late_days:
        cards = change.read_last_write(catalog.FACTS, late_days).select(
            "card_num", "trans_day"
        )
        change.append(catalog.CHANGED_CARDS, cards.dropna().distinct())


def track_moved_terminals(change: PendingCommit, merge_result: MergeResult) -> None:
    """Record terminals whose city or presence on already reported days was changed by a merge."""
    days = merge_result.affected(change.before.days(catalog.FACTS))
    last_reported = high_water_mark(change.read(catalog.REPORT_RUNS)) if days else None
    if days := [day for day in days if last_reported and day <= last_reported]:
        old, new = (
            read_terminal_history_since(state, days[0])
            for state in (change.before, change)
        )
        moved_terminals = find_moved_terminals(old, new, days).toDF(
            "terminal", "trans_day"
        )
        change.append(catalog.CHANGED_TERMINALS, moved_terminals)


def explode_date_range(
    date_col: str, before: timedelta = timedelta(), after: timedelta = timedelta()
) -> Column:
    """Generate one row per day from ``date_col - before`` to ``date_col + after``, inclusive."""
    start = date_sub(date_col, ceil(before / DAY))
    end = date_add(date_col, ceil(after / DAY))
    return explode(sequence(start, end))


def consume_changed_cards(
    change: PendingCommit, lookback: timedelta
) -> DataFrame | None:
    """Clear the tracking tables and return the (``card_num``, ``trans_day``) pairs to recompute.

    A moved terminal affects every card used at that terminal on that day.
    """
    tracking_tables = (catalog.CHANGED_CARDS, catalog.CHANGED_TERMINALS)
    if not any(map(change.has, tracking_tables)):
        return None
    cards, terminals = map(change.read, tracking_tables)
    operations = change.read(catalog.FACTS, change.days(catalog.CHANGED_TERMINALS))
    terminal_cards = (
        join_skewed(operations, terminals, terminals.columns, "semi")
        .select(*cards.columns)
        .dropna()
    )
    for table in tracking_tables:
        change.clear(table)
    affected_cards = cards.union(terminal_cards).withColumn(
        "trans_day", explode_date_range("trans_day", after=lookback)
    )
    return materialize(affected_cards.distinct(), "changed-cards")
