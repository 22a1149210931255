"""Warehouse metadata for rows archived to cold storage."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date, timedelta

from tillwatch.functions.time import expand_days
from tillwatch.schemas import Feed
from tillwatch.storage.warehouse import PendingCommit, State, Table

_COLD_FOLDER_KEY = "cold_folder"
_CUTOFF_KEY = "cold_cutoff"
_FROZEN_SNAPSHOTS_KEY = "frozen_snapshots"


def get_cold_storage_path(state: State) -> str | None:
    """Return the cold storage path, or ``None`` if nothing has been archived yet."""
    return state.marks.get(_COLD_FOLDER_KEY)


def get_cold_table(state: State, table: Table) -> Table:
    """Return ``table`` with its location set to cold storage, for use with ``State.read``."""
    return replace(table, location=get_cold_storage_path(state))


def cutoff(state: State) -> date:
    """Return the first day whose operations and findings are all still in the warehouse."""
    return date.fromisoformat(state.marks.get(_CUTOFF_KEY, date.min.isoformat()))


def get_rebuildable_days(
    state: State, days: Iterable[date], lookback: timedelta = timedelta()
) -> list[date]:
    """Return the sorted report days whose ``lookback`` window needs no archived operations."""
    cutoff_date = cutoff(state)
    return sorted(
        day for day in days if expand_days([day], before=lookback)[0] >= cutoff_date
    )


def get_snapshot_freeze_dates(state: State) -> dict[str, date]:
    """Return, per feed category, the latest date whose snapshot would modify archived history."""
    return {
        category: date.fromisoformat(day)
        for category, day in state.marks.get(_FROZEN_SNAPSHOTS_KEY, {}).items()
    }


def record_cutoff(commit: PendingCommit, cold_path: str, cutoff_date: date) -> None:
    """Record the cold storage path and cutoff. Only ``rewind_cutoff`` moves the cutoff back."""
    if commit.marks.setdefault(_COLD_FOLDER_KEY, cold_path) != cold_path:
        raise ValueError(
            f"the cold storage of this warehouse is {get_cold_storage_path(commit)}"
        )
    commit.marks[_CUTOFF_KEY] = max(cutoff(commit), cutoff_date).isoformat()


def freeze_snapshots(commit: PendingCommit, feed: Feed, freeze_date: date) -> None:
    """Stop accepting a feed's snapshots dated on or before ``freeze_date``."""
    freeze_dates = commit.marks.setdefault(_FROZEN_SNAPSHOTS_KEY, {})
    freeze_dates[feed.category] = max(
        freeze_dates.get(feed.category, ""), freeze_date.isoformat()
    )


def rewind_cutoff(commit: PendingCommit, cutoff_date: date) -> None:
    """Move the cutoff back to a date whose rows have been restored, and unfreeze all feeds."""
    commit.marks[_CUTOFF_KEY] = cutoff_date.isoformat()
    commit.marks.pop(_FROZEN_SNAPSHOTS_KEY, None)
