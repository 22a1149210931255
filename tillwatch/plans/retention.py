"""Archive old facts, findings and closed history to cold storage, and restore them.

Cold files are stored in a separate directory but tracked by warehouse commits like any other file.
Rows move from the hot table to the cold table in one atomic commit, so an interruption at any point
leaves each row in exactly one of them.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillwatch.frames import checksums
from tillwatch.functions.time import DAY, is_in_days, date_literal, day_start
from tillwatch.operators.blacklist import with_validity
from tillwatch.schemas import BLACKLIST_FEED, TERMINAL_FEED
from tillwatch.session import run_in_parallel
from tillwatch.storage import catalog, cold
from tillwatch.storage.folder import Folder
from tillwatch.storage.warehouse import PendingCommit, State, Table, Warehouse


def read_cold_storage(state: State, table: Table) -> DataFrame:
    """Read the rows of ``table`` that were moved to cold storage."""
    return state.read(cold.get_cold_table(state, catalog.COLD_TABLES[table]))


def _get_days_through(state: State, table: Table, last: date) -> list[date]:
    return [day for day in state.days(table) if day and day <= last]


def _move_old_rows(
    change: PendingCommit, table: Table, rows: DataFrame, is_old: Column
) -> Sequence[date]:
    """Move rows matching ``is_old`` to cold storage and return the affected partition dates.

    ``rows`` must contain complete partitions.
    """
    cold_table = cold.get_cold_table(change, catalog.COLD_TABLES[table])
    if rows.filter(is_old).isEmpty():
        return []
    days = change.append(cold_table, rows.filter(is_old))
    retained_rows = rows.filter(
        is_in_days(table.kept_by, days) & ~is_old.eqNullSafe(True)
    )
    change.replace(table, retained_rows, days)
    after = change.read(table, days).union(
        change.read_added(cold_table).select(*table.columns)
    )
    if checksums(after, table.kept_by) != checksums(
        change.before.read(table, days), table.kept_by
    ):
        raise RuntimeError(
            f"{table.name}: the cold and the kept rows differ from the stored ones"
        )
    return days


def _freeze_feeds(change: PendingCommit, cutoff: date) -> None:
    """Set freeze dates to reject snapshots whose merge would reopen a row in cold storage."""
    close_dates = change.days(catalog.COLD_TABLES[catalog.BLACKLIST])
    cold.freeze_snapshots(change, TERMINAL_FEED, cutoff)
    cold.freeze_snapshots(change, BLACKLIST_FEED, max([cutoff, *close_dates]))


def move_to_cold_storage(
    warehouse: Warehouse, cold_path: str, cutoff: date
) -> dict[str, Sequence[date]]:
    """Archive rows not needed from ``cutoff`` onward and return the affected days per table.

    This covers transactions and findings before the cutoff, and terminal versions, blacklist rows
    and audit events that had ended by the start of that day. Rows with a null timestamp or no end
    date are retained.

    Afterwards, earlier days cannot be reported again, and snapshots that would change archived
    history are rejected. Late-arriving transactions for those days stay in the fact table until
    the next run.
    """
    cutoff_ts = day_start(date_literal(cutoff))
    match_all = lit(True)
    with warehouse.change() as change:
        cold.record_cutoff(change, Folder(change.spark, cold_path).path, cutoff)

        def read_up_to(table: Table, last: date) -> DataFrame:
            return change.read(table, _get_days_through(change, table, last))

        events = with_validity(read_up_to(catalog.BLACKLIST_EVENTS, cutoff))
        # A row can expire at the end of its month, long before a snapshot closes it.
        closed_entries = read_up_to(catalog.BLACKLIST, date.max)
        args_by_table = {
            catalog.FACTS: (read_up_to(catalog.FACTS, cutoff - DAY), match_all),
            catalog.FRAUD_MART: (
                read_up_to(catalog.FRAUD_MART, cutoff - DAY),
                match_all,
            ),
            catalog.TERMINAL_HISTORY: (
                read_up_to(catalog.TERMINAL_HISTORY, cutoff),
                match_all,
            ),
            catalog.BLACKLIST: (closed_entries, col("effective_to") <= cutoff_ts),
            catalog.BLACKLIST_EVENTS: (events, col("valid_to") <= cutoff_ts),
        }
        steps = [
            partial(_move_old_rows, change, table, *args)
            for table, args in args_by_table.items()
        ]
        moved_days = dict(
            zip(args_by_table, run_in_parallel(change.spark, *steps), strict=True)
        )
        _freeze_feeds(change, cutoff)
    return {table.name: days for table, days in moved_days.items() if days}


def _restore_cold_rows(
    change: PendingCommit, table: Table, first: date, is_needed: Column
) -> Sequence[date]:
    """Restore rows matching ``is_needed`` from cold storage and return their partition dates.

    Only partitions dated ``first`` or later are read.
    """
    cold_table = cold.get_cold_table(change, catalog.COLD_TABLES[table])
    cold_rows = change.read(
        cold_table, [day for day in change.days(cold_table) if day >= first]
    )
    if cold_rows.filter(is_needed).isEmpty():
        return []
    days = change.append(table, cold_rows.filter(is_needed))
    change.replace(cold_table, change.read(cold_table, days).filter(~is_needed), days)
    before, after = (
        state.read(table, days).union(
            state.read(cold_table, days).select(*table.columns)
        )
        for state in (change.before, change)
    )
    if checksums(after, table.kept_by) != checksums(before, table.kept_by):
        raise RuntimeError(
            f"{table.name}: the restored and the cold rows differ from before"
        )
    return days


def restore_from_cold_storage(
    warehouse: Warehouse, cutoff: date
) -> dict[str, Sequence[date]]:
    """Restore rows needed from an earlier ``cutoff`` onward and return the affected days per table.

    The result is equivalent to having archived at that cutoff: the restored days can be reported
    again, their loads rolled back and their snapshots corrected. Findings are restored unchanged,
    so rebuild any days that have since received late rows. This is a no-op unless ``cutoff`` is
    earlier than the current cutoff.
    """
    cutoff_ts = day_start(date_literal(cutoff))
    match_all = lit(True)
    with warehouse.change() as change:
        if cutoff >= cold.cutoff(change):
            return {}
        args_by_table = {
            catalog.FACTS: (cutoff, match_all),
            catalog.FRAUD_MART: (cutoff, match_all),
            catalog.TERMINAL_HISTORY: (cutoff + DAY, match_all),
            catalog.BLACKLIST: (date.min, col("effective_to") > cutoff_ts),
            catalog.BLACKLIST_EVENTS: (date.min, col("valid_to") > cutoff_ts),
        }
        steps = [
            partial(_restore_cold_rows, change, table, *args)
            for table, args in args_by_table.items()
        ]
        restored_days = dict(
            zip(args_by_table, run_in_parallel(change.spark, *steps), strict=True)
        )
        cold.rewind_cutoff(change, cutoff)
        _freeze_feeds(change, cutoff)
    return {table.name: days for table, days in restored_days.items() if days}
