"""Queries that rebuild terminal and blacklist history from archived daily snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.frames import collect_distinct_days
from tillwatch.functions.time import DAY
from tillwatch.operators import blacklist, terminals
from tillwatch.operators.blacklist import INTERVAL_COLUMNS, BlacklistTrace
from tillwatch.operators.registry import late_snapshot_dates
from tillwatch.operators.terminals import HISTORY_COLUMNS
from tillwatch.plans import exports, late_data, merging
from tillwatch.queries.defaults import RUN_TIME
from tillwatch.sources.tables import Tables
from tillwatch.storage import catalog
from tillwatch.storage.warehouse import Warehouse


def terminal_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each terminal insert, update and delete with its validity interval (SCD Type 2)."""
    warehouse = Warehouse.temporary(spark)
    history = terminals.build_history(Tables(spark, sf_dir)["terminal_snapshots"])
    return warehouse.store(catalog.TERMINAL_HISTORY, history).select(*HISTORY_COLUMNS)


def terminal_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current terminals by merging the latest snapshot into the previous table state."""
    snapshots = Tables(spark, sf_dir)["terminal_snapshots"]
    warehouse = Warehouse.temporary(spark)
    if dates := collect_distinct_days(snapshots, "file_date"):
        *earlier_dates, latest_date = dates
        previous_terminals = terminals.current_terminals(
            terminals.build_history(snapshots, earlier_dates)
        )
        warehouse.store(catalog.TERMINALS, previous_terminals)
        merging.sync_current_terminals(
            warehouse, terminals.snapshot_on(snapshots, latest_date), latest_date
        )
    return warehouse.read(catalog.TERMINALS)


def terminal_snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the two latest terminal snapshots by key and list the changed columns."""
    snapshots = Tables(spark, sf_dir)["terminal_snapshots"]
    return terminals.preview_merge(*terminals.latest_snapshots(snapshots))


def terminal_change_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new, changed, unchanged and deleted terminals per snapshot to detect bad files."""
    return terminals.count_changes(Tables(spark, sf_dir)["terminal_snapshots"])


def terminals_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count terminals by city and type as of each calendar day."""
    return terminals.count_terminals_by_day(Tables(spark, sf_dir)["terminal_snapshots"])


def late_snapshot_replay(
    spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay late-arriving snapshots into the on-time history and return the corrections.

    Days whose reports must be rebuilt are recorded in the warehouse's ``changed_days`` table.
    ``warehouse`` must be empty if provided and defaults to a temporary warehouse.
    """
    tables = Tables(spark, sf_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    snapshots = tables["terminal_snapshots"]
    dates = collect_distinct_days(snapshots, "file_date")
    late_dates = late_snapshot_dates(snapshots, tables["load_registry"])
    on_time_dates = [day for day in dates if day not in late_dates]
    old_history = warehouse.store(
        catalog.TERMINAL_HISTORY, terminals.build_history(snapshots, on_time_dates)
    )
    if late_dates:
        calendar_days = [
            dates[0] + DAY * offset for offset in range((dates[-1] - dates[0]).days + 1)
        ]
        with warehouse.change() as change:
            merge_result = merging.replay_terminals(
                change, snapshots, dates, late_dates
            )
            late_data.mark_days_changed(change, merge_result.affected(calendar_days))
    return terminals.diff_histories(
        old_history, warehouse.read(catalog.TERMINAL_HISTORY)
    )


def history_export(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Export the terminal history for a database bulk load and read it back as strings."""
    warehouse = Warehouse.temporary(spark)
    history = terminals.build_history(Tables(spark, sf_dir)["terminal_snapshots"])
    exports.export_history(warehouse, history, run_time)
    return warehouse.read(catalog.HISTORY_EXPORT)


def _read_blacklist_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return blacklist.parse_entries(Tables(spark, sf_dir)["blacklist_snapshots"])


def blacklist_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each passport's blacklist intervals and whether the entry expired or was removed."""
    intervals = BlacklistTrace.of(_read_blacklist_entries(spark, sf_dir)).intervals()
    return (
        Warehouse.temporary(spark)
        .store(catalog.BLACKLIST, intervals)
        .select(*INTERVAL_COLUMNS)
    )


def blacklist_audit_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the log of blacklist additions, corrections, removals and monthly expirations."""
    events = BlacklistTrace.of(_read_blacklist_entries(spark, sf_dir)).events()
    return blacklist.audit_log(
        Warehouse.temporary(spark).store(catalog.BLACKLIST_EVENTS, events)
    )


def blacklist_change_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each snapshot's month and counts of rejected, added, corrected and closed entries."""
    return blacklist.count_changes(_read_blacklist_entries(spark, sf_dir))
