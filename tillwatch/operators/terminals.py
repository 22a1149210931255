"""SCD Type 2 history, current state and as-of lookups for terminals, from daily full snapshots.

Snapshot rows contain ``file_date``, ``row_id`` and the terminal columns. They are deduplicated by
terminal and day before any other window, so a window partition has at most one row per day.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from tillwatch.frames import collect_distinct_days, union_all
from tillwatch.functions.operations import null_as_zero
from tillwatch.functions.time import (
    date_literal,
    to_day,
    is_in_period,
    day_start,
    month_start,
)
from tillwatch.operators.snapshots import (
    compare_snapshots,
    first_per_key,
    with_calendar,
)
from tillwatch.schemas import DELETED, INSERTED, TERMINAL_ATTRIBUTES, UPDATED
from tillwatch.storage.scratch import materialize

HISTORY_COLUMNS = (
    "terminal_id",
    *TERMINAL_ATTRIBUTES,
    "operation_type",
    "valid_from",
    "valid_to",
)

# A snapshot is processed on the morning after its date.
PROCESSING_DELAY_DAYS = 1


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the first row per terminal in each snapshot, dropping rows with a null ID."""
    return first_per_key(snapshots, "terminal_id", TERMINAL_ATTRIBUTES)


def snapshot_on(snapshots: DataFrame, day: date | None) -> DataFrame:
    """Return the deduplicated snapshot for ``day``, or an empty DataFrame if there is none."""
    snapshot = snapshots.filter(col("file_date") == date_literal(day))
    return deduplicate_snapshots(snapshot).drop("file_date")


def _with_next_date(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    return with_calendar(df, list(zip_longest(dates, dates[1:])), "next_date date")


def build_history(
    snapshots: DataFrame,
    dates: Sequence[date] | None = None,
    carried: DataFrame | None = None,
    emit_unchanged: bool = False,
) -> DataFrame:
    """Build an SCD Type 2 history: one version per change, with contiguous half-open intervals.

    All snapshots are compared in one pass. ``dates`` are the sorted snapshot dates to apply; a
    date without rows deletes every terminal. To extend a stored history, pass the versions active
    before the first date as ``carried``; any that get superseded are returned closed.

    In addition to ``HISTORY_COLUMNS``, each version has ``opened_on`` (the date of the terminal's
    latest insert) and ``closed_on`` (the date of the snapshot that superseded it).
    ``emit_unchanged`` produces a daily log by emitting updates for unchanged terminals too.
    """
    dates = collect_distinct_days(snapshots, "file_date") if dates is None else dates
    snapshot_rows = _with_next_date(
        deduplicate_snapshots(snapshots), dates
    ).withColumns(
        {"operation_type": lit(None).cast("string"), "opened_on": date_literal(None)}
    )
    if carried is not None:
        is_active = col("operation_type") != DELETED
        prior_versions = carried.withColumns(
            {
                "file_date": to_day("valid_from"),
                "next_date": when(is_active, date_literal(dates[0])),
            }
        )
        snapshot_rows = union_all(
            [snapshot_rows, prior_versions.select(*snapshot_rows.columns)]
        )
    return _close_versions(_detect_changes(snapshot_rows, emit_unchanged))


def _detect_changes(snapshot_rows: DataFrame, emit_unchanged: bool) -> DataFrame:
    """Emit inserts and updates, plus a delete when a terminal is missing from the next snapshot."""
    window = Window.partitionBy("terminal_id").orderBy("file_date")
    attributes = struct(*TERMINAL_ATTRIBUTES)
    in_previous_snapshot = lag("next_date").over(window).eqNullSafe(col("file_date"))
    is_update = (lag(attributes).over(window) != attributes) | emit_unchanged
    upsert_op = when(~in_previous_snapshot, INSERTED).when(is_update, UPDATED)
    in_next_snapshot = lead("file_date").over(window).eqNullSafe(col("next_date"))
    delete_op = when(col("next_date").isNotNull() & ~in_next_snapshot, DELETED)
    return (
        snapshot_rows.withColumns(
            {"arrival": coalesce("operation_type", upsert_op), "departure": delete_op}
        )
        .select(
            "terminal_id",
            *TERMINAL_ATTRIBUTES,
            "opened_on",
            stack(lit(2), "arrival", "file_date", "departure", "next_date").alias(
                "operation_type", "changed_on"
            ),
        )
        .filter(col("operation_type").isNotNull())
    )


def _close_versions(changes: DataFrame) -> DataFrame:
    window = Window.partitionBy("terminal_id").orderBy("changed_on")
    inserted_on = when(col("operation_type") == INSERTED, col("changed_on"))
    return changes.select(
        "terminal_id",
        *TERMINAL_ATTRIBUTES,
        "operation_type",
        day_start("changed_on").alias("valid_from"),
        day_start(lead("changed_on").over(window)).alias("valid_to"),
        F.max(coalesce("opened_on", inserted_on)).over(window).alias("opened_on"),
        lead("changed_on").over(window).alias("closed_on"),
    )


def versions_as_of(history: DataFrame, day: date) -> DataFrame:
    """Return the terminal versions active on ``day``, even if that day has no snapshot."""
    is_effective = is_in_period(day_start(date_literal(day)), "valid_from", "valid_to")
    return history.filter(is_effective & (col("operation_type") != DELETED))


def find_moved_terminals(
    old: DataFrame, new: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the (``terminal_id``, ``day``) pairs where two histories differ in presence or city."""
    effective_days = F.filter(
        array(*map(date_literal, days)),
        lambda day: is_in_period(day_start(day), "valid_from", "valid_to"),
    )
    return (
        old.unionByName(new)
        .filter(col("operation_type") != DELETED)
        .select("terminal_id", "terminal_city", explode(effective_days).alias("day"))
        .groupBy("terminal_id", "day", "terminal_city")
        .count()
        .filter("count = 1")
        .select("terminal_id", "day")
        .distinct()
    )


def current_terminals(history: DataFrame) -> DataFrame:
    """Derive the current terminal table, including audit dates, from a history."""
    return versions_as_of(history, date.max).select(
        "terminal_id",
        *TERMINAL_ATTRIBUTES,
        date_add("opened_on", PROCESSING_DELAY_DAYS).alias("create_dt"),
        date_add(to_day("valid_from"), PROCESSING_DELAY_DAYS).alias("update_dt"),
        col("opened_on").alias("date_receipt_values"),
    )


def merge_snapshot(
    current: DataFrame, snapshot: DataFrame, file_date: date
) -> DataFrame:
    """Upsert a snapshot into the current table and drop terminals missing from the snapshot."""
    received_on = date_literal(file_date)
    processed_on = date_add(received_on, PROCESSING_DELAY_DAYS)
    preserved_update_dt = when(col("status") == "unchanged", col("old.update_dt"))
    return (
        compare_snapshots(current, snapshot, "terminal_id", TERMINAL_ATTRIBUTES)
        .filter(col("status") != "deleted")
        .select(
            "terminal_id",
            *[f"new.{name}" for name in TERMINAL_ATTRIBUTES],
            coalesce("old.create_dt", processed_on).alias("create_dt"),
            coalesce(preserved_update_dt, processed_on).alias("update_dt"),
            coalesce("old.date_receipt_values", received_on).alias(
                "date_receipt_values"
            ),
        )
    )


def latest_snapshots(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the two most recent snapshots as ``(previous, latest)``."""
    previous, latest = [None, None, *collect_distinct_days(snapshots, "file_date")][-2:]
    return snapshot_on(snapshots, previous), snapshot_on(snapshots, latest)


def preview_merge(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return old and new attributes and the changed columns for terminals in either snapshot."""
    attribute_columns = [
        col(side)[name].alias(name.replace("terminal", side))
        for side in ("old", "new")
        for name in TERMINAL_ATTRIBUTES
    ]
    diff = compare_snapshots(old, new, "terminal_id", TERMINAL_ATTRIBUTES)
    return diff.select("terminal_id", "status", *attribute_columns, "changed_columns")


def diff_histories(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the versions to add, remove or change to turn the ``old`` history into ``new``."""
    tracked_columns = (*TERMINAL_ATTRIBUTES, "operation_type", "valid_to")
    old, new = (
        history.select(
            struct("terminal_id", "valid_from").alias("version"), *tracked_columns
        )
        for history in (old, new)
    )
    status = col("status")
    correction = when(status == "new", "added").when(status == "deleted", "removed")
    return (
        compare_snapshots(old, new, "version", tracked_columns)
        .filter(status != "unchanged")
        .withColumns(
            {"row": coalesce("new", "old"), "correction": correction.otherwise(status)}
        )
        .select("version.*", "row.*", "correction")
        .select(*HISTORY_COLUMNS, "correction")
    )


def count_changes(snapshots: DataFrame) -> DataFrame:
    """Count rows read, null keys, duplicates and terminal changes by type for each snapshot."""
    is_op = {op: col("operation_type") == op for op in (INSERTED, UPDATED, DELETED)}
    window = Window.partitionBy("terminal_id").orderBy("valid_from")
    same_city = lag("terminal_city").over(window).eqNullSafe(col("terminal_city"))
    change_counts = (
        build_history(snapshots)
        .withColumn("is_move", is_op[UPDATED] & ~same_city)
        .groupBy(to_day("valid_from").alias("file_date"))
        .agg(
            count_if(is_op[INSERTED]).alias("inserted"),
            count_if(is_op[UPDATED]).alias("updated"),
            count_if(is_op[DELETED]).alias("deleted"),
            count_if("is_move").alias("moved"),
        )
    )
    input_counts = snapshots.groupBy("file_date").agg(
        count("*").alias("rows_read"),
        count("terminal_id").alias("keyed"),
        count_distinct("terminal_id").alias("terminals"),
    )
    return input_counts.join(change_counts, "file_date", "left").select(
        "file_date",
        "rows_read",
        (col("rows_read") - col("keyed")).alias("null_keys"),
        (col("keyed") - col("terminals")).alias("repeats"),
        *[
            null_as_zero(name).alias(name)
            for name in ("inserted", "updated", "deleted")
        ],
        (col("terminals") - null_as_zero("inserted") - null_as_zero("updated")).alias(
            "unchanged"
        ),
        null_as_zero("moved").alias("moved"),
    )


def count_terminals_by_day(snapshots: DataFrame) -> DataFrame:
    """Count terminals per calendar day, city and type, forward-filling days without a snapshot."""
    counts = (
        deduplicate_snapshots(snapshots)
        .groupBy("file_date", "terminal_city", "terminal_type")
        .agg(count("*").alias("terminals"))
    )
    last_day = coalesce(date_sub("next_date", 1), "file_date")
    return _with_next_date(
        counts, collect_distinct_days(snapshots, "file_date")
    ).select(
        explode(sequence("file_date", last_day)).alias("as_of"),
        "terminal_city",
        "terminal_type",
        "terminals",
    )


@dataclass(frozen=True)
class TerminalLookup:
    """Point-in-time lookup of a terminal's type and city on the day of an operation.

    Versions are binned by every month they overlap, so the range join compares an operation with
    at most 31 versions, regardless of the size of the terminal's history.
    """

    versions: DataFrame
    last_day: date

    @classmethod
    def from_history(
        cls, history: DataFrame, last_day: date, first_day: date = date.min
    ) -> "TerminalLookup":
        """Build a lookup for a date range. Later operations are resolved as of ``last_day``."""
        start = greatest(to_day("valid_from"), date_literal(first_day))
        end = least(date_sub(to_day("valid_to"), 1), date_literal(last_day))
        months = sequence(
            month_start(start), month_start(end), expr("INTERVAL 1 MONTH")
        )
        versions = history.filter(
            (col("operation_type") != DELETED) & (start <= end)
        ).select(
            "terminal_id",
            "terminal_type",
            "terminal_city",
            start.alias("_since"),
            end.alias("_until"),
            explode(months).alias("_month"),
        )
        return cls(materialize(versions, "terminal-versions"), last_day)

    @classmethod
    def from_snapshots(
        cls, snapshots: DataFrame, last_day: date = date.max, first_day: date = date.min
    ) -> "TerminalLookup":
        """Build a lookup from archived snapshots, reading only those effective in the date range."""
        dates = [
            day
            for day in collect_distinct_days(snapshots, "file_date")
            if day <= last_day
        ]
        dates = dates[max(bisect_right(dates, first_day) - 1, 0) :] or [first_day]
        start = date_literal(dates[0])
        end = date_literal(dates[-1])
        snapshots_in_range = snapshots.filter(col("file_date").between(start, end))
        # The address does not affect the lookup, so use a literal to prune it from the scan.
        pruned_snapshots = snapshots_in_range.withColumn("terminal_address", lit(""))
        return cls.from_history(build_history(pruned_snapshots, dates), dates[-1])

    def attach(self, operations: DataFrame, how: str = "left") -> DataFrame:
        """Add ``terminal_id``, ``terminal_type`` and ``terminal_city`` as of ``trans_date``."""
        day = to_day("trans_date")
        last_day = date_literal(self.last_day)
        day = when(day > last_day, last_day).otherwise(day)
        join_condition = (
            (col("terminal") == col("terminal_id"))
            & (month_start(day) == col("_month"))
            & day.between(col("_since"), col("_until"))
        )
        return operations.join(self.versions, join_condition, how).drop(
            "_month", "_since", "_until"
        )
