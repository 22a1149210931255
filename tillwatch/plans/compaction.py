"""Compact the small files that daily and late loads create in date-partitioned tables."""

from itertools import accumulate
from math import ceil

from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod

from tillwatch.frames import checksums, create_literal_df
from tillwatch.session import run_in_parallel
from tillwatch.storage.warehouse import Day, State, Table, Warehouse

TARGET_FILE_BYTES = 128 << 20


def _writes(state: State, table: Table, days: list[Day] | None = None) -> set[str]:
    """Return the IDs of the writes that produced the current files, optionally only for ``days``."""
    return {folder.split("/")[-2] for folder in state.folders(table, days)}


def compact_days(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[Day]:
    """Compact daily partitions that have more files than their size needs, and return their days.

    Each output file is written by one task. Nothing is committed unless every rewritten partition
    has the same checksum as before. Compacted files compress better, so a partition is not
    re-evaluated until it receives new data.
    """
    with warehouse.change() as change:
        compacted_writes = set(
            change.marks.get(mark_key := f"compacted_{table.name}", [])
        )
        changed_days = [
            day
            for day in change.days(table)
            if not _writes(change, table, [day]) <= compacted_writes
        ]
        file_sizes = {day: change.file_sizes(table, day) for day in changed_days}
        target_counts = {
            day: ceil(sum(sizes) / target_bytes) for day, sizes in file_sizes.items()
        }
        days = [
            day for day, sizes in file_sizes.items() if len(sizes) > target_counts[day]
        ]
        if not days:
            return []
        file_counts = [target_counts[day] for day in days]
        plan = zip(days, file_counts, accumulate(file_counts, initial=0))
        plan = create_literal_df(
            change.spark, plan, "_day date, _files int, _first_file int"
        )
        source_df = change.read(table, days)
        partition_id = col("_first_file") + pmod(F.hash(*table.columns), "_files")
        # Safe to broadcast: the plan has at most one row per calendar day.
        joined_df = source_df.join(
            broadcast(plan), col(table.kept_by).eqNullSafe(col("_day"))
        )
        change.replace(
            table,
            joined_df.repartitionById(sum(file_counts), partition_id),
            days,
            presorted=True,
        )
        source_checksums, compacted_checksums = run_in_parallel(
            change.spark,
            lambda: checksums(source_df, table.kept_by),
            lambda: checksums(change.read(table, days), table.kept_by),
        )
        if source_checksums != compacted_checksums:
            raise RuntimeError(
                f"{table.name}: the compacted rows differ from the stored ones"
            )
        retained_writes = compacted_writes & _writes(change, table)
        change.marks[mark_key] = sorted(retained_writes | _writes(change, table, days))
    return days
