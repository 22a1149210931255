"""Load files from the landing area into the fact, terminal and blacklist tables.

A load writes its data and then its registry rows, commits both atomically, and only then moves the
files. A failure before the commit leaves the tables and files unchanged. After a failure following
the commit, the next run sees that the files are already registered and only archives them.
"""

import logging
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when, zeroifnull

from tillwatch.frames import union_all
from tillwatch.functions.time import moment, month_start
from tillwatch.operators.intake import (
    ACCEPTED,
    BAD_HEADER,
    DUPLICATE,
    HEADER_ERROR_COLUMNS,
    IGNORED,
    REJECTED_STATUSES,
    Intake,
    split_manifest,
    of_feeds,
    assign_file_status,
    parse_file_names,
)
from tillwatch.operators.registry import build_registry_rows
from tillwatch.plans import late_data, ledger, merging
from tillwatch.schemas import FEEDS, TERMINAL_FEED, TRANSACTION_FEED, Feed
from tillwatch.session import run_in_parallel
from tillwatch.sources.buckets import BucketNames, Buckets
from tillwatch.sources.connection import ObjectStore
from tillwatch.sources.landing import ARCHIVE, DAMAGED, DeliverySource, read_contents
from tillwatch.storage import catalog, cold
from tillwatch.storage.scratch import materialize, scratch_scope
from tillwatch.storage.warehouse import PendingCommit, Day, Warehouse

log = logging.getLogger(__name__)

# Larger backlogs are split across commits to limit the number of paths in a single scan.
FILES_PER_COMMIT = 20_000


@dataclass
class LoadSummary:
    """Load results: file counts by status, accepted and rejected dates, and terminal changes."""

    files: Counter = field(default_factory=Counter)
    dates: dict[str, list[date]] = field(default_factory=dict)
    refused_dates: set[Day] = field(default_factory=set)
    terminal_changes: dict[date, dict[str, int]] = field(default_factory=dict)

    @classmethod
    def of(cls, intake: Intake) -> "LoadSummary":
        """Summarize files by status. The collected result grows with dates, not with file count."""
        summary = cls()
        groups = (
            intake.files.groupBy("status", "category_type", "file_date")
            .count()
            .collect()
        )
        for status, category, file_date, count in groups:
            summary.files[status] += count
            if status == ACCEPTED:
                summary.dates[category] = sorted(
                    [*summary.dates.get(category, []), file_date]
                )
            elif status in REJECTED_STATUSES:
                summary.refused_dates.add(file_date)
        return summary

    def add(self, other: "LoadSummary") -> None:
        """Merge in the summary of a later batch of the same load."""
        self.files += other.files
        self.refused_dates |= other.refused_dates
        self.terminal_changes |= other.terminal_changes
        for category, dates in other.dates.items():
            self.dates[category] = sorted({*self.dates.get(category, []), *dates})

    @property
    def feeds(self) -> list[Feed]:
        """The feeds with at least one accepted file."""
        return [feed for feed in FEEDS if feed.category in self.dates]


def list_pending_files(
    source: DeliverySource, feeds: Sequence[Feed] = FEEDS, only: Column | None = None
) -> DataFrame:
    """Return a manifest of pending files for ``feeds``. Later arrivals wait for the next listing.

    ``only`` is an optional filter on the ``Area.files`` columns or ``file_date``.
    """
    files = of_feeds(parse_file_names(source.files()), feeds)
    return materialize(files if only is None else files.filter(only), "landed-files")


def read_files(files: DataFrame, registry: DataFrame) -> Intake:
    """Decode exactly the files in a manifest and assign each a status."""
    contents = read_contents(files)
    return Intake(
        materialize(assign_file_status(files, contents.headers, registry), "triage"),
        contents,
    )


def read_landing(
    source: DeliverySource,
    registry: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    only: Column | None = None,
) -> Intake:
    """Decode the files returned by ``list_pending_files`` and assign each a status."""
    return read_files(list_pending_files(source, feeds, only), registry)


def quarantine_files(
    change: PendingCommit,
    intake: Intake,
    run_time: datetime,
    dates: Iterable[Day] | None = None,
) -> None:
    """Record each rejected file once, with its rejection reason and any header errors.

    If the files' ``dates`` are given, only those partitions are checked for existing records.
    """
    status = col("status")
    header_errors = {
        name: when(status == BAD_HEADER, col(name)) for name in HEADER_ERROR_COLUMNS
    }
    rejected_files = intake.with_status(*REJECTED_STATUSES).withColumns(
        {"reason": status, "refused_at": moment(run_time), **header_errors}
    )
    existing_files = change.read(catalog.REJECTED_FILES, dates)
    change.append(
        catalog.REJECTED_FILES, rejected_files.join(existing_files, "file_id", "anti")
    )


def quarantine_rows(
    change: PendingCommit,
    intake: Intake,
    feeds: Sequence[Feed],
    run_time: datetime,
    dates: Iterable[Day] | None = None,
) -> None:
    """Record the rejected rows of accepted files, once per file.

    If the files' ``dates`` are given, only those partitions are checked for existing records.
    """
    rejected_rows = union_all([intake.refused_rows(feed) for feed in feeds])
    existing_file_ids = (
        change.read(catalog.REJECTED_ROWS, dates).select("file_id").distinct()
    )
    new_rows = rejected_rows.join(existing_file_ids, "file_id", "anti")
    change.append(
        catalog.REJECTED_ROWS, new_rows.withColumn("refused_at", moment(run_time))
    )


def _write_feed(
    change: PendingCommit, intake: Intake, summary: LoadSummary, feed: Feed
) -> None:
    """Write one feed's valid rows and track their effect on already reported days."""
    valid_df = intake.good_rows(feed)
    if feed == TRANSACTION_FEED:
        late_data.track_new_operations(change, ledger.append_facts(change, valid_df))
        return
    valid_df = valid_df.withColumnRenamed("sheet_row", "row_id")
    dates = summary.dates[feed.category]
    if feed == TERMINAL_FEED:
        merge_result = merging.merge_terminals(change, valid_df, dates)
        summary.terminal_changes = dict(merge_result.changes)
        late_data.track_moved_terminals(change, merge_result)
    else:
        merging.merge_blacklist(change, valid_df, dates)


def write_load_data(
    change: PendingCommit, intake: Intake, run_time: datetime
) -> LoadSummary:
    """Write accepted data and quarantine rejected files and rows (first phase of a load)."""
    summary = LoadSummary.of(intake)
    if TRANSACTION_FEED in summary.feeds:
        intake = intake.parse_transactions()
    steps = [
        partial(_write_feed, change, intake, summary, feed) for feed in summary.feeds
    ]
    if summary.feeds:
        dates = set().union(*summary.dates.values())
        steps.append(
            partial(quarantine_rows, change, intake, summary.feeds, run_time, dates)
        )
    if summary.refused_dates:
        steps.append(
            partial(quarantine_files, change, intake, run_time, summary.refused_dates)
        )
    run_in_parallel(change.spark, *steps)
    return summary


def register_files(
    change: PendingCommit, intake: Intake, feeds: Sequence[Feed], run_time: datetime
) -> None:
    """Write one registry row per accepted file, including empty files (second phase of a load).

    The row count covers only loaded lines for a text file, but all records for a workbook.
    """
    feed_counts = [
        (
            change.read_added(catalog.LOAD_DAYS).selectExpr(
                "load_id", "operations AS records"
            )
            if feed == TRANSACTION_FEED
            else intake.text_rows(feed).selectExpr("load_id", "1L AS records")
        )
        for feed in feeds
    ]
    load_counts = (
        union_all(feed_counts).groupBy("load_id").agg(F.sum("records").alias("records"))
    )
    files = intake.with_status(ACCEPTED).join(load_counts, "load_id", "left")
    files = files.withColumn("row_count", zeroifnull("records"))
    ledger.register(change, build_registry_rows(files, run_time))


def _load_batch(
    warehouse: Warehouse,
    source: DeliverySource,
    files: DataFrame,
    months: Iterable[date],
    run_time: datetime,
) -> LoadSummary:
    with scratch_scope(warehouse.spark):
        with warehouse.change() as change:
            intake = read_files(files, ledger.read_registry_partitions(change, months))
            intake = intake.refusing_through(cold.get_snapshot_freeze_dates(change))
            summary = write_load_data(change, intake, run_time)
            if summary.feeds:
                register_files(change, intake, summary.feeds, run_time)
        if summary.files.keys() - {IGNORED}:
            status = col("status")
            target_area = when(status.isin(ACCEPTED, DUPLICATE), ARCHIVE)
            source.put_away(
                intake.files, target_area.when(status.isin(*REJECTED_STATUSES), DAMAGED)
            )
    return summary


def load_feeds(
    warehouse: Warehouse,
    source: DeliverySource,
    run_time: datetime,
    feeds: Sequence[Feed] = FEEDS,
    only: Column | None = None,
    files_per_commit: int = FILES_PER_COMMIT,
) -> LoadSummary:
    """Load each pending file exactly once, then move it out of the landing area.

    Only the registry and quarantine partitions that could contain these files are read.
    """
    summary = LoadSummary()
    with scratch_scope(warehouse.spark):
        files = list_pending_files(source, feeds, only)
        file_count, months = files.agg(
            F.count("*"), collect_set(month_start("file_date"))
        ).first()
        for batch in (
            split_manifest(files, file_count, files_per_commit) if file_count else []
        ):
            summary.add(_load_batch(warehouse, source, batch, months, run_time))
    log.info("files by status: %s", dict(summary.files))
    for day, counts in summary.terminal_changes.items():
        log.info("terminal changes of %s: %s", day, counts)
    return summary


def load_from_store(
    warehouse: Warehouse,
    store: ObjectStore,
    run_time: datetime,
    bucket_names: BucketNames = BucketNames(),
    feeds: Sequence[Feed] = FEEDS,
) -> LoadSummary:
    """Run the loaders over the buckets of an object store, all through its one connection."""
    return load_feeds(
        warehouse, Buckets(warehouse.spark, store, bucket_names), run_time, feeds
    )
