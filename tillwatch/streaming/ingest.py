"""Streaming ingestion of landing files, terminal snapshots, blacklists and redelivered operations."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tillwatch.frames import union_all
from tillwatch.functions.time import to_day, moment
from tillwatch.operators.blacklist import parse_entries
from tillwatch.operators.intake import with_delivery_metadata
from tillwatch.plans.late_data import track_moved_terminals
from tillwatch.plans.loading import load_feeds
from tillwatch.plans.merging import merge_blacklist, merge_terminals
from tillwatch.schemas import (
    BLACKLIST_FEED,
    FEEDS,
    OPERATION_SCHEMA,
    OPERATION_COLUMNS,
    Feed,
)
from tillwatch.session import run_in_parallel
from tillwatch.sources.landing import Landing
from tillwatch.storage import catalog
from tillwatch.storage.warehouse import PendingCommit, Table, Warehouse
from tillwatch.streaming.runner import StreamJob, start_stream

UNIQUE_FACTS = Table(
    "unique_transactions",
    f"{OPERATION_SCHEMA}, first_load_id bigint, trans_day date",
    kept_by="trans_day",
    options={"compression": "zstd"},
)

_LOAD_HIGH_WATERMARK_KEY = "highest_deduplicated_load"


def watch_landing(
    warehouse: Warehouse,
    landing: Landing,
    feeds: Sequence[Feed] = FEEDS,
    run_time: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that ingests files as they arrive in the landing directory.

    Each batch loads pending files up to its latest arrival time, so redeliveries never precede
    their originals. The file registry makes batch replays idempotent. The file source does not
    report empty files or a new file at a previously seen path, so a heartbeat stream forces a
    batch on every trigger, and empty files and files without an arrival stamp are always eligible.
    """

    def handle_batch(arrivals_df: DataFrame, _: int) -> None:
        latest_arrival = arrivals_df.agg(F.max("arrived_at")).first()[0] or datetime.min
        is_eligible = (col("arrived_at") <= moment(latest_arrival)) | expr(
            "size = 0 OR NOT is_stamped"
        )
        load_feeds(warehouse, landing, run_time or datetime.now(), feeds, is_eligible)

    heartbeat_df = landing.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    stream_name = "_".join(["landing", *[feed.category for feed in feeds]])
    return start_stream(
        union_all([heartbeat_df, landing.arrivals()]),
        warehouse,
        stream_name,
        handle_batch,
        every,
    )


def terminal_merge() -> StreamJob:
    """Build a job that merges snapshots, even partial or out-of-order ones, into both terminal tables."""

    def process_batch(txn: PendingCommit, batch_df: DataFrame) -> None:
        track_moved_terminals(txn, merge_terminals(txn, batch_df))

    return StreamJob("terminal_merge", process_batch)


def blacklist_merge(run_time: datetime | None = None) -> StreamJob:
    """Build a job that merges raw rows into the blacklist and its audit log, quarantining invalid rows."""

    def process_batch(txn: PendingCommit, batch_df: DataFrame) -> None:
        entries_df = parse_entries(
            with_delivery_metadata(batch_df, BLACKLIST_FEED, ["entry_date", "passport"])
        )
        rejected_df = entries_df.filter(col("reason").isNotNull()).withColumn(
            "refused_at", moment(run_time or datetime.now())
        )
        run_in_parallel(
            txn.spark,
            lambda: merge_blacklist(txn, entries_df),
            lambda: txn.append(catalog.REJECTED_ROWS, rejected_df),
        )

    return StreamJob("blacklist_merge", process_batch)


def fact_deduplication() -> StreamJob:
    """Build a job that deduplicates operations, keeping the smallest ``load_id`` for each.

    Duplicates share a day, so a batch is compared only with its own day partitions, however old.
    One aggregation deduplicates within the batch and against existing rows, and the same tasks
    write the result.
    """

    def process_batch(txn: PendingCommit, batch_df: DataFrame) -> None:
        batch_df = batch_df.withColumn("trans_day", to_day("trans_date"))
        # Safe to collect: at most one row per calendar day.
        load_id_ranges = (
            batch_df.groupBy("trans_day")
            .agg(F.min("load_id"), F.max("load_id"))
            .collect()
        )
        if not load_id_ranges:
            return
        batch_days, min_load_ids, max_load_ids = zip(*load_id_ranges, strict=True)
        existing_df = txn.read(UNIQUE_FACTS, batch_days)
        incoming_df = batch_df.withColumnRenamed("load_id", "first_load_id").select(
            *existing_df.columns
        )
        high_watermark = txn.marks.get(_LOAD_HIGH_WATERMARK_KEY, min(min_load_ids))
        deduplicated_df = _deduplicate_operations(existing_df, incoming_df)
        if min(min_load_ids) >= high_watermark:
            txn.append(
                UNIQUE_FACTS, deduplicated_df.filter("NOT is_stored"), presorted=True
            )
        else:
            # An earlier load arrived late, so existing rows may need a lower first_load_id.
            txn.replace(UNIQUE_FACTS, deduplicated_df, batch_days, presorted=True)
        txn.marks[_LOAD_HIGH_WATERMARK_KEY] = max(high_watermark, *max_load_ids)

    return StreamJob("fact_deduplication", process_batch)


def _deduplicate_operations(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    return (
        existing_df.withColumn("is_stored", lit(True))
        .union(incoming_df.withColumn("is_stored", lit(False)))
        .groupBy(*OPERATION_COLUMNS, "trans_day")
        .agg(
            F.min("first_load_id").alias("first_load_id"),
            bool_or("is_stored").alias("is_stored"),
        )
    )
