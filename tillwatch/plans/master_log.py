"""Incremental maintenance of the change data capture (CDC) log for cards, accounts and clients.

A daily batch touches nearly every key bucket, so bucket pruning alone would still scan most of the
log. A high watermark on the change time is therefore committed with the log. Events after the
watermark are always new and cannot affect earlier versions, so they are applied on top of the key's
stored row. Late or duplicate events are compared with the recent events in their bucket. A key is
replayed from its full event history only if a new event arrived out of order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, lit, when

from tillwatch.frames import union_all
from tillwatch.operators.master_data import KEY
from tillwatch.storage.catalog import MASTER_EVENTS
from tillwatch.storage.layout import key_bucket
from tillwatch.storage.scratch import materialize
from tillwatch.storage.warehouse import PendingCommit

LATEST_CHANGE = "latest_master_change"


@dataclass(frozen=True)
class NewEvents:
    """Newly appended events (``added``) and the full history of keys to rebuild (``replayed``)."""

    added: DataFrame
    replayed: DataFrame | None = None

    def following(self, baseline_events: DataFrame) -> DataFrame:
        """Return the events needed to update the changed keys, given stored rows as events."""
        events = union_all([self.added, baseline_events])
        if self.replayed is not None:
            replayed_keys = self.replayed.select(*KEY).distinct()
            events = union_all(
                [self.replayed, events.join(replayed_keys, [*KEY], "anti")]
            )
        return materialize(events, "master-events")


def _timestamp_literal(value: str | None) -> Column:
    return lit(value).cast("timestamp_ntz")


def _update_change_watermark(change: PendingCommit) -> None:
    watermark_df = change.read(MASTER_EVENTS).agg(F.max("changed_at").cast("string"))
    change.marks[LATEST_CHANGE] = watermark_df.first()[0]


def initialize_log(change: PendingCommit, events: DataFrame) -> DataFrame:
    """Overwrite the log with ``events`` and return the stored rows."""
    change.replace(MASTER_EVENTS, events)
    _update_change_watermark(change)
    return change.read(MASTER_EVENTS)


def append_new_events(change: PendingCommit, events: DataFrame) -> NewEvents | None:
    """Append and return the events not already in the log, or return None if there are none."""
    if LATEST_CHANGE not in change.marks:
        _update_change_watermark(change)
    changed_at = col("changed_at")
    watermark = _timestamp_literal(change.marks[LATEST_CHANGE])
    incoming = materialize(events, "received-changes")
    late_buckets, min_changed_at, new_watermark = incoming.agg(
        collect_set(when(changed_at <= watermark, key_bucket("entity_key", change))),
        F.min(changed_at).cast("string"),
        greatest(F.max(changed_at), watermark).cast("string"),
    ).first()
    # Predicate pushdown lets the scan skip files from older batches using footer statistics.
    recent = change.read(MASTER_EVENTS, late_buckets).filter(
        changed_at >= _timestamp_literal(min_changed_at)
    )
    new_events = incoming.join(recent, [*KEY, "changed_at", "change_id"], "anti")
    if not change.append(MASTER_EVENTS, new_events):
        return None
    change.marks[LATEST_CHANGE] = new_watermark
    added = change.read_added(MASTER_EVENTS)
    return NewEvents(
        added, _get_events_to_replay(change, added, recent) if late_buckets else None
    )


def _get_events_to_replay(
    change: PendingCommit, added: DataFrame, recent: DataFrame
) -> DataFrame | None:
    """Return all events for keys with an ``added`` event at or before their last ``recent`` one."""
    first_added = added.groupBy(*KEY).agg(F.min("changed_at").alias("first_added"))
    last_logged = recent.groupBy(*KEY).agg(F.max("changed_at").alias("last_logged"))
    out_of_order_keys = (
        first_added.join(last_logged, [*KEY])
        .filter("first_added <= last_logged")
        .select(*KEY)
    )
    out_of_order_keys = materialize(out_of_order_keys, "overtaken-keys")
    buckets = out_of_order_keys.agg(
        collect_set(key_bucket("entity_key", change))
    ).first()[0]
    if not buckets:
        return None
    events = change.read(MASTER_EVENTS, buckets).join(out_of_order_keys, [*KEY], "semi")
    return materialize(events, "replayed-events")
