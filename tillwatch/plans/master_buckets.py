"""Write card, account and client changes to master data tables bucketed by key.

A change touches only the buckets containing its keys. Closed versions are partitioned separately
from open ones and are append-only, unless a late-arriving change falls within the closed history.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from tillwatch.frames import union_all
from tillwatch.operators.master_data import ENTITIES, KEY, Entity, of_entity
from tillwatch.session import run_in_parallel, rows_per_task
from tillwatch.storage import catalog
from tillwatch.storage.layout import (
    MASTER_BUCKETS,
    closed_version_partitions,
    key_bucket,
    open_version_partitions,
)
from tillwatch.storage.scratch import materialize
from tillwatch.storage.warehouse import PendingCommit, State, Warehouse

MIN_BUCKETS = 16
MAX_BUCKETS = 4096

_BUCKETED_TABLES = (
    *catalog.DIMENSIONS.values(),
    *catalog.DIMENSION_HISTORIES.values(),
    catalog.MASTER_EVENTS,
)


def estimate_bucket_count(tables: Iterable[DataFrame]) -> int:
    """Return a power-of-two bucket count that gives the largest table about one task per bucket."""
    required_buckets = max(
        ceil(df.count() / rows_per_task(df.sparkSession)) for df in tables
    )
    return min(1 << (max(required_buckets, MIN_BUCKETS) - 1).bit_length(), MAX_BUCKETS)


def resize_buckets(warehouse: Warehouse, num_buckets: int | None = None) -> None:
    """Rebucket all master data tables, by default using a count estimated from their size."""
    with warehouse.change() as change:
        if MASTER_BUCKETS not in change.marks:
            return
        num_buckets = num_buckets or estimate_bucket_count(
            map(change.read, catalog.DIMENSIONS.values())
        )
        if num_buckets != change.marks[MASTER_BUCKETS]:
            change.marks[MASTER_BUCKETS] = num_buckets
            existing_tables = filter(change.has, _BUCKETED_TABLES)
            steps = [
                partial(change.replace, table, change.read(table))
                for table in existing_tables
            ]
            run_in_parallel(change.spark, *steps)


def to_entity_table(df: DataFrame, entity: Entity) -> DataFrame:
    """Select one entity's rows and copy ``entity_key`` into that entity's key column."""
    return of_entity(df, entity).withColumn(entity.key, col("entity_key"))


@dataclass(frozen=True)
class ChangedKeys:
    """One entity's changed keys, their earliest change times (``since``) and their buckets."""

    entity: Entity
    keys: DataFrame
    buckets: list[int]

    @classmethod
    def by_entity(
        cls, state: State, df: DataFrame, timestamp_col: str
    ) -> list["ChangedKeys"]:
        """Group the keys of events or versions by entity, omitting entities with no changes."""
        keys = df.groupBy(*KEY).agg(F.min(timestamp_col).alias("since"))
        keys = materialize(
            keys.withColumn("bucket", key_bucket("entity_key", state)), "changed"
        )
        buckets = dict(keys.groupBy("entity").agg(collect_set("bucket")).collect())
        return [
            cls(
                e,
                to_entity_table(keys, e).select(e.key, "since", "bucket"),
                buckets[e.name],
            )
            for e in ENTITIES
            if e.name in buckets
        ]

    def current_rows(self, state: State) -> DataFrame:
        """Return the current dimension rows for these keys."""
        dimension = state.read(catalog.DIMENSIONS[self.entity.table], self.buckets)
        return dimension.join(self.keys, self.entity.key, "semi")

    def open_versions(self, state: State) -> DataFrame:
        """Return the latest history version of each key, including deletions."""
        versions = state.read(
            catalog.DIMENSION_HISTORIES[self.entity.table],
            open_version_partitions(self.buckets),
        )
        return versions.join(self.keys, self.entity.key, "semi")

    def write_current(self, change: PendingCommit, updates: DataFrame) -> None:
        """Upsert ``updates`` into the current table, deleting changed keys that have no new row."""
        table = catalog.DIMENSIONS[self.entity.table]
        key = self.entity.key
        unchanged_df = change.read(table, self.buckets).join(self.keys, key, "anti")
        change.replace(
            table,
            unchanged_df.unionByName(updates.select(*table.columns)),
            self.buckets,
        )

    def write_history(self, change: PendingCommit, versions: DataFrame) -> None:
        """Write each key's ``versions``, starting from its previously open version.

        If a key changed at or before the start of that version, ``versions`` must contain its full
        history. Closed versions are rewritten only in the buckets containing such keys.
        """
        table = catalog.DIMENSION_HISTORIES[self.entity.table]
        key = self.entity.key
        open_versions = change.read(table, open_version_partitions(self.buckets))
        start_times = open_versions.select(
            key, col("effective_from").alias("open_from")
        )
        keys = materialize(self.keys.join(start_times, key, "left"), "reopened-keys")
        late_keys = keys.filter("since <= open_from")
        late_partitions = closed_version_partitions(
            late_keys.agg(collect_set("bucket")).first()[0]
        )
        is_stored = expr("since > open_from AND effective_from < open_from").eqNullSafe(
            True
        )
        history_dfs = [
            open_versions.join(keys, key, "anti"),
            change.read(table, late_partitions).join(late_keys, key, "anti"),
            versions.join(keys, key).filter(~is_stored).select(*table.columns),
        ]
        change.clear(table, [*open_version_partitions(self.buckets), *late_partitions])
        change.append(table, union_all(history_dfs))
