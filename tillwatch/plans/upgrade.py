"""Migrate unpartitioned warehouse tables to the layout that the jobs use for partition pruning.

Master tables are bucketed by key, the registry is partitioned by month and the quarantine tables
by file date. A load index is built for the fact table, which is not itself rewritten.
"""

from functools import partial

from tillwatch.frames import checksums
from tillwatch.plans import dimensions, ledger
from tillwatch.plans.retention import read_cold_storage
from tillwatch.session import run_in_parallel
from tillwatch.storage import catalog
from tillwatch.storage.warehouse import PendingCommit, Table, Warehouse

_PARTITIONED_TABLES = (
    *catalog.DIMENSIONS.values(),
    *catalog.DIMENSION_HISTORIES.values(),
    catalog.MASTER_EVENTS,
    catalog.LOAD_REGISTRY,
    catalog.REJECTED_FILES,
    catalog.REJECTED_ROWS,
)


def _partition_table(change: PendingCommit, table: Table) -> None:
    rows = change.before.read(table)
    if table == catalog.LOAD_REGISTRY:
        # Re-registering the loads also makes the next report run check for pending days.
        change.clear(table)
        ledger.register(change, rows)
    else:
        change.replace(table, rows)
    checksums_before, checksums_after = (
        checksums(df.withColumn(table.kept_by, table.derive(change)), table.kept_by)
        for df in (rows, change.read(table))
    )
    if checksums_before != checksums_after:
        raise RuntimeError(
            f"{table.name}: the rows of the parts differ from the stored ones"
        )


def upgrade_layout(warehouse: Warehouse, current: bool = True) -> list[str]:
    """Migrate unpartitioned tables in a single commit and return the names of the upgraded tables.

    ``current`` indicates whether the change feed, if any, also maintained the current master
    tables. Row contents are preserved, and this is a no-op for an up-to-date warehouse.
    """
    with warehouse.change() as change:
        dimensions.adopt_master_tables(change, current)
        migrations = {
            table.name: partial(_partition_table, change, table)
            for table in filter(change.is_in_one_piece, _PARTITIONED_TABLES)
        }
        if change.knows(catalog.FACTS) and not change.knows(catalog.LOAD_DAYS):
            facts = change.read(catalog.FACTS).union(
                read_cold_storage(change, catalog.FACTS)
            )
            migrations[catalog.LOAD_DAYS.name] = partial(
                ledger.index_loads, change, facts
            )
        if migrations:
            run_in_parallel(change.spark, *migrations.values())
    return sorted(migrations)
