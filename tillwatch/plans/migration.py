"""Full or partial migration from an existing warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwatch.operators.blacklist import parse_entries
from tillwatch.operators.quality import control_totals
from tillwatch.plans.dimensions import load_dimensions
from tillwatch.plans.ledger import append_facts, register
from tillwatch.plans.merging import merge_blacklist, merge_terminals
from tillwatch.session import run_in_parallel
from tillwatch.sources.tables import Tables
from tillwatch.storage import catalog
from tillwatch.storage.scratch import scratch_scope
from tillwatch.storage.warehouse import State, Table, Warehouse


def _require_empty(state: State, *tables: Table) -> None:
    if non_empty := [table.name for table in tables if state.has(table)]:
        raise ValueError(
            f"cannot import into tables that have rows: {', '.join(non_empty)}"
        )


def import_registry(warehouse: Warehouse, registry: DataFrame) -> None:
    """Import only the load registry, so previously loaded files are not ingested again."""
    with warehouse.change() as change:
        _require_empty(change, catalog.LOAD_REGISTRY)
        change.append(
            catalog.LOAD_REGISTRY, registry.withColumn("row_count", lit(None))
        )


def import_facts(warehouse: Warehouse, facts: DataFrame) -> None:
    """Import only the transaction facts."""
    with warehouse.change() as change:
        _require_empty(change, catalog.FACTS)
        append_facts(change, facts)


def import_warehouse(warehouse: Warehouse, tables: Tables) -> None:
    """Import master data, facts, snapshots, loads and report runs from a directory of tables.

    The daily run then resumes where the source warehouse stopped. Previously reported days are
    not reprocessed unless their data changes or a rebuild is requested.
    """
    facts = tables["card_transactions"]
    registry = tables["load_registry"]
    terminals = tables["terminal_snapshots"]
    blacklists = tables["blacklist_snapshots"]
    counts = control_totals(registry, facts, [terminals, blacklists]).select(
        "load_id", "row_count"
    )
    _require_empty(warehouse.state(), catalog.FACTS, catalog.LOAD_REGISTRY)
    load_dimensions(
        warehouse, {name: tables[name] for name in catalog.DIMENSIONS}, width=None
    )
    with scratch_scope(warehouse.spark), warehouse.change() as change:
        run_in_parallel(
            warehouse.spark,
            lambda: append_facts(change, facts),
            lambda: merge_terminals(change, terminals),
            lambda: merge_blacklist(change, parse_entries(blacklists)),
            lambda: register(change, registry.join(counts, "load_id")),
            lambda: change.append(catalog.REPORT_RUNS, tables["report_runs"]),
        )
