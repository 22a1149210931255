"""Data quality audits of deliveries and loads."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import quality, registry
from tillwatch.operators.terminals import TerminalLookup
from tillwatch.plans.staging import check_constraints
from tillwatch.session import run_in_parallel
from tillwatch.sources.tables import Tables
from tillwatch.storage.warehouse import Warehouse


def constraint_check(
    spark: SparkSession, sf_dir: str, strict: bool = False
) -> DataFrame:
    """Find staged values that violate the length, null, date and category constraints."""
    tables = Tables(spark, sf_dir)
    tables_to_check = {name: tables[name] for name in quality.warehouse_constraints()}
    return check_constraints(Warehouse.temporary(spark), tables_to_check, strict)


def day_readiness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each delivery day's missing feeds and status: reported, pending or incomplete."""
    tables = Tables(spark, sf_dir)
    return registry.get_report_readiness(tables["load_registry"], tables["report_runs"])


def branch_delivery_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find date ranges in which a branch failed to deliver a feed it had previously delivered."""
    return registry.find_delivery_gaps(Tables(spark, sf_dir)["load_registry"])


def load_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute control totals per registered load: rows, amount, late rows and redeliveries."""
    tables = Tables(spark, sf_dir)
    snapshots = [tables["terminal_snapshots"], tables["blacklist_snapshots"]]
    return quality.control_totals(
        tables["load_registry"], tables["card_transactions"], snapshots
    )


def orphan_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count transactions per day that the rules miss due to an unknown card, owner or terminal."""
    tables = Tables(spark, sf_dir)
    link_depth, terminals = run_in_parallel(
        spark,
        lambda: quality.get_card_link_depth(tables.master),
        lambda: TerminalLookup.from_snapshots(tables["terminal_snapshots"]),
    )
    return quality.count_orphans(tables["card_transactions"], link_depth, terminals)


def duplicate_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate transaction IDs, whether exact duplicates or conflicting versions."""
    return quality.find_duplicate_ids(Tables(spark, sf_dir)["card_transactions"])
