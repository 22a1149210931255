"""Test warehouse that loads rows and builds reports directly, without feed files."""

from tests.support.frames import RUN_TIME, to_row_multiset, table
from tillwatch.operators.report import FINDING_COLUMNS, STANDARD_RULES
from tillwatch.plans import late_data, ledger, merging, migration, reporting
from tillwatch.sources.tables import Tables
from tillwatch.storage.catalog import FACTS, FRAUD_MART


class ReportedWarehouse:
    """Imports a folder of input tables and builds the fraud report for every transaction date."""

    def __init__(self, warehouse, folder, settings=STANDARD_RULES):
        self.warehouse = warehouse
        self.source = reporting.WarehouseSource(settings)
        migration.import_warehouse(warehouse, Tables(warehouse.spark, folder))
        self.rebuild(filter(None, warehouse.state().days(FACTS)))

    def rebuild(self, days):
        with self.warehouse.change() as commit:
            reporting.rebuild_days(commit, self.source, list(days), RUN_TIME)

    def receive(self, transactions=(), terminals=()):
        """Load late-arriving rows, refresh the report and return the reprocessed dates."""
        with self.warehouse.change() as commit:
            if transactions:
                facts_df = table(commit.spark, "card_transactions", transactions)
                late_data.track_new_operations(
                    commit, ledger.append_facts(commit, facts_df)
                )
            if terminals:
                snapshot_df = table(commit.spark, "terminal_snapshots", terminals)
                late_data.track_moved_terminals(
                    commit, merging.merge_terminals(commit, snapshot_df)
                )
        return reporting.catch_up(self.warehouse, self.source, RUN_TIME, refresh=True)

    def findings(self, *columns):
        return to_row_multiset(
            self.warehouse.read(FRAUD_MART).select(*columns or FINDING_COLUMNS)
        )
