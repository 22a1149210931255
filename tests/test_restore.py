"""Tests for restoring days from cold storage and reprocessing them afterwards."""

import pytest

from tests.support.crowded_bank import generate_bank_tables
from tests.support.frames import to_row_multiset, day, run_sql, write_tables
from tests.support.small_warehouse import ReportedWarehouse
from tillwatch.cli import main
from tillwatch.operators.report import FINDING_COLUMNS
from tillwatch.plans import retention
from tillwatch.queries import fraud_sql
from tillwatch.storage import catalog, cold
from tillwatch.storage.warehouse import Warehouse

BANK_TABLES = generate_bank_tables(seed=2)


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    """Move a warehouse's old rows to cold storage and restore them, recording intermediate states."""
    folder = tmp_path_factory.mktemp("restore")
    warehouse = Warehouse(spark, f"{folder}/hot")
    bank = ReportedWarehouse(warehouse, write_tables(folder, BANK_TABLES))
    bank.folder, bank.original = folder, warehouse.state()
    retention.move_to_cold_storage(warehouse, f"{folder}/cold", day("01-31"))
    bank.moved_once = warehouse.state()
    retention.move_to_cold_storage(warehouse, f"{folder}/cold", day("02-03"))
    retention.restore_from_cold_storage(warehouse, day("01-31"))
    bank.partly_back = warehouse.state()
    main(["restore", "--warehouse", warehouse.path, "--cutoff", "2020-01-01"])
    bank.all_back = warehouse.state()
    return bank


@pytest.mark.parametrize("stored", catalog.COLD_TABLES, ids=lambda table: table.name)
def test_restore_reverts_cold_storage_moves_after_cutoff(bank, stored):
    for state, expected in (
        (bank.partly_back, bank.moved_once),
        (bank.all_back, bank.original),
    ):
        assert to_row_multiset(state.read(stored)) == to_row_multiset(
            expected.read(stored)
        )
        assert to_row_multiset(
            retention.read_cold_storage(state, stored)
        ) == to_row_multiset(retention.read_cold_storage(expected, stored))


def test_restore_leaves_cold_partitions_before_cutoff_unchanged(bank):
    cold_facts_table = cold.get_cold_table(
        bank.partly_back, catalog.COLD_TABLES[catalog.FACTS]
    )
    assert (
        bank.partly_back.folders(cold_facts_table)
        == bank.moved_once.folders(cold_facts_table)
        != []
    )
    assert bank.partly_back.marks == bank.moved_once.marks


def test_restore_with_later_cutoff_is_noop(bank):
    version = bank.warehouse.state().version
    assert retention.restore_from_cold_storage(bank.warehouse, day("02-01")) == {}
    assert bank.warehouse.state().version == version


def test_restored_day_accepts_late_snapshot(bank):
    late_row = {
        "row_id": -1,
        "file_date": day("01-30"),
        "terminal_id": "T1",
        "terminal_city": "Новь",
    }
    assert day("01-30") in bank.receive(terminals=[late_row])
    snapshots = [*BANK_TABLES["terminal_snapshots"], late_row]
    expected = run_sql(
        fraud_sql.FRAUD_REPORT, bank.folder, terminal_snapshots=snapshots
    )
    assert bank.findings() == to_row_multiset(expected.select(FINDING_COLUMNS))
