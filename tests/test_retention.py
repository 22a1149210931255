"""Tests for cold storage retention: failures, reruns and downstream jobs."""

import pytest

from tests.support.crowded_bank import DAYS, generate_bank_tables
from tests.support.files import (
    write_incoming_file,
    to_local_path,
    list_file_names,
    make_terminals_file,
)
from tests.support.frames import (
    RUN_TIME,
    to_row_multiset,
    day,
    make_operation,
    run_sql,
    table,
    write_tables,
)
from tests.support.small_warehouse import ReportedWarehouse
from tillwatch.operators.blacklist import INTERVAL_COLUMNS, audit_log, parse_entries
from tillwatch.plans import loading, merging, repairs, retention
from tillwatch.queries import history_sql
from tillwatch.storage import catalog
from tillwatch.storage.warehouse import Warehouse

CUTOFF = day("02-01")
BANK_TABLES = generate_bank_tables(seed=2)


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    """Build a warehouse with reports, run retention, and record the state before and after."""
    base_dir = tmp_path_factory.mktemp("retention")
    bank = ReportedWarehouse(
        Warehouse(spark, f"{base_dir}/hot"), write_tables(base_dir, BANK_TABLES)
    )
    bank.folder, bank.cold, bank.before = (
        base_dir,
        f"{base_dir}/cold",
        bank.warehouse.state(),
    )
    retention.move_to_cold_storage(bank.warehouse, bank.cold, CUTOFF)
    bank.after = bank.warehouse.state()
    return bank


@pytest.mark.parametrize("stored", catalog.COLD_TABLES, ids=lambda stored: stored.name)
def test_retention_neither_loses_nor_duplicates_rows(bank, stored):
    cold_df = retention.read_cold_storage(bank.after, stored).select(*stored.columns)
    assert all(
        to_local_path(path).is_relative_to(bank.cold) for path in cold_df.inputFiles()
    )
    assert cold_df.inputFiles()
    assert to_row_multiset(cold_df.union(bank.after.read(stored))) == to_row_multiset(
        bank.before.read(stored)
    )


def test_retained_partitions_are_unchanged_and_rebuild_to_same_findings(bank):
    retained_days = [partition_day for partition_day in DAYS if partition_day >= CUTOFF]
    for table_def in (catalog.FACTS, catalog.FRAUD_MART):
        assert bank.after.folders(table_def) == bank.before.folders(
            table_def, [*retained_days, None]
        )
    findings = bank.findings()
    bank.rebuild(retained_days)
    assert bank.findings() == findings


def test_retention_is_idempotent_and_rejects_different_cold_path(bank):
    version = bank.warehouse.state().version
    assert retention.move_to_cold_storage(bank.warehouse, bank.cold, CUTOFF) == {}
    with pytest.raises(ValueError, match="cold storage of this warehouse"):
        retention.move_to_cold_storage(bank.warehouse, f"{bank.cold}-2", CUTOFF)
    assert bank.warehouse.state().version == version


def test_late_row_skips_cold_day_rebuild_and_moves_once_checksums_match(
    bank, monkeypatch
):
    assert bank.receive([make_operation("late", "01-30 10:00")]) == []
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="differ"):
        patch.setattr(retention, "checksums", lambda df, _: set(df.inputFiles()))
        retention.move_to_cold_storage(bank.warehouse, bank.cold, CUTOFF)
    assert len(bank.warehouse.unused_folders(bank.cold)) == 1
    moved_partitions = retention.move_to_cold_storage(bank.warehouse, bank.cold, CUTOFF)
    assert moved_partitions == {catalog.FACTS.name: [day("01-30")]}
    cold_facts = retention.read_cold_storage(bank.warehouse.state(), catalog.FACTS)
    assert cold_facts.filter("trans_id = 'late'").count() == 1


def test_jobs_requiring_cold_data_are_rejected(bank, landing):
    with pytest.raises(ValueError, match="cold storage"):
        bank.rebuild([day("01-31")])
    all_loads = bank.warehouse.read(catalog.LOAD_REGISTRY)
    with pytest.raises(ValueError, match="cold storage"):
        repairs.roll_back_loads(bank.warehouse, all_loads, bank.source, RUN_TIME)
    write_incoming_file(
        landing, "terminals_31012024.xlsx", make_terminals_file(T1="Яр")
    )
    assert loading.load_feeds(bank.warehouse, landing, RUN_TIME).files == {"too_old": 1}
    assert list_file_names(landing, "damaged") == ["terminals_31012024.xlsx"]


def test_blacklist_merge_after_retention_matches_full_recompute(spark, bank):
    entry = {
        "row_id": 999,
        "file_date": day("02-20"),
        "entry_date": "3.2.2024",
        "passport": "0003",
    }
    with bank.warehouse.change() as change:
        merging.merge_blacklist(
            change, parse_entries(table(spark, "blacklist_snapshots", [entry]))
        )
    hot_dfs = {
        catalog.BLACKLIST: change.read(catalog.BLACKLIST).select(*INTERVAL_COLUMNS),
        catalog.BLACKLIST_EVENTS: audit_log(change.read(catalog.BLACKLIST_EVENTS)),
    }
    snapshots = [*BANK_TABLES["blacklist_snapshots"], entry]
    reference_queries = (
        history_sql.BLACKLIST_INTERVALS,
        history_sql.BLACKLIST_AUDIT_LOG,
    )
    for table_def, sql in zip(hot_dfs, reference_queries, strict=True):
        combined_df = hot_dfs[table_def].union(
            retention.read_cold_storage(change, table_def).select(
                hot_dfs[table_def].columns
            )
        )
        assert to_row_multiset(combined_df) == to_row_multiset(
            run_sql(sql, bank.folder, blacklist_snapshots=snapshots)
        )
