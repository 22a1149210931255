"""Tests for upgrading unpartitioned warehouse tables to the partitioned layout."""

from dataclasses import replace

import pytest

from tests.support.crowded_bank import generate_bank_tables
from tests.support.frames import write_tables
from tillwatch.plans import migration, upgrade
from tillwatch.plans.master_log import LATEST_CHANGE
from tillwatch.sources.tables import Tables
from tillwatch.storage import catalog

UNPARTITIONED_TABLES = (
    *catalog.DIMENSIONS.values(),
    *catalog.DIMENSION_HISTORIES.values(),
    catalog.MASTER_EVENTS,
    catalog.LOAD_REGISTRY,
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows_by_table = generate_bank_tables(seed=1)
    rows_by_table["report_runs"] = rows_by_table["report_runs"][:1]
    return Tables(
        spark, write_tables(tmp_path_factory.mktemp("upgrade"), rows_by_table)
    )


def flatten(warehouse, table_defs):
    with warehouse.change() as change:
        for table_def in table_defs:
            change.replace(
                replace(table_def, kept_by=None, derive=None), change.read(table_def)
            )
        change.clear(catalog.LOAD_DAYS)
        change.marks.pop(LATEST_CHANGE, None)
        for metadata_key in (
            "master_buckets",
            "master_tables_kept",
            "months_with_new_loads",
        ):
            change.marks.pop(metadata_key, None)


def test_checksum_mismatch_aborts_upgrade_without_commit(
    warehouse, tables, monkeypatch
):
    migration.import_registry(warehouse, tables["load_registry"])
    flatten(warehouse, [catalog.LOAD_REGISTRY])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="differ"):
        patch.setattr(upgrade, "checksums", lambda df, _: set(df.inputFiles()))
        upgrade.upgrade_layout(warehouse)
    assert upgrade.upgrade_layout(warehouse) == [catalog.LOAD_REGISTRY.name]
