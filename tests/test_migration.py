"""Test that a migrated warehouse produces the same report as the legacy tables."""

import pytest

from tests.support.crowded_bank import generate_bank_tables
from tests.support.frames import RUN_TIME, assert_tables_equal, run_sql, write_tables
from tillwatch.plans import reporting
from tillwatch.plans.migration import import_warehouse
from tillwatch.queries.fraud_sql import PENDING_FINDINGS
from tillwatch.sources.tables import Tables
from tillwatch.storage.catalog import FRAUD_MART


def test_batch_catch_up_and_per_day_rebuild_match_reference_sql(
    spark, warehouse, tmp_path
):
    bank_tables = generate_bank_tables(seed=1)
    tables = Tables(
        spark,
        write_tables(
            tmp_path, bank_tables | {"report_runs": bank_tables["report_runs"][:1]}
        ),
    )
    expected = run_sql(PENDING_FINDINGS, tables.folder)
    import_warehouse(warehouse, tables)
    with pytest.raises(ValueError, match="have rows"):
        import_warehouse(warehouse, tables)

    days = reporting.catch_up(warehouse, reporting.WarehouseSource(), RUN_TIME)
    assert len(days) > 1
    assert_tables_equal(warehouse.read(FRAUD_MART).drop("id").toArrow(), expected)

    for day in days:
        with warehouse.change() as change:
            reporting.rebuild_days(change, reporting.WarehouseSource(), [day], RUN_TIME)
    assert_tables_equal(warehouse.read(FRAUD_MART).drop("id").toArrow(), expected)
