"""Tests for incremental reporting: catch-up, late data and preserving unaffected partitions."""

import pytest
from tests.support.frames import (
    RUN_TIME,
    make_timestamp,
    day,
    make_operation,
    values,
    write_tables,
)
from tillwatch.operators.registry import high_water_mark, pending_days
from tillwatch.operators.report import EVENT_TYPES, RuleSettings
from tillwatch.plans import reporting
from tillwatch.schemas import CATEGORIES
from tillwatch.sources.tables import Tables
from tillwatch.storage.catalog import FRAUD_MART

IDENTITY_LABELS = {rule: rule for rule in EVENT_TYPES}


@pytest.fixture
def tables(spark, tmp_path):
    """Build March data: 1 and 5 are pending, 2 lacks feeds, 3 and 4 are reported, 4 has a late row."""
    feeds_by_day = {
        1: CATEGORIES,
        2: ["terminals"] * 3,
        3: CATEGORIES,
        4: CATEGORIES,
        5: CATEGORIES,
    }
    loads = [
        {
            "category_type": category,
            "file_create_dt": day(f"03-0{n}"),
            "process_dt": make_timestamp(f"03-0{n}"),
        }
        for n, categories in feeds_by_day.items()
        for category in categories
    ]
    daytime_attempts = [
        make_operation(f"{n}{i}", f"03-0{n} 10:0{i}", result, 9 - i)
        for n in (1, 2, 3, 4)
        for i, result in enumerate(["REJECT", "REJECT", "SUCCESS"])
    ]
    daytime_attempts[-1]["load_id"] = len(loads) - 1
    overnight_attempts = [
        make_operation("a", "02-29 23:58", "REJECT", 3),
        make_operation("b", "02-29 23:59", "REJECT", 2),
        make_operation("c", "03-01 00:01", "SUCCESS", 1),
    ]
    rows_by_table = {
        "card_transactions": daytime_attempts + overnight_attempts,
        "load_registry": [
            load | {"load_id": load_id} for load_id, load in enumerate(loads)
        ],
        "report_runs": [
            {
                "report_period": day(f"03-0{n}"),
                "process_dt": make_timestamp(f"03-0{n} 23:00"),
            }
            for n in (3, 4)
        ],
        "cards": [{"card_num": "C1", "account": "A1"}],
        "accounts": [{"account": "A1", "client": "K1"}],
        "bank_clients": [{"client_id": "K1", "passport_num": "00 01"}],
    }
    return Tables(spark, write_tables(tmp_path, rows_by_table))


def test_catch_up_and_backfill_process_each_day_once(warehouse, tables):
    source = reporting.ArchiveSource(tables)
    assert reporting.catch_up(warehouse, source, RUN_TIME) == [
        day("03-01"),
        day("03-05"),
    ]
    assert values(warehouse.read(FRAUD_MART), "event_dt") == [
        make_timestamp("03-01 10:02")
    ]
    assert reporting.catch_up(warehouse, source, RUN_TIME) == []

    original_folders = warehouse.state().folders(FRAUD_MART)
    assert reporting.backfill(warehouse, source, RUN_TIME) == [day("03-04")]
    assert warehouse.state().folders(FRAUD_MART, [day("03-01")]) == original_folders
    assert values(warehouse.read(FRAUD_MART), "event_dt") == [
        make_timestamp("03-01 10:02"),
        make_timestamp("03-04 10:02"),
    ]
    assert reporting.backfill(warehouse, source, RUN_TIME) == []
    assert warehouse.state().version == 2


def test_high_water_mark_cutoff_skips_earlier_pending_days(tables):
    runs_df = tables["report_runs"]
    pending_df = pending_days(
        tables["load_registry"], runs_df, after=high_water_mark(runs_df)
    )
    assert values(pending_df, "file_date") == [day("03-05")]


def test_cross_midnight_looks_back_into_previous_day(warehouse, tables):
    source = reporting.ArchiveSource(tables, RuleSettings(cross_midnight=True))
    reporting.catch_up(warehouse, source, RUN_TIME)
    assert values(warehouse.read(FRAUD_MART), "event_dt") == [
        make_timestamp("03-01 00:01"),
        make_timestamp("03-01 10:02"),
    ]


def test_reporting_requires_master_data(warehouse):
    with pytest.raises(ValueError, match="load cards"), warehouse.change() as change:
        reporting.rebuild_days(
            change, reporting.WarehouseSource(), [day("03-01")], RUN_TIME
        )
