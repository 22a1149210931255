"""Tests that rolling back a load rewrites the affected partitions without a shuffle."""

from tests.support.frames import RUN_TIME, day, make_operation, table, values
from tests.support.shuffles import track_write_shuffles
from tillwatch.plans import migration, repairs, reporting
from tillwatch.storage.catalog import FACTS


def test_rollback_does_not_shuffle_remaining_operations(spark, warehouse, monkeypatch):
    load = {
        "load_id": 2,
        "category_type": "transactions",
        "file_create_dt": day("03-01"),
    }
    loads = table(spark, "load_registry", [load])
    operation_specs = [
        ("03-01 10:00", 1),
        ("03-01 11:00", 2),
        ("03-02 10:00", 2),
        (None, 1),
        (None, 2),
    ]
    operations = [
        make_operation(str(i), time, load_id=load_id)
        for i, (time, load_id) in enumerate(operation_specs)
    ]
    migration.import_registry(warehouse, loads)
    migration.import_facts(warehouse, table(spark, "card_transactions", operations))
    shuffled_rows = track_write_shuffles(monkeypatch)
    repairs.roll_back_loads(warehouse, loads, reporting.WarehouseSource(), RUN_TIME)
    assert shuffled_rows.get(FACTS.name) == 0
    assert values(warehouse.read(FACTS), "trans_id") == ["0", "3"]
    assert warehouse.state().days(FACTS) == [day("03-01"), None]
