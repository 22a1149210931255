"""End-to-end CLI tests, from synthetic master data and landing files to an exported report."""

import pytest

from tests.support.files import (
    make_blacklist_file,
    write_incoming_file,
    make_transaction_line,
    to_local_path,
    make_terminals_file,
    make_transactions_file,
)
from tests.support.frames import make_timestamp, day, values, write_tables
from tillwatch.cli import main
from tillwatch.storage.catalog import (
    BLOCKED_CARDS,
    DIMENSION_HISTORIES,
    DIMENSIONS,
    FACTS,
    FRAUD_MART,
)


@pytest.fixture
def tables(spark, tmp_path):
    renewal = {
        "entity": "account",
        "entity_key": "A1",
        "valid_to": day("12-31"),
        "client": "K1",
    }
    staged_row = {
        "branch": "north",
        "file_date": day("03-02"),
        "transaction_date": str(make_timestamp("03-02")),
    }
    input_tables = {
        "master_changes": [
            renewal
            | {
                "change_id": 1,
                "changed_at": make_timestamp("03-02"),
                "is_deleted": False,
            }
        ],
        "staged_transactions": [staged_row],
        "cards": [{"card_num": "C1", "account": "A1"}],
        "accounts": [{"account": "A1", "client": "K1", "valid_to": day("03-01")}],
        "bank_clients": [{"client_id": "K1", "last_name": "Ким"}],
    }
    return write_tables(tmp_path, input_tables)


def test_daily_pipeline_from_ingestion_to_export(tables, warehouse, landing, capsys):
    write_incoming_file(
        landing,
        "transactions_01032024.txt",
        make_transactions_file(make_transaction_line(1, "03-01 10:00")),
    )
    write_incoming_file(
        landing, "terminals_01032024.xlsx", make_terminals_file(T1="Яр")
    )
    write_incoming_file(
        landing, "passport_blacklist_01032024.xlsx", make_blacklist_file()
    )
    warehouse_args = ["--warehouse", warehouse.path]
    main(["load-master", "--tables", tables, *warehouse_args])
    main(
        [
            "daily",
            "--landing",
            landing.path,
            "--run-time",
            "2024-03-02 06:30",
            *warehouse_args,
        ]
    )
    assert values(warehouse.read(FRAUD_MART), "event_dt") == [
        make_timestamp("03-01 10:00")
    ]

    main(["export", *warehouse_args])
    report_folder, _ = capsys.readouterr().out.splitlines()
    (report,) = to_local_path(report_folder).glob("*.csv")
    assert "Ким  ;;Недействующий договор" in report.read_text(encoding="utf-8")

    main(["report", "--days", "2024-03-01", "--valid-through-day", *warehouse_args])
    assert warehouse.read(FRAUD_MART).isEmpty()


def test_warehouse_migration_and_maintenance_commands(tables, warehouse, capsys):
    for command in ("take-over", "sync-master", "append-staged --strict"):
        main([*command.split(), "--tables", tables, "--warehouse", warehouse.path])
    retain_command = f"retain --cold {warehouse.path}-cold --cutoff 2024-03-01"
    block_cards_command = "block-cards --run-time 2024-03-06"
    for command in (
        block_cards_command,
        "colocate --buckets 2",
        retain_command,
        "compact",
        "unused",
    ):
        main([*command.split(), "--warehouse", warehouse.path])
    assert values(warehouse.read(DIMENSIONS["accounts"]), "valid_to") == [day("12-31")]
    assert warehouse.read(DIMENSION_HISTORIES["accounts"]).count() == 2
    assert values(warehouse.read(BLOCKED_CARDS), "blocked_to") == [
        make_timestamp("03-02")
    ]
    assert warehouse.state().days(FACTS) == [day("03-02")]
    assert f"{warehouse.path}/accounts/" in capsys.readouterr().out


def test_queries_are_listed_and_run_by_name(spark, tables, tmp_path, capsys):
    main(["queries"])
    assert "fraud_report: The fraud mart" in capsys.readouterr().out
    main(
        ["query", "full_name", "--tables", tables, "--output", str(tmp_path / "names")]
    )
    assert values(spark.read.parquet(str(tmp_path / "names")), "fio") == ["Ким  "]
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--tables", tables])
