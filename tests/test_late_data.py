"""Test that late transactions and snapshots reprocess only affected cards and match a full rebuild."""

import pytest

from tests.support.crowded_bank import DAYS, generate_bank_tables
from tests.support.frames import (
    make_timestamp,
    to_row_multiset,
    day,
    make_operation,
    run_sql,
    table,
    values,
    write_tables,
)
from tests.support.small_warehouse import ReportedWarehouse
from tillwatch.operators.report import FINDING_COLUMNS, FraudRules, RuleSettings
from tillwatch.queries import fraud_sql
from tillwatch.storage import catalog


def make_snapshot_rows(snapshot_date, **city_by_terminal):
    return [
        {
            "row_id": 1,
            "file_date": day(snapshot_date),
            "terminal_id": terminal_id,
            "terminal_city": city,
        }
        for terminal_id, city in city_by_terminal.items()
    ]


def make_card_rows(**account_by_card):
    return [
        {"card_num": card, "account": account}
        for card, account in account_by_card.items()
    ]


@pytest.fixture
def judged(monkeypatch):
    """Record the set of card numbers passed to each FraudRules.findings call."""
    cards_per_call = []
    original_findings = FraudRules.findings

    def findings_spy(rules, operations_df, *args):
        cards_per_call.append(set(values(operations_df, "card_num")))
        return original_findings(rules, operations_df, *args)

    monkeypatch.setattr(FraudRules, "findings", findings_spy)
    return cards_per_call


def test_reprocesses_only_owners_affected_by_late_transactions_or_moved_terminals(
    spark, warehouse, tmp_path, judged
):
    source_tables = {
        "cards": make_card_rows(C1="A1", C2="A1", C3="A2", C4="A3"),
        "accounts": [{"account": f"A{n}", "client": f"K{n}"} for n in (1, 2, 3)],
        "bank_clients": [
            {"client_id": f"K{n}", "passport_num": f"P{n}"} for n in (1, 2, 3)
        ],
        "terminal_snapshots": make_snapshot_rows("03-01", T1="Яр", T2="Бор", T3="Яр"),
        "card_transactions": [
            make_operation("early", "03-01 08:00", card="C4"),
            *[
                make_operation("first", "03-02 00:10", card=f"C{n}")
                for n in (1, 2, 3, 4)
            ],
            make_operation("hop", "03-02 00:20", card="C3", terminal="T2"),
            make_operation("stay", "03-02 00:30", card="C4", terminal="T3"),
        ],
    }
    settings = RuleSettings(cross_midnight=True)
    bank = ReportedWarehouse(warehouse, write_tables(tmp_path, source_tables), settings)

    late_row = make_operation("late", "03-01 23:50", terminal="T2")
    assert bank.receive([late_row]) == [day("03-01"), day("03-02")]
    assert judged[1:] == [{"C1", "C2"}]

    mart_folders = warehouse.state().folders(catalog.FRAUD_MART)
    assert (
        bank.receive(
            terminals=make_snapshot_rows(
                "03-02", T1="Яр", T2="Бор", T3="Яр", unused="Бор"
            )
        )
        == []
    )
    assert warehouse.state().folders(catalog.FRAUD_MART) == mart_folders

    corrected_snapshot = [
        row | {"row_id": 0} for row in make_snapshot_rows("03-02", T3="Бор")
    ]
    assert bank.receive(terminals=corrected_snapshot) == [day("03-02")]
    assert judged[2:] == [{"C4"}]
    expected_hops = {(f"P{n}", make_timestamp(f"03-02 00:{n}0")): 1 for n in (1, 2, 3)}
    assert bank.findings("passport", "event_dt") == expected_hops

    # Reassign the second city hop's card to another owner, then add a late row that supersedes that hop.
    reassigned_cards_df = table(
        spark, "cards", make_card_rows(C1="A1", C2="A1", C3="A3", C4="A3")
    )
    warehouse.store(catalog.DIMENSIONS["cards"], reassigned_cards_df)
    bank.receive([make_operation("between", "03-02 00:15", card="C3", terminal="T2")])
    del expected_hops["P2", make_timestamp("03-02 00:20")]
    assert bank.findings("passport", "event_dt") == expected_hops | {
        ("P3", make_timestamp("03-02 00:15")): 1
    }
    assert bank.receive() == []


def test_corrections_match_full_rebuild_with_colliding_owners_and_rows(
    warehouse, tmp_path
):
    source_tables = generate_bank_tables(seed=4) | {
        "load_registry": [],
        "report_runs": [],
    }
    operations = source_tables["card_transactions"]
    terminals = source_tables["terminal_snapshots"]
    late_rows = [
        row for row in operations[::3] if row["card_num"] in ("C1", "C3", None)
    ]
    late_snapshot = [row for row in terminals if row["file_date"] == DAYS[3]]
    on_time_tables = {
        "card_transactions": [row for row in operations if row not in late_rows],
        "terminal_snapshots": [row for row in terminals if row not in late_snapshot],
    }
    folder = write_tables(tmp_path, source_tables | on_time_tables)
    bank = ReportedWarehouse(warehouse, folder)
    initial_findings = bank.findings()
    bank.receive([row for row in operations if row in late_rows], late_snapshot)
    complete_tables = {name: source_tables[name] for name in on_time_tables}
    expected = to_row_multiset(
        run_sql(fraud_sql.FRAUD_REPORT, folder, **complete_tables).select(
            FINDING_COLUMNS
        )
    )
    assert bank.findings() == expected != initial_findings


def test_card_owners_are_recomputed_only_when_master_data_changes(
    spark, warehouse, tmp_path
):
    source_tables = {
        "cards": make_card_rows(C1="A1"),
        "accounts": [{"account": "A1", "client": "K1", "valid_to": day("01-01")}],
        "bank_clients": [{"client_id": "K1", "passport_num": "P1"}],
        "card_transactions": [make_operation("1", "03-01 10:00")],
    }
    bank = ReportedWarehouse(warehouse, write_tables(tmp_path, source_tables))
    owner_folders = warehouse.state().folders(catalog.CARD_OWNERS)
    bank.rebuild([day("03-01")])
    assert warehouse.state().folders(catalog.CARD_OWNERS) == owner_folders != []
    assert bank.findings("passport") == {("P1",): 1}

    updated_clients_df = table(
        spark, "bank_clients", [{"client_id": "K1", "passport_num": "P2"}]
    )
    warehouse.store(catalog.DIMENSIONS["bank_clients"], updated_clients_df)
    bank.rebuild([day("03-01")])
    assert bank.findings("passport") == {("P2",): 1}
