"""Boundary tests for the fraud rules, with hand-computed expected results.

Each case has its own synthetic card, account, client and passport, all named after the case.
"""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from tests.support.frames import (
    make_timestamp,
    to_row_multiset,
    day,
    make_operation,
    table,
    values,
    write_tables,
)
from tillwatch.operators.report import EVENT_TYPES, RuleSettings
from tillwatch.operators.sequence_rules import CardSequences
from tillwatch.plans.reporting import build_archive_rules
from tillwatch.sources.tables import Tables

R, S, P = "REJECT", "SUCCESS", "PENDING"
EXPIRED, LISTED, ENDED, HOP, GUESS = EVENT_TYPES

# Per case: transactions as (time, result, amount, terminal) and expected hits as (index, rule).
CASES = {
    "passport ends": (
        [
            ("02-10 00:00", S),
            ("02-10 00:00:00.000001", S),
            ("02-11 00:00", R),
            (None, S),
        ],
        {(1, EXPIRED)},
    ),
    "contract ends": (
        [
            ("02-10 00:00", S),
            ("02-10 23:59", S),
            ("02-11 00:00", S),
            ("02-12 00:00", "success"),
        ],
        {(1, ENDED), (2, ENDED)},
    ),
    "listed late, removed later": (
        [
            ("02-01 23:59", S),
            ("02-02 00:00", S),
            ("02-04 23:59", S),
            ("02-05 00:00", S),
        ],
        {(1, LISTED), (2, LISTED)},
    ),
    "listed last month": ([("01-31 23:59", S), ("02-01 00:00", S)], {(0, LISTED)}),
    "all documents": (
        [("02-20 10:00", S)] * 2,
        {(0, EXPIRED), (0, LISTED), (0, ENDED)},
    ),
    "hop at the limit": (
        [("02-10 10:00", S, 1, "A"), ("02-10 11:00", S, 1, "B")],
        {(1, HOP)},
    ),
    "hop too slow": (
        [("02-10 10:00", S, 1, "A"), ("02-10 11:00:00.000001", S, 1, "B")],
        set(),
    ),
    "hop there and back": (
        [
            ("02-10 10:00", R, 1, "A"),
            ("02-10 10:10", R, 1, "B"),
            ("02-10 10:20", P, 1, "A"),
        ],
        {(1, HOP), (2, HOP)},
    ),
    "hop over an unknown terminal": (
        [
            ("02-10 10:00", S, 1, "A"),
            ("02-10 10:10", S, 1, "?"),
            ("02-10 10:20", S, 1, "B"),
        ],
        {(2, HOP)},
    ),
    "hop over a null city": (
        [
            ("02-10 10:00", S, 1, "A"),
            ("02-10 10:10", S, 1, "N"),
            ("02-10 10:20", S, 1, "B"),
        ],
        set(),
    ),
    "hop in no time": (
        [("02-10 10:00", S, 1, "B"), ("02-10 10:00", S, 2, "A")],
        {(1, HOP)},
    ),
    "hop over midnight": (
        [("02-10 23:50", S, 1, "A"), ("02-11 00:10", S, 1, "B")],
        set(),
    ),
    "hop after a move": (
        [
            (f"02-0{n} 10:0{i}", S, 1, terminal_id)
            for n in (4, 5)
            for i, terminal_id in enumerate("AM")
        ],
        {(3, HOP)},
    ),
    "guess at the limit": (
        [("02-10 10:00", R, 300), ("02-10 10:10", R, 200), ("02-10 10:20", S, 100)],
        {(2, GUESS)},
    ),
    "guess too slow": (
        [("02-10 10:00", R, 300), ("02-10 10:10", R, 200), ("02-10 10:20:01", S, 100)],
        set(),
    ),
    "guess not falling": (
        [("02-10 10:00", R, 300), ("02-10 10:01", R, 300), ("02-10 10:02", S, 100)],
        set(),
    ),
    "guess without an amount": (
        [("02-10 10:00", R, None), ("02-10 10:01", R, 200), ("02-10 10:02", S, 100)],
        set(),
    ),
    "guess around a pending one": (
        [
            (f"02-10 10:0{n}", *txn)
            for n, txn in enumerate([(R, 3), (P, 9), (R, 2), (S, 1)])
        ],
        {(3, GUESS)},
    ),
    "guess over midnight": (
        [*[(f"02-10 23:5{n}", R, 11 - n) for n in (7, 8, 9)], ("02-11 00:00", S, 1)],
        set(),
    ),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    def get_expiry_date(case, *expiring_cases):
        return day("02-10") if case in (*expiring_cases, "all documents") else None

    blacklists = {
        "01-31": [("30.01.2024", "listed last month")],
        "02-03": [
            ("2.2.2024", "listedlate,removedlater"),
            ("30.01.2024", "listed last month"),
        ],
        "02-05": [("5.2.2024", " all documents")],
    }
    cities = {"A": "Яр", "B": "Бор", "N": None}
    snapshots = {"01-31": cities | {"M": "Яр"}, "02-05": cities | {"M": "яр"}}
    input_tables = {
        "card_transactions": [
            make_operation(
                str(transactions.index(txn)),
                *txn[:3],
                card=case,
                terminal=(*txn, "", "")[3],
            )
            for case, (transactions, _) in CASES.items()
            for txn in transactions
        ],
        "cards": [{"card_num": case, "account": case} for case in CASES],
        "accounts": [
            {
                "account": case,
                "client": case,
                "valid_to": get_expiry_date(case, "contract ends"),
            }
            for case in CASES
        ],
        "bank_clients": [
            {
                "client_id": case,
                "passport_num": case,
                "passport_valid_to": get_expiry_date(case, "passport ends"),
                "phone": phone,
            }
            for case in CASES
            for phone in (None, "2", "1")
        ],
        "terminal_snapshots": [
            {
                "row_id": 1,
                "file_date": day(file_date),
                "terminal_id": terminal_id,
                "terminal_city": city,
            }
            for file_date, snapshot in snapshots.items()
            for terminal_id, city in snapshot.items()
        ],
        "blacklist_snapshots": [
            {
                "row_id": 1,
                "file_date": day(file_date),
                "entry_date": entry_date,
                "passport": passport,
            }
            for file_date, entries in blacklists.items()
            for entry_date, passport in entries
        ],
    }
    return Tables(spark, write_tables(tmp_path_factory.mktemp("cases"), input_tables))


def collect_rule_hits(rules, tables):
    hits_df = rules.hits(tables["card_transactions"]).select(
        "card_num", "trans_id", "rule_name"
    )
    hits_by_case = {case: set() for case in CASES}
    for case, index, rule in to_row_multiset(hits_df):
        hits_by_case[case].add((int(index), rule))
    return hits_by_case


@pytest.fixture(scope="module")
def rules(tables):
    return build_archive_rules(tables)


@pytest.fixture(scope="module")
def standard_hits(rules, tables):
    return collect_rule_hits(rules, tables)


@pytest.mark.parametrize("case", CASES)
def test_standard_rules(standard_hits, case):
    assert standard_hits[case] == CASES[case][1]


def test_custom_settings_affect_only_related_cases(tables, standard_hits):
    settings = RuleSettings(
        city_limit=timedelta(minutes=59),
        min_rejects=3,
        cross_midnight=True,
        valid_through_day=True,
    )
    assert collect_rule_hits(
        build_archive_rules(tables, settings), tables
    ) == standard_hits | {
        "passport ends": set(),
        "contract ends": {(2, ENDED)},
        "hop at the limit": set(),
        "hop over midnight": {(1, HOP)},
        "guess at the limit": set(),
        "guess around a pending one": set(),
        "guess over midnight": {(3, GUESS)},
    }


def test_findings_are_deduplicated_by_passport_time_and_type_keeping_min_phone(
    rules, tables
):
    findings_df = rules.findings(tables["card_transactions"]).filter(
        "passport = 'all documents'"
    )
    assert to_row_multiset(findings_df.select("event_dt", "event_type", "phone")) == {
        (make_timestamp("02-20 10:00"), "Просроченный/заблокированный паспорт", "1"): 1,
        (make_timestamp("02-20 10:00"), "Недействующий договор", "1"): 1,
    }


def test_sequences_keyed_by_client_span_multiple_cards(spark, rules):
    transactions = [
        make_operation("1", "02-10 10:00", card="C1", terminal="A"),
        make_operation("2", "02-10 10:30", card="C2", terminal="B"),
    ]
    df = table(spark, "card_transactions", transactions).withColumn(
        "client_id", lit("K1")
    )
    assert CardSequences(df).city_hops(rules.terminals).isEmpty()
    client_hops_df = CardSequences(df, key="client_id").city_hops(rules.terminals)
    assert values(client_hops_df, "card_num") == ["C2"]


@pytest.mark.parametrize("session", ["spark", "tight_spark"])
def test_guessing_chain_is_truncated_by_time_limit_and_duplicate_row(request, session):
    def make_chain(card):
        attempts = [
            make_operation(f"{n:02d}", f"02-10 10:{n:02d}", R, 99 - n, card)
            for n in range(50)
        ]
        return [*attempts, make_operation("50", "02-10 10:50", S, 1, card)]

    transactions = [
        *make_chain("long"),
        *make_chain("repeats"),
        make_chain("repeats")[46],
        make_chain("repeats")[50],
    ]
    df = table(request.getfixturevalue(session), "card_transactions", transactions)
    chains_df = CardSequences(df).guessing_chains(min_rejects=3)
    assert to_row_multiset(
        chains_df.select("card_num", "rejects", "first_dt", "first_amt")
    ) == {
        ("long", 20, make_timestamp("02-10 10:30"), 69): 1,
        ("repeats", 4, make_timestamp("02-10 10:46"), 53): 1,
    }
