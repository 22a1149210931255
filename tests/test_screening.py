"""Tests that operations no rule can flag are filtered out before the large shuffles."""

import pytest
from pyspark.sql.functions import xxhash64

from tests.support.frames import to_row_multiset, day, make_operation, write_tables
from tests.support.shuffles import count_shuffled_rows
from tillwatch.operators import screening
from tillwatch.plans.reporting import build_archive_rules
from tillwatch.sources.tables import Tables

INACTIVE_CARD_COUNT = 1000


@pytest.mark.parametrize(
    ("wanted", "words", "most"), [(0, 64, 0), (50, 64, 150), (500, 4, 3000)]
)
def test_bitmap_filter_has_no_false_negatives(spark, monkeypatch, wanted, words, most):
    monkeypatch.setattr(screening, "MAX_WORDS", words)
    bitmap_filter = screening.Screen.of(spark.range(wanted), xxhash64("id"))
    matched_keys = {
        key
        for (key,) in spark.range(3000)
        .filter(bitmap_filter.passes(xxhash64("id")))
        .collect()
    }
    assert matched_keys >= set(range(wanted))
    assert len(matched_keys) <= most
    assert bitmap_filter.size <= words


@pytest.fixture(scope="module")
def quiet_bank(spark, tmp_path_factory):
    """Return the rules and operations for a dataset where only three of many cards are flagged."""
    cards = ["hop", "guess", "ended", *map(str, range(INACTIVE_CARD_COUNT))]
    rows_by_table = {
        "cards": [
            {"card_num": card, "account": str(card == "ended")} for card in cards
        ],
        "accounts": [
            {"account": "False", "client": "K1"},
            {"account": "True", "client": "K1", "valid_to": day("01-01")},
        ],
        "bank_clients": [{"client_id": "K1"}],
        "terminal_snapshots": [
            {
                "row_id": 1,
                "file_date": day("03-01"),
                "terminal_id": name,
                "terminal_city": name,
            }
            for name in ("T1", "T2")
        ],
        "card_transactions": [
            *[make_operation(card, "03-01 10:05", card=card) for card in cards],
            make_operation("elsewhere", "03-01 09:30", card="hop", terminal="T2"),
            make_operation("high", "03-01 09:55", "REJECT", 300, card="guess"),
            make_operation("lower", "03-01 10:01", "REJECT", 200, card="guess"),
        ],
    }
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = Tables(
        session, write_tables(tmp_path_factory.mktemp("quiet"), rows_by_table)
    )
    return build_archive_rules(tables), tables["card_transactions"]


def test_rules_shuffle_few_operations_from_inactive_cards(quiet_bank):
    rules, operations = quiet_bank
    hits = rules.hits(operations).select("rule_name", "trans_id")
    assert count_shuffled_rows(hits) < 1.2 * rules.owners.count()
    assert to_row_multiset(hits) == {
        ("different_cities", "hop"): 1,
        ("amount_guessing", "guess"): 1,
        ("invalid_contract", "ended"): 1,
    }


def test_evidence_lookup_is_limited_to_flagged_card_hours(quiet_bank):
    rules, operations = quiet_bank
    evidence = rules.evidence(operations).select("trans_id")
    assert count_shuffled_rows(evidence) < INACTIVE_CARD_COUNT / 4
    expected_ids = ("hop", "elsewhere", "guess", "high", "lower", "ended")
    assert to_row_multiset(evidence) == {(trans_id,): 1 for trans_id in expected_ids}
