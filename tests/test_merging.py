"""Tests for terminal and blacklist merges, using synthetic data and hand-computed results."""

from collections import Counter
from itertools import groupby, pairwise
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.frames import make_timestamp, to_row_multiset, day, table, values
from tillwatch.operators import blacklist, terminals
from tillwatch.plans import merging
from tillwatch.storage import catalog
from tillwatch.storage.warehouse import State


def make_terminal_snapshots_df(spark, snapshots):
    rows = [
        {"file_date": day(file_date), "terminal_id": terminal_id, "terminal_city": city}
        for file_date, pairs in snapshots.items()
        for terminal_id, city in pairs
    ]
    rows_with_ids = [row | {"row_id": row_id} for row_id, row in enumerate(rows)]
    return table(spark, "terminal_snapshots", rows_with_ids)


def merge_terminals(warehouse, snapshots):
    with warehouse.change() as change:
        snapshots_df = make_terminal_snapshots_df(warehouse.spark, snapshots)
        return merging.merge_terminals(
            change, snapshots_df, [day(file_date) for file_date in snapshots]
        )


def merge_blacklist(warehouse, snapshots):
    rows = [
        {
            "row_id": row_id,
            "file_date": day(file_date),
            "entry_date": f"{entry_date}.2024",
            "passport": passport,
        }
        for file_date, entries in snapshots.items()
        for row_id, (passport, entry_date) in enumerate(entries)
    ]
    entries_df = blacklist.parse_entries(
        table(warehouse.spark, "blacklist_snapshots", rows)
    )
    with warehouse.change() as change:
        dates = [day(file_date) for file_date in snapshots]
        return merging.merge_blacklist(change, entries_df, dates)


def test_terminal_history_tracks_insert_update_delete_and_reinsert(warehouse):
    merge_terminals(
        warehouse, {"01-30": [("T", "Яр"), ("T", "loses")], "01-31": [("T", "Яр")]}
    )
    result = merge_terminals(
        warehouse,
        {"02-01": [("T", None), (None, "Яр")], "02-02": [], "02-04": [("T", None)]},
    )
    history_df = warehouse.read(catalog.TERMINAL_HISTORY)
    assert to_row_multiset(
        history_df.select("operation_type", "terminal_city", "valid_from", "valid_to")
    ) == {
        ("INS", "Яр", make_timestamp("01-30"), make_timestamp("02-01")): 1,
        ("UP", None, make_timestamp("02-01"), make_timestamp("02-02")): 1,
        ("DEL", None, make_timestamp("02-02"), make_timestamp("02-04")): 1,
        ("INS", None, make_timestamp("02-04"), None): 1,
    }
    assert terminals.versions_as_of(history_df, day("02-03")).isEmpty()
    dates_df = warehouse.read(catalog.TERMINALS).select(
        "create_dt", "date_receipt_values"
    )
    assert to_row_multiset(dates_df) == {(day("02-05"), day("02-04")): 1}
    assert merging.terminal_changes(warehouse.state(), result.applied) == {
        day("02-01"): {"INS": 0, "UP": 1, "DEL": 0},
        day("02-02"): {"INS": 0, "UP": 0, "DEL": 1},
        day("02-04"): {"INS": 1, "UP": 0, "DEL": 0},
    }


@pytest.mark.parametrize("observed_dates", [merging.MAX_OBSERVED_DATES, 1])
def test_merge_collects_change_counts_during_write(
    warehouse, monkeypatch, observed_dates
):
    monkeypatch.setattr(merging, "MAX_OBSERVED_DATES", observed_dates)
    monkeypatch.setattr(
        merging, "terminal_changes", scan_spy := Mock(wraps=merging.terminal_changes)
    )
    no_changes = {"INS": 0, "UP": 0, "DEL": 0}
    assert merge_terminals(warehouse, {"02-03": []}).changes == {
        day("02-03"): no_changes
    }
    late_snapshots = {
        "02-01": [("A", "x"), ("B", "x")],
        "02-02": [("A", "y"), ("C", None)],
    }
    assert merge_terminals(warehouse, late_snapshots).changes == {
        day("02-01"): no_changes | {"INS": 2},
        day("02-02"): {"INS": 1, "UP": 1, "DEL": 1},
        day("02-03"): no_changes | {"DEL": 2},
    }
    assert scan_spy.call_count == (observed_dates == 1)


def test_late_snapshot_preserves_earlier_versions_and_reports_affected_days(warehouse):
    city_by_date = {"02-01": "a", "02-02": "b", "02-06": "c"}
    merge_terminals(
        warehouse,
        {file_date: [("T", city)] for file_date, city in city_by_date.items()},
    )
    original_folders = warehouse.state().folders(
        catalog.TERMINAL_HISTORY, [day("02-02")]
    )
    result = merge_terminals(warehouse, {"02-04": [("T", "c")]})
    assert (
        warehouse.state().folders(catalog.TERMINAL_HISTORY, [day("02-02")])
        == original_folders
    )
    history_df = warehouse.read(catalog.TERMINAL_HISTORY)
    assert values(history_df, "valid_to") == [
        make_timestamp("02-02"),
        make_timestamp("02-04"),
        None,
    ]
    assert result.affected(day(f"02-0{n}") for n in range(1, 9)) == [
        day("02-04"),
        day("02-05"),
    ]


SNAPSHOT_STRATEGY = st.lists(
    st.tuples(st.sampled_from([*"ABCD", None]), st.sampled_from(["x", "", None]))
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(SNAPSHOT_STRATEGY, min_size=5, max_size=9))
def test_history_is_contiguous_minimal_and_reconstructs_each_snapshot(spark, contents):
    snapshots = {f"02-0{n}": pairs for n, pairs in enumerate(contents, 1)}
    history_df = terminals.build_history(
        make_terminal_snapshots_df(spark, snapshots), [*map(day, snapshots)]
    )
    versions = history_df.orderBy("terminal_id", "valid_from").collect()

    def get_state(version):
        return version.operation_type == "DEL", version.terminal_city

    for _, terminal_versions in groupby(versions, lambda version: version.terminal_id):
        for earlier, later in pairwise(terminal_versions):
            assert earlier.valid_to == later.valid_from
            assert get_state(earlier) != get_state(later)
    for file_date, pairs in snapshots.items():
        active_terminals = {
            version.terminal_id: version.terminal_city
            for version in versions
            if version.operation_type != "DEL"
            and version.valid_from
            <= make_timestamp(file_date)
            < (version.valid_to or make_timestamp("12-31"))
        }
        assert active_terminals == {
            terminal_id: city for terminal_id, city in reversed(pairs) if terminal_id
        }


def test_emit_unchanged_produces_one_version_per_snapshot(spark):
    snapshots_df = make_terminal_snapshots_df(
        spark, {f"02-0{n}": [("T", "Яр")] for n in (1, 2, 3)}
    )
    history_df = terminals.build_history(snapshots_df, emit_unchanged=True)
    assert values(history_df, "operation_type") == ["INS", "UP", "UP"]


def test_sync_current_terminals_updates_dates_only_for_changed_rows(spark, warehouse):
    def sync(file_date, *pairs):
        snapshot_df = terminals.snapshot_on(
            make_terminal_snapshots_df(spark, {file_date: pairs}), day(file_date)
        )
        merging.sync_current_terminals(warehouse, snapshot_df, day(file_date))
        current_df = warehouse.read(catalog.TERMINALS)
        return to_row_multiset(
            current_df.select("terminal_id", "create_dt", "update_dt")
        )

    sync("02-01", ("same", None), ("moves", "a"), ("goes", "a"))
    for _ in range(2):
        assert sync("02-05", ("same", None), ("moves", "b"), ("comes", "a")) == {
            ("same", day("02-02"), day("02-02")): 1,
            ("moves", day("02-02"), day("02-06")): 1,
            ("comes", day("02-06"), day("02-06")): 1,
        }
    with pytest.raises(ValueError, match="later"):
        sync("02-04")


BLACKLIST_SNAPSHOTS = {
    "01-29": [("stays", "28.1"), ("returns", "27.1"), ("returns", "20.1")],
    "01-30": [("stays", "28.1")],
    "01-31": [("stays", "26.1"), ("returns", "27.1")],
    "02-02": [("stays", "26.1"), ("returns", "2.2")],
    "02-03": [("stays", "26.1"), ("returns", "1.2")],
}


@pytest.mark.parametrize(
    "deliveries",
    [
        [list(BLACKLIST_SNAPSHOTS)],
        [["01-29", "01-31"], ["02-03"], ["02-02", "01-30"], ["02-03"]],
    ],
    ids=["at once", "late and repeated"],
)
def test_entries_are_removed_relisted_corrected_and_expired_once(warehouse, deliveries):
    for dates in deliveries:
        merge_blacklist(
            warehouse,
            {file_date: BLACKLIST_SNAPSHOTS[file_date] for file_date in dates},
        )
    assert to_row_multiset(
        warehouse.read(catalog.BLACKLIST).drop("closed_on")
    ) == Counter(
        [
            (
                "stays",
                day("01-29"),
                day("01-26"),
                make_timestamp("01-28"),
                make_timestamp("02-01"),
                False,
            ),
            (
                "returns",
                day("01-29"),
                day("01-27"),
                make_timestamp("01-27"),
                make_timestamp("01-30"),
                True,
            ),
            (
                "returns",
                day("01-31"),
                day("01-27"),
                make_timestamp("01-30"),
                make_timestamp("02-01"),
                False,
            ),
            (
                "returns",
                day("02-02"),
                day("02-01"),
                make_timestamp("02-02"),
                None,
                False,
            ),
        ]
    )
    audit_log_df = blacklist.audit_log(warehouse.read(catalog.BLACKLIST_EVENTS))
    relisted_df = audit_log_df.filter("passport_num = 'returns'")
    assert to_row_multiset(relisted_df.select("reason", "valid_from", "valid_to")) == {
        ("listed", make_timestamp("01-29"), make_timestamp("01-30")): 1,
        ("removed", make_timestamp("01-30"), make_timestamp("01-31")): 1,
        ("listed", make_timestamp("01-31"), make_timestamp("02-02")): 1,
        ("expired", make_timestamp("02-02"), make_timestamp("02-02")): 1,
        ("listed", make_timestamp("02-02"), make_timestamp("02-03")): 1,
        ("corrected", make_timestamp("02-03"), None): 1,
    }


def test_merges_are_idempotent(warehouse):
    for _ in range(2):
        merge_terminals(warehouse, {"02-01": [("T", None)], "02-02": []})
        merge_blacklist(warehouse, BLACKLIST_SNAPSHOTS)
        assert warehouse.state().version == 2


def test_blacklist_merge_prunes_partitions_from_earlier_months(warehouse, monkeypatch):
    merge_blacklist(warehouse, BLACKLIST_SNAPSHOTS)
    accessed_folders = []
    original_method = State.folders

    def record_folders(*args):
        accessed_folders.extend(folders := original_method(*args))
        return folders

    monkeypatch.setattr(State, "folders", record_folders)
    merge_blacklist(warehouse, {"02-04": [("returns", "1.2")]})
    assert accessed_folders
    assert not [folder for folder in accessed_folders if "=2024-01" in folder]
    assert values(warehouse.read(catalog.BLACKLIST, [None]), "listed_on") == [
        day("02-02")
    ]
