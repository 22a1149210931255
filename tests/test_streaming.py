"""Tests for streaming jobs: late-arriving data, failures and batch replays."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.files import (
    write_incoming_file,
    make_transaction_line,
    list_file_names,
    make_transactions_file,
)
from tests.support.frames import (
    RUN_TIME,
    make_timestamp,
    to_row_multiset,
    day,
    make_operation,
    table,
    values,
    write_tables,
)
from tests.support.shuffles import track_write_shuffles
from tillwatch.plans.loading import load_feeds
from tillwatch.plans.reporting import build_archive_rules
from tillwatch.schemas import INPUT_TABLES, TRANSACTION_FEED
from tillwatch.sources.tables import Tables
from tillwatch.storage import catalog
from tillwatch.streaming import alerts, ingest
from tillwatch.streaming.runner import StreamJob, start_stream


def apply_micro_batch(job, warehouse, batch_id, *operations):
    job.apply(
        warehouse, table(warehouse.spark, "card_transactions", operations), batch_id
    )


@pytest.mark.parametrize("fails", ["before the commit", "after the commit"])
def test_failed_batch_is_applied_exactly_once_after_restart(
    spark, warehouse, tmp_path, fails
):
    job = alerts.build_terminal_windows_job()
    input_path = str(tmp_path / "inbox")
    rejection = make_operation("1", "03-01 00:05", "REJECT")
    table(spark, "card_transactions", [rejection]).write.parquet(input_path)
    stream = spark.readStream.schema(INPUT_TABLES["card_transactions"]).parquet(
        input_path
    )

    def write_and_fail(change, batch_df):
        job.step(change, batch_df)
        raise ConnectionError("made-up failure")

    def apply_and_fail(batch_df, batch_id):
        batch_job = (
            StreamJob(job.name, write_and_fail) if fails == "before the commit" else job
        )
        batch_job.apply(warehouse, batch_df, batch_id)
        raise ConnectionError("made-up failure")

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        start_stream(stream, warehouse, job.name, apply_and_fail).awaitTermination()
    assert warehouse.state().has(alerts.TERMINAL_WINDOWS) == (
        fails == "after the commit"
    )
    job.start(stream, warehouse).awaitTermination()
    assert to_row_multiset(
        warehouse.read(alerts.TERMINAL_WINDOWS).select("window_start", "rejects")
    ) == {
        (make_timestamp("02-29 23:50"), 1): 1,
        (make_timestamp("03-01 00:00"), 1): 1,
    }


def test_landing_watcher_replays_batch_with_already_archived_files(
    warehouse, landing, monkeypatch
):
    def run_watcher():
        ingest.watch_landing(
            warehouse, landing, [TRANSACTION_FEED], RUN_TIME
        ).awaitTermination()

    def load_and_fail(*args):
        load_feeds(*args)
        raise ConnectionError("made-up failure")

    write_incoming_file(
        landing,
        "north/transactions_01032024.txt",
        make_transactions_file(make_transaction_line(1, "03-01 10:00")),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ingest, "load_feeds", load_and_fail)
        run_watcher()
    write_incoming_file(
        landing,
        "north/transactions_02032024.txt",
        make_transactions_file(make_transaction_line(2, "03-02 10:00")),
    )
    run_watcher()
    assert values(warehouse.read(catalog.FACTS), "trans_id") == ["1", "2"]
    assert not list_file_names(landing, "incoming")


def test_landing_watcher_loads_corrected_file_resent_to_same_path(warehouse, landing):
    relative_path = "north/transactions_01032024.txt"
    for content in (
        b"not;a;header\n",
        make_transactions_file(make_transaction_line(1, "03-01 10:00")),
    ):
        write_incoming_file(landing, relative_path, content)
        ingest.watch_landing(
            warehouse, landing, [TRANSACTION_FEED], RUN_TIME
        ).awaitTermination()
    assert values(warehouse.read(catalog.REJECTED_FILES), "reason") == ["bad_header"]
    assert values(warehouse.read(catalog.FACTS), "trans_id") == ["1"]


def test_late_operations_raise_and_retract_next_day_alert(warehouse):
    job = alerts.build_guessing_alerts_job()

    def apply_and_get_alert_ids(batch_id, *operations):
        apply_micro_batch(job, warehouse, batch_id, *operations)
        return values(warehouse.read(alerts.GUESSING_ALERTS), "trans_id")

    first_batch = [
        make_operation("a", "03-01 23:55", "REJECT", 3),
        make_operation("d", "03-02 00:05", amt=1),
    ]
    assert apply_and_get_alert_ids(0, *first_batch) == []
    assert apply_and_get_alert_ids(
        1, make_operation("b", "03-01 23:57", "REJECT", 2)
    ) == ["d"]
    assert apply_and_get_alert_ids(
        2, make_operation("x", "03-02 00:01", card="C2"), make_operation("y", None)
    ) == ["d"]
    assert apply_and_get_alert_ids(3, make_operation("c", "03-01 23:59", amt=5)) == []


def test_batch_is_deduplicated_in_one_shuffle(warehouse, monkeypatch):
    job = ingest.fact_deduplication()
    apply_micro_batch(job, warehouse, 0, make_operation("0", "03-01 10:00"))
    shuffled_rows = track_write_shuffles(monkeypatch)
    apply_micro_batch(
        job, warehouse, 1, *[make_operation(str(i), "03-01 10:00") for i in range(50)]
    )
    assert shuffled_rows[ingest.UNIQUE_FACTS.name] == 51
    assert values(warehouse.read(ingest.UNIQUE_FACTS), "trans_id") == sorted(
        map(str, range(50))
    )


def test_out_of_order_load_lowers_first_load_id(warehouse):
    job = ingest.fact_deduplication()
    for batch_id, load_id in enumerate([5, 7, 3]):
        duplicates = [
            make_operation(None, time, load_id=load_id)
            for time in (None, "03-01 10:00", None)
        ]
        apply_micro_batch(
            job,
            warehouse,
            batch_id,
            *duplicates,
            make_operation(str(batch_id), None, load_id=load_id)
        )
    apply_micro_batch(job, warehouse, 3)
    assert to_row_multiset(
        warehouse.read(ingest.UNIQUE_FACTS).select("trans_id", "first_load_id")
    ) == {
        (None, 3): 2,
        ("0", 5): 1,
        ("1", 7): 1,
        ("2", 3): 1,
    }


def test_live_mart_rebuilds_only_complete_days_in_batch(spark, warehouse, tmp_path):
    master = {
        "cards": [{"card_num": "C1", "account": "A1"}],
        "accounts": [{"account": "A1", "client": "K1", "valid_to": day("01-01")}],
        "bank_clients": [{"client_id": "K1"}],
    }
    rules = build_archive_rules(Tables(spark, write_tables(tmp_path, master)))
    job = alerts.build_live_mart_job(rules, {day("03-01"), day("03-02")}, RUN_TIME)
    apply_micro_batch(job, warehouse, 0, make_operation("1", "03-01 10:00"))
    original_folders = warehouse.state().folders(catalog.FRAUD_MART)
    apply_micro_batch(
        job,
        warehouse,
        1,
        make_operation("2", "03-02 10:00", "REJECT"),
        make_operation("3", "03-03 10:00"),
    )
    assert warehouse.state().folders(catalog.FRAUD_MART) == original_folders != []
    reported_days = values(warehouse.read(catalog.REPORT_RUNS), "report_period")
    assert reported_days == [day("03-01"), day("03-02")]


def test_live_mart_writes_batch_without_shuffle(
    spark, warehouse, tmp_path, monkeypatch
):
    job = alerts.build_live_mart_job(
        build_archive_rules(Tables(spark, write_tables(tmp_path, {}))), set(), RUN_TIME
    )
    shuffled_rows = track_write_shuffles(monkeypatch)
    apply_micro_batch(
        job, warehouse, 0, make_operation("1", "03-02 10:00"), make_operation("2", None)
    )
    assert shuffled_rows.get(catalog.FACTS.name) == 0
    assert values(warehouse.read(catalog.FACTS), "trans_day") == [day("03-02"), None]


def test_invalid_blacklist_entries_are_quarantined_once(spark, warehouse):
    entries = [("1.3.2024", "01"), ("1.3.2024", " "), ("never", "02")]
    rows = [
        {
            "row_id": row_id,
            "file_date": day("03-01"),
            "entry_date": entry_date,
            "passport": passport,
        }
        for row_id, (entry_date, passport) in enumerate(entries)
    ]
    for _ in range(2):
        ingest.blacklist_merge(RUN_TIME).apply(
            warehouse, table(spark, "blacklist_snapshots", rows), 0
        )
    rejected_df = warehouse.read(catalog.REJECTED_ROWS).select("reason", "raw_row")
    assert to_row_multiset(rejected_df) == {
        ("missing_key", "1.3.2024; "): 1,
        ("bad_date", "never;02"): 1,
    }
    assert values(warehouse.read(catalog.BLACKLIST), "passport_num") == ["01"]
