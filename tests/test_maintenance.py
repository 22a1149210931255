"""Test compaction, load rollbacks, blacklist backfills and late snapshot replay."""

from collections import Counter
from datetime import timedelta
from math import ceil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from tests.support.crowded_bank import generate_bank_tables
from tests.support.frames import (
    RUN_TIME,
    make_timestamp,
    to_row_multiset,
    day,
    make_operation,
    get_partitions_read,
    run_sql,
    table,
    values,
    write_tables,
)
from tillwatch.operators.blacklist import (
    build_view_calendars,
    find_listed_as_of,
    parse_entries,
)
from tillwatch.plans import compaction, ledger, migration, repairs, reporting
from tillwatch.queries import history, history_sql, maintenance
from tillwatch.sources.tables import Tables
from tillwatch.storage import catalog
from tillwatch.storage.warehouse import Table

DAILY_TABLE = Table("daily", "text string, day date", kept_by="day")


@pytest.fixture
def small_files(spark, warehouse):
    df = spark.range(9000).selectExpr("md5(string(id DIV 2)) AS text")
    with warehouse.change() as txn:
        txn.replace(
            DAILY_TABLE, df.withColumn("day", lit(None)).repartition(9), presorted=True
        )
        txn.append(DAILY_TABLE, df.limit(5).withColumn("day", lit(day("03-01"))))
    return txn


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    warehouse, small_files
):
    target_bytes = ceil(sum(small_files.file_sizes(DAILY_TABLE, None)) / 3)
    assert compaction.compact_days(warehouse, DAILY_TABLE, target_bytes) == [None]
    assert len(warehouse.state().file_sizes(DAILY_TABLE, None)) == 3
    assert to_row_multiset(warehouse.read(DAILY_TABLE)) == to_row_multiset(
        small_files.read(DAILY_TABLE)
    )
    assert compaction.compact_days(warehouse, DAILY_TABLE, target_bytes) == []


def test_compaction_is_not_committed_on_checksum_mismatch(
    warehouse, small_files, monkeypatch
):
    monkeypatch.setattr(compaction, "checksums", lambda df, _: set(df.inputFiles()))
    with pytest.raises(RuntimeError, match="differ"):
        compaction.compact_days(warehouse, DAILY_TABLE)
    assert warehouse.state().folders(DAILY_TABLE) == small_files.folders(DAILY_TABLE)


def test_compaction_preserves_fact_totals(spark, data_folder):
    folder = str(data_folder / "sf0.001")
    daily_stats_df = maintenance.fact_compaction(spark, folder)
    expected_sql = """
        SELECT trans_date::DATE, count(*), count(DISTINCT load_id),
            count(DISTINCT [process_dt::DATE]), sum(amt)
        FROM card_transactions LEFT JOIN load_registry USING (load_id) GROUP BY ALL"""
    assert to_row_multiset(
        daily_stats_df.select(daily_stats_df.columns[:5])
    ) == to_row_multiset(run_sql(expected_sql, folder))
    assert daily_stats_df.filter(
        "files_before < load_dates OR files_after != 1"
    ).isEmpty()


@pytest.fixture
def archive(spark, tmp_path):
    """Build tables for one client active March 1-4; late blacklists list them on March 2 and delist on March 4."""
    load_times = {1: "03-01 06:00", 2: "03-09 06:00", 3: "03-09 07:00"}
    snapshots = [
        (1, "03-03", "3.3", "0001"),
        (3, "03-02", "2.3", "0001"),
        (3, "03-04", "1.3", "9999"),
    ]
    source_tables = {
        "card_transactions": [
            *[make_operation(f"{n}", f"03-0{n} 10:00") for n in (1, 2, 3, 4)],
            *[
                make_operation("again", timestamp, "PENDING", load_id=2)
                for timestamp in ("03-03 11:00", None)
            ],
        ],
        "load_registry": [
            {
                "load_id": load_id,
                "category_type": "transactions",
                "process_dt": make_timestamp(timestamp),
            }
            for load_id, timestamp in load_times.items()
        ],
        "blacklist_snapshots": [
            {"row_id": 1, "load_id": load_id, "file_date": day(file_date)}
            | {"entry_date": f"{entry_date}.2024", "passport": passport}
            for load_id, file_date, entry_date, passport in snapshots
        ],
        "report_runs": [
            {
                "report_period": day(f"03-0{n}"),
                "process_dt": make_timestamp(f"03-0{n + 1}"),
            }
            for n in range(1, 5)
        ],
        "cards": [{"card_num": "C1", "account": "A1"}],
        "accounts": [{"account": "A1", "client": "K1"}],
        "bank_clients": [{"client_id": "K1", "passport_num": "00 01"}],
    }
    return Tables(spark, write_tables(tmp_path, source_tables))


def test_rollback_is_idempotent_and_leaves_other_partitions_unchanged(
    spark, warehouse, archive
):
    migration.import_registry(warehouse, archive["load_registry"])
    migration.import_facts(warehouse, archive["card_transactions"])
    unaffected_folders = warehouse.state().folders(catalog.FACTS, [day("03-01")])
    rollback_args = (
        warehouse,
        spark.range(2, 3).toDF("load_id"),
        reporting.ArchiveSource(archive),
        RUN_TIME,
    )
    assert repairs.roll_back_loads(*rollback_args) == [day("03-03"), None]
    assert (
        warehouse.state().folders(catalog.FACTS, [day("03-01")]) == unaffected_folders
    )
    assert values(warehouse.read(catalog.FACTS), "load_id") == [1] * 4
    assert values(warehouse.read(catalog.LOAD_REGISTRY), "load_id") == [1, 3]
    assert values(warehouse.read(catalog.ROLLED_BACK_LOADS), "load_id") == [2]
    assert values(warehouse.read(catalog.REPORT_RUNS), "report_period") == [
        day("03-03")
    ]
    assert repairs.roll_back_loads(*rollback_args) == []
    assert warehouse.state().version == 3


def test_rollback_prunes_partitions_using_load_index_even_after_reload(
    spark, warehouse, archive, opened
):
    def roll_back_and_verify():
        opened.clear()
        affected_days = repairs.roll_back_loads(
            warehouse, load_df, reporting.WarehouseSource(), RUN_TIME
        )
        assert len(get_partitions_read(opened, catalog.FACTS)) == len(affected_days)
        counts_df = (
            warehouse.read(catalog.FACTS).groupBy("load_id", "trans_day").count()
        )
        assert to_row_multiset(
            ledger.read_load_index(warehouse.state())
        ) == to_row_multiset(counts_df)
        return affected_days

    load_df = (
        archive["load_registry"].filter("load_id = 2").withColumn("row_count", lit(1))
    )
    migration.import_registry(warehouse, archive["load_registry"])
    migration.import_facts(warehouse, archive["card_transactions"])
    assert roll_back_and_verify() == [day("03-03"), None]

    resent_df = table(
        spark, "card_transactions", [make_operation("resent", "03-01 12:00", load_id=2)]
    )
    with warehouse.change() as txn:
        ledger.append_facts(txn, resent_df)
        ledger.register(txn, load_df)
    assert roll_back_and_verify() == [day("03-01")]


def test_large_daily_load_is_written_by_multiple_tasks(tight_spark, tmp_path):
    facts = [make_operation(f"{n}", "03-01 10:00") for n in range(60)]
    folder = write_tables(tmp_path, {"card_transactions": facts})
    (stats,) = maintenance.fact_compaction(tight_spark, folder).collect()
    assert (stats.load_dates, stats.files_before, stats.files_after) == (1, 5, 1)


def test_each_daily_cutoff_calendar_is_limited_to_about_one_month():
    days = [day("01-01") + timedelta(n) for n in range(730)]
    calendar = build_view_calendars(
        [(n, date, date) for n, date in enumerate(days)], [[date] for date in days]
    )
    assert max(Counter(row[0] for row in calendar).values()) == 32


def test_as_of_blacklist_uses_only_rows_known_at_each_cutoff(spark, empty_folder):
    snapshots = generate_bank_tables(seed=3)["blacklist_snapshots"]
    expected = Counter()
    last_load_by_date = {
        "01-24": 44,
        "01-31": 20,
        "02-01": 30,
        "02-03": 44,
        "02-09": 38,
        "03-01": 41,
    }
    for date, last_load_id in last_load_by_date.items():
        blacklisted_sql = f"""
            SELECT DISTINCT passport_num, DATE '{day(date)}' AS day
            FROM ({history_sql.BLACKLIST_INTERVALS})
            WHERE effective_from <= day AND coalesce(day < effective_to, true)
                AND date_trunc('month', received_dt) = date_trunc('month', day)"""
        known_rows = [row for row in snapshots if row["load_id"] <= last_load_id]
        expected += to_row_multiset(
            run_sql(blacklisted_sql, empty_folder, blacklist_snapshots=known_rows)
        )
    entries_df = parse_entries(
        table(spark, "blacklist_snapshots", snapshots)
    ).withColumn("known_at", expr("make_timestamp_ntz(2024, 4, 1, 0, int(load_id), 0)"))
    cutoffs = {
        day(date): make_timestamp(f"04-01 00:{last_load_id}")
        for date, last_load_id in last_load_by_date.items()
    }
    assert (
        to_row_multiset(
            find_listed_as_of(entries_df, entries_df.select("passport_num"), cutoffs)
        )
        == expected
    )
    assert len(expected) > 5


def test_blacklist_backfill_adds_and_withdraws_findings_idempotently(
    warehouse, archive
):
    repairs.restore_published_mart(warehouse, archive, RUN_TIME)
    unaffected_folders = warehouse.state().folders(catalog.FRAUD_MART, [day("03-03")])
    corrections_df = repairs.backfill_blacklist(
        warehouse, archive, make_timestamp("03-10")
    )
    assert to_row_multiset(corrections_df.select("report_period", "status")) == {
        (day("03-02"), "added"): 1,
        (day("03-04"), "withdrawn"): 1,
    }
    assert warehouse.state().days(catalog.FRAUD_MART) == [day("03-02"), day("03-03")]
    assert (
        warehouse.state().folders(catalog.FRAUD_MART, [day("03-03")])
        == unaffected_folders
    )
    assert repairs.backfill_blacklist(
        warehouse, archive, make_timestamp("03-11")
    ).isEmpty()
    assert warehouse.state().version == 2


def test_late_snapshot_replay_records_days_to_rebuild(spark, data_folder, warehouse):
    history.late_snapshot_replay(spark, str(data_folder / "sf0.001"), warehouse)
    assert reporting.get_changed_days(warehouse.state())
