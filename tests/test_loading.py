"""Test loader behavior across runs: idempotency, recovery from partial failures and file archiving."""

from io import BytesIO
from zipfile import ZIP_LZMA, ZipFile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.support.files import (
    make_blacklist_file,
    write_incoming_file,
    make_transaction_line,
    to_local_path,
    list_file_names,
    make_raw_workbook,
    make_terminals_file,
    make_transactions_file,
)
from tests.support.frames import (
    RUN_TIME,
    to_row_multiset,
    day,
    make_operation,
    get_partitions_read,
    table,
    values,
)
from tillwatch.frames import create_literal_df
from tillwatch.operators.registry import build_registry_rows
from tillwatch.plans import loading, migration, staging
from tillwatch.plans.daily import run_daily
from tillwatch.schemas import TRANSACTION_FEED
from tillwatch.sources.landing import Landing
from tillwatch.sources.workbook import read_sheet_rows
from tillwatch.storage import catalog
from tillwatch.storage.scratch import materialize
from tillwatch.storage.warehouse import Warehouse

FILE_NAME = "transactions_01032024.txt"
FILE_CONTENT = make_transactions_file(
    make_transaction_line(1, "03-01 10:00"),
    make_transaction_line(2, "02-20 10:00"),
    make_transaction_line(3, "13-01 10:00"),
)


def load_transaction_feed(warehouse, landing):
    return loading.load_feeds(warehouse, landing, RUN_TIME, [TRANSACTION_FEED]).files


def fail(*_):
    raise ConnectionError("made-up failure")


def test_loading_empty_folder_is_a_noop(warehouse, landing):
    assert not loading.load_feeds(warehouse, landing, RUN_TIME).files
    assert warehouse.state().version == 0


def test_duplicate_file_name_is_archived_with_suffix_and_not_loaded(warehouse, landing):
    write_incoming_file(landing, FILE_NAME, FILE_CONTENT, modified=1_709_000_000)
    write_incoming_file(landing, "notes.log", b"")
    write_incoming_file(landing, f"_uploading/{FILE_NAME}", FILE_CONTENT[:20])
    assert load_transaction_feed(warehouse, landing) == {"accepted": 1, "ignored": 1}
    assert warehouse.state().days(catalog.FACTS) == [day("02-20"), day("03-01")]

    write_incoming_file(
        landing,
        FILE_NAME,
        make_transactions_file(make_transaction_line(4, "03-01 11:00")),
        modified=1_709_000_000,
    )
    assert load_transaction_feed(warehouse, landing) == {"duplicate": 1, "ignored": 1}
    assert warehouse.state().version == 1
    assert list_file_names(landing, "archive") == [FILE_NAME, f"{FILE_NAME}.1"]
    assert list_file_names(landing, "incoming") == ["notes.log", FILE_NAME]


def test_failure_before_registration_commits_nothing_and_retry_loads_once(
    warehouse, landing, monkeypatch
):
    write_incoming_file(landing, f"north/{FILE_NAME}", FILE_CONTENT)
    write_incoming_file(
        landing, "north/terminals_01032024.xlsx", make_terminals_file(T1="Яр")
    )
    write_incoming_file(
        landing,
        "north/passport_blacklist_01032024.xlsx",
        make_blacklist_file(("1.3.2024", "01")),
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(loading, "register_files", fail)
        loading.load_feeds(warehouse, landing, RUN_TIME)
    assert warehouse.unused_folders()
    assert warehouse.state().version == 0
    assert len(list_file_names(landing, "incoming")) == 3

    summary = loading.load_feeds(warehouse, landing, RUN_TIME)
    assert summary.terminal_changes == {day("03-01"): {"INS": 1, "UP": 0, "DEL": 0}}
    assert values(warehouse.read(catalog.FACTS), "trans_id") == ["1", "2"]
    assert values(warehouse.read(catalog.LOAD_REGISTRY), "row_count") == [1, 1, 2]
    for target_table in (
        catalog.REJECTED_ROWS,
        catalog.TERMINALS,
        catalog.BLACKLIST_EVENTS,
    ):
        assert warehouse.read(target_table).count() == 1
    assert not list_file_names(landing, "incoming")


def test_retry_after_failure_before_archiving_creates_no_duplicates(
    warehouse, landing, monkeypatch
):
    write_incoming_file(landing, f"north/{FILE_NAME}", FILE_CONTENT)
    write_incoming_file(landing, f"south/{FILE_NAME}", b"")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Landing, "put_away", fail)
        load_transaction_feed(warehouse, landing)
    assert load_transaction_feed(warehouse, landing) == {
        "duplicate": 1,
        "unreadable": 1,
    }
    assert warehouse.read(catalog.FACTS).count() == 2
    assert values(warehouse.read(catalog.REJECTED_FILES), "branch") == ["south"]
    assert (
        list_file_names(landing, "archive")
        == list_file_names(landing, "damaged")
        == [FILE_NAME]
    )


def test_receiving_and_archiving_files_are_idempotent(spark, landing):
    file_metadata = {
        "file_id": 7,
        "branch": "north",
        "file_name": FILE_NAME,
        "arrived_at": RUN_TIME,
    }
    files_df = table(
        spark, "landing_files", [file_metadata | {"file_bytes": FILE_CONTENT}]
    )
    listing_df = materialize(
        landing.receive(files_df).receive(files_df).files(), "listing"
    )
    for _ in range(2):
        landing.put_away(listing_df, lit("archive"))
    inventory_df = landing.inventory().select(*file_metadata, "size", "area")
    assert to_row_multiset(inventory_df) == {
        (*file_metadata.values(), len(FILE_CONTENT), "archive"): 1
    }


def test_file_read_in_multiple_splits_preserves_header_and_all_lines(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    landing = Landing(session, str(tmp_path / "in box+1"))
    lines = [
        make_transaction_line(f"{number:03d}", "03-01 10:00") for number in range(500)
    ]
    write_incoming_file(landing, f"north/{FILE_NAME}", make_transactions_file(*lines))
    # The same file with an invalid UTF-8 byte injected into its last split.
    write_incoming_file(
        landing, f"south/{FILE_NAME}", make_transactions_file(*lines) + b"\xd0"
    )
    warehouse = Warehouse.temporary(session)
    assert load_transaction_feed(warehouse, landing) == {"accepted": 1, "unreadable": 1}
    assert values(warehouse.read(catalog.FACTS), "trans_id") == [
        line[:3] for line in lines
    ]


def test_staging_and_quarantine_are_idempotent(warehouse, landing):
    def stage_and_quarantine_twice(branch):
        write_incoming_file(landing, f"{branch}/{FILE_NAME}", FILE_CONTENT)
        registry_df = warehouse.read(catalog.LOAD_REGISTRY)
        branch_filter = col("branch") == branch
        batch = loading.read_landing(
            landing, registry_df, [TRANSACTION_FEED], branch_filter
        )
        for _ in range(2):
            staging.stage_files(warehouse, batch)
            with warehouse.change() as txn:
                loading.quarantine_rows(txn, batch, [TRANSACTION_FEED], RUN_TIME)

    stage_and_quarantine_twice("north")
    stage_and_quarantine_twice("south")
    staged_df = warehouse.read(catalog.STAGING[TRANSACTION_FEED])
    assert to_row_multiset(staged_df.select("branch", "amount")) == {
        ("north", "10,50"): 3,
        ("south", "10,50"): 3,
    }
    assert values(warehouse.read(catalog.REJECTED_ROWS), "branch") == ["north", "south"]


def test_files_excluded_by_filter_are_not_read(warehouse, landing):
    selected_branch = "a [b]{c}*?"
    for branch in (selected_branch, "later"):
        write_incoming_file(landing, f"{branch}/{FILE_NAME}", FILE_CONTENT)
        write_incoming_file(
            landing, f"{branch}/terminals_01032024.xlsx", make_terminals_file(T1=branch)
        )
    registry_df = warehouse.read(catalog.LOAD_REGISTRY)
    batch = loading.read_landing(
        landing, registry_df, only=col("branch") == selected_branch
    )
    assert to_row_multiset(batch.files.select("branch", "status")) == {
        (selected_branch, "accepted"): 2
    }
    assert len(batch.contents.lines.inputFiles()) == 1
    assert values(batch.contents.sheets, col("fields")[2]) == [
        selected_branch,
        "terminal_city",
    ]


def test_splitting_backlog_across_commits_preserves_file_statuses(warehouse, landing):
    file_versions = [
        b"not;a;header\n",
        FILE_CONTENT,
        make_transactions_file(make_transaction_line(4, "03-01 11:00")),
    ]
    for index, content in enumerate(file_versions):
        write_incoming_file(
            landing, f"north/20240302T0{index}0000_{9 - index}@{FILE_NAME}", content
        )
    summary = loading.load_feeds(warehouse, landing, RUN_TIME, files_per_commit=2)
    assert summary.files == {"bad_header": 1, "accepted": 1, "duplicate": 1}
    assert values(warehouse.read(catalog.FACTS), "trans_id") == ["1", "2"]
    assert not list_file_names(landing, "incoming")


def test_daily_run_prunes_unrelated_registry_and_quarantine_partitions(
    spark, warehouse, landing, opened
):
    misdated_load = {
        "load_id": 1,
        "branch": "south",
        "file_name": FILE_NAME,
        "file_create_dt": day("01-05"),
    }
    migration.import_registry(warehouse, table(spark, "load_registry", [misdated_load]))
    for name in ("transactions_31012024.txt", FILE_NAME):
        for branch, content in (
            ("north", FILE_CONTENT),
            ("south", FILE_CONTENT),
            ("west", b""),
        ):
            write_incoming_file(landing, f"{branch}/{name}", content)
        opened.clear()
        summary, _ = run_daily(spark, landing.path, warehouse.path, RUN_TIME)
    assert summary.files == {"accepted": 1, "duplicate": 1, "unreadable": 1}
    for audit_table in (
        catalog.LOAD_REGISTRY,
        catalog.REJECTED_FILES,
        catalog.REJECTED_ROWS,
    ):
        assert any(
            "=2024-01" in folder for folder in warehouse.state().folders(audit_table)
        )
        assert not any(
            partition.startswith("2024-01")
            for partition in get_partitions_read(opened, audit_table)
        )


@pytest.fixture
def staged(spark):
    rows = [
        {
            "row_id": row_id,
            "branch": "north",
            "file_date": day("03-02"),
            "transaction_date": timestamp,
        }
        for row_id, timestamp in enumerate(["2024-03-01 10:00:00", "soon"])
    ]
    return table(spark, "staged_transactions", rows)


def test_append_staged_is_idempotent_and_does_not_rewrite_existing_files(
    spark, warehouse, staged
):
    existing_df = table(
        spark, "card_transactions", [make_operation("old", "03-01 09:00")]
    )
    migration.import_facts(warehouse, existing_df)
    old_folders = warehouse.state().folders(catalog.FACTS)
    for _ in range(2):
        staging.append_staged(warehouse, staged, RUN_TIME)
    assert warehouse.state().folders(catalog.FACTS)[:1] == old_folders
    assert values(warehouse.read(catalog.FACTS), "trans_id") == ["old", None]
    assert values(warehouse.read(catalog.REJECTED_ROWS), "raw_row") == [";soon;;;;;"]
    registered_files = values(warehouse.read(catalog.LOAD_REGISTRY), "file_name")
    assert registered_files == ["transactions_02032024.txt"]


def test_strict_mode_fails_before_anything_is_loaded(warehouse, staged):
    with pytest.raises(staging.ConstraintError, match="bad_date"):
        staging.append_staged(warehouse, staged, RUN_TIME, strict=True)
    assert not warehouse.state().has(catalog.FACTS)
    assert values(warehouse.read(catalog.VIOLATIONS), "row_id") == [1]


def test_registry_rejects_unknown_category(spark):
    files_df = create_literal_df(
        spark,
        [(1, "north", "rates.txt", "rates", day("03-01"), 0)],
        "load_id int, branch string, file_name string, category_type string, file_date date, "
        "row_count int",
    )
    with pytest.raises(PySparkException, match="not a feed category: rates"):
        build_registry_rows(files_df, RUN_TIME).collect()


def test_reads_all_xlsx_cell_representations(spark):
    shared_strings_xml = "<si><t> a </t></si><si><r><t>b</t></r><r><t>c</t></r><rPh><t>hint</t></rPh></si>"
    rows_xml = (
        '<row><c t="s"><v>1</v></c><c t="s"><v>0</v></c><c t="str"><f>A1</f><v>d</v></c></row>'
        '<row r="3"><c r="A3"/></row>'
        '<row><c r="B4" t="n"><v>45352.50</v></c>'
        '<c t="inlineStr"><is><r><t>e</t></r></is></c></row>'
    )
    content = make_raw_workbook(rows_xml, shared_strings_xml)
    files_df = create_literal_df(
        spark, [("f", content)], "location string, content binary"
    )
    assert to_row_multiset(read_sheet_rows(files_df)) == {
        ("f", 1, ("bc", " a ", "d"), (False, False, False)): 1,
        ("f", 4, ("", "45352.50", "e"), (False, True, False)): 1,
    }


def test_corrupt_compressed_workbook_does_not_block_load_or_leave_folders(
    spark, warehouse, landing
):
    # Build a synthetic workbook and deliberately corrupt its compression settings.
    with ZipFile(buffer := BytesIO(), "w", ZIP_LZMA) as zip_file:
        zip_file.writestr("_rels/.rels", "<Relationships/>" * 50)
    corrupt_workbook = buffer.getvalue()[:45] + b"\xff" * 12 + buffer.getvalue()[57:]
    files = [
        {
            "file_id": n,
            "branch": "a",
            "file_name": name,
            "arrived_at": RUN_TIME,
            "file_bytes": content,
        }
        for n, (name, content) in enumerate(
            [("terminals_01032024.xlsx", corrupt_workbook), (FILE_NAME, FILE_CONTENT)]
        )
    ]
    loading.load_feeds(
        warehouse, landing.receive(table(spark, "landing_files", files)), RUN_TIME
    )
    assert list_file_names(landing, "damaged") == ["terminals_01032024.xlsx"]
    assert warehouse.read(catalog.FACTS).count() == 2
    assert [path.name for path in to_local_path(landing.incoming).rglob("*")] == ["a"]
