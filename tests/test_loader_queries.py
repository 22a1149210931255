"""Test the landing file queries against the plain-Python reference loader."""

from collections import Counter
from datetime import timedelta
from hashlib import sha256

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import plain_loader
from tests.support.files import (
    HEADER,
    make_blacklist_file,
    make_transaction_line,
    make_raw_workbook,
    make_terminals_file,
    make_transactions_file,
    make_workbook,
)
from tests.support.frames import (
    RUN_TIME,
    make_timestamp,
    to_row_multiset,
    day,
    run_sql,
    write_tables,
)
from tests.support.plain_loader import COLUMNS_BY_CATEGORY, get_accepted_files
from tillwatch.queries import fraud_sql, history_sql
from tillwatch.queries.index import available_queries

REJECTED_STATUSES = ("bad_name", "unreadable", "bad_header")

# Synthetic input files, deliberately malformed in every way the loaders must handle.
EDGE_CASE_FILES = [
    (
        "a",
        "transactions_01032024.txt",
        make_transactions_file(make_transaction_line(1, "03-01 09:00")) + b"\xff\n",
    ),
    (
        "a",
        "transactions_01032024.txt",
        b"\xef\xbb\xbf"
        + make_transactions_file(
            make_transaction_line("001", "03-01 10:00"),
            make_transaction_line("001", "03-01 10:00") + "\r",
            make_transaction_line("002", "03-01 10:30", "T2"),
            make_transaction_line("003", "03-10 02:30"),
            make_transaction_line("004", "03-01 11:00") + ";",
            make_transaction_line("005", "02-30 11:00"),
            "",
            "\r",
            "  ",
            HEADER,
            HEADER,
            ";2024-02-20 08:00:00",
            '"lone\rreturn";2024-02-20 08:00:00',
            '"0;6";"2024-03-01 12:00:00";"";" C1 ";"a ""b"";c";say "hi";"x"y',
            '007;2024-03-01 13:00:00;1,5;C1;"cut; ""short',
        ),
    ),
    (
        "a",
        "transactions_01032024.txt",
        make_transactions_file(make_transaction_line(9, "03-01 09:00")),
    ),
    (
        "a",
        "transactions01032024.txt",
        make_transactions_file(make_transaction_line(10, "03-01 23:59"))[:-1],
    ),
    (
        "a",
        "transactions_25022024.txt",
        make_transactions_file(make_transaction_line(11, "02-25 09:00")),
    ),
    (
        "_b/ +%41",
        "transactions_02032024.txt",
        make_transactions_file(make_transaction_line(12, "03-02 09:00")),
    ),
    ("", "transactions_02032024.txt", make_transactions_file()),
    (
        "Юг",
        "transactions_02032024.txt",
        make_transactions_file(
            "T2;SUCCESS;PAYMENT;C1;1.005;2024-03-02 09:10:00;13",
            header=";".join(reversed(HEADER.split(";"))) + "\r",
        ),
    ),
    ("c", "transactions_01032024.txt", b""),
    ("c", "transactions_02032024.txt", b"\xef\xbb\xbf"),
    ("c", "transactions_03032024.txt", b"\n" + make_transactions_file()),
    (
        "c",
        "transactions_04032024.txt",
        make_transactions_file(header=f"{HEADER} ;amount;;"),
    ),
    ("c", "transactions_05032024.txt", HEADER.encode("utf-16")),
    ("a", "terminals_03032024.xlsx", make_terminals_file(T1="Яр", T3="Яр")),
    ("a", "terminals_02032024.xlsx", make_terminals_file()),
    ("a", "terminals_01032024.xlsx", make_terminals_file(T1="Яр", T2="Бор")),
    (
        "b",
        "terminals_01032024.xlsx",
        make_workbook(
            ("terminal_city", "terminal_id", "terminal_address", "terminal_type", ""),
            ("elsewhere", "T1", "street", "ATM"),
            (None, None, None, None, "a note beside the table"),
            ("Яр", None, "a;b"),
            (" Яр\n", 17, None, "POS", "ignored"),
            ("second", 17),
        ),
    ),
    ("c", "terminals_01032024.xlsx", make_terminals_file(T1="Яр")[:-40]),
    ("c", "terminals_02032024.xlsx", make_workbook()),
    (
        "c",
        "terminals_03032024.xlsx",
        make_workbook(("terminal_id", None, "Terminal_type")),
    ),
    ("c", "terminals_04032024.xlsx", make_raw_workbook("<row>")),
    (
        "a",
        "passport_blacklist_29022024.xlsx",
        make_blacklist_file(("28.2.2024", "0000 000001")),
    ),
    (
        "a",
        "passport_blacklist_01032024.xlsx",
        make_blacklist_file(
            (45352.75, "0000 000001"),
            ("45352", "0000 000002"),
            (1e300, "0000 000003"),
            ("29.02.2024", "0000 000004"),
            ("1.3.2024", "  "),
            ("01.03.2024", 5),
        ),
    ),
    ("a", "passport_blacklist_02032024.xlsx", make_blacklist_file()),
    ("a", "passport_blacklist_01032024.txt", b"date;passport\n"),
    ("a", "terminals_31022024.xlsx", make_terminals_file()),
    ("a", "_Terminals: copy (1)*.xlsx", make_terminals_file()),
    ("a", ".hidden.txt", b""),
    ("a", "опись " * 20 + "100%.txt", b"hello"),
    ("a", "notes.TXT", b"hello"),
]


@pytest.fixture(scope="module")
def folders(spark, data_folder, tmp_path_factory):
    landing_files = [
        {
            "file_id": file_id,
            "branch": branch,
            "file_name": name,
            "arrived_at": make_timestamp("03-04 02:00")
            + timedelta(seconds=file_id // 2 * 90.25),
            "file_bytes": content,
        }
        for file_id, (branch, name, content) in enumerate(EDGE_CASE_FILES, 1)
    ]
    previous_load = {
        "load_id": 1,
        "branch": "a",
        "file_name": "transactions_25022024.txt",
        "category_type": "transactions",
        "file_create_dt": day("02-25"),
        "process_dt": make_timestamp("02-26 06:30"),
    }
    edge_case_tables = {
        "landing_files": landing_files,
        "load_registry": [previous_load],
        "cards": [{"card_num": "C1", "account": "A1"}],
        "accounts": [{"account": "A1", "client": "K1"}],
        "bank_clients": [{"client_id": "K1", "passport_num": "0000 000001"}],
    }
    return {
        "sample": str(data_folder / "sf0.01"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), edge_case_tables),
    }


def get_header_errors(file):
    expected = set(COLUMNS_BY_CATEGORY[file.category])
    actual = set(file.header)
    duplicates = {name for name in actual if file.header.count(name) > 1}
    return [
        tuple(sorted(names))
        for names in (expected - actual, actual - expected, duplicates)
    ]


def get_staged_records(files, category=None):
    return [
        (
            file,
            record.sheet_row,
            tuple(record.cells[name] for name in COLUMNS_BY_CATEGORY[file.category]),
        )
        for file in get_accepted_files(files, category)
        for record in file.records
        if record.cells
    ]


def make_registry_row(file):
    loaded_records = [
        r for r in file.records if file.category != "transactions" or not r.reason
    ]
    return (
        file.branch,
        file.file_name,
        file.category,
        file.file_date,
        len(loaded_records),
        RUN_TIME,
    )


def expected_area_after_transaction_load(file):
    if file.status == "ignored" or file.category not in (None, "transactions"):
        return "incoming"
    return "damaged" if file.status in REJECTED_STATUSES else "archive"


def loaded_facts(files):
    return [tuple(fact.values()) for fact in plain_loader.build_fact_rows(files)]


EXPECTED_ROWS = {
    "load_transactions": loaded_facts,
    "stream_file_ingest": loaded_facts,
    "resume_loads": lambda files: [
        make_registry_row(file) for file in get_accepted_files(files)
    ],
    "file_triage": lambda files: [
        (f.file_id, f.branch, f.file_name, f.category, f.file_date, f.status)
        for f in files
    ],
    "header_drift": lambda files: [
        (f.file_id, f.branch, f.category, *get_header_errors(f))
        for f in files
        if f.status == "bad_header"
    ],
    "schema_gate": lambda files: [
        (f.file_id, f.category, tuple(f.header), f.status != "bad_header")
        for f in files
        if f.status in ("bad_header", "duplicate", "accepted")
    ],
    "quarantine": lambda files: [
        (f.file_id, f.branch, f.file_name, f.status)
        + tuple(get_header_errors(f) if f.status == "bad_header" else [None] * 3)
        + (RUN_TIME,)
        for f in files
        if f.status in REJECTED_STATUSES
    ],
    "row_quarantine": lambda files: [
        (f.file_id, f.category, record.reason, record.raw)
        for f in get_accepted_files(files)
        for record in f.records
        if record.reason
    ],
    "staging_load": lambda files: [
        (f.file_id, f.category, f.file_date, row, cells)
        for f, row, cells in get_staged_records(files)
    ],
    "csv_feed_scan": lambda files: [
        (f.file_id, *cells) for f, _, cells in get_staged_records(files, "transactions")
    ],
    "xlsx_feed_scan": lambda files: [
        (
            f.file_id,
            row,
            *((*cells, None, None) if len(cells) == 4 else (None,) * 4 + cells),
        )
        for f, row, cells in get_staged_records(files)
        if row
    ],
    "consume_once": lambda files: [
        (f.file_id, f.branch, f.file_name, expected_area_after_transaction_load(f))
        for f in files
    ],
}

SQL_OVER_DECODED_FILES = {
    "load_terminals": history_sql.TERMINAL_HISTORY,
    "load_blacklist": history_sql.BLACKLIST_INTERVALS,
    "daily_run": fraud_sql.PENDING_FINDINGS,
}


@pytest.mark.parametrize("files", ["sample", "awkward"])
@pytest.mark.parametrize("name", [*SQL_OVER_DECODED_FILES, *EXPECTED_ROWS])
def test_query_matches_reference_loader(
    side_by_side, request, spark, folders, name, files
):
    actual = side_by_side(
        request.node,
        lambda name, files: to_row_multiset(
            available_queries()[name](spark, folders[files])
        ),
    )
    decoded_files = plain_loader.read_files(folders[files])
    if name in EXPECTED_ROWS:
        expected = Counter(EXPECTED_ROWS[name](decoded_files))
    else:
        stored_tables = plain_loader.build_stored_tables(decoded_files)
        expected = to_row_multiset(
            run_sql(SQL_OVER_DECODED_FILES[name], folders[files], **stored_tables)
        )
    assert expected
    assert actual == expected


@pytest.mark.parametrize("name", [*SQL_OVER_DECODED_FILES, *EXPECTED_ROWS])
def test_query_returns_no_rows_without_input_files(
    side_by_side, request, spark, empty_folder, name
):
    queries = available_queries()
    assert side_by_side(
        request.node, lambda name: queries[name](spark, empty_folder).isEmpty()
    )


def test_registry_keeps_earlier_loads_and_adds_one_row_per_file(spark, folders):
    rows = to_row_multiset(
        available_queries()["load_registry"](spark, folders["awkward"])
    )
    new_rows = [
        make_registry_row(file)
        for file in get_accepted_files(plain_loader.read_files(folders["awkward"]))
    ]
    assert Counter(row[1:] for row in rows.elements() if row[0] != 1) == Counter(
        (*row[:4], RUN_TIME, row[4]) for row in new_rows
    )
    assert len({row[0] for row in rows}) == len(new_rows) + 1


def expected_object_after_ingest(file, content):
    bucket = "terminals"
    extension = ".xlsx"
    name = file.file_name
    if name.startswith("transactions"):
        bucket, extension = "transaction", ".txt"
    elif name.startswith("passport_blacklist"):
        bucket = "passport-blacklist"
    if name.endswith(extension) and file.status in REJECTED_STATUSES:
        bucket = "damaged"
    elif name.endswith(extension):
        bucket = f"{bucket}-archive"
        name = f"{name}.archive"
    row_count = make_registry_row(file)[4] if file.status == "accepted" else None
    return file.file_id, bucket, name, sha256(content).hexdigest(), row_count


@pytest.mark.parametrize("files", ["sample", "awkward", "no"])
def test_objects_are_routed_to_expected_buckets_with_content_unchanged(
    side_by_side, request, spark, folders, empty_folder, files
):
    folders, query = (
        folders | {"no": empty_folder},
        available_queries()["bucket_intake"],
    )
    actual = side_by_side(
        request.node, lambda files: to_row_multiset(query(spark, folders[files]))
    )
    landing_files = pq.read_table(f"{folders[files]}/landing_files.parquet").to_pylist()
    content_by_file_id = {file["file_id"]: file["file_bytes"] for file in landing_files}
    decoded_files = plain_loader.read_files(folders[files])
    assert actual == Counter(
        expected_object_after_ingest(file, content_by_file_id[file.file_id])
        for file in decoded_files
    )


def test_incremental_daily_runs_match_daily_full_rebuilds(spark, data_folder, tmp_path):
    folder = data_folder / "sf0.001"
    landing_files = pq.read_table(folder / "landing_files.parquet")
    (tmp_path / "load_registry.parquet").symlink_to(folder / "load_registry.parquet")
    expected, active_since = [], {}
    for run_time in (
        make_timestamp("02-28 06:30") + timedelta(days) for days in range(10)
    ):
        arrived_files = landing_files.filter(pc.field("arrived_at") <= run_time)
        pq.write_table(arrived_files, tmp_path / "landing_files.parquet")
        stored_tables = plain_loader.build_stored_tables(
            plain_loader.read_files(tmp_path)
        )
        findings = run_sql(fraud_sql.PENDING_FINDINGS, folder, **stored_tables)
        mart = {(*row[:5], row[6]) for row in to_row_multiset(findings)}
        expected += [
            (*row[:5], active_since[row], row[5], run_time.date())
            for row in active_since.keys() - mart
        ]
        active_since = {row: active_since.get(row, run_time.date()) for row in mart}
    expected += [
        (*row[:5], start_date, row[5], None) for row, start_date in active_since.items()
    ]
    assert len({row[5] for row in expected}) > 2
    actual = available_queries()["incremental_daily_run"](spark, str(folder))
    assert to_row_multiset(actual) == Counter(expected)
