"""Pure Python reference implementation of the loaders, used to verify the Spark results."""

import csv
import re
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from io import BytesIO
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq

from tillwatch.schemas import FEEDS

COLUMNS_BY_CATEGORY = {feed.category: feed.columns for feed in FEEDS}
FILE_NAME_PATTERN = (
    r"(transactions)_?(\d{8})\.txt|(terminals|passport_blacklist)_?(\d{8})\.xlsx"
)


class NumericCell(str):
    """The raw text of a numeric spreadsheet cell."""


@dataclass
class ParsedRecord:
    sheet_row: int | None
    raw: str
    cells: dict | None
    reason: str | None = None


@dataclass
class ParsedFile:
    file_id: int
    branch: str
    file_name: str
    category: str | None = None
    file_date: date | None = None
    status: str = "accepted"
    header: list = field(default_factory=list)
    records: list = field(default_factory=list)


def read_amount(text):
    if not re.fullmatch(r" *[+-]?[0-9]+([.,][0-9]+)? *", text or ""):
        return None
    amount = Decimal(text.replace(",", ".")).quantize(
        Decimal("0.01"), ROUND_HALF_UP, Context(200)
    )
    return amount if abs(amount) < 10**16 else None


def _parse_datetime(text, pattern, date_format):
    try:
        is_well_formed = re.fullmatch(pattern, text or "", re.ASCII)
        return datetime.strptime(text, date_format) if is_well_formed else None
    except ValueError:
        return None


def parse_time(text):
    return _parse_datetime(text, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S")


def parse_date(text):
    if isinstance(text, NumericCell):
        return (
            date(1899, 12, 30) + timedelta(int(float(text)))
            if float(text) < 2e6
            else None
        )
    parsed = _parse_datetime(text, r"\d\d?\.\d\d?\.\d{4}", "%d.%m.%Y")
    return parsed and parsed.date()


def _read_sheet_rows(content):
    workbook = ZipFile(BytesIO(content))

    def get_elements(part, name):
        return minidom.parseString(workbook.read(part)).getElementsByTagName(name)

    def get_text(node, name):
        return "".join(
            c.data
            for element in node.getElementsByTagName(name)
            for c in element.childNodes
        )

    first_sheet_rel_id = get_elements("xl/workbook.xml", "sheet")[0].getAttribute(
        "r:id"
    )
    rels = get_elements("xl/_rels/workbook.xml.rels", "Relationship")
    target = next(
        rel.getAttribute("Target")
        for rel in rels
        if rel.getAttribute("Id") == first_sheet_rel_id
    )
    has_shared = "xl/sharedStrings.xml" in workbook.namelist()
    shared_strings = (
        [get_text(item, "t") for item in get_elements("xl/sharedStrings.xml", "si")]
        if has_shared
        else []
    )
    rows = {}
    for cell in get_elements("xl/" + target.removeprefix("/xl/"), "c"):
        address = cell.getAttribute("r")
        cell_type = cell.getAttribute("t")
        value = (
            shared_strings[int(get_text(cell, "v"))]
            if cell_type == "s"
            else get_text(cell, "t")
        )
        row = rows.setdefault(int(address[1:]), [""] * 26)
        row[ord(address[0]) - ord("A")] = (
            value if cell_type else NumericCell(get_text(cell, "v"))
        )
    return rows


def _read_workbook(file, content):
    rows = _read_sheet_rows(content)
    file.header = rows.pop(1, [])
    while file.header and not file.header[-1]:
        file.header.pop()
    for row_number, row in sorted(rows.items()):
        if any(cells := row[: len(file.header)]):
            row_dict = {name: cell or None for name, cell in zip(file.header, cells)}
            file.records.append(ParsedRecord(row_number, ";".join(cells), row_dict))


def _read_text(file, content):
    header_line, *lines = (
        line.removesuffix("\r") for line in content.decode("utf-8-sig").split("\n")
    )
    file.header = next(csv.reader([header_line], delimiter=";")) or [""]
    for line in filter(None, lines):
        fields = next(csv.reader([line], delimiter=";"))
        row_dict = dict.fromkeys(file.header) | {
            n: f for n, f in zip(file.header, fields) if f
        }
        file.records.append(
            ParsedRecord(None, line, row_dict if len(fields) <= len(row_dict) else None)
        )


def _get_reject_reason(category, cells):
    if cells is None:
        return "too_many_fields"
    if category == "transactions":
        return None if parse_time(cells["transaction_date"]) else "bad_date"
    if category == "terminals":
        return None if cells["terminal_id"] else "missing_key"
    if not (cells["passport"] or "").strip(" "):
        return "missing_key"
    return None if parse_date(cells["date"]) else "bad_date"


def _get_file_status(file, content, loaded_keys):
    if not file.file_name.endswith((".txt", ".xlsx")):
        return "ignored"
    name_match = re.fullmatch(FILE_NAME_PATTERN, file.file_name, re.A)
    category, date_text = (
        filter(None, name_match.groups()) if name_match else (None, "")
    )
    if not (parsed_date := _parse_datetime(date_text, r"\d{8}", "%d%m%Y")):
        return "bad_name"
    file.category, file.file_date = category, parsed_date.date()
    try:
        (_read_text if category == "transactions" else _read_workbook)(file, content)
    except (UnicodeDecodeError, BadZipFile, ExpatError, KeyError):
        return "unreadable"
    if not content:
        return "unreadable"
    if sorted(file.header) != sorted(COLUMNS_BY_CATEGORY[category]):
        return "bad_header"
    return "duplicate" if (file.branch, file.file_name) in loaded_keys else "accepted"


def read_files(folder):
    """Parse and validate the landing files in arrival order and return them sorted by file ID."""
    registry = pq.read_table(f"{folder}/load_registry.parquet").to_pylist()
    loaded_keys = {(row["branch"], row["file_name"]) for row in registry}
    landing_files = pq.read_table(f"{folder}/landing_files.parquet").to_pylist()
    files = []
    for row in sorted(
        landing_files, key=lambda row: (row["arrived_at"], row["file_id"])
    ):
        file = ParsedFile(row["file_id"], row["branch"], row["file_name"])
        file.status = _get_file_status(file, row["file_bytes"], loaded_keys)
        if file.status == "accepted":
            loaded_keys.add((file.branch, file.file_name))
            for record in file.records:
                record.reason = _get_reject_reason(file.category, record.cells)
        files.append(file)
    return sorted(files, key=lambda file: file.file_id)


def get_accepted_files(files, category=None):
    return [
        f for f in files if f.status == "accepted" and category in (None, f.category)
    ]


def build_fact_rows(files):
    return [
        {
            "trans_id": record.cells["transaction_id"],
            "trans_date": parse_time(record.cells["transaction_date"]),
            "card_num": record.cells["card_num"],
            "oper_type": record.cells["oper_type"],
            "amt": read_amount(record.cells["amount"]),
            "oper_result": record.cells["oper_result"],
            "terminal": record.cells["terminal"],
            "branch": file.branch,
            "file_date": file.file_date,
        }
        for file in get_accepted_files(files, "transactions")
        for record in file.records
        if not record.reason
    ]


def build_stored_tables(files):
    """Build stored tables from accepted files. A placeholder row keeps an empty snapshot's date."""

    def build_snapshots(category, convert):
        rows = [
            {"file_date": file.file_date, **cells}
            for file in get_accepted_files(files, category)
            for cells in [{}, *[convert(r.cells) for r in file.records if not r.reason]]
        ]
        return [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]

    def to_blacklist_entry(cells):
        return {
            "passport": cells["passport"],
            "entry_date": f"{parse_date(cells['date']):%d.%m.%Y}",
        }

    return {
        "card_transactions": build_fact_rows(files),
        "terminal_snapshots": build_snapshots("terminals", dict),
        "blacklist_snapshots": build_snapshots(
            "passport_blacklist", to_blacklist_entry
        ),
        "load_registry": [
            {"category_type": file.category, "file_create_dt": file.file_date}
            for file in get_accepted_files(files)
        ],
        "report_runs": [],
    }
