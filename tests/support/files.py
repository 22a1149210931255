"""Feed file builders for tests. All data is synthetic."""

import os
from io import BytesIO
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

from tillwatch.schemas import BLACKLIST_FEED, TERMINAL_FEED, TRANSACTION_FEED

HEADER = ";".join(TRANSACTION_FEED.columns)

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _make_relationships_xml(*targets):
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(targets, 1)
    )
    return f"<Relationships>{relationships}</Relationships>"


def make_raw_workbook(rows_xml, shared_xml=""):
    """Build XLSX bytes from raw XML, storing the first sheet after an empty dummy sheet."""
    parts = {
        "_rels/.rels": _make_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>'
        '<sheet name="a" sheetId="2" r:id="rId2"/><sheet name="b" sheetId="1" r:id="rId1"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _make_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        ),
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_xml}</sst>",
    }
    buffer = BytesIO()
    with ZipFile(buffer, "w") as workbook:
        for name, text in parts.items():
            workbook.writestr(name, text)
    return buffer.getvalue()


def make_workbook(*rows):
    """Build XLSX bytes from rows of strings and numbers, omitting cells whose value is None."""

    def make_cell_xml(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return make_raw_workbook(
        "".join(
            f'<row r="{row_number}">'
            + "".join(
                make_cell_xml(f"{column}{row_number}", value)
                for column, value in zip("ABCDEFGH", row)
            )
            + "</row>"
            for row_number, row in enumerate(rows, 1)
        )
    )


def make_transactions_file(*lines, header=HEADER):
    return "".join(f"{line}\n" for line in (header, *lines)).encode()


def make_transaction_line(trans_id, time, terminal="T1", card="C1"):
    return f"{trans_id};2024-{time}:00;10,50;{card};PAYMENT;SUCCESS;{terminal}"


def make_terminals_file(**city_by_terminal):
    rows = [
        (terminal_id, "POS", city, "street")
        for terminal_id, city in city_by_terminal.items()
    ]
    return make_workbook(TERMINAL_FEED.columns, *rows)


def make_blacklist_file(*entries):
    return make_workbook(BLACKLIST_FEED.columns, *entries)


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


def write_incoming_file(landing, path, content, modified=None):
    """Write a file to the incoming directory to simulate a delivery from a branch."""
    target = to_local_path(landing.incoming) / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(content)
    if modified:
        os.utime(target, (modified, modified))


def list_file_names(landing, subdir):
    return sorted(
        path.name
        for path in (to_local_path(landing.path) / subdir).rglob("*")
        if path.is_file()
    )
