"""Read ``.xlsx`` workbooks, which Spark has no reader for. Each task decodes its own files."""

import posixpath
import sys
from collections.abc import Iterator
from functools import partial
from io import BytesIO
from itertools import batched
from xml.etree import ElementTree
from zipfile import ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHEET_ROWS_SCHEMA = (
    "location string, sheet_row int, fields array<string>, is_number array<boolean>"
)

# A row's non-empty cells, as a mapping from column number to (text, is_number).
_Cells = dict[int, tuple[str, bool]]

_ROWS_PER_BATCH = 10_000
_MAX_COLUMNS = 16_384


def read_sheet_rows(files_df: DataFrame) -> DataFrame:
    """Read the non-empty rows of each file's first sheet, given its ``location`` and ``content``.

    ``fields`` holds the raw cell values up to the last non-empty cell, and ``is_number`` flags the
    numeric cells. The output for an unreadable file ends with a row that has only ``location`` set.
    """
    decode = partial(
        _decode_batches, to_arrow_schema(StructType.fromDDL(SHEET_ROWS_SCHEMA))
    )
    return files_df.select("location", "content").mapInArrow(decode, SHEET_ROWS_SCHEMA)


def _decode_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for location, content in zip(batch["location"], batch["content"], strict=True)
        for row in _parse_workbook(location.as_py(), content.as_py())
    )
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)


def _parse_workbook(location: str, content: bytes) -> Iterator[tuple]:
    try:
        with ZipFile(BytesIO(content)) as workbook:
            for row_number, cells in _iter_first_sheet_rows(workbook):
                padded_cells = [
                    cells.get(column, ("", False))
                    for column in range(1, max(cells) + 1)
                ]
                yield location, row_number, *zip(*padded_cells, strict=True)
    except MemoryError:
        raise
    except Exception:
        # The content is already in memory, so any decoding error means the file is corrupt.
        yield location, None, None, None


def _read_relationships(workbook: ZipFile, part: str) -> dict[str, str]:
    """Return the parts referenced by ``part``, keyed by both relationship ID and type."""
    directory, file_name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        workbook.read(posixpath.join(directory, "_rels", f"{file_name}.rels"))
    )
    return {
        key: posixpath.normpath(posixpath.join(directory, rel.attrib["Target"])).lstrip(
            "/"
        )
        for rel in relationships
        for key in (rel.attrib["Id"], posixpath.basename(rel.attrib["Type"]))
    }


def _iter_elements(
    workbook: ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream a part's XML elements that match ``tag``, clearing each after use to save memory."""
    with workbook.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _extract_text(item: ElementTree.Element, namespace: str) -> str:
    """Return a string item's plain text or its concatenated rich text runs."""
    return "".join(
        run.findtext(f"{namespace}t", "")
        for run in (item, *item.findall(f"{namespace}r"))
    )


def _parse_column_number(address: str) -> int:
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if not 0 < column_number <= _MAX_COLUMNS:
        raise ValueError(f"not a cell address: {address}")
    return column_number


def _parse_cells(
    row: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> _Cells:
    cells, column = {}, 0
    for cell in row.findall(f"{namespace}c"):
        address = cell.get("r")
        column = _parse_column_number(address) if address else column + 1
        cell_type = cell.get("t", "n")
        text = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            text = "".join(
                _extract_text(item, namespace)
                for item in cell.findall(f"{namespace}is")
            )
        elif cell_type == "s" and text:
            text = shared_strings[int(text)]
        if text:
            cells[column] = (text, cell_type == "n")
    return cells


def _iter_first_sheet_rows(workbook: ZipFile) -> Iterator[tuple[int, _Cells]]:
    """Yield the row number and cells of each non-empty row in the first sheet."""
    workbook_part = _read_relationships(workbook, "")["officeDocument"]
    relationships = _read_relationships(workbook, workbook_part)
    root = ElementTree.fromstring(workbook.read(workbook_part))
    namespace = root.tag.removesuffix("workbook")
    sheet = root.findall(f"{namespace}sheets/{namespace}sheet")[0]
    (rel_id,) = (value for name, value in sheet.attrib.items() if name.endswith("}id"))
    shared_strings = []
    if strings_part := relationships.get("sharedStrings"):
        shared_strings = [
            _extract_text(item, namespace)
            for item in _iter_elements(workbook, strings_part, f"{namespace}si")
        ]

    row_number = 0
    for row in _iter_elements(workbook, relationships[rel_id], f"{namespace}row"):
        row_number = int(row.get("r", row_number + 1))
        if not 0 < row_number < 2**31:
            raise ValueError(f"not a row number: {row_number}")
        if cells := _parse_cells(row, namespace, shared_strings):
            yield row_number, cells
