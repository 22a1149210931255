"""Parse feed text into typed values. Malformed input returns null and never fails a job."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    floor,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
)

from tillwatch.schemas import FEEDS

SEPARATOR = ";"

# Epoch for spreadsheet serial dates.
SHEET_EPOCH = date(1899, 12, 30)

_YEAR = r"(?!0000)\d{4}"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'


def parse_amount(text: Column) -> Column:
    """Parse an amount with a decimal comma or point, rounding half away from zero to 2 places."""
    normalized = translate(trim(text), ",", ".")
    return when(
        normalized.rlike(r"\A[+-]?\d+(\.\d+)?\z"), normalized.try_cast("decimal(18,2)")
    )


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    well_formed = text.rlike(rf"\A{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return when(well_formed, text.try_cast("timestamp_ntz"))


def _parse_day_first_date(text: Column, pattern: str) -> Column:
    year_first = regexp_replace(text, pattern, "$3-$2-$1")
    return when(text.rlike(pattern), year_first.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a valid date in the format ``d.M.yyyy``, with or without leading zeros."""
    return _parse_day_first_date(text, rf"\A(\d\d?)\.(\d\d?)\.({_YEAR})\z")


def parse_sheet_date(cell: Column, is_number: Column) -> Column:
    """Parse a spreadsheet date from day-first text or a serial number, ignoring any fraction."""
    days = cell.try_cast("double")
    in_range = (days >= (date.min - SHEET_EPOCH).days) & (
        days < (date.max - SHEET_EPOCH).days + 1
    )
    serial_date = when(
        in_range, date_add(lit(SHEET_EPOCH), floor(days).try_cast("int"))
    )
    return when(is_number, serial_date).otherwise(parse_day_first_date(cell))


def parse_file_name(name: Column) -> Column:
    """Parse a feed file name into ``category_type`` and ``file_date``, or null if invalid."""
    category = coalesce(
        *[
            when(
                name.rlike(rf"\A{feed.category}_?\d{{8}}\.{feed.extension}\z"),
                feed.category,
            )
            for feed in FEEDS
        ]
    )
    file_date = _parse_day_first_date(name, rf"\A\D+(\d\d)(\d\d)({_YEAR})\.\w+\z")
    return when(
        category.isNotNull() & file_date.isNotNull(),
        struct(category.alias("category_type"), file_date.alias("file_date")),
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a ``;``-delimited line. Fields may be quoted, with inner quotes escaped by doubling.

    Unlike ``from_csv``, this needs no field count in advance, so headers and lines with extra
    fields are not truncated.
    """
    field_pattern = rf'{SEPARATOR}((?:"{_QUOTED_TEXT}"?)?[^{SEPARATOR}]*+)'
    raw_fields = regexp_extract_all(concat(lit(SEPARATOR), line), lit(field_pattern))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, SEPARATOR)
    )
