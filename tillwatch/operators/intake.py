"""Validate and deduplicate landed files, and parse their records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    expr,
    format_string,
    get,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from tillwatch.frames import with_parsed_columns
from tillwatch.functions.identity import empty_as_null
from tillwatch.functions.parsing import (
    SEPARATOR,
    parse_file_name,
    parse_sheet_date,
    split_fields,
)
from tillwatch.functions.time import date_literal
from tillwatch.operators.blacklist import parse_entries
from tillwatch.operators.cleaning import BAD_DATE, parse_operations
from tillwatch.operators.ordered import OrderedGroups
from tillwatch.operators.registry import with_load_id
from tillwatch.schemas import (
    FEEDS,
    OPERATION_COLUMNS,
    TERMINAL_FEED,
    TRANSACTION_FEED,
    Feed,
)
from tillwatch.sources.landing import FileContents
from tillwatch.storage.scratch import materialize

IGNORED = "ignored"
BAD_NAME = "bad_name"
UNREADABLE = "unreadable"
BAD_HEADER = "bad_header"
TOO_OLD = "too_old"
DUPLICATE = "duplicate"
ACCEPTED = "accepted"
REJECTED_STATUSES = (BAD_NAME, UNREADABLE, BAD_HEADER, TOO_OLD)

HEADER_ERROR_COLUMNS = ("missing_columns", "extra_columns", "repeated_columns")
_FILE_COLUMNS = (
    "file_id",
    "load_id",
    "branch",
    "file_name",
    "category_type",
    "file_date",
)


def parse_file_names(files: DataFrame) -> DataFrame:
    """Add ``category_type`` and ``file_date`` from the file name, or nulls if it is invalid."""
    parsed = parse_file_name(col("file_name"))
    return files.withColumns(
        {"category_type": parsed.category_type, "file_date": parsed.file_date}
    )


def of_feeds(files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Keep files that belong to ``feeds`` or whose name matches no known feed."""
    category = col("category_type")
    return files.filter(
        category.isNull() | category.isin([feed.category for feed in feeds])
    )


def split_manifest(files: DataFrame, file_count: int, limit: int) -> list[DataFrame]:
    """Split a manifest of ``file_count`` files by arrival into batches of at most ``limit``."""
    if file_count <= limit:
        return [files]
    queue = files.withColumn("queue", lit(0))
    groups = OrderedGroups.measure(queue, ["queue"], ["arrived_at", "file_id", "path"])
    numbered = materialize(
        groups.accumulate(queue, sums={"place": lit(1)}), "queued-files"
    )
    return [
        numbered.filter(col("place").between(offset + 1, offset + limit)).select(
            *files.columns
        )
        for offset in range(0, file_count, limit)
    ]


def validate_files(files: DataFrame, headers: DataFrame) -> DataFrame:
    """Validate the name, readability and header of each file from ``parse_file_names``.

    Adds ``header``, the ``HEADER_ERROR_COLUMNS``, and a ``status`` that is null for valid files.
    """
    file_name = col("file_name")
    header = col("header")
    empty_header = when(file_name.endswith(".txt"), lit([""])).otherwise(
        array().cast("array<string>")
    )
    expected_columns = coalesce(
        *[when(col("category_type") == f.category, lit(list(f.columns))) for f in FEEDS]
    )
    sorted_header = col("sorted_header")
    duplicates = F.filter(
        sorted_header, lambda column, index: column == get(sorted_header, index - 1)
    )
    header_errors = (
        sort_array(array_except(expected_columns, header)),
        array_except(sorted_header, expected_columns),
        array_distinct(duplicates),
    )
    status = (
        when(~(file_name.endswith(".txt") | file_name.endswith(".xlsx")), IGNORED)
        .when(col("category_type").isNull(), BAD_NAME)
        .when((col("size") == 0) | col("damaged"), UNREADABLE)
        .when(size(concat(*HEADER_ERROR_COLUMNS)) > 0, BAD_HEADER)
    )
    return (
        files.join(headers, "path", "left")
        .withColumn("header", coalesce(header, empty_header))
        .withColumn("sorted_header", sort_array(header))
        .withColumns(dict(zip(HEADER_ERROR_COLUMNS, header_errors, strict=True)))
        .withColumn("status", status)
        .drop("damaged", "sorted_header")
    )


def assign_file_status(
    files: DataFrame, headers: DataFrame, registry: DataFrame
) -> DataFrame:
    """Validate and deduplicate files, assigning each its final ``status``.

    Only the earliest valid file per branch and file name is accepted, and only if it is not
    already in the registry. A corrupt file therefore never blocks its redelivery.
    """
    validated = validate_files(files, headers)
    dedup_keys = ["branch", "file_name"]
    accepted = (
        validated.filter(col("status").isNull())
        .groupBy(*dedup_keys)
        .agg(min_by("path", struct("arrived_at", "file_id")).alias("path"))
        .join(registry, dedup_keys, "anti")
        .select("path", lit(ACCEPTED).alias("verdict"))
    )
    return (
        with_load_id(validated.join(accepted, "path", "left"))
        .withColumn("status", coalesce("status", "verdict", lit(DUPLICATE)))
        .drop("verdict")
    )


def with_delivery_metadata(
    df: DataFrame, feed: Feed, fields: Sequence[str]
) -> DataFrame:
    """Add file metadata to externally decoded rows, as if read from the feed's standard file."""
    name_template = f"{feed.category}_%s.{feed.extension}"
    null_columns = dict.fromkeys(
        sorted({"file_id", "branch"} - set(df.columns)), lit(None)
    )
    return df.withColumns(
        {
            **null_columns,
            "file_name": format_string(
                name_template, date_format("file_date", "ddMMyyyy")
            ),
            "category_type": lit(feed.category),
            "raw_row": array_join(array(*fields), SEPARATOR, ""),
        }
    )


@dataclass(frozen=True)
class Intake:
    """Validated ``files`` and their ``contents``. Must be used before the files are moved."""

    files: DataFrame
    contents: FileContents
    parsed: Mapping[Feed, DataFrame] = field(default_factory=dict)

    def parse_transactions(self) -> "Intake":
        """Parse and materialize transaction lines once, for both valid and rejected rows."""
        raw_row = when(col("reason").isNotNull(), col("raw_row")).alias("raw_row")
        columns = (*_FILE_COLUMNS, *OPERATION_COLUMNS, "reason", raw_row)
        parsed_df = materialize(
            self._checked(TRANSACTION_FEED).select(*columns), "parsed-lines"
        )
        return replace(self, parsed={TRANSACTION_FEED: parsed_df})

    def refusing_through(self, cutoff_dates: Mapping[str, date]) -> "Intake":
        """Mark accepted files dated on or before their category's cutoff as ``TOO_OLD``."""
        status = col("status")
        file_date = col("file_date")
        for category, cutoff in cutoff_dates.items():
            is_old = (col("category_type") == category) & (
                file_date <= date_literal(cutoff)
            )
            status = when(is_old & (col("status") == ACCEPTED), TOO_OLD).otherwise(
                status
            )
        return replace(self, files=self.files.withColumn("status", status))

    def with_status(self, *statuses: str) -> DataFrame:
        """Return the files with any of the given statuses."""
        return self.files.filter(col("status").isin(*statuses))

    def text_rows(self, feed: Feed) -> DataFrame:
        """Return the well-formed data records of a feed's accepted files, with string values.

        Fields are mapped by header name and empty values become null. Each row also includes its
        file metadata and ``sheet_row``.
        """
        records = self._records(feed).filter(~col("is_overlong"))
        columns = (*_FILE_COLUMNS, "sheet_row", *feed.columns)
        if feed.extension != "txt":
            return records.select(*columns)
        is_header = col("raw_row") == col("header_line")
        header_values = {name: lit(name) for name in feed.columns} | {
            "sheet_row": lit(None)
        }
        headers = self._accepted(feed).withColumns(header_values).select(*columns)
        repeated_headers = records.filter(is_header).select(*columns).exceptAll(headers)
        return records.filter(~is_header).select(*columns).union(repeated_headers)

    def good_rows(self, feed: Feed) -> DataFrame:
        """Return a feed's valid records, with typed values."""
        return self._checked(feed).filter(col("reason").isNull())

    def refused_rows(self, feed: Feed) -> DataFrame:
        """Return a feed's rejected records, with their ``reason`` and ``raw_row``."""
        rejected = self._checked(feed).filter(col("reason").isNotNull())
        rejected = rejected.select(*_FILE_COLUMNS, "reason", "raw_row")
        if feed.extension != "txt":
            return rejected
        # A header parses as a row with a bad date. Exclude one per file so only repeats are rejected.
        headers = self._accepted(feed).select(
            *_FILE_COLUMNS, lit(BAD_DATE), "header_line"
        )
        return rejected.exceptAll(headers)

    def _accepted(self, feed: Feed) -> DataFrame:
        return self.with_status(ACCEPTED).filter(col("category_type") == feed.category)

    def _records(self, feed: Feed) -> DataFrame:
        """Return non-empty text lines (including headers) or sheet rows (excluding the header)."""
        num_columns = len(feed.columns)
        column_indices = {
            f"{name}_at": expr(f"int(array_position(header, '{name}')) - 1")
            for name in feed.columns
        }
        if feed.extension == "txt":
            lines = self.contents.lines.filter(col("line") != "")
            df = with_parsed_columns(
                lines, fields=split_fields(col("line"))
            ).withColumns(
                {
                    "raw_row": col("line"),
                    "sheet_row": lit(None).cast("int"),
                    "is_overlong": size("fields") > num_columns,
                }
            )
        else:
            cells = [
                coalesce(get("fields", index), lit("")) for index in range(num_columns)
            ]
            df = self.contents.sheets.filter(
                (col("sheet_row") > 1) & (concat(*cells) != "")
            ).withColumns(
                {"raw_row": concat_ws(SEPARATOR, *cells), "is_overlong": lit(False)}
            )
        values = {
            name: empty_as_null(get("fields", f"{name}_at")) for name in feed.columns
        }
        return df.join(
            self._accepted(feed).withColumns(column_indices), "location"
        ).withColumns(values)

    def _checked(self, feed: Feed) -> DataFrame:
        if feed in self.parsed:
            return self.parsed[feed]
        df = self._records(feed)
        if feed == TRANSACTION_FEED:
            reason = when(col("is_overlong"), "too_many_fields").when(
                col("trans_date").isNull(), BAD_DATE
            )
            return parse_operations(df).withColumn("reason", reason)
        if feed == TERMINAL_FEED:
            return df.withColumn(
                "reason", when(col("terminal_id").isNull(), "missing_key")
            )
        return parse_entries(
            df, parse_sheet_date(col("date"), get("is_number", "date_at"))
        )
