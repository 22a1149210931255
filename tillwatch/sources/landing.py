"""The landing directory where branches deliver their files.

    <landing>/incoming/<file name>                                 a single sender
    <landing>/incoming/<branch>/<file name>                        one directory per branch
    <landing>/incoming/<branch>/<arrival>_<file id>@<file name>    stamped by a gateway

An arrival stamp, such as ``20240229T020149.000000_17``, lets multiple pending deliveries share a
file name. The stamp can also be a directory, but that directory is never cleaned up and slows down
later listings. Unstamped files use their modification time as the arrival time. Files must be
published atomically by rename; files and directories starting with ``.`` or ``_`` are ignored as
in-progress uploads.
Processed files are moved to ``<landing>/archive`` or ``<landing>/damaged`` and are never deleted.
"""

import re
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    expr,
    format_string,
    is_valid_utf8,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    shiftleft,
    size,
    split,
    substr,
    substring_index,
    translate,
    try_element_at,
    try_url_decode,
    unix_micros,
    when,
    xxhash64,
)

from tillwatch.frames import create_literal_df, union_all
from tillwatch.functions.parsing import split_fields
from tillwatch.functions.time import moment
from tillwatch.session import build_small_file_session
from tillwatch.sources import transfer
from tillwatch.sources.connection import mount
from tillwatch.sources.workbook import SHEET_ROWS_SCHEMA, read_sheet_rows
from tillwatch.storage.folder import Folder
from tillwatch.storage.scratch import materialize, new_scratch_path

INCOMING = "incoming"
ARCHIVE = "archive"
DAMAGED = "damaged"

# Branch assigned to files at the top level of the incoming directory.
DEFAULT_BRANCH = "main"

_HEADERS_SCHEMA = (
    "location string, header array<string>, header_line string, damaged boolean"
)
_ESCAPES = {
    "%": "%25",
    "/": "%2F",
    ":": "%3A",
    r"\A_": "%5F",
    r"\A\.": "%2E",
    r"\A\z": "%00",
}
_GLOB_CHARACTER = re.compile(r"[{}\[\]*?\\]")
_ARRIVAL_STAMP_PATTERN = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:\.\d+)?)_(-?\d+)\z"


@dataclass(frozen=True)
class FileContents:
    """Decoded file contents, not yet mapped to columns because column order varies by file.

    All three DataFrames identify a file by ``location``. ``headers`` holds each file's ``path``,
    ``header`` and ``damaged`` flag, which marks invalid UTF-8 or an unreadable workbook.
    ``lines`` and ``sheets`` include the header rows.
    """

    headers: DataFrame
    lines: DataFrame
    sheets: DataFrame


class DeliverySource(Protocol):
    """A source of input files for the loaders: a landing directory or object store buckets."""

    def files(self) -> DataFrame:
        """List pending files, with the same schema as ``StorageArea.files``."""

    def put_away(self, files_df: DataFrame, area: Column) -> None:
        """Move files to ``ARCHIVE`` or ``DAMAGED``, skipping rows where ``area`` is null."""


class StorageArea:
    """A directory or bucket of delivered files, accessed using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.make()
        self.path = self._folder.path
        self.mount = mount(spark, self.path)

    def files(self) -> DataFrame:
        """List all files, including empty ones, with their full ``path``.

        Branch directories are listed on the executors.
        """
        entries_df = create_literal_df(
            self._spark, zip(self.mount.names()), "name string"
        )
        listing_df = transfer.list_files(entries_df, self.mount)
        return _extract_file_metadata(
            listing_df.filter(~col("path").rlike(r"(\A|/)[._]")), self.path
        )

    def write(self, files_df: DataFrame) -> None:
        """Write each row's ``file_bytes`` to its relative ``path``, skipping existing files."""
        transfer.write_files(
            files_df.selectExpr("path", "file_bytes AS content"), self.mount
        )


class Landing:
    """A landing directory on any file system shared by all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = Folder(spark, path).path
        area_names = (INCOMING, ARCHIVE, DAMAGED)
        self._areas = {
            name: StorageArea(spark, f"{self.path}/{name}") for name in area_names
        }
        self.incoming = self._areas[INCOMING].path

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Landing":
        """Create an empty landing directory in shared scratch space."""
        return cls(spark, new_scratch_path(spark, "landing"))

    def receive(self, files_df: DataFrame) -> "Landing":
        """Write a DataFrame of deliveries, such as a gateway log, as stamped incoming files."""
        path = format_string(
            "%s/%s@%s",
            escape_path_segment("branch"),
            _format_arrival_stamp(),
            escape_path_segment("file_name"),
        )
        self._areas[INCOMING].write(files_df.withColumn("path", path))
        return self

    def files(self, area: str = INCOMING) -> DataFrame:
        """List the files in ``area``, with the same schema as ``StorageArea.files``."""
        return self._areas[area].files()

    def inventory(self) -> DataFrame:
        """List every file ever delivered, with its current ``area``."""
        return union_all(
            [self.files(area).withColumn("area", lit(area)) for area in self._areas]
        )

    def arrivals(self) -> DataFrame:
        """Stream one row per non-empty file at a new path, with the same schema as ``files``."""
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        reader = (
            build_small_file_session(self.spark)
            .readStream.format("binaryFile")
            .schema(schema)
        )
        relative_path = substr(
            _normalize_location(col("path")), lit(len(self.incoming) + 2)
        )
        stream_df = reader.load(
            self.incoming, recursiveFileLookup=True, maxFileAge="36500d"
        )
        listing_df = stream_df.select(
            relative_path.alias("path"),
            col("length").alias("size"),
            unix_micros("modificationTime").alias("modified_micros"),
        )
        return _extract_file_metadata(listing_df, self.incoming)

    def put_away(self, files_df: DataFrame, area: Column) -> None:
        """Move the files listed by ``files`` to their ``area``, skipping rows where it is null."""
        target_path = concat_ws("/", lit(self.path), area, build_archive_path())
        moves_df = (
            files_df.filter(area.isNotNull())
            .select("path", target_path)
            .toDF("source", "target")
        )
        transfer.move_files(
            moves_df, [storage_area.mount for storage_area in self._areas.values()]
        )


def read_contents(manifest_df: DataFrame) -> FileContents:
    """Read the manifest's non-empty files with valid names, without listing or opening others.

    Text files are scanned in place in splits, so large files are read in parallel. Workbooks are
    more expensive to decode, so they are decoded once and materialized in scratch space. Like any
    scan, this holds the file paths in memory, so the loaders pass large manifests in batches.
    """
    spark = manifest_df.sparkSession
    path_rows = (
        manifest_df.filter("category_type IS NOT NULL AND size > 0")
        .select("path")
        .collect()
    )
    paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for (path,) in path_rows]
    header_dfs = [create_literal_df(spark, [], _HEADERS_SCHEMA)]
    lines_df = create_literal_df(spark, [], "location string, line string")
    sheets_df = create_literal_df(spark, [], SHEET_ROWS_SCHEMA)
    # Union each scan onto an empty DataFrame so that its jobs still run in the caller's session.
    scan_session = build_small_file_session(spark)
    if text_paths := [path for path in paths if path.endswith(".txt")]:
        text_df = scan_session.read.text(text_paths, lineSep="\n")
        lines_df = lines_df.union(
            text_df.select(_file_location(), _decode_line(col("value")))
        )
        header_dfs.append(_extract_text_headers(text_df))
    if workbook_paths := [path for path in paths if path.endswith(".xlsx")]:
        binary_df = scan_session.read.load(workbook_paths, "binaryFile").select(
            _file_location(), "content"
        )
        workbooks_df = create_literal_df(
            spark, [], "location string, content binary"
        ).union(binary_df)
        sheets_df = materialize(read_sheet_rows(workbooks_df), "sheet-rows")
        header_dfs.append(_extract_sheet_headers(sheets_df))
    path = _normalize_location(_unescape_path_segment(col("location")))
    return FileContents(
        union_all(header_dfs).withColumn("path", path), lines_df, sheets_df
    )


def build_relative_path(file_name: Column) -> Column:
    """Build the relative path ``<branch>/<arrival stamp>/<file name>``."""
    return concat_ws(
        "/", escape_path_segment("branch"), _format_arrival_stamp(), file_name
    )


def build_archive_path() -> Column:
    """Build a listed file's target path, relative to the archive or damaged area."""
    return build_relative_path(substring_index(_normalize_stamped_path(), "/", -1))


def _normalize_location(location: Column) -> Column:
    """Normalize URI prefixes such as ``file:///``, which scans may return, to ``file:/``."""
    return regexp_replace(location, r"\A(\w+):///", "$1:/")


def _file_location() -> Column:
    return col("_metadata.file_path").alias("location")


def _decode_line(raw_line: Column) -> Column:
    """Strip the trailing CR left by a CRLF, or return null if the line is not valid UTF-8."""
    trimmed = when(
        raw_line.endswith("\r"), left(raw_line, length(raw_line) - 1)
    ).otherwise(raw_line)
    return when(is_valid_utf8(raw_line), trimmed)


def _extract_text_headers(text_df: DataFrame) -> DataFrame:
    """Validate every line and extract the first line of each file's first split in one pass."""
    is_damaged = ~is_valid_utf8("value")
    return (
        text_df.filter((col("_metadata.file_block_start") == 0) | is_damaged)
        .select(
            _file_location(), "value", monotonically_increasing_id().alias("position")
        )
        .groupBy("location")
        .agg(
            min_by("value", "position").alias("top"),
            bool_or(is_damaged).alias("damaged"),
        )
        .select("location", _decode_line(col("top")).alias("header_line"), "damaged")
        .withColumn("header", split_fields(col("header_line")))
    )


def _extract_sheet_headers(sheets_df: DataFrame) -> DataFrame:
    is_damaged = col("fields").isNull()
    return (
        sheets_df.filter((col("sheet_row") == 1) | is_damaged)
        .groupBy("location")
        .agg(F.min("fields").alias("header"), bool_or(is_damaged).alias("damaged"))
    )


def escape_path_segment(column_name: str) -> Column:
    """Escape a value as one path segment that Hadoop can open and Spark won't treat as hidden."""
    segment = col(column_name)
    for pattern, replacement in _ESCAPES.items():
        segment = regexp_replace(segment, pattern, replacement)
    return segment


def _unescape_path_segment(segment: Column) -> Column:
    decoded = try_url_decode(replace(segment, lit("+"), lit("%2B")))
    return when(segment == "%00", "").otherwise(coalesce(decoded, segment))


def _format_arrival_stamp() -> Column:
    return concat_ws(
        "_", translate(col("arrived_at").cast("string"), " -:", "T"), "file_id"
    )


def _normalize_stamped_path() -> Column:
    """Rewrite ``<stamp>@<file name>`` in ``path`` as ``<stamp>/<file name>``."""
    return regexp_replace("path", r"(/\d{8}T[\d.]+_-?\d+)@(?=[^/]+\z)", "$1/")


def _extract_file_metadata(listing_df: DataFrame, root: str) -> DataFrame:
    """Derive each file's branch, name, arrival time and ID from its relative path and mtime."""
    full_path = concat(lit(f"{root}/"), "path")
    segments = split(_normalize_stamped_path(), "/")
    parent_dir = when(size(segments) > 2, try_element_at(segments, lit(-2)))
    stamp = when(parent_dir.rlike(_ARRIVAL_STAMP_PATTERN), parent_dir)
    stamped_at = regexp_replace(
        stamp, _ARRIVAL_STAMP_PATTERN, "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")
    epoch_seconds = expr("modified_micros div 1000000")
    modified_at = moment(datetime(1970, 1, 1)) + epoch_seconds * expr(
        "INTERVAL 1 SECOND"
    )
    # IDs sort by arrival time, with a path hash to break ties within the same second.
    unstamped_id = shiftleft(epoch_seconds, 31) + pmod(xxhash64(full_path), lit(2**31))
    branch = when(size(segments) > 1, _unescape_path_segment(segments[0])).otherwise(
        DEFAULT_BRANCH
    )
    stamped_id = regexp_extract(stamp, _ARRIVAL_STAMP_PATTERN, 7).try_cast("bigint")
    return listing_df.select(
        coalesce(stamped_id, unstamped_id).alias("file_id"),
        branch.alias("branch"),
        _unescape_path_segment(element_at(segments, -1)).alias("file_name"),
        coalesce(stamped_at, modified_at).alias("arrived_at"),
        "size",
        full_path.alias("path"),
        stamped_at.isNotNull().alias("is_stamped"),
    )
