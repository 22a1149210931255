"""Plain Parquet tables with atomic multi-table commits.

Every write goes to a new directory, ``<table>/write=<id>/<column>=<day or bucket>``. A job commits
by adding a small manifest to ``_commits`` that lists each table's active directories, and readers
open only those. As a result, partial writes from a failed job are never visible, a job can replace
a table it reads, and files are never overwritten or deleted. Only the latest commit is read.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass, field
from datetime import date
from hashlib import sha256
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from tillwatch.frames import create_literal_df, struct_of
from tillwatch.storage.folder import Folder
from tillwatch.storage.scratch import new_scratch_path

Day = date | None
PartitionValue = Day | int
SaveFn = Callable[[DataFrameWriter, str], None]

_WRITE_DIR_PREFIX = "write=w"
_UNPARTITIONED_KEY = ""
_NULL_PARTITION_KEY = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A warehouse table definition: its schema and optional partition column, ``kept_by``.

    The partition column is either a declared date column or a hidden day or bucket number that
    ``derive`` computes on each write. Set ``location`` to store files outside the warehouse root.
    """

    name: str
    schema: str
    kept_by: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str | None] = field(default_factory=dict, hash=False)
    derive: Callable[["State"], Column] | None = None
    location: str | None = None

    @property
    def columns(self) -> list[str]:
        """The declared column names."""
        return list(struct_of(self.schema).names)


class ConcurrentCommitError(RuntimeError):
    """Another job committed first. None of this job's writes are visible, so it is safe to retry."""


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _format_partition_key(part: PartitionValue) -> str:
    return _NULL_PARTITION_KEY if part is None else str(part)


def _parse_partition_key(key: str) -> PartitionValue:
    if key == _NULL_PARTITION_KEY:
        return None
    return int(key) if key.isdigit() else date.fromisoformat(key)


class State:
    """A snapshot of all tables at one commit, with small commit metadata values in ``marks``."""

    def __init__(self, spark: SparkSession, root: Folder, version: int, content: dict):
        self.spark = spark
        self.version = version
        self.marks: dict[str, Any] = content.get("marks", {})
        self._root = root
        self._writes: dict[str, dict[str, list[str]]] = content.get("tables", {})

    def has(self, table: Table) -> bool:
        """Return whether the table has any files."""
        return any(self._writes.get(table.name, {}).values())

    def knows(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot, even if it is empty."""
        return table.name in self._writes

    def is_in_one_piece(self, table: Table) -> bool:
        """Return whether the table was written unpartitioned."""
        return _UNPARTITIONED_KEY in self._writes.get(table.name, {})

    def parts(self, table: Table) -> list[PartitionValue]:
        """Return the table's partition values (days or bucket numbers)."""
        return [_parse_partition_key(key) for key in self._writes.get(table.name, {})]

    def days(self, table: Table) -> list[Day]:
        """Return the sorted partition dates of a day-partitioned table, with null last."""
        return sorted(self.parts(table), key=_format_partition_key)

    def folder_of(self, table: Table) -> str:
        """Return the table's base directory, which holds both active and superseded writes."""
        return f"{table.location or self._root.path}/{table.name}"

    def folders(
        self, table: Table, partitions: Iterable[PartitionValue] | None = None
    ) -> list[str]:
        """Return the table's active data directories, optionally limited to ``partitions``."""
        dirs_by_partition = self._writes.get(table.name, {})
        if partitions is not None and _UNPARTITIONED_KEY in dirs_by_partition:
            raise ValueError(f"{table.name} is not stored in parts")
        keys = (
            dirs_by_partition.keys()
            if partitions is None
            else set(map(_format_partition_key, partitions))
        )
        base_path = self.folder_of(table)
        return [
            f"{base_path}/{path}"
            for key in sorted(keys)
            for path in dirs_by_partition.get(key, [])
        ]

    def fingerprint(
        self, tables: Iterable[Table], partitions: list[PartitionValue] | None = None
    ) -> str:
        """Return a short hash that changes on any write to the tables, or to ``partitions`` if given."""
        paths = [path for table in tables for path in self.folders(table, partitions)]
        return sha256("\n".join(paths).encode()).hexdigest()[:12]

    def read(
        self, table: Table, partitions: Iterable[PartitionValue] | None = None
    ) -> DataFrame:
        """Read a table. If ``partitions`` is given, all others are pruned before file listing."""
        return self._load(table, self.folders(table, partitions))

    def file_sizes(self, table: Table, day: Day) -> list[int]:
        """Return the size in bytes of each data file in a day partition."""
        table_dir = Folder(self.spark, self.folder_of(table))
        paths = self._writes.get(table.name, {}).get(_format_partition_key(day), [])
        return [size for path in paths for size in table_dir.data_sizes(path)]

    def to_json(self) -> str:
        """Serialize the snapshot as a JSON commit manifest."""
        return json.dumps({"tables": self._writes, "marks": self.marks}, sort_keys=True)

    def _load(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], table.schema)
        reader = self.spark.read.format(table.file_format).schema(table.schema)
        base_path = self.folder_of(table)
        return reader.load(paths, basePath=base_path, **table.options).selectExpr(
            *table.columns
        )


class PendingCommit(State):
    """An open transaction. Reads through it include its own uncommitted writes."""

    def __init__(self, spark: SparkSession, root: Folder, version: int, content: dict):
        super().__init__(spark, root, version, deepcopy(content))
        self.before = State(spark, root, version, content)

    def read_added(self, table: Table) -> DataFrame:
        """Read only the rows that this transaction wrote to the table."""
        committed_paths = set(self.before.folders(table))
        return self._load(
            table, [path for path in self.folders(table) if path not in committed_paths]
        )

    def read_last_write(
        self, table: Table, partitions: Iterable[PartitionValue]
    ) -> DataFrame:
        """Read only the most recent write to each of the given partitions."""
        return self._load(
            table, [self.folders(table, [partition])[-1] for partition in partitions]
        )

    def append(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable[PartitionValue] = (),
        presorted: bool = False,
    ) -> list[PartitionValue]:
        """Append rows and return the partitions written. ``partitions`` are registered even if empty."""
        written_dirs = self._write(table, df, presorted, DataFrameWriter.save)
        active_dirs = self._writes.setdefault(table.name, {})
        for partition in partitions:
            active_dirs.setdefault(_format_partition_key(partition), [])
        for key, path in written_dirs.items():
            active_dirs.setdefault(key, []).append(path)
        return list(map(_parse_partition_key, written_dirs)) if table.kept_by else []

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable[PartitionValue] | None = None,
        presorted: bool = False,
        save: SaveFn = DataFrameWriter.save,
    ) -> None:
        """Replace the whole table, or only ``partitions``, including any with no rows in ``df``.

        With ``presorted``, the write preserves the DataFrame's partitioning and row order.
        """
        written_dirs = self._write(table, df, presorted, save)
        retained_dirs = {}
        if partitions is not None:
            replaced_keys = set(map(_format_partition_key, partitions))
            if unexpected_keys := written_dirs.keys() - replaced_keys:
                raise ValueError(
                    f"{table.name}: rows outside the replaced parts: {sorted(unexpected_keys)}"
                )
            active_dirs = self._writes.get(table.name, {})
            retained_dirs = {
                key: paths
                for key, paths in active_dirs.items()
                if key not in replaced_keys
            }
        self._writes[table.name] = retained_dirs | {
            key: [path] for key, path in written_dirs.items()
        }

    def clear(
        self, table: Table, partitions: Iterable[PartitionValue] | None = None
    ) -> None:
        """Truncate a table or the given partitions. File cleanup is left to the retention policy."""
        if partitions is None:
            self._writes.pop(table.name, None)
            return
        for partition in partitions:
            self._writes.get(table.name, {}).pop(_format_partition_key(partition), None)

    def _write(
        self, table: Table, df: DataFrame, presorted: bool, save: SaveFn
    ) -> dict[str, str]:
        write_dir = f"{_WRITE_DIR_PREFIX}{uuid4().hex[:16]}"
        df = df.selectExpr(
            *[
                f"CAST({c.name} AS {c.dataType.simpleString()})"
                for c in struct_of(table.schema)
            ]
        )
        if table.derive:
            df = df.withColumn(table.kept_by, table.derive(self))
        if table.kept_by and not presorted:
            # Rebalance so small partitions get one file and large ones are split across tasks.
            df = df.hint("rebalance", table.kept_by)
        writer = df.write.format(table.file_format).options(**table.options)
        path = f"{self.folder_of(table)}/{write_dir}"
        if not table.kept_by:
            save(writer, path)
            return {_UNPARTITIONED_KEY: write_dir}
        save(writer.partitionBy(table.kept_by), path)
        prefix = f"{table.kept_by}="
        return {
            name.removeprefix(prefix): f"{write_dir}/{name}"
            for name in Folder(self.spark, path).names()
            if name.startswith(prefix)
        }


class Warehouse:
    """A directory of tables that supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, path)
        self._commits = Folder(spark, f"{self._root.path}/_commits")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @property
    def path(self) -> str:
        """The warehouse root directory."""
        return self._root.path

    def state(self) -> State:
        """Return the latest committed snapshot."""
        return State(self.spark, self._root, *self._last_commit())

    def read(
        self, table: Table, partitions: Iterable[PartitionValue] | None = None
    ) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.state().read(table, partitions)

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace a whole table in its own commit and return the written data."""
        with self.change() as txn:
            txn.replace(table, df)
        return txn.read(table)

    @contextmanager
    def change(self) -> Iterator[PendingCommit]:
        """Open a transaction and commit its writes atomically if the block exits without error."""
        txn = PendingCommit(self.spark, self._root, *self._last_commit())
        yield txn
        if txn.to_json() == txn.before.to_json():
            return
        conflict_error = ConcurrentCommitError(
            f"{self.path} was changed by another job"
        )
        if self._last_version() != txn.version:
            raise conflict_error
        try:
            self._commits.create_text(_commit_file_name(txn.version + 1), txn.to_json())
        except FileExistsError as exc:
            raise conflict_error from exc

    def compact(self, table: Table, min_folders: int = 8) -> None:
        """Compact each partition, or an unpartitioned table, with at least ``min_folders`` directories."""
        with self.change() as txn:
            if table.kept_by:
                dir_counts = {
                    partition: len(txn.folders(table, [partition]))
                    for partition in txn.parts(table)
                }
                if partitions := [
                    partition
                    for partition, count in dir_counts.items()
                    if count >= min_folders
                ]:
                    txn.replace(table, txn.read(table, partitions), partitions)
            elif len(txn.folders(table)) >= min_folders:
                txn.replace(table, txn.read(table).hint("rebalance"))

    def unused_folders(self, location: str | None = None) -> list[str]:
        """List directories of superseded or aborted writes for the retention policy to clean up.

        Scans the warehouse root, or the external table ``location`` if given. Call this only when
        no job is writing, since a running job's uncommitted directories also appear unused.
        """
        tables = self._last_commit()[1].get("tables", {})
        root, unused_dirs = Folder(self.spark, location or self.path), []
        for table in (name for name in root.names() if not name.startswith("_")):
            active_dirs = {
                path for paths in tables.get(table, {}).values() for path in paths
            }
            for write_dir in (
                name for name in root.names(table) if name.startswith(_WRITE_DIR_PREFIX)
            ):
                partition_dirs = [
                    f"{write_dir}/{n}"
                    for n in root.names(f"{table}/{write_dir}")
                    if "=" in n
                ]
                unused_dirs += [
                    f"{table}/{path}"
                    for path in partition_dirs or [write_dir]
                    if path not in active_dirs
                ]
        return [f"{root.path}/{path}" for path in unused_dirs]

    def _last_version(self) -> int:
        commit_files = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        return int(commit_files[-1].removesuffix(".json")) if commit_files else 0

    def _last_commit(self) -> tuple[int, dict]:
        version = self._last_version()
        content = (
            json.loads(self._commits.read_text(_commit_file_name(version)))
            if version
            else {}
        )
        return version, content
