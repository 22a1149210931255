"""Spark jobs that list, write, checksum and move whole files. All are safe to retry."""

import hashlib
import posixpath
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, count
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified_micros": pa.int64()}
)
_BYTES_PER_READ = 4 << 20


@dataclass(frozen=True)
class Mount:
    """A mapping from a Spark path (``folder``) to its path on a PyArrow file system (``base``)."""

    folder: str
    kind: str
    base: str
    options: Mapping[str, Any] = field(default_factory=dict, repr=False)

    def open(self) -> tuple[fs.FileSystem, str]:
        """Connect from the current process and return the file system and base path."""
        match self.kind:
            case "local":
                return fs.LocalFileSystem(), self.base
            case "s3":
                return fs.S3FileSystem(**self.options), self.base
            case "hdfs":
                return fs.HadoopFileSystem(**self.options), self.base
        return fs.FileSystem.from_uri(self.base)

    def names(self) -> list[str]:
        """Return the sorted entry names from one directory listing, with no per-entry calls."""
        filesystem, base_path = self.open()
        entries = filesystem.get_file_info(
            fs.FileSelector(base_path, allow_not_found=True)
        )
        return sorted(entry.base_name for entry in entries)


def list_files(entries_df: DataFrame, root: Mount) -> DataFrame:
    """List all files at or under each ``name`` entry of ``root``, with paths relative to ``root``.

    Unlike Spark's file sources, this includes empty files.
    """
    return entries_df.select("name").mapInArrow(
        partial(_list_file_batches, root), from_arrow_schema(_LISTING_SCHEMA)
    )


def write_files(files_df: DataFrame, root: Mount) -> None:
    """Atomically write each ``content`` to its ``path`` under ``root``, skipping existing files."""
    files_df.select("path", "content").mapInArrow(
        partial(_write, root), "path string"
    ).count()


def digest_files(files_df: DataFrame, root: Mount) -> DataFrame:
    """Add a ``sha256`` hex digest of the file at each full ``path`` under ``root``."""
    return files_df.mapInArrow(
        partial(_digest_batches, root), f"{files_df.schema.toDDL()}, sha256 string"
    )


def move_files(moves_df: DataFrame, roots: Sequence[Mount]) -> None:
    """Move each ``source`` to its ``target``, both full paths under ``roots`` in the same store.

    A target with different content is never overwritten; the moved file gets a numeric suffix
    instead. Object stores move by copying and then deleting, so a target with identical content
    is treated as an interrupted move, which is retried.
    """
    if any(
        (root.kind, root.options) != (roots[0].kind, roots[0].options) for root in roots
    ):
        raise ValueError(f"these folders do not share one connection: {roots}")
    moves_df.select("source", "target").foreachPartition(
        partial(_move_partition_files, roots)
    )


def _list_file_batches(
    root: Mount, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = root.open()
    for batch in batches:
        for entry in filesystem.get_file_info(
            [f"{base_path}/{name}" for name in batch["name"].to_pylist()]
        ):
            file_infos = [entry]
            if entry.type == fs.FileType.Directory:
                file_infos = filesystem.get_file_info(
                    fs.FileSelector(entry.path, recursive=True)
                )
            rows = [
                {
                    "path": info.path.removeprefix(f"{base_path}/"),
                    "size": info.size,
                    "modified_micros": info.mtime_ns // 1000,
                }
                for info in file_infos
                if info.is_file
            ]
            yield pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)


def _rename(filesystem: fs.FileSystem, source: str, target: str) -> None:
    if filesystem.type_name != "s3":
        filesystem.create_dir(posixpath.dirname(target))
    filesystem.move(source, target)


def _write(root: Mount, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = root.open()
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            if not filesystem.get_file_info(f"{base_path}/{path}").is_file:
                temp_path = f"{base_path}/_draft-{uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                _rename(filesystem, temp_path, f"{base_path}/{path}")
        yield batch.select(["path"])


def _sha256(filesystem: fs.FileSystem, path: str) -> str:
    digest = hashlib.sha256()
    with filesystem.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(_BYTES_PER_READ):
            digest.update(chunk)
    return digest.hexdigest()


def _digest_batches(
    root: Mount, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = root.open()
    for batch in batches:
        paths = (
            base_path + path.removeprefix(root.folder)
            for path in batch["path"].to_pylist()
        )
        digests = pa.array([_sha256(filesystem, path) for path in paths], pa.string())
        yield batch.append_column("sha256", digests)


def _is_absent_or_identical(
    filesystem: fs.FileSystem, target: str, source_info: fs.FileInfo
) -> bool:
    target_info = filesystem.get_file_info(target)
    if not target_info.is_file:
        return target_info.type == fs.FileType.NotFound
    return target_info.size == source_info.size and _sha256(
        filesystem, target
    ) == _sha256(filesystem, source_info.path)


def _move_partition_files(roots: Sequence[Mount], rows: Iterator) -> None:
    connections = {f"{root.folder}/": root.open() for root in roots}

    def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
        filesystem, base_path = connections[
            prefix := next(filter(path.startswith, connections))
        ]
        return filesystem, f"{base_path}/{path.removeprefix(prefix)}"

    for row in rows:
        (filesystem, source), (_, target) = map(resolve_path, row)
        # A previous attempt may have already moved the file.
        if (source_info := filesystem.get_file_info(source)).is_file:
            candidates = chain([target], (f"{target}.{suffix}" for suffix in count(1)))
            _rename(
                filesystem,
                source,
                next(
                    path
                    for path in candidates
                    if _is_absent_or_identical(filesystem, path, source_info)
                ),
            )
