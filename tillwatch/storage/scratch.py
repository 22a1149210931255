"""Intermediate tables, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwatch.storage.folder import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, TemporaryFolder] = {}
_lock = Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the Spark application runs entirely on this machine."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
            folder.remove_at_exit()
            _application_folders[app_id] = folder
        return _application_folders[app_id]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path, cleaned up when the enclosing scratch scope or application ends."""
    parent = _scope.get() or _get_application_folder(spark)
    return f"{parent.path}/{purpose}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created in the block on exit, e.g. after a streaming micro-batch.

    Yields a function that materializes one result outside the scope so that it survives cleanup.
    """
    result_path = new_scratch_path(spark, "result")
    folder = TemporaryFolder(spark, _get_application_folder(spark).path)
    token = _scope.set(folder)
    try:
        yield lambda rows: _write_and_read(rows, result_path)
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    Besides truncating lineage, this prepares a derived table for a join with the fact table. Spark
    knows its actual size before planning and broadcasts it only below the broadcast threshold.
    Above the threshold, both sides are plain shuffles, the only plan shape in which adaptive query
    execution (AQE) splits skewed keys. ``options`` are passed to the Parquet writer.
    """
    return _write_and_read(
        rows, new_scratch_path(rows.sparkSession, purpose), **options
    )


def _write_and_read(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
