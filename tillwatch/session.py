"""SparkSession defaults, library configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.tillwatch.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# Opening an input file takes about as long as parsing this many bytes.
FILE_OPEN_COST = "64k"

# Performance tuning only; none of these settings affect results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tillwatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count threshold above which a group is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def build_small_file_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings, tuned to scan many small files with few tasks.

    By default Spark starts one listing task per path and assumes a 4 MiB open cost per file.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    parallelism = spark.sparkContext.defaultParallelism
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )
    session.conf.set("spark.sql.files.openCostInBytes", FILE_OPEN_COST)
    return session


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently so small jobs share the cluster; return their results."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
