"""Partition expressions for tables partitioned by a derived value rather than a stored column."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from tillwatch.functions.parsing import parse_file_name
from tillwatch.functions.time import month_start
from tillwatch.storage.warehouse import State

MASTER_BUCKETS = "master_buckets"


def key_bucket(key: str, state: State) -> Column:
    """Hash a card, account or client key to its bucket. Overwrite-only tables use one bucket."""
    return pmod(xxhash64(key), lit(state.marks.get(MASTER_BUCKETS, 1)))


def history_part(key: str, state: State) -> Column:
    """Return a history row's partition ID, separating each bucket's open and closed versions."""
    return 2 * key_bucket(key, state) + col("effective_to").isNotNull().cast("int")


def open_version_partitions(buckets: Iterable[int]) -> list[int]:
    """Return the history partitions that hold the open versions for the given buckets."""
    return [2 * bucket for bucket in buckets]


def closed_version_partitions(buckets: Iterable[int]) -> list[int]:
    """Return the history partitions that hold the closed versions for the given buckets."""
    return [2 * bucket + 1 for bucket in buckets]


def named_day(_: State) -> Column:
    """Parse the date from ``file_name``, or return null if the name matches no feed."""
    return parse_file_name(col("file_name")).file_date


def delivery_month(state: State) -> Column:
    """Return a registered file's month partition, derivable from its name or its recorded date.

    Imported rows where the two disagree go to the null partition, which every lookup includes.
    """
    recorded_month = month_start("file_create_dt")
    return when(
        coalesce(month_start(named_day(state)), recorded_month) == recorded_month,
        recorded_month,
    )
