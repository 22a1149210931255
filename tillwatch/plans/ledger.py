"""Load metadata: the registry of loaded files and the index of fact partitions per load.

Both are committed atomically with the rows they describe.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillwatch.functions.time import to_day
from tillwatch.storage import catalog
from tillwatch.storage.warehouse import PendingCommit, Day, State

_NEW_LOAD_MONTHS_KEY = "months_with_new_loads"


def append_facts(
    change: PendingCommit, facts: DataFrame, presorted: bool = False
) -> list[Day]:
    """Append facts partitioned by transaction day, index their loads, and return the days written.

    ``branch`` and ``file_date`` default to null if the input lacks these source file columns.
    """
    new_columns = {
        name: lit(None) for name in ("branch", "file_date") if name not in facts.columns
    }
    new_columns["trans_day"] = to_day("trans_date")
    if days := change.append(
        catalog.FACTS, facts.withColumns(new_columns), presorted=presorted
    ):
        index_loads(change, change.read_last_write(catalog.FACTS, days))
    return days


def index_loads(change: PendingCommit, facts: DataFrame) -> None:
    """Add row counts per load and day to the index, for stored facts that are not yet indexed."""
    entries = facts.groupBy("load_id", "trans_day").agg(count("*").alias("operations"))
    change.append(catalog.LOAD_DAYS, entries)


def read_load_index(state: State, loads: DataFrame | None = None) -> DataFrame:
    """Return net operation counts per ``load_id`` and ``trans_day``, optionally only for ``loads``."""
    entries = state.read(catalog.LOAD_DAYS)
    if loads is not None:
        entries = entries.join(loads, "load_id", "semi")
    totals = entries.groupBy("load_id", "trans_day").agg(
        F.sum("operations").alias("operations")
    )
    return totals.filter("operations > 0")


def append_reversal_entries(change: PendingCommit, entries: DataFrame) -> None:
    """Reverse entries from ``read_load_index`` by appending negated counts, avoiding a rewrite."""
    change.append(
        catalog.LOAD_DAYS, entries.withColumn("operations", -col("operations"))
    )


def read_registry_partitions(state: State, months: Iterable[date]) -> DataFrame:
    """Read the registry partitions for ``months``, plus the null partition."""
    return state.read(catalog.LOAD_REGISTRY, [*months, None])


def register(change: PendingCommit, loads: DataFrame) -> None:
    """Append loads to the registry and mark their months as pending for the next report run."""
    if months := change.append(catalog.LOAD_REGISTRY, loads):
        change.marks[_NEW_LOAD_MONTHS_KEY] = sorted(
            {*change.marks.get(_NEW_LOAD_MONTHS_KEY, []), *map(str, months)}
        )


def unregister_loads(change: PendingCommit, loads: DataFrame) -> None:
    """Delete loads from the registry, rewriting only the affected monthly partitions."""
    table = catalog.LOAD_REGISTRY
    months = [
        month for (month,) in loads.select(table.derive(change)).distinct().collect()
    ]
    change.replace(
        table, change.read(table, months).join(loads, "load_id", "anti"), months
    )


def take_new_loads(change: PendingCommit) -> DataFrame:
    """Return all loads in months appended to since the last call; only these can have new days."""
    pending_months = change.marks.pop(_NEW_LOAD_MONTHS_KEY, [])
    if str(None) in pending_months:
        return change.read(catalog.LOAD_REGISTRY)
    return read_registry_partitions(change, map(date.fromisoformat, pending_months))
