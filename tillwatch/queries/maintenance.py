"""Queries that run each maintenance job on a new warehouse seeded with the stored facts."""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    min_by,
    pmod,
    size,
    struct,
    when,
    zeroifnull,
)

from tillwatch.frames import collect_distinct_days, create_literal_df, union_all
from tillwatch.functions.operations import TOTAL_TYPE, total_amount
from tillwatch.functions.time import date_literal, to_day
from tillwatch.operators.blacklist import parse_entries
from tillwatch.operators.joins import join_null_safe
from tillwatch.operators.report import compare_reports
from tillwatch.plans import ledger, merging, migration, repairs, reporting, retention
from tillwatch.plans.compaction import TARGET_FILE_BYTES, compact_days
from tillwatch.queries.defaults import RESTORED_CUTOFF, RETENTION_CUTOFF, RUN_TIME
from tillwatch.queries.fraud import build_mart
from tillwatch.session import run_in_parallel, rows_per_task
from tillwatch.sources.tables import Tables
from tillwatch.storage import catalog
from tillwatch.storage.catalog import FACTS, FRAUD_MART
from tillwatch.storage.scratch import new_scratch_path
from tillwatch.storage.warehouse import State, Warehouse


class _StoredFactsSource(reporting.ArchiveSource):
    """Report source that reads facts from the warehouse and lookup tables from an archive."""

    def operations(self, state: State, days: Sequence[date] | None = None) -> DataFrame:
        return state.read(FACTS, days)


def load_rollback(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Roll back duplicate loads of transaction files and summarize rows and findings per day."""
    tables = Tables(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    registry_df = tables["load_registry"]
    source = _StoredFactsSource(tables)
    migration.import_registry(warehouse, registry_df)
    migration.import_facts(warehouse, tables["card_transactions"])
    with warehouse.change() as before:
        reporting.rebuild_days(
            before, source, list(filter(None, before.days(FACTS))), run_time
        )

    first_load_id = min_by("load_id", struct("process_dt", "load_id"))
    first_loads_df = registry_df.groupBy("branch", "file_name").agg(
        first_load_id.alias("load_id")
    )
    repairs.roll_back_loads(
        warehouse, registry_df.join(first_loads_df, "load_id", "anti"), source, run_time
    )

    report_diff_df = compare_reports(
        before.read(FRAUD_MART), warehouse.read(FRAUD_MART)
    )
    status_dfs = [
        before.read(FACTS).selectExpr(
            "trans_day", "'before' AS status", "amt AS amt_before"
        ),
        warehouse.read(FACTS).selectExpr("trans_day", "'after' AS status", "amt"),
        report_diff_df.selectExpr("report_period AS trans_day", "status"),
    ]
    counts = {
        status: count_if(col("status") == status)
        for status in ("before", "after", "added", "changed", "kept", "withdrawn")
    }
    removed_amt = total_amount("amt_before") - total_amount("amt")
    return (
        union_all(status_dfs)
        .groupBy("trans_day")
        .agg(
            (counts["before"] - counts["after"]).alias("removed_rows"),
            counts["after"].alias("kept_rows"),
            removed_amt.cast(TOTAL_TYPE).alias("removed_amt"),
            total_amount("amt").alias("kept_amt"),
            (counts["added"] + counts["changed"] + counts["kept"]).alias("findings"),
            counts["added"].alias("findings_added"),
            counts["withdrawn"].alias("findings_withdrawn"),
        )
    )


def _repartition_by_group(df: DataFrame, number: Column, num_groups: int) -> DataFrame:
    """Repartition so each group ``number`` has its own partitions, as many as its size requires."""
    row_counts = dict(df.groupBy(number).count().collect())
    target_rows = rows_per_task(df.sparkSession)
    partition_counts = [
        ceil(row_counts.get(group, 1) / target_rows) for group in range(num_groups)
    ]
    offsets = list(accumulate(partition_counts, initial=0))
    partition_id = get(lit(offsets), number) + pmod(
        F.hash(*df.columns), get(lit(partition_counts), number)
    )
    return df.repartitionById(offsets[-1], partition_id)


def fact_compaction(
    spark: SparkSession, sf_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the per-load-date files in each day partition and return fact and file statistics."""
    tables = Tables(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    load_dates = collect_distinct_days(tables["load_registry"], to_day("process_dt"))
    date_array = array(*map(date_literal, load_dates)).cast("array<date>")
    # Load date indexes are 1-based; all unregistered loads get index 0.
    date_index = zeroifnull(array_position(date_array, to_day("process_dt"))).cast(
        "int"
    )
    load_times_df = tables["load_registry"].select("load_id", "process_dt")
    facts_df = tables["card_transactions"].join(load_times_df, "load_id", "left")
    with warehouse.change() as before:
        ledger.append_facts(
            before,
            _repartition_by_group(facts_df, date_index, len(load_dates) + 1),
            presorted=True,
        )

    compact_days(warehouse, FACTS, target_bytes)

    after, file_stats = warehouse.state(), []
    for day in before.days(FACTS):
        sizes = before.file_sizes(FACTS, day)
        file_stats.append(
            (day, len(sizes), sum(sizes), len(after.file_sizes(FACTS, day)))
        )
    schema = (
        "trans_day date, files_before bigint, bytes_before bigint, files_after bigint"
    )
    totals_df = (
        after.read(FACTS)
        .join(load_times_df, "load_id", "left")
        .groupBy("trans_day")
        .agg(
            count("*").alias("operations"),
            count_distinct("load_id").alias("loads"),
            size(collect_set(date_index)).cast("bigint").alias("load_dates"),
            F.sum("amt").alias("total_amt"),
        )
    )
    return join_null_safe(
        totals_df, create_literal_df(spark, file_stats, schema), ["trans_day"], "inner"
    )


def warehouse_retention(
    spark: SparkSession, sf_dir: str, cutoff: date = RETENTION_CUTOFF
) -> DataFrame:
    """Move old rows to cold storage and return row counts and amounts by table, day and tier."""
    return _summarize_storage_tiers(
        _build_warehouse_with_retention(spark, sf_dir, cutoff).state()
    )


def cold_day_restore(
    spark: SparkSession, sf_dir: str, cutoff: date = RESTORED_CUTOFF
) -> DataFrame:
    """Restore the latest cold days and return row counts and amounts by table, day and tier."""
    warehouse = _build_warehouse_with_retention(spark, sf_dir, RETENTION_CUTOFF)
    retention.restore_from_cold_storage(warehouse, cutoff)
    return _summarize_storage_tiers(warehouse.state())


def _build_warehouse_with_retention(
    spark: SparkSession, sf_dir: str, cutoff: date
) -> Warehouse:
    tables = Tables(spark, sf_dir)
    warehouse = build_mart(tables)
    with warehouse.change() as txn:
        run_in_parallel(
            spark,
            lambda: ledger.append_facts(txn, tables["card_transactions"]),
            lambda: merging.merge_terminals(txn, tables["terminal_snapshots"]),
            lambda: merging.merge_blacklist(
                txn, parse_entries(tables["blacklist_snapshots"])
            ),
        )
    retention.move_to_cold_storage(
        warehouse, new_scratch_path(spark, "cold-storage"), cutoff
    )
    return warehouse


def _summarize_storage_tiers(state: State) -> DataFrame:
    is_cold = col("is_cold")
    table_specs = {
        "card_transactions": (FACTS, "trans_date"),
        "fraud_report": (FRAUD_MART, "event_dt"),
        "terminal_history": (catalog.TERMINAL_HISTORY, "valid_from"),
        "blacklist_intervals": (catalog.BLACKLIST, "effective_from"),
        "blacklist_audit_log": (catalog.BLACKLIST_EVENTS, "file_date"),
    }
    tier_dfs = [
        df.select(
            lit(name).alias("table_name"),
            to_day(time_col).alias("day"),
            lit(in_cold_storage).alias("is_cold"),
            *{"amt"}.intersection(df.columns),
        )
        for name, (table, time_col) in table_specs.items()
        for in_cold_storage, df in (
            (False, state.read(table)),
            (True, retention.read_cold_storage(state, table)),
        )
    ]
    return (
        union_all(tier_dfs)
        .groupBy("table_name", "day")
        .agg(
            count_if(~is_cold).alias("kept_rows"),
            count_if(is_cold).alias("cold_rows"),
            total_amount(when(~is_cold, col("amt"))).alias("kept_amt"),
            total_amount(when(is_cold, col("amt"))).alias("cold_amt"),
        )
    )
