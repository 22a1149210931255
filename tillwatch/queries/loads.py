"""Queries that run the loaders against the ``landing_files`` table.

Each query unpacks ``landing_files`` into a new landing directory and runs the production job to
load it into a new warehouse. Both are created in shared scratch space.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from tillwatch.frames import collect_distinct_days, union_all
from tillwatch.functions.time import DAY, TICK, date_literal, to_day, interval
from tillwatch.operators.blacklist import INTERVAL_COLUMNS
from tillwatch.operators.cleaning import parse_operations
from tillwatch.operators.intake import (
    BAD_HEADER,
    HEADER_ERROR_COLUMNS,
    Intake,
    of_feeds,
    parse_file_names,
)
from tillwatch.operators.terminals import HISTORY_COLUMNS
from tillwatch.plans import loading, migration, staging
from tillwatch.plans.daily import run_daily
from tillwatch.plans.dimensions import load_dimensions
from tillwatch.queries.defaults import SIMULATED_FAILURE_DATE, RUN_TIME
from tillwatch.schemas import (
    BLACKLIST_FEED,
    FEEDS,
    OPERATION_COLUMNS,
    TERMINAL_FEED,
    TRANSACTION_FEED,
    Feed,
)
from tillwatch.session import run_in_parallel
from tillwatch.sources.buckets import Buckets
from tillwatch.sources.connection import ObjectStore
from tillwatch.sources.landing import Landing
from tillwatch.sources.tables import Tables
from tillwatch.storage import catalog
from tillwatch.storage.scratch import materialize, new_scratch_path
from tillwatch.storage.warehouse import Warehouse

LOADED_FACT_COLUMNS = (*OPERATION_COLUMNS, "branch", "file_date")


class _SimulatedFailure(Exception):
    """Raised to abort the first run in the crash recovery simulation."""


def unpack_files(tables: Tables, feeds: Sequence[Feed] = FEEDS) -> Landing:
    """Create a landing directory with the files that the loaders for ``feeds`` inspect."""
    files_df = of_feeds(parse_file_names(tables["landing_files"]), feeds)
    return Landing.temporary(tables.spark).receive(files_df)


def initialize_warehouse(tables: Tables) -> Warehouse:
    """Create a temporary warehouse seeded with only the existing load registry."""
    warehouse = Warehouse.temporary(tables.spark)
    migration.import_registry(warehouse, tables["load_registry"])
    return warehouse


def prepare_intake(tables: Tables, *feeds: Feed) -> Intake:
    """Decode and classify the landing files for the given feeds (all feeds by default)."""
    feeds = feeds or FEEDS
    return loading.read_landing(
        unpack_files(tables, feeds), tables["load_registry"], feeds
    )


def _prepare_load(tables: Tables, feeds: Sequence[Feed] = FEEDS) -> list:
    steps = (lambda: initialize_warehouse(tables), lambda: unpack_files(tables, feeds))
    return run_in_parallel(tables.spark, *steps)


def _build_master_warehouse(tables: Tables) -> Warehouse:
    warehouse = initialize_warehouse(tables)
    load_dimensions(
        warehouse, {name: tables[name] for name in catalog.DIMENSIONS}, width=None
    )
    return warehouse


def _load(
    spark: SparkSession, sf_dir: str, feed: Feed, run_time: datetime
) -> Warehouse:
    warehouse, landing = _prepare_load(Tables(spark, sf_dir), [feed])
    loading.load_feeds(warehouse, landing, run_time, [feed])
    return warehouse


def load_transactions(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load each accepted transaction file exactly once and return the fact table."""
    warehouse = _load(spark, sf_dir, TRANSACTION_FEED, run_time)
    return warehouse.read(catalog.FACTS).select(*LOADED_FACT_COLUMNS)


def load_terminals(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge the accepted terminal workbooks in date order and return the terminal history."""
    warehouse = _load(spark, sf_dir, TERMINAL_FEED, run_time)
    return warehouse.read(catalog.TERMINAL_HISTORY).select(*HISTORY_COLUMNS)


def load_blacklist(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge the accepted month-to-date workbooks in date order and return the blacklist."""
    warehouse = _load(spark, sf_dir, BLACKLIST_FEED, run_time)
    return warehouse.read(catalog.BLACKLIST).select(*INTERVAL_COLUMNS)


def daily_run(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily pipeline from landing files to report and return the fraud mart."""
    tables = Tables(spark, sf_dir)
    steps = (lambda: _build_master_warehouse(tables), lambda: unpack_files(tables))
    warehouse, landing = run_in_parallel(spark, *steps)
    run_daily(spark, landing.path, warehouse.path, run_time)
    return warehouse.read(catalog.FRAUD_MART).drop("id")


def incremental_daily_run(
    spark: SparkSession, sf_dir: str, runs_at: time = RUN_TIME.time()
) -> DataFrame:
    """Replay the daily runs on one warehouse and return all findings, including withdrawn ones.

    Each run sees only the files that had arrived by its run time. ``report_dt`` identifies the run
    that added a finding to the mart. Rows with a null ``withdrawn_on`` make up the final mart.
    """
    tables = Tables(spark, sf_dir)
    mart = catalog.FRAUD_MART
    warehouse = _build_master_warehouse(tables)
    landing = Landing.temporary(spark)
    run_offset = datetime.combine(date.min, runs_at) - datetime.min
    run_date = to_day(col("arrived_at") + interval(DAY - run_offset - TICK))
    files_df = tables["landing_files"]
    withdrawn_dfs = []
    for day in collect_distinct_days(files_df, run_date):
        landing.receive(files_df.filter(run_date == date_literal(day)))
        before = warehouse.state()
        _, rebuilt_days = run_daily(
            spark, landing.path, warehouse.path, datetime.combine(day, runs_at)
        )
        removed_df = before.read(mart, rebuilt_days).join(
            warehouse.read(mart, rebuilt_days), "id", "anti"
        )
        withdrawn_dfs.append(removed_df.withColumn("withdrawn_on", date_literal(day)))
    final_df = warehouse.read(mart).withColumn("withdrawn_on", date_literal(None))
    return union_all([final_df, *withdrawn_dfs]).drop("id")


def bucket_intake(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run all three loaders against an object store and return the bucket inventory.

    Buckets are simulated with directories. Each object is listed with the checksum of its stored
    bytes and, if it is the delivery that was loaded, its row count from the load registry.
    """
    tables = Tables(spark, sf_dir)
    store = ObjectStore(new_scratch_path(spark, "object-store"))
    buckets = Buckets(spark, store)
    steps = (
        lambda: initialize_warehouse(tables),
        lambda: buckets.receive(tables["landing_files"]),
    )
    warehouse, _ = run_in_parallel(spark, *steps)
    loading.load_from_store(warehouse, store, run_time)

    objects_df = materialize(buckets.inventory(), "objects")
    naming = buckets.names
    loads_df = warehouse.read(catalog.LOAD_REGISTRY).filter(
        col("row_count").isNotNull()
    )
    archived_name = concat("file_name", lit(naming.archived_object_suffix))
    row_counts_df = (
        objects_df.filter(col("bucket").endswith(naming.archive_bucket_suffix))
        .groupBy("branch", "file_name")
        .agg(min_by("file_id", struct("arrived_at", "file_id")).alias("file_id"))
        .join(loads_df.withColumn("file_name", archived_name), ["branch", "file_name"])
        .select("file_id", "row_count")
    )
    return objects_df.join(row_counts_df, "file_id", "left").selectExpr(
        "file_id", "bucket", "file_name AS object_name", "sha256", "row_count"
    )


def resume_loads(
    spark: SparkSession,
    sf_dir: str,
    stop_on: date = SIMULATED_FAILURE_DATE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Simulate a failed run, a restart and one more run, then return the load registry rows.

    The first run fails after writing the data for files dated up to ``stop_on`` but before
    registering them. Row counts for transaction files are computed from the fact table itself.
    """
    warehouse, landing = _prepare_load(Tables(spark, sf_dir))
    with suppress(_SimulatedFailure), warehouse.change() as txn:
        registry_df = txn.read(catalog.LOAD_REGISTRY)
        intake = loading.read_landing(
            landing, registry_df, only=col("file_date") <= stop_on
        )
        loading.write_load_data(txn, intake, run_time)
        raise _SimulatedFailure
    for _ in range(2):
        loading.load_feeds(
            Warehouse(spark, warehouse.path), Landing(spark, landing.path), run_time
        )
    fact_counts_df = warehouse.read(catalog.FACTS).groupBy("load_id").count()
    is_transaction_file = col("category_type") == TRANSACTION_FEED.category
    row_count = when(is_transaction_file, coalesce("count", lit(0))).otherwise(
        col("row_count")
    )
    return (
        warehouse.read(catalog.LOAD_REGISTRY)
        .filter(col("row_count").isNotNull())
        .join(fact_counts_df, "load_id", "left")
        .withColumn("row_count", row_count)
        .select(
            "branch",
            "file_name",
            "category_type",
            "file_create_dt",
            "row_count",
            "process_dt",
        )
    )


def file_triage(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Classify each landing file as accepted, skipped or rejected, and quarantine the rejects."""
    intake = prepare_intake(Tables(spark, sf_dir))
    with Warehouse.temporary(spark).change() as txn:
        loading.quarantine_files(txn, intake, run_time)
    return intake.files.select(
        "file_id", "branch", "file_name", "category_type", "file_date", "status"
    )


def header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the missing, unexpected and duplicate columns of each file with an invalid header."""
    empty_registry_df = Warehouse.temporary(spark).read(catalog.LOAD_REGISTRY)
    intake = loading.read_landing(
        unpack_files(Tables(spark, sf_dir)), empty_registry_df
    )
    bad_header_df = intake.with_status(BAD_HEADER)
    return bad_header_df.select(
        "file_id", "branch", "category_type", *HEADER_ERROR_COLUMNS
    )


def staging_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage all accepted files and return the staged records as raw, uncleaned strings."""
    warehouse = Warehouse.temporary(spark)
    staging.stage_files(warehouse, prepare_intake(Tables(spark, sf_dir)))
    return union_all(
        [
            warehouse.read(table).select(
                "file_id",
                lit(feed.category).alias("category_type"),
                "file_date",
                "sheet_row",
                array(*feed.columns).alias("cells"),
            )
            for feed, table in catalog.STAGING.items()
        ]
    )


def row_quarantine(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the rejected rows of accepted files with their raw content and rejection reason."""
    with Warehouse.temporary(spark).change() as txn:
        loading.quarantine_rows(
            txn, prepare_intake(Tables(spark, sf_dir)), FEEDS, run_time
        )
    return txn.read(catalog.REJECTED_ROWS).select(
        "file_id", "category_type", "reason", "raw_row"
    )


def clean_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse staged transactions into typed facts, flagging invalid dates and amounts."""
    parsed_df = parse_operations(Tables(spark, sf_dir)["staged_transactions"])
    return parsed_df.select("row_id", *OPERATION_COLUMNS, "status")


def append_staged_facts(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Append the staged facts and return existing and new row counts and total amount per day."""
    tables = Tables(spark, sf_dir)
    warehouse = initialize_warehouse(tables)
    migration.import_facts(warehouse, tables["card_transactions"])
    staging.append_staged(warehouse, tables["staged_transactions"], run_time)
    is_new = col("file_date").isNotNull()
    return (
        warehouse.read(catalog.FACTS)
        .groupBy("trans_day")
        .agg(
            count_if(~is_new).alias("stored_rows"),
            count_if(is_new).alias("appended_rows"),
            F.sum("amt").alias("total_amt"),
        )
    )
