"""Queries that run the streaming jobs against stored tables.

Each query replays its input in several batches, stops the stream after each batch, resumes it from
its checkpoint, and returns the job's final output table.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.frames import collect_distinct_days
from tillwatch.functions.time import moment
from tillwatch.operators.blacklist import INTERVAL_COLUMNS, build_intervals
from tillwatch.operators.document_rules import materialize_started_bans
from tillwatch.operators.owners import card_owners
from tillwatch.operators.registry import complete_days
from tillwatch.operators.report import document_bans
from tillwatch.operators.terminals import HISTORY_COLUMNS, TerminalLookup
from tillwatch.plans.reporting import build_archive_rules
from tillwatch.queries.defaults import RUN_TIME
from tillwatch.queries.fraud import get_last_stored_day
from tillwatch.queries.loads import LOADED_FACT_COLUMNS, initialize_warehouse
from tillwatch.schemas import TRANSACTION_FEED
from tillwatch.sources.landing import Landing
from tillwatch.sources.tables import Tables
from tillwatch.storage import catalog
from tillwatch.storage.warehouse import Table, Warehouse
from tillwatch.streaming import alerts, ingest
from tillwatch.streaming.runner import (
    REPLAY_BATCHES,
    StreamJob,
    assign_batch_number,
    replay,
)


def _run_streaming_job(job: StreamJob, df: DataFrame, output_table: Table) -> DataFrame:
    return replay(job, df, Warehouse.temporary(df.sparkSession)).read(output_table)


def stream_file_ingest(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest files as they arrive in the landing folder and return the fact table."""
    tables = Tables(spark, sf_dir)
    warehouse = initialize_warehouse(tables)
    landing = Landing.temporary(spark)
    files = tables["landing_files"]
    arrival_offset_seconds = (col("arrived_at") - moment(run_time)).cast("bigint")
    assigned_batch = assign_batch_number(files, arrival_offset_seconds, REPLAY_BATCHES)
    for batch_number in range(REPLAY_BATCHES):
        landing.receive(files.filter(assigned_batch == batch_number))
        ingest.watch_landing(
            warehouse, landing, [TRANSACTION_FEED], run_time
        ).awaitTermination()
    return warehouse.read(catalog.FACTS).select(*LOADED_FACT_COLUMNS)


def stream_terminal_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the terminal history from out-of-order snapshots split across batches."""
    snapshots = Tables(spark, sf_dir)["terminal_snapshots"]
    history = _run_streaming_job(
        ingest.terminal_merge(), snapshots, catalog.TERMINAL_HISTORY
    )
    return history.select(*HISTORY_COLUMNS)


def stream_blacklist_merge(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the blacklist from out-of-order snapshots split across batches."""
    snapshots = Tables(spark, sf_dir)["blacklist_snapshots"]
    blacklist = _run_streaming_job(
        ingest.blacklist_merge(run_time), snapshots, catalog.BLACKLIST
    )
    return blacklist.select(*INTERVAL_COLUMNS)


def stream_fact_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a fact table with redelivered operations deduplicated, however late they arrive."""
    operations = Tables(spark, sf_dir)["card_transactions"]
    return _run_streaming_job(
        ingest.fact_deduplication(), operations, ingest.UNIQUE_FACTS
    ).drop("trans_day")


def stream_fraud_mart(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the fraud mart incrementally by recomputing each complete day affected by a batch."""
    tables = Tables(spark, sf_dir)
    complete_dates = collect_distinct_days(
        complete_days(tables["load_registry"]), "file_date"
    )
    rules = build_archive_rules(tables, last_day=max(complete_dates, default=date.min))
    job = alerts.build_live_mart_job(rules, set(complete_dates), run_time)
    return _run_streaming_job(
        job, tables["card_transactions"], catalog.FRAUD_MART
    ).drop("id")


def stream_document_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for operations with an expired or blacklisted passport or expired contract."""
    tables = Tables(spark, sf_dir)
    bans = document_bans(
        card_owners(tables.master), build_intervals(tables["blacklist_snapshots"])
    )
    job = alerts.build_document_alerts_job(
        materialize_started_bans(bans, get_last_stored_day(tables))
    )
    return _run_streaming_job(
        job, tables["card_transactions"], alerts.DOCUMENT_ALERTS
    ).drop("day")


def stream_city_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for cards used in different cities within an hour, even across midnight."""
    tables = Tables(spark, sf_dir)
    job = alerts.build_city_alerts_job(
        TerminalLookup.from_snapshots(tables["terminal_snapshots"])
    )
    return _run_streaming_job(
        job, tables["card_transactions"], alerts.CITY_ALERTS
    ).drop("day")


def stream_guessing_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for two rejects then a success at decreasing amounts, even across midnight."""
    operations = Tables(spark, sf_dir)["card_transactions"]
    return _run_streaming_job(
        alerts.build_guessing_alerts_job(), operations, alerts.GUESSING_ALERTS
    ).drop("day")


def stream_reject_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20-minute windows in which rejections spiked at a terminal."""
    operations = Tables(spark, sf_dir)["card_transactions"]
    windows = _run_streaming_job(
        alerts.build_terminal_windows_job(), operations, alerts.TERMINAL_WINDOWS
    )
    return alerts.find_reject_spikes(windows).drop("day")
