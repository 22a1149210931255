"""Intermediate report steps, for debugging why a day is pending or an operation was flagged."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, date_sub

from tillwatch.frames import collect_distinct_days
from tillwatch.functions.identity import full_name as spelled_name
from tillwatch.functions.identity import passport_key
from tillwatch.functions.operations import has_final_result
from tillwatch.functions.time import (
    date_literal,
    moment,
    month_start,
    next_month_start,
    is_within_interval,
)
from tillwatch.operators import registry, report
from tillwatch.operators.blacklist import build_intervals
from tillwatch.operators.document_rules import (
    find_banned_operations,
    blacklist_bans,
    expiry_timestamp,
)
from tillwatch.operators.owners import card_owners
from tillwatch.operators.sequence_rules import GUESSING_WINDOW, CardSequences
from tillwatch.operators.terminals import TerminalLookup
from tillwatch.plans.colocation import colocate, operations_with_owners
from tillwatch.plans.dimensions import load_dimensions
from tillwatch.plans.migration import import_facts
from tillwatch.plans.reporting import filter_by_days
from tillwatch.queries.defaults import LAST_STORED_DAY, RUN_TIME
from tillwatch.queries.fraud import (
    compute_all_findings,
    build_rules_for_stored_days,
    prepare_sequences_and_terminals,
)
from tillwatch.sources.tables import Tables
from tillwatch.storage.catalog import DIMENSIONS
from tillwatch.storage.scratch import materialize
from tillwatch.storage.warehouse import Warehouse

_BASE_OPERATION_COLUMNS = ("trans_id", "trans_date", "card_num")


def report_high_water_mark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest reported day and the latest fully loaded day."""
    tables = Tables(spark, sf_dir)
    return registry.complete_days(tables["load_registry"]).agg(
        date_literal(registry.high_water_mark(tables["report_runs"])).alias(
            "last_reported"
        ),
        F.max("file_date").alias("last_complete"),
    )


def complete_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the days with all three feeds loaded, and when each day first became complete."""
    return registry.complete_days(Tables(spark, sf_dir)["load_registry"])


def pending_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the complete days that have not been reported yet."""
    tables = Tables(spark, sf_dir)
    return registry.pending_days(tables["load_registry"], tables["report_runs"])


def run_clock(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each pending day with a processing timestamp and report date from ``run_time``."""
    return pending_days(spark, sf_dir).select(
        col("file_date").alias("report_period"),
        moment(run_time).alias("process_dt"),
        date_literal(run_time.date()).alias("report_dt"),
    )


def day_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the operations on pending days, which are the input to the next report."""
    days = collect_distinct_days(pending_days(spark, sf_dir), "file_date")
    return filter_by_days(Tables(spark, sf_dir)["card_transactions"], days)


def result_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return operations eligible for the guessing rule (result is exactly SUCCESS or REJECT)."""
    return Tables(spark, sf_dir)["card_transactions"].filter(has_final_result())


def full_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each client's full name as formatted in the report."""
    return Tables(spark, sf_dir)["bank_clients"].select(
        "client_id", spelled_name().alias("fio")
    )


def owner_join(
    spark: SparkSession, sf_dir: str, buckets: int | None = None
) -> DataFrame:
    """Join each operation to every account and client linked to its card.

    Facts and owners are first co-located into ``buckets`` buckets, by default one per core.
    """
    tables = Tables(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    load_dimensions(warehouse, {name: tables[name] for name in DIMENSIONS}, width=None)
    import_facts(warehouse, tables["card_transactions"])
    colocate(warehouse, buckets or spark.sparkContext.defaultParallelism)
    owner_columns = ("account", "client_id")
    return operations_with_owners(warehouse.state(), owner_columns).select(
        *_BASE_OPERATION_COLUMNS, *owner_columns
    )


def expiry_predicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag operations linked to an expired passport or contract, regardless of their result."""
    tables = Tables(spark, sf_dir)
    expiry_columns = {
        "passport_expired": "passport_valid_to",
        "contract_ended": "valid_to",
    }
    earliest_expiries = (
        card_owners(tables.master)
        .groupBy("card_num")
        .agg(*[F.min(column).alias(column) for column in expiry_columns.values()])
    )
    expiry_flags = [
        (col("trans_date") >= expiry_timestamp(column))
        .eqNullSafe(True)
        .alias(flag_name)
        for flag_name, column in expiry_columns.items()
    ]
    joined = tables["card_transactions"].join(
        materialize(earliest_expiries, "expiries"), "card_num"
    )
    return joined.select(*_BASE_OPERATION_COLUMNS, *expiry_flags)


def terminal_asof_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each operation to its terminal's type and city as of that day; drop unmatched rows."""
    tables = Tables(spark, sf_dir)
    terminals = TerminalLookup.from_snapshots(tables["terminal_snapshots"])
    joined = terminals.attach(tables["card_transactions"], "inner")
    return joined.select(
        *_BASE_OPERATION_COLUMNS, "terminal", "terminal_type", "terminal_city"
    )


def _build_blacklist(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build_intervals(Tables(spark, sf_dir)["blacklist_snapshots"])


def month_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first and last day of the month in which each blacklist row can cause findings."""
    return _build_blacklist(spark, sf_dir).select(
        "passport_num",
        "listed_on",
        month_start("received_dt").alias("first_day"),
        date_sub(next_month_start("received_dt"), 1).alias("last_day"),
    )


def blacklist_month_slice(
    spark: SparkSession, sf_dir: str, day: date = LAST_STORED_DAY
) -> DataFrame:
    """Return the blacklist rows received in the month of ``day``, as used by that day's report."""
    in_month = month_start("received_dt") == date_literal(day.replace(day=1))
    return _build_blacklist(spark, sf_dir).filter(in_month)


def blacklist_left_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join clients to the blacklist on the normalized passport number."""
    clients = Tables(spark, sf_dir)["bank_clients"].selectExpr(
        "client_id", "passport_num passport"
    )
    blacklist = materialize(_build_blacklist(spark, sf_dir), "listed")
    return clients.join(
        blacklist, passport_key("passport") == col("passport_num"), "left"
    )


def blacklist_interval_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the successful operations made while any of the card's owners was blacklisted."""
    tables = Tables(spark, sf_dir)
    bans = blacklist_bans(card_owners(tables.master), _build_blacklist(spark, sf_dir))
    intervals = materialize(
        bans.select("card_num", "banned_from", "banned_to").distinct(), "bans"
    )
    hits = find_banned_operations(tables["card_transactions"], intervals)
    return hits.select("trans_id", "event_dt", "card_num").distinct()


def lag_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return operations at known terminals with the card's previous city and time that day."""
    sequences, terminals = prepare_sequences_and_terminals(Tables(spark, sf_dir))
    operations = sequences.with_previous_city(terminals)
    return operations.select(*_BASE_OPERATION_COLUMNS, "city", "prev_city", "prev_dt")


def lag_attempts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each successful or rejected attempt with the card's previous two that day."""
    sequences = CardSequences(Tables(spark, sf_dir)["card_transactions"])
    lag_columns = [
        col(f"back_{offset}.{name}").alias(f"{name}_{offset}")
        for offset in (1, 2)
        for name in ("trans_date", "oper_result", "amt")
    ]
    attempts = sequences.with_previous_attempts(2)
    return attempts.select(*_BASE_OPERATION_COLUMNS, "oper_result", "amt", *lag_columns)


def interval_bound(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each attempt and the previous two fall within ``GUESSING_WINDOW``."""
    in_window = is_within_interval("trans_date_2", "trans_date", GUESSING_WINDOW)
    return lag_attempts(spark, sf_dir).select(
        *_BASE_OPERATION_COLUMNS, "trans_date_2", in_window.alias("in_time")
    )


def union_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the union of all five rules' hits, before they are merged into findings."""
    tables = Tables(spark, sf_dir)
    return (
        build_rules_for_stored_days(tables).hits(tables["card_transactions"]).distinct()
    )


def finding_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each hit to the report schema and label it with its fraud type."""
    return report.label_hits(union_findings(spark, sf_dir))


def dedupe_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate hits into one finding per passport, event time and fraud type."""
    return compute_all_findings(Tables(spark, sf_dir))


def report_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all findings sorted by passport, event time and fraud type, with nulls last."""
    sort_keys = [asc_nulls_last(name) for name in report.FINDING_KEY]
    return materialize(compute_all_findings(Tables(spark, sf_dir)), "findings").orderBy(
        *sort_keys
    )
