"""Queries for the individual fraud rules, their variants, and the jobs that build the report."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.frames import collect_distinct_days
from tillwatch.functions.time import to_day, interval, day_start
from tillwatch.operators import document_rules, registry, report
from tillwatch.operators.blacklist import build_intervals
from tillwatch.operators.owners import card_holders, card_owners, with_contacts
from tillwatch.operators.presence import find_multi_city_visits
from tillwatch.operators.report import HIT_COLUMNS, RuleSettings
from tillwatch.operators.sequence_rules import CardSequences
from tillwatch.operators.terminals import TerminalLookup
from tillwatch.plans import repairs, reporting
from tillwatch.queries.defaults import RUN_TIME
from tillwatch.queries.dimensions import build_card_and_account_history
from tillwatch.session import run_in_parallel
from tillwatch.sources.tables import Tables
from tillwatch.storage.catalog import FINDING_EVIDENCE, FRAUD_MART
from tillwatch.storage.scratch import materialize
from tillwatch.storage.warehouse import Warehouse


def get_last_stored_day(tables: Tables) -> date:
    """Return the date of the latest stored transaction, or ``date.min`` if there are none."""
    return (
        tables["card_transactions"].agg(to_day(F.max("trans_date"))).first()[0]
        or date.min
    )


def build_rules_for_stored_days(tables: Tables) -> report.FraudRules:
    """Build the fraud rules, pruning the many bans that start after the last stored transaction."""
    return reporting.build_archive_rules(tables, last_day=get_last_stored_day(tables))


def compute_all_findings(tables: Tables) -> DataFrame:
    """Evaluate all rules over all stored days and return the findings."""
    transactions = tables["card_transactions"]
    rules, sequences = run_in_parallel(
        tables.spark,
        lambda: build_rules_for_stored_days(tables),
        lambda: CardSequences(transactions),
    )
    return rules.findings(transactions, sequences)


def build_mart(tables: Tables, run_time: datetime = RUN_TIME) -> Warehouse:
    """Create a temporary warehouse whose fraud mart holds the findings for all stored days."""
    warehouse = Warehouse.temporary(tables.spark)
    with warehouse.change() as change:
        change.replace(
            FRAUD_MART,
            report.build_mart_rows(compute_all_findings(tables), run_time.date()),
        )
    return warehouse


def prepare_sequences_and_terminals(
    tables: Tables,
) -> tuple[CardSequences, TerminalLookup]:
    """Build the daily card sequences and the terminal lookup in parallel."""
    sequences, terminals = run_in_parallel(
        tables.spark,
        lambda: CardSequences(tables["card_transactions"]),
        lambda: TerminalLookup.from_snapshots(tables["terminal_snapshots"]),
    )
    return sequences, terminals


def fraud_report(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the fraud mart for all stored days: one row per passport, time and fraud type."""
    return build_mart(Tables(spark, sf_dir), run_time).read(FRAUD_MART)


def report_catch_up(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the findings that the daily job adds for every complete day not yet reported."""
    warehouse = Warehouse.temporary(spark)
    reporting.catch_up(
        warehouse, reporting.ArchiveSource(Tables(spark, sf_dir)), run_time
    )
    return warehouse.read(FRAUD_MART).drop("id")


def late_day_backfill(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill reported days with late-arriving transactions and return a diff of the findings.

    The mart is first restored to its published state: the reported days without their late rows.
    Only cards belonging to the owners of the late rows are then re-evaluated.
    """
    tables = Tables(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    source = reporting.ArchiveSource(tables)
    runs = tables["report_runs"]
    with warehouse.change() as published:
        if reported_days := collect_distinct_days(runs, "report_period"):
            facts = source.operations(published, reported_days)
            on_time = registry.mark_late(facts, tables["load_registry"], runs).filter(
                "NOT is_late"
            )
            findings = source.rules(
                published, reported_days[0], reported_days[-1]
            ).findings(on_time)
            reporting.restore_findings(
                published, findings, reported_days, run_time.date()
            )
    stale_days = reporting.backfill(warehouse, source, run_time)
    old = published.read(FRAUD_MART, stale_days)
    new = warehouse.read(FRAUD_MART, stale_days)
    return report.compare_reports(old, new).replace("changed", "kept", "status")


def backdated_blacklist_backfill(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill reported days for late-arriving blacklist rows and return the corrections.

    The mart is first restored to its published state, using the blacklist as of each report.
    """
    tables = Tables(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    repairs.restore_published_mart(warehouse, tables, run_time)
    corrections = repairs.backfill_blacklist(warehouse, tables, run_time)
    return corrections.join(
        registry.reported_days(tables["report_runs"]), "report_period"
    ).select(*report.FINDING_COLUMNS, "report_period", "reported_at", "status")


def finding_evidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each finding with its supporting transactions and their source files."""
    tables = Tables(spark, sf_dir)
    evidence = (
        build_rules_for_stored_days(tables)
        .evidence(tables["card_transactions"])
        .join(tables["load_registry"], "load_id", "left")
        .withColumn("report_period", to_day("event_dt"))
    )
    return (
        Warehouse.temporary(spark)
        .store(FINDING_EVIDENCE, evidence)
        .drop("report_period")
    )


def _get_document_hits(
    tables: Tables, bans: DataFrame, date_alias: str, *extra_columns: str
) -> DataFrame:
    bans = document_rules.materialize_started_bans(bans, get_last_stored_day(tables))
    hits = document_rules.find_banned_operations(tables["card_transactions"], bans)
    return (
        hits.withColumn("on_expiry_day", to_day("event_dt") == col("document_date"))
        .withColumnRenamed("document_date", date_alias)
        .select(*HIT_COLUMNS, *extra_columns)
        .distinct()
    )


def fraud_expired_passport(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find successful transactions made after the passport of any of the card's owners expired."""
    tables = Tables(spark, sf_dir)
    bans = document_rules.expired_passport_bans(card_owners(tables.master))
    return _get_document_hits(
        tables, bans, "passport_valid_to", "passport_valid_to", "on_expiry_day"
    )


def fraud_blacklisted_passport(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find successful transactions made while any owner of the card had a blacklisted passport."""
    tables = Tables(spark, sf_dir)
    blacklist = build_intervals(tables["blacklist_snapshots"])
    bans = document_rules.blacklist_bans(card_owners(tables.master), blacklist)
    return _get_document_hits(tables, bans, "received_dt", "received_dt")


def fraud_invalid_contract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find successful transactions made after the contract of the card's account expired."""
    tables = Tables(spark, sf_dir)
    bans = document_rules.ended_contract_bans(card_owners(tables.master))
    return _get_document_hits(
        tables, bans, "valid_to", "account", "valid_to", "on_expiry_day"
    )


def _with_owners(tables: Tables, hits: DataFrame, *columns: str) -> DataFrame:
    return with_contacts(hits, card_owners(tables.master)).select(*columns).distinct()


def fraud_different_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions within an hour of the card's previous one that day, but in another city."""
    tables = Tables(spark, sf_dir)
    sequences, terminals = prepare_sequences_and_terminals(tables)
    hits = sequences.city_hops(terminals)
    return _with_owners(tables, hits, *HIT_COLUMNS, "city", "prev_city", "prev_dt")


def fraud_amount_guessing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find approvals after two declines at decreasing amounts within 20 minutes on the same day."""
    tables = Tables(spark, sf_dir)
    hits = CardSequences(tables["card_transactions"]).guessed_amounts()
    return _with_owners(tables, hits, *HIT_COLUMNS, "amt", "first_dt", "first_amt")


def fraud_across_midnight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find city-hop and amount-guessing hits that span midnight, which the daily report misses."""
    tables = Tables(spark, sf_dir)
    settings = RuleSettings(cross_midnight=True)
    event_time = col("trans_date")
    lookback = interval(settings.reach_across_midnight)
    # These patterns fall entirely within one lookback window of midnight, so skip all other hours.
    near_midnight = tables["card_transactions"].filter(
        day_start(to_day(event_time + lookback)) >= event_time - lookback
    )
    sequences, terminals = run_in_parallel(
        spark,
        lambda: CardSequences(near_midnight, cross_midnight=True),
        lambda: TerminalLookup.from_snapshots(tables["terminal_snapshots"]),
    )
    hits = report.sequence_hits(sequences, terminals, settings)
    cross_midnight_hits = hits.filter(to_day("first_dt") < to_day("event_dt"))
    return _with_owners(
        tables, cross_midnight_hits, "rule_name", *HIT_COLUMNS, "first_dt"
    )


def fraud_cities_by_client(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions by clients who used any of their cards in another city in the past hour."""
    tables = Tables(spark, sf_dir)
    holders, terminals = run_in_parallel(
        spark,
        lambda: materialize(card_holders(tables.master), "holders"),
        lambda: TerminalLookup.from_snapshots(tables["terminal_snapshots"]),
    )
    visits = (
        terminals.attach(tables["card_transactions"], "inner")
        .withColumnsRenamed({"trans_date": "event_dt", "terminal_city": "city"})
        .filter(col("city").isNotNull())
        .join(holders, "card_num")
        .select("client_id", "trans_id", "event_dt", "card_num", "city")
    )
    hits = find_multi_city_visits(materialize(visits, "visits"), "client_id")
    return hits.select(*visits.columns, "other_cities", "last_other_dt").distinct()


def guessing_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return amount-guessing chains of more than three transactions, with their full length."""
    return CardSequences(Tables(spark, sf_dir)["card_transactions"]).guessing_chains(
        min_rejects=3
    )


def fraud_contract_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the contract rule using the card and account versions as of each transaction."""
    tables = Tables(spark, sf_dir)
    return document_rules.ended_contracts_as_of(
        tables["card_transactions"], *build_card_and_account_history(tables)
    )


def rule_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the transactions and cards the sequence rules would flag at alternative thresholds."""
    sequences, terminals = prepare_sequences_and_terminals(Tables(spark, sf_dir))
    return sequences.sweep_thresholds(
        terminals,
        city_minutes=(15, 30, 60, 120, 240),
        guessing_minutes=(5, 10, 20, 30, 60),
        reject_counts=(1, 2, 3, 4),
    )
