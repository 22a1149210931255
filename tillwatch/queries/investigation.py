"""Fraud investigation queries: exposure, activity, report summaries and network analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import activity, exposure, findings, networks
from tillwatch.operators.blacklist import build_intervals
from tillwatch.operators.report import EVENT_TYPES, sequence_hits
from tillwatch.operators.sequence_rules import CardSequences
from tillwatch.operators.terminals import TerminalLookup
from tillwatch.queries.defaults import LAST_STORED_DAY
from tillwatch.queries.fraud import (
    compute_all_findings,
    build_rules_for_stored_days,
    prepare_sequences_and_terminals,
)
from tillwatch.sources.tables import Tables
from tillwatch.storage.scratch import materialize


def blacklisted_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Screen each client against the blacklist and count the cards that would need blocking."""
    tables = Tables(spark, sf_dir)
    return exposure.screen_clients(
        tables.master, build_intervals(tables["blacklist_snapshots"])
    )


def blacklist_notice_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the amounts transacted on blacklisted passports before the bank received the entry."""
    tables = Tables(spark, sf_dir)
    blacklist = build_intervals(tables["blacklist_snapshots"])
    return exposure.find_late_notice_exposure(
        tables["card_transactions"], tables.master, blacklist
    )


def expiring_documents(
    spark: SparkSession, sf_dir: str, as_of: date = LAST_STORED_DAY
) -> DataFrame:
    """Return passports and contracts expiring within 30 days, with recent card activity."""
    tables = Tables(spark, sf_dir)
    return exposure.expiring_documents(
        tables["card_transactions"], tables.master, as_of
    )


def card_velocity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each transaction with its card's activity over trailing 1-hour and 24-hour windows."""
    return activity.card_velocity(Tables(spark, sf_dir)["card_transactions"])


def turnover_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up transaction counts, rejections and turnover by day, city and terminal type."""
    tables = Tables(spark, sf_dir)
    terminals = TerminalLookup.from_snapshots(tables["terminal_snapshots"])
    return activity.turnover_rollup(tables["card_transactions"], terminals)


def terminal_hotspots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank terminals by the number of cards flagged for city hopping or amount guessing."""
    tables = Tables(spark, sf_dir)
    hits = sequence_hits(*prepare_sequences_and_terminals(tables))
    return activity.terminal_hotspots(tables["card_transactions"], hits)


def compromised_terminals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find possible skimming: terminals several cards used in the week before their first city hop."""
    tables = Tables(spark, sf_dir)
    sequences, terminals = prepare_sequences_and_terminals(tables)
    city_hops = sequences.city_hops(terminals)
    return activity.compromised_terminals(tables["card_transactions"], city_hops)


def fraud_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count findings and distinct passports by day and fraud type, with totals for both dimensions."""
    return findings.summarize_findings(compute_all_findings(Tables(spark, sf_dir)))


def repeat_offenders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 passports to review, ranked by distinct fraud types and active days."""
    return findings.rank_top_offenders(compute_all_findings(Tables(spark, sf_dir)))


def review_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of up to 10 findings per day and fraud type."""
    return findings.stratified_sample(
        materialize(compute_all_findings(Tables(spark, sf_dir)), "findings")
    )


def rule_precision(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each rule against investigator labels and count the hits unique to that rule."""
    tables = Tables(spark, sf_dir)
    hits = build_rules_for_stored_days(tables).hits(tables["card_transactions"])
    rule_labels = {rule: f"fraud_{rule}" for rule in EVENT_TYPES}
    return findings.evaluate_rules(hits, tables["fraud_labels"], rule_labels)


def client_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group client records into connected components by shared passport or phone number."""
    return networks.find_identity_groups(Tables(spark, sf_dir)["bank_clients"])


def blacklist_link_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return clients connected to a blacklisted passport, with their shortest-path distance."""
    tables = Tables(spark, sf_dir)
    blacklist = build_intervals(tables["blacklist_snapshots"])
    return networks.compute_blacklist_distance(
        tables["bank_clients"], tables["accounts"], blacklist
    )


def guessing_rings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find fraud rings of cards and terminals connected by amount-guessing transactions."""
    transactions = Tables(spark, sf_dir)["card_transactions"]
    return networks.guessing_rings(
        transactions, CardSequences(transactions).guessed_amounts()
    )


def card_risk_propagation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propagate risk from cards flagged for amount guessing through the card-terminal graph."""
    transactions = Tables(spark, sf_dir)["card_transactions"]
    return networks.propagate_risk(
        transactions, CardSequences(transactions).guessed_amounts()
    )
