"""Streaming jobs that monitor incoming operations: rule alerts, rejection spikes and the live mart."""

from collections.abc import Callable, Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, window

from tillwatch.frames import collect_distinct_days
from tillwatch.functions.operations import is_rejected, total_amount
from tillwatch.functions.time import is_in_days, to_day, expand_days
from tillwatch.operators.document_rules import find_banned_operations
from tillwatch.operators.joins import join_null_safe
from tillwatch.operators.report import FraudRules
from tillwatch.operators.sequence_rules import (
    CITY_WINDOW,
    GUESSING_WINDOW,
    MIN_REJECTS,
    CardSequences,
)
from tillwatch.operators.terminals import TerminalLookup
from tillwatch.plans.ledger import append_facts
from tillwatch.plans.reporting import store_findings
from tillwatch.storage import catalog, cold
from tillwatch.storage.scratch import materialize
from tillwatch.storage.warehouse import PendingCommit, Table
from tillwatch.streaming.runner import StreamJob

_ALERT_BASE_SCHEMA = "card_num string, trans_id string, event_dt timestamp_ntz"
_SEEN_BASE_SCHEMA = "card_num string, trans_id string, trans_date timestamp_ntz"


def _day_partitioned_table(name: str, schema: str) -> Table:
    return Table(name, f"{schema}, day date", kept_by="day")


DOCUMENT_ALERTS = _day_partitioned_table(
    "document_alerts",
    "rule_name string, trans_id string, event_dt timestamp_ntz, card_num string, passport string",
)
CITY_ALERTS = _day_partitioned_table(
    "city_alerts",
    f"{_ALERT_BASE_SCHEMA}, city string, prev_city string, prev_dt timestamp_ntz",
)
GUESSING_ALERTS = _day_partitioned_table(
    "guessing_alerts",
    f"{_ALERT_BASE_SCHEMA}, amt decimal(18,2), first_dt timestamp_ntz, first_amt decimal(18,2)",
)
TERMINAL_WINDOWS = _day_partitioned_table(
    "terminal_windows",
    "terminal string, window_start timestamp_ntz, operations bigint, rejects bigint, "
    "rejected_amt decimal(28,2)",
)
_SEEN_VISITS = _day_partitioned_table(
    "seen_visits", f"{_SEEN_BASE_SCHEMA}, terminal string"
)
_SEEN_ATTEMPTS = _day_partitioned_table(
    "seen_attempts", f"{_SEEN_BASE_SCHEMA}, oper_result string, amt decimal(18,2)"
)


def build_document_alerts_job(bans_df: DataFrame) -> StreamJob:
    """Build a job that alerts on each successful banned operation, once per rule and passport."""

    def process_batch(txn: PendingCommit, batch_df: DataFrame) -> None:
        banned_df = find_banned_operations(batch_df, bans_df).withColumn(
            "day", to_day("event_dt")
        )
        alerts_df = materialize(
            banned_df.select(*DOCUMENT_ALERTS.columns).distinct(), "alerts"
        )
        existing_df = txn.read(DOCUMENT_ALERTS, collect_distinct_days(alerts_df, "day"))
        txn.append(
            DOCUMENT_ALERTS,
            join_null_safe(alerts_df, existing_df, alerts_df.columns, "anti"),
        )

    return StreamJob(DOCUMENT_ALERTS.name, process_batch)


def build_city_alerts_job(
    terminals: TerminalLookup, limit: timedelta = CITY_WINDOW
) -> StreamJob:
    """Build a job that alerts when a card is used in two cities within ``limit``, even across midnight."""
    return _build_sequence_alerts_job(
        CITY_ALERTS,
        _SEEN_VISITS,
        limit,
        lambda sequences: sequences.city_hops(terminals, limit),
    )


def build_guessing_alerts_job(
    limit: timedelta = GUESSING_WINDOW, min_rejects: int = MIN_REJECTS
) -> StreamJob:
    """Build a job that alerts on a success after rejections at decreasing amounts, even across midnight."""
    return _build_sequence_alerts_job(
        GUESSING_ALERTS,
        _SEEN_ATTEMPTS,
        limit,
        lambda sequences: sequences.guessed_amounts(limit, min_rejects),
    )


def _build_sequence_alerts_job(
    alerts_table: Table,
    state_table: Table,
    lookback: timedelta,
    rule: Callable[[CardSequences], DataFrame],
) -> StreamJob:
    """Build a job that re-evaluates ``rule`` for the cards in each batch.

    Evaluation covers the days within ``lookback`` of the batch's operations. A late-arriving
    operation can complete or invalidate a pattern, so alerts are replaced rather than appended.
    """

    def process_batch(txn: PendingCommit, batch_df: DataFrame) -> None:
        valid_df = batch_df.dropna(subset=["card_num", "trans_date"])
        batch_days = txn.append(
            state_table, valid_df.withColumn("day", to_day("trans_date"))
        )
        if not batch_days:
            return
        affected_days = expand_days(batch_days, after=lookback)
        cards_df = materialize(valid_df.select("card_num").distinct(), "cards")
        history_df = txn.read(
            state_table, expand_days(affected_days, before=lookback)
        ).join(cards_df, "card_num", "semi")
        alerts_df = rule(CardSequences(history_df, cross_midnight=True))
        alerts_df = alerts_df.withColumn("day", to_day("event_dt")).filter(
            is_in_days("day", affected_days)
        )
        unaffected_alerts_df = txn.read(alerts_table, affected_days).join(
            cards_df, "card_num", "anti"
        )
        txn.replace(
            alerts_table, alerts_df.unionByName(unaffected_alerts_df), affected_days
        )

    return StreamJob(alerts_table.name, process_batch)


def build_terminal_windows_job(
    length: str = "20 minutes", slide: str = "10 minutes"
) -> StreamJob:
    """Build a job that aggregates operations and rejections per terminal and sliding window."""

    def process_batch(txn: PendingCommit, batch_df: DataFrame) -> None:
        increments_df = (
            batch_df.dropna(subset=["terminal", "trans_date"])
            .select(
                "terminal",
                window("trans_date", length, slide).start.alias("window_start"),
                lit(1).alias("operations"),
                when(is_rejected(), 1).otherwise(0).alias("rejects"),
                when(is_rejected(), col("amt")).alias("rejected_amt"),
            )
            .withColumn("day", to_day("window_start"))
        )
        affected_days = collect_distinct_days(increments_df, "day")
        windows_df = (
            txn.read(TERMINAL_WINDOWS, affected_days)
            .unionByName(increments_df)
            .groupBy("terminal", "window_start", "day")
            .agg(
                F.sum("operations").alias("operations"),
                F.sum("rejects").alias("rejects"),
                total_amount("rejected_amt").alias("rejected_amt"),
            )
        )
        txn.replace(TERMINAL_WINDOWS, windows_df, affected_days)

    return StreamJob(TERMINAL_WINDOWS.name, process_batch)


def find_reject_spikes(
    windows_df: DataFrame, min_rejects: int = 5, min_reject_rate: float = 0.5
) -> DataFrame:
    """Return the windows that meet both the rejection count and rejection rate thresholds."""
    rejects = col("rejects")
    return windows_df.filter(
        (rejects >= min_rejects) & (rejects >= min_reject_rate * col("operations"))
    )


def build_live_mart_job(
    rules: FraudRules, complete_days: Collection[date], run_time: datetime | None = None
) -> StreamJob:
    """Build a job that appends each batch to the fact table and rebuilds affected complete days."""
    lookback = rules.settings.reach_across_midnight

    def process_batch(txn: PendingCommit, batch_df: DataFrame) -> None:
        batch_days = [day for day in append_facts(txn, batch_df, presorted=True) if day]
        affected_days = [
            day
            for day in expand_days(batch_days, after=lookback)
            if day in complete_days
        ]
        if rebuild_days := cold.get_rebuildable_days(txn, affected_days, lookback):
            facts_df = txn.read(
                catalog.FACTS, expand_days(rebuild_days, before=lookback)
            )
            store_findings(
                txn, rules.findings(facts_df), rebuild_days, run_time or datetime.now()
            )

    return StreamJob("live_mart", process_batch)
