"""Data repairs: roll back loads and backfill backdated blacklist entries."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.frames import collect_distinct_days
from tillwatch.functions.identity import passport_key
from tillwatch.functions.time import expand_days, moment
from tillwatch.operators.blacklist import (
    to_daily_intervals,
    find_listed_as_of,
    parse_entries,
)
from tillwatch.operators.registry import reported_days
from tillwatch.operators.report import STANDARD_RULES, FraudRules, RuleSettings
from tillwatch.operators.terminals import TerminalLookup
from tillwatch.plans import ledger, reporting
from tillwatch.schemas import TRANSACTION_FEED
from tillwatch.session import run_in_parallel
from tillwatch.sources.tables import Tables
from tillwatch.storage import catalog, cold
from tillwatch.storage.scratch import materialize
from tillwatch.storage.warehouse import Day, Warehouse


def roll_back_loads(
    warehouse: Warehouse,
    loads: DataFrame,
    source: reporting.ReportSource,
    run_time: datetime,
) -> list[Day]:
    """Delete the transactions for the given ``load_id`` values and return the affected days.

    Only registered transaction loads are rolled back. Their registry rows move to
    ``taken_back_loads``, so a file with no other load can be ingested again. Affected days that
    were already reported are rebuilt in the same commit. The load index identifies the partitions,
    so no other facts are scanned. Loads with rows in cold storage are rejected.
    """
    with warehouse.change() as change:
        registry = change.read(catalog.LOAD_REGISTRY)
        transaction_loads = registry.filter(
            col("category_type") == TRANSACTION_FEED.category
        )
        rollback_loads = materialize(
            transaction_loads.join(loads, "load_id", "semi"), "taken-back"
        )
        if rollback_loads.isEmpty():
            return []
        index_entries = materialize(
            ledger.read_load_index(change, rollback_loads), "load-days"
        )
        days = _collect_sorted_days(index_entries)
        if any(day < cold.cutoff(change) for day in days if day):
            raise ValueError(f"the operations of {days[0]} are in cold storage")
        # The input is already partitioned by day, so it can be written back without a shuffle.
        remaining_facts = change.read(catalog.FACTS, days).join(
            rollback_loads, "load_id", "anti"
        )
        audit_rows = rollback_loads.withColumn("taken_back_at", moment(run_time))
        report_dates, *_ = run_in_parallel(
            change.spark,
            lambda: collect_distinct_days(source.runs(change), "report_period"),
            lambda: change.replace(
                catalog.FACTS, remaining_facts, days, presorted=True
            ),
            lambda: ledger.append_reversal_entries(change, index_entries),
            lambda: ledger.unregister_loads(change, rollback_loads),
            lambda: change.append(catalog.ROLLED_BACK_LOADS, audit_rows),
        )
        lookback = source.settings.reach_across_midnight
        stale_days = set(expand_days(filter(None, days), after=lookback)).intersection(
            report_dates
        )
        reporting.rebuild_days(
            change,
            source,
            cold.get_rebuildable_days(change, stale_days, lookback),
            run_time,
        )
    return days


def _collect_sorted_days(index_entries: DataFrame) -> list[Day]:
    days = index_entries.select("trans_day").distinct().collect()
    return sorted((day for (day,) in days), key=lambda day: day or date.max)


def _get_report_cutoffs(runs: DataFrame) -> dict[date, datetime]:
    return dict(reported_days(runs).collect())


def _get_blacklisted_passports(
    tables: Tables, cutoffs: Mapping[date, datetime]
) -> DataFrame:
    """Return each day's blacklisted client passports, using the snapshots loaded by its cutoff."""
    load_times = tables["load_registry"].select(
        "load_id", col("process_dt").alias("known_at")
    )
    entries = parse_entries(tables["blacklist_snapshots"]).join(
        load_times, "load_id", "left"
    )
    passports = tables["bank_clients"].select(
        passport_key("passport_num").alias("passport_num")
    )
    return materialize(find_listed_as_of(entries, passports, cutoffs), "listed-clients")


def restore_published_mart(
    warehouse: Warehouse,
    tables: Tables,
    run_time: datetime,
    settings: RuleSettings = STANDARD_RULES,
) -> None:
    """Rebuild the mart for an archive's reported days, using the blacklist as of each report."""
    cutoffs = _get_report_cutoffs(tables["report_runs"])
    if not cutoffs:
        return
    rules = FraudRules.prepare(
        tables.master,
        lambda: to_daily_intervals(_get_blacklisted_passports(tables, cutoffs)),
        lambda: TerminalLookup.from_snapshots(
            tables["terminal_snapshots"], max(cutoffs)
        ),
        settings,
        max(cutoffs),
    )
    input_days = expand_days(cutoffs, before=settings.reach_across_midnight)
    findings = rules.findings(
        reporting.filter_by_days(tables["card_transactions"], input_days)
    )
    with warehouse.change() as change:
        reporting.restore_findings(change, findings, cutoffs, run_time.date())


def backfill_blacklist(
    warehouse: Warehouse,
    tables: Tables,
    run_time: datetime,
    settings: RuleSettings = STANDARD_RULES,
) -> DataFrame:
    """Correct the mart for an archive's blacklist rows that were loaded after a day's report.

    Only clients whose blacklist status changed on a reported day are re-evaluated. Returns the
    findings that were added, withdrawn or changed.
    """
    source = reporting.ArchiveSource(tables, settings)
    with warehouse.change() as change:
        cutoffs = _get_report_cutoffs(source.runs(change))
        reported_blacklist, current_blacklist = run_in_parallel(
            change.spark,
            lambda: _get_blacklisted_passports(tables, cutoffs),
            lambda: _get_blacklisted_passports(
                tables, dict.fromkeys(cutoffs, datetime.max)
            ),
        )
        changed_passports = (
            reported_blacklist.union(current_blacklist)
            .groupBy("passport_num", "day")
            .count()
            .filter("count = 1")
        )
        owners = reporting.get_owners_by_passport(tables.master, changed_passports)
        return reporting.correct_passport_findings(
            change,
            source,
            owners,
            to_daily_intervals(current_blacklist),
            sorted(cutoffs),
            run_time,
        )
