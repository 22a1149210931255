"""Incremental maintenance of the fraud mart by ``report_period`` partition."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, nvl, sequence

from tillwatch.frames import collect_distinct_days, create_literal_df, union_all
from tillwatch.functions.identity import passport_key
from tillwatch.functions.time import (
    is_in_days,
    date_literal,
    to_day,
    expand_days,
    interval,
)
from tillwatch.operators import registry
from tillwatch.operators.blacklist import build_intervals
from tillwatch.operators.joins import join_null_safe, join_skewed
from tillwatch.operators.owners import card_owners
from tillwatch.operators.report import (
    FINDING_KEY,
    STANDARD_RULES,
    FraudRules,
    RuleSettings,
    compare_reports,
    build_mart_rows,
    passport_findings,
)
from tillwatch.operators.sequence_rules import CardSequences
from tillwatch.operators.terminals import TerminalLookup
from tillwatch.plans import late_data, ledger
from tillwatch.plans.late_data import (
    get_changed_days,
    explode_date_range,
    set_changed_days,
)
from tillwatch.plans.merging import read_blacklist_since, read_terminal_history_since
from tillwatch.session import run_in_parallel
from tillwatch.sources.tables import MasterData, Tables
from tillwatch.storage import catalog, cold
from tillwatch.storage.scratch import materialize
from tillwatch.storage.warehouse import PendingCommit, State, Warehouse

log = logging.getLogger(__name__)

_PASSPORT_DAY = ("passport", "report_period")
_OWNERS_VERSION_KEY = "master_version_of_card_owners"


class ReportSource(ABC):
    """Provides the transactions, lookups, load registry and run history for a report."""

    def __init__(self, settings: RuleSettings = STANDARD_RULES):
        self.settings = settings

    @abstractmethod
    def operations(self, state: State, days: Sequence[date] | None = None) -> DataFrame:
        """Return the transactions for ``days``, or all transactions if ``days`` is None."""

    @abstractmethod
    def rules(self, state: State, first_day: date, last_day: date) -> FraudRules:
        """Return the fraud rules with lookups covering the given date range."""

    @abstractmethod
    def loads(self, state: State) -> DataFrame:
        """Return the registry entries for the loads stored in this source."""

    def take_new_loads(self, change: PendingCommit) -> DataFrame:
        """Return at least the loads for days that may have become complete since the last call."""
        return self.loads(change)

    def load_days(self, state: State) -> DataFrame:
        """Return the distinct (``load_id``, ``trans_day``) pairs that have transactions."""
        trans_day = to_day("trans_date").alias("trans_day")
        return self.operations(state).select("load_id", trans_day).distinct()

    def runs(self, state: State) -> DataFrame:
        """Return the completed report runs."""
        return state.read(catalog.REPORT_RUNS)


class WarehouseSource(ReportSource):
    """Report source backed by the ingested tables in the same warehouse as the mart."""

    def operations(self, state: State, days: Sequence[date] | None = None) -> DataFrame:
        return state.read(catalog.FACTS, days)

    def rules(self, state: State, first_day: date, last_day: date) -> FraudRules:
        if not all(map(state.knows, catalog.DIMENSIONS.values())):
            # Without card owners, every day would be marked as reported with no findings.
            raise ValueError("load cards, accounts and clients before the first report")
        history = read_terminal_history_since(state, first_day)
        return FraudRules.prepare(
            read_master_data(state),
            lambda: read_blacklist_since(state, first_day),
            lambda: TerminalLookup.from_history(history, last_day, first_day),
            self.settings,
            last_day,
            lambda: _get_cached_owners(state),
        )

    def loads(self, state: State) -> DataFrame:
        return _exclude_imported_loads(state.read(catalog.LOAD_REGISTRY))

    def take_new_loads(self, change: PendingCommit) -> DataFrame:
        return _exclude_imported_loads(ledger.take_new_loads(change))

    def load_days(self, state: State) -> DataFrame:
        return ledger.read_load_index(state).drop("operations")


def _get_cached_owners(state: State) -> DataFrame:
    """Return all card owners. A commit caches them, so the join runs once per master version."""
    version = state.fingerprint(catalog.DIMENSIONS.values())
    if state.marks.get(_OWNERS_VERSION_KEY) != version:
        owners = card_owners(read_master_data(state))
        if not isinstance(state, PendingCommit):
            return materialize(owners, "owners")
        state.replace(catalog.CARD_OWNERS, owners)
        state.marks[_OWNERS_VERSION_KEY] = version
    return state.read(catalog.CARD_OWNERS)


def _exclude_imported_loads(loads: DataFrame) -> DataFrame:
    """Filter out imported registry rows, which were loaded elsewhere and have a null row count."""
    return loads.filter(col("row_count").isNotNull())


class ArchiveSource(ReportSource):
    """Report source backed by facts and raw snapshots in a directory outside the warehouse."""

    def __init__(self, tables: Tables, settings: RuleSettings = STANDARD_RULES):
        super().__init__(settings)
        self._tables = tables
        self._prepared: tuple[date, date, FraudRules] | None = None

    def operations(self, state: State, days: Sequence[date] | None = None) -> DataFrame:
        facts = self._tables["card_transactions"]
        return facts if days is None else filter_by_days(facts, days)

    def rules(self, state: State, first_day: date, last_day: date) -> FraudRules:
        if (
            not self._prepared
            or first_day < self._prepared[0]
            or last_day > self._prepared[1]
        ):
            rules = build_archive_rules(
                self._tables, self.settings, first_day, last_day
            )
            self._prepared = first_day, last_day, rules
        return self._prepared[2]

    def loads(self, state: State) -> DataFrame:
        return self._tables["load_registry"]

    def runs(self, state: State) -> DataFrame:
        return union_all(
            [super().runs(state), self._tables["report_runs"].drop("run_id")]
        )


def read_master_data(state: State) -> MasterData:
    """Read the card, account and client dimensions from the warehouse."""
    return MasterData(*[state.read(table) for table in catalog.DIMENSIONS.values()])


def build_archive_rules(
    tables: Tables,
    settings: RuleSettings = STANDARD_RULES,
    first_day: date = date.min,
    last_day: date = date.max,
) -> FraudRules:
    """Build the fraud rules, deriving terminal and blacklist lookups from archived snapshots."""
    return FraudRules.prepare(
        tables.master,
        lambda: build_intervals(tables["blacklist_snapshots"]),
        lambda: TerminalLookup.from_snapshots(
            tables["terminal_snapshots"], last_day, first_day
        ),
        settings,
        last_day,
    )


def filter_by_days(transactions: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the transactions made on ``days``, regardless of their source file."""
    if not days:
        return transactions.limit(0)
    trans_day = to_day("trans_date")
    # The simple range predicate is pushed down to the scan, enabling file skipping.
    in_range = trans_day.between(date_literal(min(days)), date_literal(max(days)))
    return transactions.filter(in_range & is_in_days(trans_day, days))


@dataclass(frozen=True)
class LateCards:
    """The ``cards``, each with a ``trans_day``, that have stale mart findings on ``days``."""

    cards: DataFrame
    days: Sequence[date]


def rebuild_days(
    change: PendingCommit,
    source: ReportSource,
    days: Sequence[date],
    run_time: datetime,
    late_cards: LateCards | None = None,
) -> None:
    """Rebuild the mart for ``days`` in one query plan and mark them reported, even if empty.

    For the days in ``late_cards``, the same plan recomputes findings only for those cards' owners.
    """
    if not days and not late_cards:
        return
    lookback = source.settings.reach_across_midnight
    if cold_days := set(days) - set(cold.get_rebuildable_days(change, days, lookback)):
        raise ValueError(
            f"the report of {min(cold_days)} needs operations that are in cold storage"
        )
    late_data.mark_days_changed(
        change, expand_days(get_changed_days(change) & set(days), after=lookback)
    )
    if late_cards:
        findings = _recompute_findings(change, source, days, late_cards)
    else:
        input_days = expand_days(days, before=lookback)
        transactions = source.operations(change, input_days)
        rules, sequences = run_in_parallel(
            change.spark,
            lambda: source.rules(change, input_days[0], input_days[-1]),
            lambda: CardSequences(transactions, source.settings.cross_midnight),
        )
        findings = rules.findings(transactions, sequences)
    store_findings(
        change,
        findings,
        sorted([*days, *late_cards.days]) if late_cards else days,
        run_time,
    )
    late_data.record_mart_days(change, days)


def _get_affected_passports(
    change: PendingCommit,
    source: ReportSource,
    owners: DataFrame,
    late_cards: LateCards,
) -> DataFrame:
    """Return the (``passport``, ``report_period``) pairs that ``late_cards`` may affect.

    Null passports are included. The mart has no card numbers, so where ownership may have changed
    since the report, findings are also matched to the cards by exact transaction timestamp.
    """
    card_days = late_cards.cards.filter(is_in_days("trans_day", late_cards.days))
    affected = (
        card_days.join(owners, "card_num")
        .select("passport", "trans_day")
        .toDF(*_PASSPORT_DAY)
    )
    if stale_owner_days := late_data.find_days_with_stale_owners(
        change, late_cards.days
    ):
        timestamps = _filter_by_card_days(
            source.operations(change, stale_owner_days), card_days
        ).select("trans_date")
        mart = change.read(catalog.FRAUD_MART, stale_owner_days)
        matched_findings = mart.join(
            timestamps.toDF("event_dt").distinct(), "event_dt", "semi"
        )
        affected = affected.union(matched_findings.select(*_PASSPORT_DAY))
    return materialize(affected.distinct(), "concerned-passports")


def _filter_by_card_days(transactions: DataFrame, card_days: DataFrame) -> DataFrame:
    """Return the transactions matching the given (``card_num``, ``trans_day``) pairs."""
    with_day = transactions.withColumn("trans_day", to_day("trans_date"))
    return join_skewed(with_day, card_days, ["card_num", "trans_day"], "semi").select(
        *transactions.columns
    )


def _recompute_findings(
    change: PendingCommit,
    source: ReportSource,
    full_rebuild_days: Sequence[date],
    late_cards: LateCards,
) -> DataFrame:
    """Return all findings for ``full_rebuild_days`` and the days in ``late_cards``.

    Unaffected findings on the latter days are reused from the mart. A finding aggregates rule hits
    across all of a passport's cards, so every card of an affected passport is re-evaluated.
    """
    lookback = source.settings.reach_across_midnight
    full_scan_days = expand_days(full_rebuild_days, before=lookback)
    input_days = expand_days([*full_rebuild_days, *late_cards.days], before=lookback)
    rules = source.rules(change, input_days[0], input_days[-1])
    passports = _get_affected_passports(change, source, rules.owners, late_cards)
    card_days = join_null_safe(rules.owners, passports, ["passport"], "inner").select(
        "card_num",
        explode_date_range("report_period", before=lookback).alias("trans_day"),
    )
    other_transactions = source.operations(
        change, sorted(set(input_days) - set(full_scan_days))
    )
    affected_transactions = materialize(
        _filter_by_card_days(other_transactions, materialize(card_days, "cards")),
        "late-operations",
    )
    findings = rules.findings(
        source.operations(change, full_scan_days).union(affected_transactions)
    )
    flagged_passports = passports.withColumn("is_concerned", lit(True))
    recomputed = join_null_safe(
        findings, flagged_passports, _PASSPORT_DAY, "left"
    ).filter(col("is_concerned") | is_in_days("report_period", full_rebuild_days))
    existing = change.read(catalog.FRAUD_MART, late_cards.days)
    return union_all(
        [recomputed, join_null_safe(existing, passports, _PASSPORT_DAY, "anti")]
    )


def restore_findings(
    change: PendingCommit, findings: DataFrame, days: Collection[date], run_date: date
) -> None:
    """Write the findings for externally reported days to the mart without recording a run."""
    rows = build_mart_rows(findings.filter(is_in_days("report_period", days)), run_date)
    change.replace(catalog.FRAUD_MART, rows, days)
    late_data.record_mart_days(change, days)


def store_findings(
    change: PendingCommit, findings: DataFrame, days: Sequence[date], run_time: datetime
) -> None:
    """Overwrite the mart partitions for ``days`` with ``findings`` and record the run.

    Findings already in the mart keep their original report date.
    """
    rows = build_mart_rows(
        findings.filter(is_in_days("report_period", days)), run_time.date()
    )
    existing = change.read(catalog.FRAUD_MART, days).selectExpr(
        "id", "report_dt AS first_dt"
    )
    rows = rows.join(existing, "id", "left").withColumn(
        "report_dt", nvl("first_dt", "report_dt")
    )
    change.replace(catalog.FRAUD_MART, rows, days)
    runs = create_literal_df(
        change.spark, [(day, run_time) for day in days], catalog.REPORT_RUNS.schema
    )
    change.append(catalog.REPORT_RUNS, runs.coalesce(1))
    set_changed_days(change, get_changed_days(change) - set(days))
    log.info("reported days: %s", ", ".join(map(str, days)))


def correct_passport_findings(
    change: PendingCommit,
    source: ReportSource,
    owners: DataFrame,
    blacklist: DataFrame,
    days: Sequence[date],
    run_time: datetime,
) -> DataFrame:
    """Recompute only the passport findings for ``owners`` on reported days and return the diff.

    ``owners`` must include every owner of each passport it contains. Other findings are preserved.
    Days with no differences and days in cold storage are not rewritten.
    """
    days = cold.get_rebuildable_days(change, days)
    passports = owners.select("passport")
    mart = change.read(catalog.FRAUD_MART, days)
    is_passport_finding = col("event_type").isin(*source.settings.passport_labels)
    existing = mart.filter(is_passport_finding).join(passports, "passport", "semi")
    recomputed = passport_findings(
        source.operations(change, days), owners, blacklist, source.settings
    )
    diff = materialize(
        compare_reports(existing, recomputed).filter("status != 'kept'"), "corrections"
    )
    if corrected_days := collect_distinct_days(diff, "report_period"):
        unchanged = change.read(catalog.FRAUD_MART, corrected_days).join(
            diff, [*FINDING_KEY], "anti"
        )
        findings = union_all([unchanged, diff.filter("status != 'withdrawn'")])
        store_findings(change, findings, corrected_days, run_time)
    return diff


def get_owners_by_passport(master: MasterData, passports: DataFrame) -> DataFrame:
    """Materialize and return the card owners matching a ``passport_num`` in ``passports``."""
    passport_keys = passports.select(col("passport_num").alias("wanted"))
    clients = master.clients.join(
        passport_keys, passport_key("passport_num") == col("wanted"), "semi"
    )
    return materialize(
        card_owners(replace(master, clients=clients)), "concerned-owners"
    )


def _apply_blacklist_changes(
    change: PendingCommit,
    source: ReportSource,
    reported_days: set[date],
    run_time: datetime,
) -> list[date]:
    """Correct reported days for clients with blacklist changes and return the days written."""
    if not change.has(catalog.CHANGED_PASSPORTS):
        return []
    changed_passports = change.read(catalog.CHANGED_PASSPORTS)
    master = read_master_data(change)
    change.clear(catalog.CHANGED_PASSPORTS)
    client_passports = master.clients.select(
        passport_key("passport_num").alias("passport_num")
    )
    first_day = (
        changed_passports.join(client_passports, "passport_num", "semi")
        .agg(F.min("since"))
        .first()[0]
    )
    days = sorted(day for day in reported_days if first_day and day >= first_day)
    if not days:
        return []
    owners = get_owners_by_passport(master, changed_passports)
    blacklist = read_blacklist_since(change, days[0])
    diff = correct_passport_findings(change, source, owners, blacklist, days, run_time)
    return collect_distinct_days(diff, "report_period")


def _split_stale_days(
    change: PendingCommit, card_days: DataFrame, stale_days: set[date]
) -> tuple[set[date], LateCards | None]:
    """Split stale days into those needing a full rebuild and those that can be updated per card."""
    incremental_days = sorted(stale_days & late_data.get_mart_days(change))
    return stale_days.difference(incremental_days), (
        LateCards(card_days, incremental_days) if incremental_days else None
    )


def catch_up(
    warehouse: Warehouse,
    source: ReportSource,
    run_time: datetime,
    refresh: bool = False,
) -> list[date]:
    """Build reports for all complete, unreported days and return the days written.

    With ``refresh``, also correct reported days for cards with late-arriving transactions, cards
    used at a terminal whose location changed in a late snapshot, and clients whose blacklist
    entries changed. Days in cold storage are skipped.
    """
    lookback = source.settings.reach_across_midnight
    with warehouse.change() as change:
        runs = source.runs(change)
        pending = registry.pending_days(source.take_new_loads(change), runs)
        days_to_build = set(
            cold.get_rebuildable_days(
                change, collect_distinct_days(pending, "file_date"), lookback
            )
        )
        stale_days, corrected_days, late_cards = set(), [], None
        if refresh:
            reported_days = set(
                cold.get_rebuildable_days(
                    change, collect_distinct_days(runs, "report_period"), lookback
                )
            )
            days_to_build |= reported_days.intersection(
                expand_days(get_changed_days(change), after=lookback)
            )
            set_changed_days(change, set())
            if (
                card_days := late_data.consume_changed_cards(change, lookback)
            ) is not None:
                stale_days = (
                    reported_days.intersection(
                        collect_distinct_days(card_days, "trans_day")
                    )
                    - days_to_build
                )
                full_rebuild_days, late_cards = _split_stale_days(
                    change, card_days, stale_days
                )
                days_to_build |= full_rebuild_days
            corrected_days = _apply_blacklist_changes(
                change, source, reported_days - days_to_build, run_time
            )
        rebuild_days(change, source, sorted(days_to_build), run_time, late_cards)
    return sorted({*days_to_build, *stale_days, *corrected_days})


def backfill(
    warehouse: Warehouse, source: ReportSource, run_time: datetime
) -> list[date]:
    """Correct reports for transactions loaded after the report ran and return the affected days."""
    lookback = source.settings.reach_across_midnight
    with warehouse.change() as change:
        affected_day = explode_date_range("trans_day", after=lookback).alias(
            "trans_date"
        )
        load_days = source.load_days(change).select("load_id", affected_day)
        flagged_loads = registry.mark_late(
            load_days, source.loads(change), source.runs(change)
        )
        late_loads = flagged_loads.filter("is_late").selectExpr(
            "load_id", "trans_date AS trans_day"
        )
        late_loads = materialize(late_loads, "late-loads")
        input_days = expand_days(
            collect_distinct_days(late_loads, "trans_day"), before=lookback
        )
        affected_range = sequence(
            to_day("trans_date"), to_day(col("trans_date") + interval(lookback))
        )
        card_days = (
            source.operations(change, input_days)
            .select("load_id", "card_num", explode(affected_range).alias("trans_day"))
            .join(late_loads, late_loads.columns, "semi")
            .select("card_num", "trans_day")
        )
        card_days = materialize(card_days.distinct(), "changed-cards")
        stale_days = cold.get_rebuildable_days(
            change, collect_distinct_days(card_days, "trans_day"), lookback
        )
        full_rebuild_days, late_cards = _split_stale_days(
            change, card_days, set(stale_days)
        )
        rebuild_days(change, source, sorted(full_rebuild_days), run_time, late_cards)
    return stale_days
