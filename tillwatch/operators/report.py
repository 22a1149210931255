"""Build the fraud report from all five rules, with one finding per passport, time and type."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwatch.frames import union_all
from tillwatch.functions.identity import surrogate_key
from tillwatch.functions.time import to_day, micros
from tillwatch.operators import document_rules, sequence_rules
from tillwatch.operators.joins import join_null_safe
from tillwatch.operators.owners import CONTACT_COLUMNS, card_owners, with_contacts
from tillwatch.operators.screening import Screen
from tillwatch.operators.sequence_rules import CardSequences
from tillwatch.operators.terminals import TerminalLookup
from tillwatch.session import run_in_parallel
from tillwatch.sources.tables import MasterData
from tillwatch.storage.scratch import materialize

# Fraud type labels shown to investigators in the report.
EVENT_TYPES = {
    document_rules.EXPIRED_PASSPORT: "Просроченный/заблокированный паспорт",
    document_rules.BLACKLISTED_PASSPORT: "Просроченный/заблокированный паспорт",
    document_rules.INVALID_CONTRACT: "Недействующий договор",
    sequence_rules.DIFFERENT_CITIES: "Операции в разных городах",
    sequence_rules.AMOUNT_GUESSING: "Подбор суммы",
}

PASSPORT_RULES = (document_rules.EXPIRED_PASSPORT, document_rules.BLACKLISTED_PASSPORT)

HIT_COLUMNS = ("trans_id", "event_dt", "card_num", *CONTACT_COLUMNS)
FINDING_KEY = ("passport", "event_dt", "event_type")
FINDING_COLUMNS = ("event_dt", *CONTACT_COLUMNS, "event_type")


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds and labels of the fraud rules.

    ``cross_midnight`` also finds sequences that began on the previous day. ``valid_through_day``
    treats a passport or contract as valid through the end of its expiry date.
    """

    city_limit: timedelta = sequence_rules.CITY_WINDOW
    guessing_limit: timedelta = sequence_rules.GUESSING_WINDOW
    min_rejects: int = sequence_rules.MIN_REJECTS
    cross_midnight: bool = False
    valid_through_day: bool = False
    event_types: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        other_labels = {
            label for rule, label in self.labels.items() if rule not in PASSPORT_RULES
        }
        if other_labels & self.passport_labels:
            raise ValueError(
                "passport findings are corrected apart, so they need their own label"
            )

    @property
    def labels(self) -> dict[str, str]:
        """The fraud type label for each rule."""
        return EVENT_TYPES | dict(self.event_types)

    @property
    def passport_labels(self) -> set[str]:
        """The fraud types that a blacklist change can affect."""
        return {self.labels[rule] for rule in PASSPORT_RULES}

    @property
    def reach_across_midnight(self) -> timedelta:
        """The lookback before the start of a day that is needed to compute its findings."""
        return (
            max(self.city_limit, self.guessing_limit)
            if self.cross_midnight
            else timedelta()
        )


STANDARD_RULES = RuleSettings()


def document_bans(
    owners: DataFrame, blacklist: DataFrame, settings: RuleSettings = STANDARD_RULES
) -> DataFrame:
    """Return the union of the bans from all three document rules."""
    return union_all(
        [
            document_rules.expired_passport_bans(owners, settings.valid_through_day),
            document_rules.ended_contract_bans(owners, settings.valid_through_day),
            document_rules.blacklist_bans(owners, blacklist),
        ]
    )


@dataclass(frozen=True)
class FraudRules:
    """Fraud rules with precomputed lookups, reusable across any set of operations."""

    owners: DataFrame
    bans: DataFrame
    terminals: TerminalLookup
    settings: RuleSettings

    @classmethod
    def prepare(
        cls,
        master: MasterData,
        load_blacklist: Callable[[], DataFrame],
        load_terminals: Callable[[], TerminalLookup],
        settings: RuleSettings = STANDARD_RULES,
        last_day: date = date.max,
        load_owners: Callable[[], DataFrame] | None = None,
    ) -> "FraudRules":
        """Build the lookups in parallel, excluding bans that start after ``last_day``.

        Pass ``load_owners`` to read the ``card_owners`` of ``master`` from a persisted table.
        """
        spark = master.cards.sparkSession
        load_owners = load_owners or (
            lambda: materialize(card_owners(master), "owners")
        )

        def load_owners_and_bans() -> tuple[DataFrame, DataFrame]:
            owners, blacklist = run_in_parallel(spark, load_owners, load_blacklist)
            bans = document_bans(owners, blacklist, settings)
            return owners, document_rules.materialize_started_bans(bans, last_day)

        (owners, bans), terminals = run_in_parallel(
            spark, load_owners_and_bans, load_terminals
        )
        return cls(owners, bans, terminals, settings)

    def hits(
        self, operations: DataFrame, sequences: CardSequences | None = None
    ) -> DataFrame:
        """Return flagged operations with their ``rule_name`` and owners. May contain duplicates.

        Pass ``sequences`` to reuse sequences already built from the same operations.
        """
        sequences = sequences or CardSequences(operations, self.settings.cross_midnight)
        hit_dfs = self._hits_by_kind(operations, sequences)
        return union_all([df.select("rule_name", *HIT_COLUMNS) for df in hit_dfs])

    def findings(
        self, operations: DataFrame, sequences: CardSequences | None = None
    ) -> DataFrame:
        """Return the deduplicated report rows for the given operations."""
        return deduplicate_hits(self.hits(operations, sequences), self.settings.labels)

    def evidence(self, operations: DataFrame) -> DataFrame:
        """Join each finding's key to all operations on its cards during the flagged pattern.

        The range join is bucketed by minute, and zero-duration patterns join on the exact
        timestamp. This avoids comparing a high-volume card's hits with all of its operations.
        """
        sequences = CardSequences(operations, self.settings.cross_midnight)
        hits = union_all(self._hits_by_kind(operations, sequences))
        periods = materialize(
            hits.withColumn("event_type", _event_type_label(self.settings.labels))
            .groupBy(*FINDING_KEY, "card_num")
            .agg(F.min(coalesce("first_dt", "event_dt")).alias("first_dt")),
            "finding-periods",
        )
        start_minute, end_minute, op_minute = (
            floor(micros(name) / 60_000_000)
            for name in ("first_dt", "event_dt", "trans_date")
        )
        start_hour, end_hour, op_hour = (
            floor(m / 60) for m in (start_minute, end_minute, op_minute)
        )
        hours = periods.withColumn("hour", explode(sequence(start_hour, end_hour)))
        hour_filter = Screen.of(hours, xxhash64("card_num", "hour"))
        operations = operations.filter(
            hour_filter.passes(xxhash64("card_num", op_hour))
        )
        instants = periods.filter("first_dt = event_dt").withColumnRenamed(
            "first_dt", "trans_date"
        )
        range_matches = (
            periods.filter("first_dt < event_dt")
            .withColumn("minute", explode(sequence(start_minute, end_minute)))
            .join(operations.withColumn("minute", op_minute), ["card_num", "minute"])
            .filter("trans_date BETWEEN first_dt AND event_dt")
        )
        match_dfs = [
            instants.join(operations, ["card_num", "trans_date"]),
            range_matches,
        ]
        return union_all(
            [df.select(*FINDING_KEY, *operations.columns) for df in match_dfs]
        )

    def _hits_by_kind(
        self, operations: DataFrame, sequences: CardSequences
    ) -> list[DataFrame]:
        may_be_banned, sequence_hits_df = run_in_parallel(
            self.bans.sparkSession,
            lambda: self._may_be_banned,
            lambda: sequence_hits(sequences, self.terminals, self.settings),
        )
        return [
            document_rules.find_banned_operations(
                operations.filter(may_be_banned), self.bans
            ),
            with_contacts(sequence_hits_df, self.owners),
        ]

    @cached_property
    def _may_be_banned(self) -> Column:
        card_hash = xxhash64("card_num")
        return Screen.of(self.bans, card_hash).passes(card_hash)


def passport_findings(
    operations: DataFrame,
    owners: DataFrame,
    blacklist: DataFrame,
    settings: RuleSettings,
) -> DataFrame:
    """Return findings for the given owners, applying only the two passport rules."""
    expired = document_rules.expired_passport_bans(owners, settings.valid_through_day)
    bans = materialize(
        expired.union(document_rules.blacklist_bans(owners, blacklist)), "bans"
    )
    return deduplicate_hits(
        document_rules.find_banned_operations(operations, bans), settings.labels
    )


def sequence_hits(
    sequences: CardSequences,
    terminals: TerminalLookup,
    settings: RuleSettings = STANDARD_RULES,
) -> DataFrame:
    """Return the hits of both sequence rules, with the pattern start time as ``first_dt``."""
    hops, guesses = run_in_parallel(
        terminals.versions.sparkSession,
        lambda: sequences.city_hops(terminals, settings.city_limit),
        lambda: sequences.guessed_amounts(
            settings.guessing_limit, settings.min_rejects
        ),
    )
    by_rule = {
        sequence_rules.DIFFERENT_CITIES: hops.withColumnRenamed("prev_dt", "first_dt"),
        sequence_rules.AMOUNT_GUESSING: guesses,
    }
    columns = ("trans_id", "event_dt", "card_num", "first_dt")
    return union_all(
        [
            hits.select(lit(rule).alias("rule_name"), *columns)
            for rule, hits in by_rule.items()
        ]
    )


def _event_type_label(event_types: Mapping[str, str]) -> Column:
    labels = create_map(*[lit(text) for pair in event_types.items() for text in pair])
    return labels[col("rule_name")]


def label_hits(
    hits: DataFrame, event_types: Mapping[str, str] = EVENT_TYPES
) -> DataFrame:
    """Project hits to the report schema, replacing the rule name with its fraud type."""
    return hits.withColumn("event_type", _event_type_label(event_types)).select(
        *FINDING_COLUMNS
    )


def deduplicate_hits(
    hits: DataFrame, event_types: Mapping[str, str] = EVENT_TYPES
) -> DataFrame:
    """Keep one finding per passport, time and type: the first by name, then phone (nulls last)."""
    contact = struct("fio", col("phone").isNull().alias("lacks_phone"), "phone")
    return (
        label_hits(hits, event_types)
        .groupBy(*FINDING_KEY)
        .agg(F.min(contact).alias("contact"))
        .select(*FINDING_KEY, "contact.fio", "contact.phone")
        .select(*FINDING_COLUMNS, to_day("event_dt").alias("report_period"))
    )


def build_mart_rows(findings: DataFrame, run_date: date) -> DataFrame:
    """Project findings to the data mart schema, adding a stable surrogate key and the run date."""
    return findings.select(
        surrogate_key(*FINDING_KEY).alias("id"),
        *FINDING_COLUMNS,
        lit(run_date).alias("report_dt"),
        "report_period",
    )


def compare_reports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two reports, giving each finding a ``status`` of added, withdrawn, changed or kept."""
    details = struct("fio", "phone", "report_period")
    before, after = col("before"), col("after")
    status = (
        when(before.isNull(), "added")
        .when(after.isNull(), "withdrawn")
        .when(before != after, "changed")
        .otherwise("kept")
    )
    return (
        join_null_safe(
            old_df.select(*FINDING_KEY, details.alias("before")),
            new_df.select(*FINDING_KEY, details.alias("after")),
            FINDING_KEY,
            "full",
        )
        .select(
            *FINDING_KEY,
            coalesce(after, before).alias("details"),
            status.alias("status"),
        )
        .select("*", "details.*")
        .select(*FINDING_COLUMNS, "report_period", "status")
    )
