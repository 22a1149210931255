"""Publish a copy of the bank's tables with PII masked, for analysts and testers."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from tillwatch.functions.time import to_day
from tillwatch.operators.masking import Masker
from tillwatch.plans.reporting import build_archive_rules
from tillwatch.session import run_in_parallel
from tillwatch.sources.tables import Tables
from tillwatch.storage import catalog
from tillwatch.storage.scratch import materialize, scratch_scope
from tillwatch.storage.warehouse import State, Warehouse


class MaskingError(RuntimeError):
    """Raised to abort publishing when rule results differ between masked and source tables."""


@dataclass(frozen=True)
class MaskedTables(Tables):
    """A snapshot of the masked tables, usable by any job that accepts ``Tables``."""

    state: State

    @classmethod
    def published(cls, warehouse: Warehouse) -> "MaskedTables":
        """Return the most recently published tables."""
        return cls(warehouse.spark, warehouse.path, warehouse.state())

    def __getitem__(self, name: str) -> DataFrame:
        return self.state.read(catalog.MASKED_TABLES[name])

    def as_stored(self, name: str) -> DataFrame:
        return self[name]


def _flagged_operations(tables: Tables) -> DataFrame:
    operations = tables["card_transactions"]
    # Nearly every card is banned eventually, but only bans starting by the last operation can match.
    last_day = operations.agg(to_day(F.max("trans_date"))).first()[0] or date.min
    hits = build_archive_rules(tables, last_day=last_day).hits(operations)
    flagged = hits.select("rule_name", "trans_id", "event_dt", "card_num").distinct()
    return materialize(flagged, "flagged")


def publish_masked_copy(tables: Tables, secret: str, target_path: str) -> MaskedTables:
    """Copy the fraud report's six tables row for row, replacing PII with tokens.

    The previous copy is replaced only if every rule flags the same operations in the masked and
    source tables. Neither the secret nor a token mapping is stored.
    """
    spark = tables.spark
    masker = Masker(tables.spark, secret)
    warehouse = Warehouse(spark, target_path)
    with scratch_scope(spark), warehouse.change() as change:
        writes = [
            partial(change.replace, table, masker.mask(tables[name]))
            for name, table in catalog.MASKED_TABLES.items()
        ]
        expected, *_ = run_in_parallel(
            spark, partial(_flagged_operations, tables), *writes
        )
        actual = _flagged_operations(MaskedTables(spark, warehouse.path, change))
        hit_counts = (
            masker.mask(expected).union(actual).groupBy(*actual.columns).count()
        )
        if (
            mismatched_rules := hit_counts.filter("count = 1")
            .agg(collect_set("rule_name"))
            .first()[0]
        ):
            raise MaskingError(
                f"these rules flag other operations in the copy: {sorted(mismatched_rules)}"
            )
    return MaskedTables.published(warehouse)
