"""Card, account and client dimension queries: loads, history, card ownership and card blocks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.time import date_literal, to_day
from tillwatch.operators import master_data
from tillwatch.operators.blacklist import build_intervals
from tillwatch.operators.blocking import build_block_periods
from tillwatch.operators.master_data import ACCOUNT, CARD
from tillwatch.plans import dimensions
from tillwatch.queries.defaults import BLOCKING_TIME
from tillwatch.sources.tables import Tables
from tillwatch.storage.catalog import BLOCKED_CARDS, DIMENSION_HISTORIES, DIMENSIONS
from tillwatch.storage.scratch import materialize
from tillwatch.storage.warehouse import State, Warehouse


def build_card_and_account_history(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Build the card and account histories from a single materialized set of versions."""
    changes = tables["master_changes"]
    events = dimensions.master_events(
        {entity.table: tables[entity.table] for entity in (CARD, ACCOUNT)},
        changes.filter(changes.entity.isin(CARD.name, ACCOUNT.name)),
    )
    versions = materialize(master_data.build_versions(events), "master-versions")
    return master_data.of_entity(versions, CARD), master_data.of_entity(
        versions, ACCOUNT
    )


def dimension_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the three dimension tables and count loaded rows, rejected rows, keys and orphans."""
    tables = Tables(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    dimensions.load_dimensions(
        warehouse, {name: tables.as_stored(name) for name in DIMENSIONS}
    )
    return dimensions.profile_dimensions(warehouse.state())


def _build_state_after_changes(tables: Tables, history: bool, current: bool) -> State:
    """Apply the change backlog, then the latest day's changes, and return the warehouse state."""
    warehouse = Warehouse.temporary(tables.spark)
    dimensions.load_dimensions(
        warehouse, {name: tables[name] for name in DIMENSIONS}, width=None
    )
    changes = tables["master_changes"]
    last_day = date_literal(changes.agg(to_day(F.max("changed_at"))).first()[0])
    is_latest = to_day("changed_at").eqNullSafe(last_day)
    for batch_filter in (~is_latest, is_latest):
        dimensions.apply_master_changes(
            warehouse, changes.filter(batch_filter), history, current
        )
    return warehouse.state()


def dimension_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all SCD2 card, account and client versions with validity ranges and deletion flags."""
    state = _build_state_after_changes(
        Tables(spark, sf_dir), history=True, current=False
    )
    return dimensions.read_entities(state, DIMENSION_HISTORIES)


def dimension_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge source changes into the initial snapshots and return the three current dimensions."""
    state = _build_state_after_changes(
        Tables(spark, sf_dir), history=False, current=True
    )
    return dimensions.read_entities(state, DIMENSIONS)


def card_owner_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the contiguous ownership periods for each card and client."""
    return master_data.owner_timeline(
        *build_card_and_account_history(Tables(spark, sf_dir))
    )


def card_block_periods(
    spark: SparkSession, sf_dir: str, run_time: datetime = BLOCKING_TIME
) -> DataFrame:
    """Return each card's past and active block periods due to an invalid contract or passport."""
    tables = Tables(spark, sf_dir)
    snapshots = {name: tables[name] for name in DIMENSIONS}
    events = dimensions.master_events(snapshots, tables["master_changes"])
    versions = master_data.build_versions(events)
    blacklist = build_intervals(tables["blacklist_snapshots"])
    periods = build_block_periods(
        materialize(versions, "master-versions"), blacklist, run_time
    )
    return Warehouse.temporary(spark).store(BLOCKED_CARDS, periods)
