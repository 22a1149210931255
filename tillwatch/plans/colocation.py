"""Maintain co-bucketed copies of the facts and card owners for shuffle-free joins.

Owners change daily and are too large to broadcast, so every join would otherwise reshuffle the
facts. Instead, each day's facts are shuffled once, when they are copied. A master data change
rewrites only the owners, and the join reads matching buckets directly.

To avoid bucket skew, hot cards are salted and their owner rows are replicated for every salt.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from tillwatch.operators.owners import card_owners
from tillwatch.plans.reporting import read_master_data
from tillwatch.schemas import OPERATION_COLUMNS
from tillwatch.storage import catalog
from tillwatch.storage.bucketing import Bucketing
from tillwatch.storage.warehouse import PendingCommit, Day, State, Warehouse

# A card is hot if its row count exceeds 1 / SALTS_PER_BUCKET of the average bucket size.
SALTS_PER_BUCKET = 4

_BUCKET_KEYS = ("card_num", "salt")
_LAYOUT = "colocated"


def _copy_days(
    change: PendingCommit, bucketing: Bucketing, days: Sequence[Day]
) -> None:
    facts = change.read(catalog.FACTS, days).filter(col("card_num").isNotNull())
    num_salts = SALTS_PER_BUCKET * bucketing.buckets
    hot_cards = (
        facts.groupBy("card_num")
        .count()
        .filter(col("count") * num_salts > facts.count())
    )
    change.append(catalog.HOT_CARDS, hot_cards.hint("rebalance"))
    # Safe to broadcast: fewer than ``num_salts`` cards can exceed the threshold.
    salt_counts = broadcast(
        change.read_added(catalog.HOT_CARDS).withColumn("salts", lit(num_salts))
    )
    salt = pmod(F.hash(*OPERATION_COLUMNS, "load_id"), coalesce("salts", lit(1)))
    salted_facts = facts.join(salt_counts, "card_num", "left").withColumn("salt", salt)
    bucketing.replace(change, catalog.COLOCATED_OPERATIONS, salted_facts, days)


def _copy_owners(change: PendingCommit, bucketing: Bucketing) -> None:
    max_salt = lit(SALTS_PER_BUCKET * bucketing.buckets - 1)
    hot_cards = (
        change.read(catalog.HOT_CARDS).distinct().withColumn("last_salt", max_salt)
    )
    owners = (
        card_owners(read_master_data(change))
        .drop("valid_to", "passport_valid_to")
        .distinct()
        .join(hot_cards, "card_num", "left")
        .withColumn("salt", explode(sequence(lit(0), zeroifnull("last_salt"))))
    )
    bucketing.replace(change, catalog.COLOCATED_OWNERS, owners)


def colocate(warehouse: Warehouse, buckets: int) -> list[Day]:
    """Incrementally refresh the bucketed facts and owners, and return the days copied.

    Only days whose facts have changed are read. Changing ``buckets`` triggers a full rebuild.
    """
    bucketing = Bucketing(buckets, _BUCKET_KEYS)
    with warehouse.change() as change:
        stored_layout = change.marks.get(_LAYOUT, {})
        if stored_layout.get("buckets") != buckets:
            stored_layout = {}
            change.clear(catalog.HOT_CARDS)
        days = change.days(catalog.FACTS)
        fingerprints = {
            str(day): change.fingerprint([catalog.FACTS], [day]) for day in days
        }
        fingerprints["master"] = change.fingerprint(catalog.DIMENSIONS.values())
        removed_days = set(change.days(catalog.COLOCATED_OPERATIONS)) - set(days)
        change.clear(catalog.COLOCATED_OPERATIONS, removed_days)
        if stale_days := [
            day for day in days if stored_layout.get(str(day)) != fingerprints[str(day)]
        ]:
            _copy_days(change, bucketing, stale_days)
        if stale_days or stored_layout.get("master") != fingerprints["master"]:
            _copy_owners(change, bucketing)
        change.marks[_LAYOUT] = fingerprints | {"buckets": buckets}
    return stale_days


def operations_with_owners(
    state: State, owner_columns: Sequence[str] = ()
) -> DataFrame:
    """Join bucketed operations to their distinct owners, optionally only their ``owner_columns``.

    Neither side is shuffled, and filtering on ``trans_day`` prunes the other days' files.
    """
    if _LAYOUT not in state.marks:
        raise ValueError("the facts have not been colocated with their owners yet")
    bucketing = Bucketing(state.marks[_LAYOUT]["buckets"], _BUCKET_KEYS)
    owners = bucketing.read(state, catalog.COLOCATED_OWNERS)
    if owner_columns:
        owners = owners.select(*_BUCKET_KEYS, *owner_columns).distinct()
    return (
        bucketing.read(state, catalog.COLOCATED_OPERATIONS)
        .join(owners, [*_BUCKET_KEYS])
        .drop("salt")
    )
