"""Derive card block periods from the card, account, client and blacklist histories.

Blocks originate on clients and accounts and propagate to their cards. Most keys are never blocked,
so they are filtered out before any periods are compared.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, nullif

from tillwatch.functions.identity import passport_key
from tillwatch.functions.time import TICK, day_start, moment
from tillwatch.operators.joins import join_skewed
from tillwatch.operators.master_data import ACCOUNT, CARD, CLIENT, of_entity
from tillwatch.operators.periods import clip, merge_periods, intersect_periods
from tillwatch.storage.scratch import materialize

BLACKLIST = "blacklist"
CONTRACT = "contract"
EXPIRED_PASSPORT = "expired_passport"

_BLOCK_COLUMNS = ("entity_key", "reason", "starts", "ends")


def _to_blocks(periods: DataFrame, reason: str) -> DataFrame:
    return periods.withColumn("reason", lit(reason)).select(*_BLOCK_COLUMNS)


def _blocks_from_date(versions: DataFrame, date_col: str, reason: str) -> DataFrame:
    return _to_blocks(
        clip(versions.dropna(subset=[date_col]), day_start(date_col)), reason
    )


def _inherit_blocks(
    blocks: DataFrame, versions: DataFrame, parent_col: str
) -> DataFrame:
    """Propagate blocks to child versions for as long as ``parent_col`` references a blocked key."""
    join_keys = (parent_col, "reason")
    blocks = materialize(blocks.withColumnRenamed("entity_key", parent_col), "blocks")
    reasons = materialize(blocks.select(*join_keys).distinct(), "block-reasons")
    candidates = join_skewed(
        versions.select("entity_key", parent_col, "starts", "ends"),
        reasons,
        [parent_col],
    )
    return intersect_periods(
        materialize(candidates, "exposed-versions"), blocks, join_keys
    ).select(*_BLOCK_COLUMNS)


def build_block_periods(
    versions: DataFrame, blacklist: DataFrame, run_time: datetime
) -> DataFrame:
    """Return contiguous block periods per card: ``blocked_from``, ``blocked_to`` and ``reasons``.

    ``versions`` holds the history of all three master tables and is read more than once. A card is
    blocked from 00:00 on the expiry date of its account's contract or its client's passport, and
    while that passport is blacklisted. Anything after ``run_time`` is ignored, and a block that is
    still active at ``run_time`` has a null ``blocked_to``.
    """
    cutoff = moment(run_time + TICK)
    bounds = {"starts": col("effective_from"), "ends": least("effective_to", cutoff)}
    valid_versions = versions.withColumns(bounds).filter(
        "NOT deleted_flg AND starts < ends"
    )
    cards, accounts, clients = (
        of_entity(valid_versions, entity) for entity in (CARD, ACCOUNT, CLIENT)
    )

    entries = blacklist.select("passport_num", "effective_from", "effective_to")
    entries = materialize(entries.toDF("listed", "since", "till"), "entries")
    blacklisted = clients.join(entries, passport_key("passport_num") == col("listed"))
    client_blocks = _blocks_from_date(
        clients, "passport_valid_to", EXPIRED_PASSPORT
    ).union(
        merge_periods(
            _to_blocks(clip(blacklisted, "since", "till"), BLACKLIST),
            _BLOCK_COLUMNS[:2],
        )
    )
    account_blocks = _blocks_from_date(accounts, "valid_to", CONTRACT).union(
        _inherit_blocks(client_blocks, accounts, "client")
    )
    merged = merge_periods(
        _inherit_blocks(account_blocks, cards, "account"), ["entity_key"], "reason"
    )
    return merged.select(
        col("entity_key").alias("card_num"),
        col("starts").alias("blocked_from"),
        nullif(col("ends"), cutoff).alias("blocked_to"),
        col("labels").alias("reasons"),
    )
