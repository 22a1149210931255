"""Document-based fraud rules: expired passports, blacklisted passports and ended contracts.

Each rule defines periods in which a card must not be used. The periods are computed from the
master data, so operations are scanned and joined only once for all three rules.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, least, lit, when

from tillwatch.functions.identity import passport_key
from tillwatch.functions.operations import is_successful
from tillwatch.functions.time import (
    TICK,
    date_literal,
    to_day,
    is_in_period,
    interval,
    day_start,
    month_start,
    next_month_start,
)
from tillwatch.operators.joins import join_as_of, join_skewed
from tillwatch.operators.owners import CONTACT_COLUMNS
from tillwatch.storage.scratch import materialize

EXPIRED_PASSPORT = "expired_passport"
BLACKLISTED_PASSPORT = "blacklisted_passport"
INVALID_CONTRACT = "invalid_contract"


def expiry_timestamp(valid_to: Column | str, valid_through_day: bool = False) -> Column:
    """Return the timestamp at which a document expires.

    This is just after 00:00 on ``valid_to``, or the end of that day if ``valid_through_day``.
    """
    if valid_through_day:
        return day_start(date_add(valid_to, 1))
    return day_start(valid_to) + interval(TICK)


def _build_bans(
    owners: DataFrame, rule: str, date_col: str, start: Column, end: Column
) -> DataFrame:
    return owners.filter(col(date_col).isNotNull()).select(
        lit(rule).alias("rule_name"),
        "card_num",
        "account",
        *CONTACT_COLUMNS,
        col(date_col).alias("document_date"),
        start.alias("banned_from"),
        end.cast("timestamp_ntz").alias("banned_to"),
    )


def expired_passport_bans(
    owners: DataFrame, valid_through_day: bool = False
) -> DataFrame:
    """Build open-ended card bans starting at passport expiry. A null date means no expiry."""
    start = expiry_timestamp("passport_valid_to", valid_through_day)
    return _build_bans(owners, EXPIRED_PASSPORT, "passport_valid_to", start, lit(None))


def ended_contract_bans(
    owners: DataFrame, valid_through_day: bool = False
) -> DataFrame:
    """Cards are banned for good once their account's contract ends."""
    start = expiry_timestamp("valid_to", valid_through_day)
    return _build_bans(owners, INVALID_CONTRACT, "valid_to", start, lit(None))


def blacklist_bans(owners: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Build card bans from owners' blacklist intervals, clipped to the month of ``received_dt``.

    Removals are not retroactive, so findings for earlier days are preserved.
    """
    blacklisted = owners.join(
        blacklist, passport_key("passport") == col("passport_num")
    )
    start = greatest("effective_from", day_start(month_start("received_dt")))
    end = least("effective_to", day_start(next_month_start("received_dt")))
    return _build_bans(blacklisted, BLACKLISTED_PASSPORT, "received_dt", start, end)


def materialize_started_bans(bans: DataFrame, last_day: date) -> DataFrame:
    """Materialize only bans that start on or before ``last_day``. Most start years later."""
    return materialize(
        bans.filter(to_day("banned_from") <= date_literal(last_day)), "bans"
    )


def _filter_successful(operations: DataFrame) -> DataFrame:
    return operations.filter(is_successful()).selectExpr(
        "card_num", "trans_id", "trans_date event_dt"
    )


def find_banned_operations(operations: DataFrame, bans: DataFrame) -> DataFrame:
    """Join each successful operation to every ban active on its card at the time."""
    return (
        join_skewed(_filter_successful(operations), bans, ["card_num"])
        .filter(is_in_period("event_dt", "banned_from", "banned_to"))
        .drop("banned_from", "banned_to")
    )


def ended_contracts_as_of(
    operations: DataFrame, card_versions: DataFrame, account_versions: DataFrame
) -> DataFrame:
    """Apply the contract rule using the card and account versions as of each operation's time.

    A renewal or a move to another account therefore clears only later operations. The versions
    are read several times and should come from persisted history tables.
    """

    def null_if_deleted(name: str) -> Column:
        return when(~col("deleted_flg"), col(name))

    cards = card_versions.select(
        col("entity_key").alias("card_num"),
        "effective_from",
        null_if_deleted("account").alias("account"),
    )
    accounts = account_versions.select(
        col("entity_key").alias("account"),
        "effective_from",
        null_if_deleted("client").alias("client_id"),
        null_if_deleted("valid_to").alias("valid_to"),
    )
    has_ended = col("event_dt") >= expiry_timestamp("valid_to")

    # Most operations predate their card's earliest contract end date and can skip the as-of joins.
    earliest_end_dates = (
        cards.join(
            accounts.groupBy("account").agg(F.min("valid_to").alias("valid_to")),
            "account",
        )
        .groupBy("card_num")
        .agg(F.min("valid_to").alias("valid_to"))
    )
    candidates = (
        join_skewed(
            _filter_successful(operations),
            materialize(earliest_end_dates, "earliest-ends"),
            ["card_num"],
        )
        .filter(has_ended)
        .drop("valid_to")
        .distinct()
    )
    for versions, join_key in ((cards, "card_num"), (accounts, "account")):
        materialized = materialize(candidates, "suspects")
        candidates = join_as_of(
            materialized, versions, join_key, "event_dt", "effective_from"
        )
    return candidates.filter(has_ended).select(
        "trans_id", "event_dt", "card_num", "account", "client_id", "valid_to"
    )
