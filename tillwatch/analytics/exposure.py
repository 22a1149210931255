"""Risk exposure from blacklisted passports and expiring documents.

Operations are pre-aggregated per card before joining to master data, which avoids join fan-out
from high-volume cards or widely shared passports.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, when

from tillwatch.frames import union_all
from tillwatch.functions.identity import passport_key
from tillwatch.functions.operations import null_as_zero, is_successful, total_amount
from tillwatch.functions.time import DAY, to_day, is_in_period
from tillwatch.operators.owners import card_accounts, card_clients
from tillwatch.sources.tables import MasterData
from tillwatch.storage.scratch import materialize


def screen_clients(master: MasterData, blacklist: DataFrame) -> DataFrame:
    """Return each client and passport with its blacklist status and the client's card count."""
    is_active = col("effective_to").isNull()
    blacklist_summary = blacklist.groupBy("passport_num").agg(
        count("*").alias("times_listed"),
        *[
            F.max(when(is_active, col(c))).alias(c)
            for c in ("received_dt", "effective_from")
        ],
    )
    card_counts = (
        card_clients(master).groupBy("client_id").agg(count("*").alias("cards"))
    )
    return (
        master.clients.filter(col("client_id").isNotNull())
        .select("client_id", col("passport_num").alias("passport"))
        .distinct()
        .withColumn("passport_num", passport_key("passport"))
        .join(materialize(blacklist_summary, "listed"), "passport_num", "left")
        .join(materialize(card_counts, "card-counts"), "client_id", "left")
        .select(
            "client_id",
            "passport",
            col("received_dt").isNotNull().alias("is_blacklisted"),
            null_as_zero("times_listed").alias("times_listed"),
            "received_dt",
            "effective_from",
            null_as_zero("cards").alias("cards"),
        )
    )


def find_late_notice_exposure(
    operations: DataFrame, master: MasterData, blacklist: DataFrame
) -> DataFrame:
    """Count and sum successful operations for each late-arriving blacklist entry.

    Covers operations made between the entry's effective date and the day the bank was notified.
    """
    notice_gaps = blacklist.select(
        "passport_num", "listed_on", to_day("effective_from").alias("since")
    )
    notice_gaps = materialize(notice_gaps.filter("since < listed_on"), "notice-gaps")
    passport_holders = master.clients.select(
        "client_id", passport_key("passport_num").alias("passport_num")
    )
    exposed_cards = (
        notice_gaps.join(passport_holders.distinct(), "passport_num")
        .join(card_clients(master), "client_id")
        .drop("client_id")
        .distinct()
    )
    daily_card_totals = (
        operations.filter(is_successful())
        .groupBy("card_num", to_day("trans_date").alias("trans_day"))
        .agg(count("*").alias("operations"), F.sum("amt").alias("amt"))
    )
    is_in_gap = is_in_period("trans_day", "since", "listed_on")
    daily_exposure = exposed_cards.join(daily_card_totals, "card_num").filter(is_in_gap)
    return (
        union_all([notice_gaps, daily_exposure])
        .groupBy(
            "passport_num",
            "listed_on",
            datediff("listed_on", "since").alias("gap_days"),
        )
        .agg(
            null_as_zero(F.sum("operations")).alias("operations"),
            total_amount("amt").alias("total_amt"),
        )
    )


def expiring_documents(
    operations: DataFrame, master: MasterData, as_of: date, days: int = 30
) -> DataFrame:
    """Return documents expiring within ``days``, with card usage over the trailing ``days``."""
    is_recent = to_day("trans_date").between(as_of - (days - 1) * DAY, as_of)
    recent_counts = (
        operations.filter(is_successful() & is_recent).groupBy("card_num").count()
    )
    recent_counts = materialize(recent_counts, "recent-use")

    def summarize_expiring(
        document_type: str, documents: DataFrame, cards: DataFrame
    ) -> DataFrame:
        """Return expiring documents of one type with their holders' card usage.

        Columns are matched by position: (holder, expiry date) for ``documents`` and
        (holder, card number) for ``cards``.
        """
        expiring = (
            documents.toDF("holder", "expires_on")
            .withColumn("days_left", datediff("expires_on", lit(as_of)))
            .filter(col("holder").isNotNull() & col("days_left").between(1, days))
        )
        usage = (
            cards.toDF("holder", "card_num")
            .join(expiring, "holder", "semi")
            .join(recent_counts, "card_num", "left")
            .groupBy("holder")
            .agg(count("*").alias("cards"), F.sum("count").alias("recent_operations"))
        )
        expiring_with_usage = (
            expiring.distinct().join(usage, "holder", "left").fillna(0)
        )
        return expiring_with_usage.select(lit(document_type).alias("document"), "*")

    passports = summarize_expiring(
        "passport",
        master.clients.select("client_id", "passport_valid_to"),
        card_clients(master).select("client_id", "card_num"),
    )
    contracts = summarize_expiring(
        "contract",
        master.accounts.select("account", "valid_to"),
        card_accounts(master).select("account", "card_num"),
    )
    return passports.union(contracts)
