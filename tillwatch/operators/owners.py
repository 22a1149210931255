"""Resolve cards to the clients who own them.

Join keys match on exact, non-null strings and are not assumed to be unique: a duplicate key yields
multiple owners. Rows are deduplicated before each join so that exact duplicates do not fan out.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.functions.identity import full_name
from tillwatch.sources.tables import MasterData
from tillwatch.storage.scratch import materialize

CONTACT_COLUMNS = ("passport", "fio", "phone")


def card_accounts(master: MasterData) -> DataFrame:
    """Return distinct ``(card_num, account)`` pairs."""
    return master.cards.select("card_num", "account").dropna().distinct()


def account_clients(master: MasterData) -> DataFrame:
    """Return distinct ``(account, client_id)`` pairs, whether or not the client exists."""
    return (
        master.accounts.select("account", col("client").alias("client_id"))
        .dropna()
        .distinct()
    )


def card_clients(master: MasterData) -> DataFrame:
    """Return distinct ``(card_num, client_id)`` pairs, whether or not the client exists."""
    return (
        card_accounts(master)
        .join(account_clients(master), "account")
        .drop("account")
        .distinct()
    )


def card_holders(master: MasterData) -> DataFrame:
    """Return distinct ``(card_num, client_id)`` pairs for clients found in the clients table."""
    client_ids = materialize(
        master.clients.select("client_id").distinct(), "client-ids"
    )
    return card_clients(master).join(client_ids, "client_id")


def card_owners(master: MasterData) -> DataFrame:
    """Return distinct card-account-client combinations with account and passport expiry dates."""
    accounts = master.accounts.select(
        "account", "valid_to", col("client").alias("client_id")
    )
    clients = master.clients.select(
        "client_id",
        col("passport_num").alias("passport"),
        full_name().alias("fio"),
        "phone",
        "passport_valid_to",
    )
    return (
        accounts.distinct()
        .join(clients.distinct(), "client_id")
        .join(card_accounts(master), "account")
    )


def with_contacts(hits: DataFrame, owners: DataFrame) -> DataFrame:
    """Add each card owner's passport, name and phone, dropping hits with no matching owner."""
    return hits.join(owners.select("card_num", *CONTACT_COLUMNS), "card_num")
