"""Schemas for the three daily feeds and the bank's tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A daily feed whose files are named ``<category>_DDMMYYYY.<extension>``."""

    category: str
    extension: str
    columns: tuple[str, ...]


TERMINAL_ATTRIBUTES = ("terminal_type", "terminal_city", "terminal_address")

# File names and column headers agreed with the branches.
TRANSACTION_FEED = Feed(
    "transactions",
    "txt",
    (
        "transaction_id",
        "transaction_date",
        "amount",
        "card_num",
        "oper_type",
        "oper_result",
        "terminal",
    ),
)
TERMINAL_FEED = Feed("terminals", "xlsx", ("terminal_id", *TERMINAL_ATTRIBUTES))
BLACKLIST_FEED = Feed("passport_blacklist", "xlsx", ("date", "passport"))

FEEDS = (TRANSACTION_FEED, TERMINAL_FEED, BLACKLIST_FEED)
CATEGORIES = tuple(sorted(feed.category for feed in FEEDS))

# Operation results recognized by the fraud rules.
SUCCESS = "SUCCESS"
REJECT = "REJECT"

# Change types recorded in history tables.
INSERTED = "INS"
UPDATED = "UP"
DELETED = "DEL"

OPERATION_COLUMNS = (
    "trans_id",
    "trans_date",
    "card_num",
    "oper_type",
    "amt",
    "oper_result",
    "terminal",
)
OPERATION_SCHEMA = (
    "trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, "
    "amt decimal(18,2), oper_result string, terminal string"
)
TERMINAL_SCHEMA = "terminal_id string, terminal_type string, terminal_city string, terminal_address string"
PERSON_SCHEMA = (
    "last_name string, first_name string, patronymic string, date_of_birth date, "
    "passport_num string, passport_valid_to date, phone string"
)
MASTER_ATTRIBUTES = f"account string, valid_to date, client string, {PERSON_SCHEMA}"
AUDIT_DATES = "create_dt date, update_dt date"

INPUT_TABLES = {
    "card_transactions": f"{OPERATION_SCHEMA}, load_id bigint",
    "landing_files": (
        "file_id bigint, branch string, file_name string, arrived_at timestamp_ntz, "
        "file_bytes binary"
    ),
    "staged_transactions": (
        "row_id bigint, branch string, file_date date, transaction_id string, "
        "transaction_date string, amount string, card_num string, oper_type string, "
        "oper_result string, terminal string"
    ),
    "terminal_snapshots": f"row_id bigint, load_id bigint, file_date date, {TERMINAL_SCHEMA}",
    "blacklist_snapshots": (
        "row_id bigint, load_id bigint, file_date date, entry_date string, passport string"
    ),
    "cards": f"card_num string, account string, {AUDIT_DATES}",
    "accounts": f"account string, valid_to date, client string, {AUDIT_DATES}",
    "bank_clients": f"client_id string, {PERSON_SCHEMA}, {AUDIT_DATES}",
    "master_changes": (
        "change_id bigint, entity string, entity_key string, changed_at timestamp_ntz, "
        f"is_deleted boolean, {MASTER_ATTRIBUTES}"
    ),
    "load_registry": (
        "load_id bigint, branch string, file_name string, category_type string, "
        "file_create_dt date, process_dt timestamp_ntz"
    ),
    "report_runs": "run_id bigint, report_period date, process_dt timestamp_ntz",
    "fraud_labels": "trans_id string, is_fraud boolean",
}
