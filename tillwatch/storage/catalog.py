"""Warehouse table definitions."""

from dataclasses import replace
from functools import partial

from tillwatch.functions.parsing import SEPARATOR
from tillwatch.schemas import (
    AUDIT_DATES,
    FEEDS,
    INPUT_TABLES,
    OPERATION_SCHEMA,
    TERMINAL_SCHEMA,
)
from tillwatch.storage import layout
from tillwatch.storage.warehouse import Table

# Ingestion

FACTS = Table(
    "transactions",
    f"{OPERATION_SCHEMA}, branch string, file_date date, load_id bigint, trans_day date",
    kept_by="trans_day",
)
# Operation counts per load and day. Rolling back a load appends negative counts.
LOAD_DAYS = Table("load_days", "load_id bigint, trans_day date, operations bigint")
LOAD_REGISTRY = Table(
    "load_registry",
    f"{INPUT_TABLES['load_registry']}, row_count bigint",
    kept_by="delivery_month",
    derive=layout.delivery_month,
)
ROLLED_BACK_LOADS = Table(
    "taken_back_loads", f"{LOAD_REGISTRY.schema}, taken_back_at timestamp_ntz"
)
REJECTED_FILES = Table(
    "refused_files",
    "file_id bigint, branch string, file_name string, reason string, "
    "missing_columns array<string>, extra_columns array<string>, repeated_columns array<string>, "
    "refused_at timestamp_ntz",
    kept_by="named_day",
    derive=layout.named_day,
)
REJECTED_ROWS = Table(
    "refused_rows",
    "file_id bigint, branch string, file_name string, category_type string, reason string, "
    "raw_row string, refused_at timestamp_ntz",
    kept_by="named_day",
    derive=layout.named_day,
)
VIOLATIONS = Table(
    "constraint_violations",
    "table_name string, row_id bigint, column_name string, violation string",
)
STAGING = {
    feed: Table(
        f"staged_{feed.category}",
        "file_id bigint, branch string, file_name string, sheet_row int, "
        + "".join(f"{name} string, " for name in feed.columns)
        + "file_date date",
        kept_by="file_date",
    )
    for feed in FEEDS
}

# Master data: cards, accounts and clients. All of these tables use the same bucketing by key.

_MASTER_KEYS = {"cards": "card_num", "accounts": "account", "bank_clients": "client_id"}

DIMENSIONS = {
    name: Table(
        name,
        INPUT_TABLES[name],
        kept_by="bucket",
        derive=partial(layout.key_bucket, key),
    )
    for name, key in _MASTER_KEYS.items()
}
DIMENSION_HISTORIES = {
    name: Table(
        f"{name}_history",
        INPUT_TABLES[name].removesuffix(AUDIT_DATES)
        + "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg boolean",
        kept_by="part",
        derive=partial(layout.history_part, key),
    )
    for name, key in _MASTER_KEYS.items()
}
MASTER_EVENTS = Table(
    "master_events",
    f"{INPUT_TABLES['master_changes']}, {AUDIT_DATES}",
    kept_by="bucket",
    derive=partial(layout.key_bucket, "entity_key"),
)
BLOCKED_CARDS = Table(
    "blocked_cards",
    "card_num string, blocked_from timestamp_ntz, blocked_to timestamp_ntz, reasons array<string>",
)
REJECTED_MASTER_ROWS = Table(
    "refused_master_rows", "table_name string, reason string, raw_row string"
)

# Terminals and the blacklist. Validity intervals are partitioned by the date of the snapshot that
# closed them, so a merge rewrites the open intervals and never the previously closed ones.

TERMINAL_SNAPSHOTS = Table(
    "terminal_snapshots",
    f"file_id bigint, row_id bigint, {TERMINAL_SCHEMA}, file_date date",
    kept_by="file_date",
)
TERMINALS = Table(
    "terminals", f"{TERMINAL_SCHEMA}, {AUDIT_DATES}, date_receipt_values date"
)
TERMINAL_HISTORY = Table(
    "terminal_history",
    f"{TERMINAL_SCHEMA}, operation_type string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "opened_on date, closed_on date",
    kept_by="closed_on",
)
BLACKLIST_SNAPSHOTS = Table(
    "blacklist_snapshots",
    "file_id bigint, row_id bigint, passport_num string, received_dt date, file_date date",
    kept_by="file_date",
)
BLACKLIST = Table(
    "blacklist",
    "passport_num string, listed_on date, received_dt date, effective_from timestamp_ntz, "
    "effective_to timestamp_ntz, deleted_flg boolean, closed_on date",
    kept_by="closed_on",
)
BLACKLIST_EVENTS = Table(
    "blacklist_events",
    "passport_num string, received_dt date, operation_type string, reason string, "
    "listed_on date, starts_on date, ends_on date, file_date date",
    kept_by="file_date",
)

# Changes made after a report ran, tracked until its findings have been corrected.

CHANGED_PASSPORTS = Table("changed_passports", "passport_num string, since date")
CHANGED_CARDS = Table(
    "changed_cards", "card_num string, trans_day date", kept_by="trans_day"
)
CHANGED_TERMINALS = Table(
    "changed_terminals", "terminal string, trans_day date", kept_by="trans_day"
)

# Fraud report

_FINDING_SCHEMA = "event_dt timestamp_ntz, passport string, fio string, phone string, event_type string"

FRAUD_MART = Table(
    "fraud_report",
    f"id string, {_FINDING_SCHEMA}, report_dt date, report_period date",
    kept_by="report_period",
)
# Derived from the master tables and rebuilt by the first report run after they change.
CARD_OWNERS = Table(
    "card_owners",
    "account string, client_id string, valid_to date, passport string, fio string, phone string, "
    "passport_valid_to date, card_num string",
)
REPORT_RUNS = Table("report_runs", "report_period date, process_dt timestamp_ntz")
FINDING_EVIDENCE = Table(
    "finding_evidence",
    "passport string, event_dt timestamp_ntz, event_type string, trans_id string, "
    "trans_date timestamp_ntz, card_num string, amt decimal(18,2), oper_result string, "
    "terminal string, load_id bigint, branch string, file_name string, report_period date",
    kept_by="report_period",
)
MODEL_QUALITY = Table(
    "model_quality", "model string, trained_before date, area_under_roc double"
)
ENRICHED_OPERATIONS = Table(
    "enriched_operations",
    f"{OPERATION_SCHEMA}, account string, client_id string, passport string, fio string, phone string, "
    "terminal_type string, terminal_city string, trans_day date",
    kept_by="trans_day",
)

# Co-bucketed copies of the fact and card owner tables.

COLOCATED_OPERATIONS = Table(
    "colocated_operations",
    f"{OPERATION_SCHEMA}, salt int, trans_day date",
    kept_by="trans_day",
)
COLOCATED_OWNERS = Table(
    "colocated_owners",
    "card_num string, salt int, account string, client_id string, passport string, fio string, "
    "phone string",
)
HOT_CARDS = Table("hot_cards", "card_num string")

# Cold storage for each table's old rows. An archived event keeps the end time derived from the
# event that followed it.

COLD_TABLES = {
    table: replace(table, name=f"cold_{table.name}")
    for table in (FACTS, FRAUD_MART, TERMINAL_HISTORY, BLACKLIST)
}
COLD_TABLES[BLACKLIST_EVENTS] = Table(
    "cold_blacklist_events",
    f"{BLACKLIST_EVENTS.schema}, valid_from timestamp_ntz, valid_to timestamp_ntz",
    kept_by="file_date",
)

# Tables for a masked copy, which is a separate warehouse. Unlike the default codec, Zstandard
# compresses hexadecimal tokens to about half their size.

MASKED_TABLES = {
    name: Table(name, INPUT_TABLES[name], options={"compression": "zstd"})
    for name in (
        "card_transactions",
        *DIMENSIONS,
        "terminal_snapshots",
        "blacklist_snapshots",
    )
}

# Tables other than the fact table that gain a directory with every load, refresh or report.
APPEND_TABLES = (
    LOAD_REGISTRY,
    LOAD_DAYS,
    REJECTED_FILES,
    REJECTED_ROWS,
    MASTER_EVENTS,
    *DIMENSION_HISTORIES.values(),
    HOT_CARDS,
    REPORT_RUNS,
)

# CSV exports. Nulls are written as empty fields and empty strings as "", so a bulk load can
# distinguish them.

_EXPORT_OPTIONS = {
    "sep": SEPARATOR,
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "nullValue": None,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
REPORT_EXPORT = Table(
    "fraud_report_export",
    f"report_period date, line_no bigint, {_FINDING_SCHEMA}",
    kept_by="report_period",
    file_format="csv",
    options=_EXPORT_OPTIONS,
)
HISTORY_EXPORT = Table(
    "terminal_history_export",
    f"history_id string, {TERMINAL_SCHEMA}, operation_type string, valid_from string, valid_to string, "
    "date_receipt_values string, changed_at string",
    file_format="csv",
    options=_EXPORT_OPTIONS,
)


def _build_csv_table(name: str, columns: str) -> Table:
    schema = ", ".join(f"{column} string" for column in ["id", *columns.split()])
    return Table(name, schema, file_format="csv", options=_EXPORT_OPTIONS)


# Export tables for SQL users and bulk loads, named to match the target database.
_TERMINAL_COLUMNS = "terminal_id terminal_type terminal_city terminal_address"
TERMINALS_EXPORT = _build_csv_table(
    "dwh_dim_terminals", f"{_TERMINAL_COLUMNS} create_dt update_dt date_receipt_values"
)
TERMINAL_LOG_EXPORT = _build_csv_table(
    "dwh_dim_terminals_hist",
    f"{_TERMINAL_COLUMNS} operation_type valid_from valid_to date_receipt_values changed_at",
)
BLACKLIST_EXPORT = _build_csv_table(
    "dwh_fact_passport_blacklist",
    "passport_num received_dt effective_from effective_to deleted_flg",
)
BLACKLIST_LOG_EXPORT = _build_csv_table(
    "dwh_fact_passport_blacklist_hist",
    "passport_num received_dt valid_from valid_to operation_type changed_at",
)
REGISTRY_EXPORT = _build_csv_table(
    "meta_data_file", "file_create_dt process_dt file_name category_type branch"
)
EXPORT_TABLES = (
    TERMINALS_EXPORT,
    TERMINAL_LOG_EXPORT,
    BLACKLIST_EXPORT,
    BLACKLIST_LOG_EXPORT,
    REGISTRY_EXPORT,
)
