"""Individual loader steps, for tracing a file, value or key through the pipeline."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.frames import union_all
from tillwatch.functions import identity, parsing, time
from tillwatch.operators import blacklist, intake, terminals
from tillwatch.operators.cleaning import rename_to_fact_columns
from tillwatch.plans import exports, loading, merging, migration
from tillwatch.queries.defaults import RUN_TIME
from tillwatch.queries.loads import initialize_warehouse, prepare_intake, unpack_files
from tillwatch.schemas import BLACKLIST_FEED, TERMINAL_FEED, TRANSACTION_FEED
from tillwatch.sources.landing import read_contents
from tillwatch.sources.tables import Tables
from tillwatch.storage import catalog
from tillwatch.storage.warehouse import Warehouse


def file_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the files in the landing directory with their branch, arrival time and size."""
    return unpack_files(Tables(spark, sf_dir)).files().drop("path", "is_stamped")


def parse_file_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the feed and date from each landing file name, returning nulls for invalid names."""
    return intake.parse_file_names(
        Tables(spark, sf_dir)["landing_files"].select("file_id", "file_name")
    )


def schema_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each readable feed file's header and whether it has exactly the expected columns."""
    files_df = loading.list_pending_files(unpack_files(Tables(spark, sf_dir)))
    validated_df = intake.validate_files(files_df, read_contents(files_df).headers)
    is_valid = col("status").isNull()
    return validated_df.filter(is_valid | (col("status") == intake.BAD_HEADER)).select(
        "file_id", "category_type", "header", is_valid.alias("passes")
    )


def quarantine(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the quarantined files with their rejection reasons and header errors."""
    with Warehouse.temporary(spark).change() as txn:
        loading.quarantine_files(txn, prepare_intake(Tables(spark, sf_dir)), run_time)
    return txn.read(catalog.REJECTED_FILES)


def csv_feed_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the accepted transaction files, mapping fields to columns by each file's header."""
    raw_df = prepare_intake(Tables(spark, sf_dir), TRANSACTION_FEED).text_rows(
        TRANSACTION_FEED
    )
    return raw_df.select("file_id", *TRANSACTION_FEED.columns)


def xlsx_feed_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the first sheet of each accepted workbook, leaving the other feed's columns null."""
    feeds = (TERMINAL_FEED, BLACKLIST_FEED)
    batch = prepare_intake(Tables(spark, sf_dir), *feeds)
    return union_all(
        [batch.text_rows(f).select("file_id", "sheet_row", *f.columns) for f in feeds]
    )


def load_registry(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run all loaders and return the load registry: previous loads plus one row per new file."""
    tables = Tables(spark, sf_dir)
    warehouse = initialize_warehouse(tables)
    loading.load_feeds(warehouse, unpack_files(tables), run_time)
    return warehouse.read(catalog.LOAD_REGISTRY)


def consume_once(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the transaction loader and return each file's location: incoming, archive or damaged."""
    tables = Tables(spark, sf_dir)
    landing = unpack_files(tables)
    loading.load_feeds(
        initialize_warehouse(tables), landing, run_time, [TRANSACTION_FEED]
    )
    return landing.inventory().select("file_id", "branch", "file_name", "area")


def table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the stored facts with their declared schema."""
    return Tables(spark, sf_dir)["card_transactions"]


def fact_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the stored facts, including duplicates, to a day-partitioned table and return it."""
    warehouse = Warehouse.temporary(spark)
    migration.import_facts(warehouse, Tables(spark, sf_dir)["card_transactions"])
    return warehouse.read(catalog.FACTS).drop("branch", "file_date")


def idempotent_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all snapshots twice to demonstrate idempotency and return the current terminals."""
    snapshots_df = Tables(spark, sf_dir)["terminal_snapshots"]
    warehouse = Warehouse.temporary(spark)
    for _ in range(2):
        with warehouse.change() as txn:
            merging.merge_terminals(txn, snapshots_df)
    return warehouse.read(catalog.TERMINALS)


def rename_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rename the staged transaction columns to match the fact table."""
    return rename_to_fact_columns(Tables(spark, sf_dir)["staged_transactions"])


def parse_amount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw and parsed amount of each staged transaction."""
    amount = parsing.parse_amount(col("amount")).alias("amt")
    return Tables(spark, sf_dir)["staged_transactions"].select(
        "row_id", "amount", amount
    )


def timestamp_casts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each staged timestamp string with its parsed value and partition date."""
    parsed_ts = parsing.parse_time(col("transaction_date"))
    return Tables(spark, sf_dir)["staged_transactions"].select(
        "row_id",
        "transaction_date",
        parsed_ts.alias("trans_date"),
        time.to_day(parsed_ts).alias("trans_day"),
    )


def _read_blacklist_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return blacklist.parse_entries(Tables(spark, sf_dir)["blacklist_snapshots"])


def parse_dmy_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each blacklist entry's day-first date string and its parsed date."""
    return _read_blacklist_entries(spark, sf_dir).select(
        "row_id", "entry_date", "received_dt"
    )


def format_iso_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each blacklist entry's date in the ISO format used by exports."""
    iso_date = time.format_date("received_dt").alias("spelled")
    return _read_blacklist_entries(spark, sf_dir).select("row_id", iso_date)


def normalize_passport(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each blacklist entry's raw passport number and its normalized join key."""
    return _read_blacklist_entries(spark, sf_dir).select(
        "row_id", "passport", "passport_num"
    )


def batch_max_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each blacklist snapshot's latest entry date and the current month derived from it."""
    summary_df = blacklist.summarise_lists(_read_blacklist_entries(spark, sf_dir))
    return summary_df.select("file_date", "max_entry_dt", "month_start")


def _get_blacklist_events(spark: SparkSession, sf_dir: str, *reasons: str) -> DataFrame:
    events_df = blacklist.BlacklistTrace.of(
        _read_blacklist_entries(spark, sf_dir)
    ).events()
    return events_df.filter(col("reason").isin(*reasons)).select(
        "file_date",
        "passport_num",
        "reason",
        "listed_on",
        "received_dt",
        "starts_on",
        "ends_on",
    )


def blacklist_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the blacklist rows each snapshot inserted or updated, with their new values."""
    return _get_blacklist_events(spark, sf_dir, "listed", "corrected")


def blacklist_soft_delete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the blacklist rows soft-deleted because a snapshot no longer lists their passport."""
    return _get_blacklist_events(spark, sf_dir, "removed")


def blacklist_month_expiry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the blacklist rows each snapshot expired because their month had ended."""
    return _get_blacklist_events(spark, sf_dir, "expired")


def active_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the currently active blacklist rows."""
    intervals_df = blacklist.build_intervals(
        Tables(spark, sf_dir)["blacklist_snapshots"]
    )
    return blacklist.get_active_entries(intervals_df)


def first_row_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate each snapshot by terminal ID, keeping the first row."""
    return terminals.deduplicate_snapshots(Tables(spark, sf_dir)["terminal_snapshots"])


def _preview_latest_merge(
    spark: SparkSession, sf_dir: str, *statuses: str
) -> DataFrame:
    old_df, new_df = terminals.latest_snapshots(
        Tables(spark, sf_dir)["terminal_snapshots"]
    )
    return terminals.preview_merge(old_df, new_df).filter(col("status").isin(*statuses))


def new_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the terminals inserted by the latest snapshot."""
    inserted_df = _preview_latest_merge(spark, sf_dir, "new")
    return inserted_df.select("terminal_id", "new_type", "new_city", "new_address")


def deleted_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the terminals deleted by the latest snapshot, with their last known attributes."""
    deleted_df = _preview_latest_merge(spark, sf_dir, "deleted")
    return deleted_df.select("terminal_id", "old_type", "old_city", "old_address")


def surviving_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the terminal IDs present in both of the two latest snapshots."""
    return _preview_latest_merge(spark, sf_dir, "changed", "unchanged").select(
        "terminal_id"
    )


def row_changed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each terminal present in both of the two latest snapshots has changed."""
    matched_df = _preview_latest_merge(spark, sf_dir, "changed", "unchanged")
    return matched_df.select(
        "terminal_id", (col("status") == "changed").alias("is_changed")
    )


def audit_defaults(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return terminal versions with the database's typed audit columns and end-date sentinel."""
    history_df = terminals.build_history(Tables(spark, sf_dir)["terminal_snapshots"])
    return exports.with_audit_columns(
        history_df.select(*terminals.HISTORY_COLUMNS), run_time
    )


def surrogate_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each terminal version's surrogate key, which is stable across exports."""
    history_df = terminals.build_history(Tables(spark, sf_dir)["terminal_snapshots"])
    key_cols = ("terminal_id", "valid_from")
    return history_df.select(
        identity.surrogate_key(*key_cols).alias("history_id"), *key_cols
    )
