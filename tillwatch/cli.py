"""Command-line interface for schedulers and analysts: ``python -m tillwatch <command> ...``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from tillwatch.frames import create_literal_df
from tillwatch.operators.report import STANDARD_RULES, RuleSettings
from tillwatch.plans import (
    dimensions,
    exports,
    loading,
    migration,
    repairs,
    reporting,
    staging,
)
from tillwatch.plans.colocation import colocate as colocate_facts
from tillwatch.plans.compaction import compact_days
from tillwatch.plans.daily import run_daily
from tillwatch.plans.masked_copy import publish_masked_copy
from tillwatch.plans.master_buckets import resize_buckets
from tillwatch.plans.retention import move_to_cold_storage, restore_from_cold_storage
from tillwatch.plans.upgrade import upgrade_layout
from tillwatch.queries.index import available_queries
from tillwatch.schemas import CATEGORIES, FEEDS, Feed
from tillwatch.session import build_session
from tillwatch.sources.buckets import BucketNames
from tillwatch.sources.connection import ObjectStore
from tillwatch.sources.database import Database
from tillwatch.sources.landing import Landing
from tillwatch.sources.tables import Tables
from tillwatch.storage import catalog, cold
from tillwatch.storage.warehouse import Warehouse
from tillwatch.streaming.ingest import watch_landing

# A Spark config, not a CLI option, so it can come from a properties file and Spark redacts it.
MASKING_SECRET_CONF = "spark.tillwatch.maskingSecret"


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


_OPTIONS = {
    "name": {"help": "a query's name, as the queries command lists it"},
    "--landing": {"required": True, "help": "the landing folder"},
    "--warehouse": {"required": True, "help": "the warehouse folder"},
    "--tables": {"required": True, "help": "a folder of <table>.parquet"},
    "--store": {
        "required": True,
        "help": "an S3 endpoint, or a folder that holds the buckets",
    },
    "--bucket-names": {
        "nargs": 4,
        "default": (),
        "metavar": ("TRANSACTIONS", "TERMINALS", "BLACKLIST", "DAMAGED"),
    },
    "--buckets": {
        "required": True,
        "type": int,
        "help": "how many tasks share each join",
    },
    "--cold": {"required": True, "help": "the cold storage folder"},
    "--cutoff": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the first day to keep",
    },
    "--target": {"required": True, "help": "the folder of the copy"},
    "--output": {
        "help": "a new folder for the result; by default its first rows are shown"
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the time to record; by default now",
    },
    "--feeds": {"nargs": "+", "choices": CATEGORIES, "default": CATEGORIES},
    "--days": {"nargs": "+", "type": date.fromisoformat, "help": "only these days"},
    "--loads": {
        "required": True,
        "nargs": "+",
        "type": int,
        "help": "ids from the load registry",
    },
    "--every": {"help": "keep polling at this interval, such as '1 minute'"},
    "--strict": {"action": "store_true", "help": "fail on any constraint violation"},
    "--new-days-only": {
        "action": "store_true",
        "help": "leave changed days for a later run",
    },
    "--city-minutes": {"type": _minutes, "default": STANDARD_RULES.city_limit},
    "--guessing-minutes": {"type": _minutes, "default": STANDARD_RULES.guessing_limit},
    "--min-rejects": {"type": int, "default": STANDARD_RULES.min_rejects},
    "--cross-midnight": {
        "action": "store_true",
        "help": "follow sequences across midnight",
    },
    "--valid-through-day": {
        "action": "store_true",
        "help": "accept documents on their last day",
    },
}
_RULE_OPTIONS = "--city-minutes --guessing-minutes --min-rejects --cross-midnight --valid-through-day"


def _build_rule_settings(args: Namespace) -> RuleSettings:
    return RuleSettings(
        city_limit=args.city_minutes,
        guessing_limit=args.guessing_minutes,
        min_rejects=args.min_rejects,
        cross_midnight=args.cross_midnight,
        valid_through_day=args.valid_through_day,
    )


def _select_feeds(args: Namespace) -> list[Feed]:
    return [feed for feed in FEEDS if feed.category in args.feeds]


def _get_run_time(args: Namespace) -> datetime:
    return args.run_time or datetime.now()


def daily(spark: SparkSession, args: Namespace) -> None:
    """Load all landed files, then build the report for every complete new or changed day."""
    refresh = not args.new_days_only
    run_daily(
        spark,
        args.landing,
        args.warehouse,
        _get_run_time(args),
        _build_rule_settings(args),
        refresh,
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the selected feeds from the landing folder."""
    warehouse = Warehouse(spark, args.warehouse)
    landing = Landing(spark, args.landing)
    loading.load_feeds(warehouse, landing, _get_run_time(args), _select_feeds(args))


def load_buckets(spark: SparkSession, args: Namespace) -> None:
    """Load the selected feeds from object store buckets."""
    warehouse = Warehouse(spark, args.warehouse)
    store = ObjectStore(args.store)
    bucket_names = BucketNames(*args.bucket_names)
    loading.load_from_store(
        warehouse, store, _get_run_time(args), bucket_names, _select_feeds(args)
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that loads files as they land."""
    warehouse = Warehouse(spark, args.warehouse)
    landing = Landing(spark, args.landing)
    watch_landing(
        warehouse, landing, _select_feeds(args), args.run_time, args.every
    ).awaitTermination()


def report(spark: SparkSession, args: Namespace) -> None:
    """Build the report for pending days, or rebuild it for the given days."""
    warehouse = Warehouse(spark, args.warehouse)
    source = reporting.WarehouseSource(_build_rule_settings(args))
    if args.days:
        with warehouse.change() as change:
            reporting.rebuild_days(change, source, args.days, _get_run_time(args))
    else:
        reporting.catch_up(
            warehouse, source, _get_run_time(args), refresh=not args.new_days_only
        )


def take_over(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse by importing the tables of an existing one."""
    migration.import_warehouse(
        Warehouse(spark, args.warehouse), Tables(spark, args.tables)
    )


def append_staged(spark: SparkSession, args: Namespace) -> None:
    """Append staged_transactions to the fact table, skipping files that are already loaded."""
    staged = Tables(spark, args.tables)["staged_transactions"]
    staging.append_staged(
        Warehouse(spark, args.warehouse), staged, _get_run_time(args), args.strict
    )


def load_master(spark: SparkSession, args: Namespace) -> None:
    """Overwrite cards, accounts and clients from a folder of tables."""
    sources = {
        name: Tables(spark, args.tables).as_stored(name) for name in catalog.DIMENSIONS
    }
    dimensions.load_dimensions(Warehouse(spark, args.warehouse), sources)


def pull_master(spark: SparkSession, args: Namespace) -> None:
    """Overwrite cards, accounts and clients from the session's database."""
    database = Database.of_session(spark)
    dimensions.pull_dimensions(Warehouse(spark, args.warehouse), database)


def sync_master(spark: SparkSession, args: Namespace) -> None:
    """Apply master_changes to the current and history tables of cards, accounts and clients."""
    changes = Tables(spark, args.tables)["master_changes"]
    dimensions.apply_master_changes(Warehouse(spark, args.warehouse), changes)


def copy_master(spark: SparkSession, args: Namespace) -> None:
    """Merge the run date's full snapshots of cards, accounts and clients into their history."""
    tables = Tables(spark, args.tables)
    run_date = _get_run_time(args).date()
    snapshots = {
        name: tables[name].withColumn("copy_date", lit(run_date))
        for name in catalog.DIMENSIONS
    }
    dimensions.merge_master_copies(
        Warehouse(spark, args.warehouse), snapshots, [run_date]
    )


def block_cards(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the block list of periods in which each card should have been declined."""
    dimensions.refresh_block_list(Warehouse(spark, args.warehouse), _get_run_time(args))


def colocate(spark: SparkSession, args: Namespace) -> None:
    """Refresh the colocated copies of facts and owners used for shuffle-free joins."""
    colocate_facts(Warehouse(spark, args.warehouse), args.buckets)


def retain(spark: SparkSession, args: Namespace) -> None:
    """Move rows to cold storage unless they are needed for days on or after the cutoff."""
    move_to_cold_storage(Warehouse(spark, args.warehouse), args.cold, args.cutoff)


def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore from cold storage the rows needed for days on or after an earlier cutoff."""
    restore_from_cold_storage(Warehouse(spark, args.warehouse), args.cutoff)


def upgrade(spark: SparkSession, args: Namespace) -> None:
    """Migrate unpartitioned tables to the partitioned layout and index the fact table's loads."""
    upgrade_layout(Warehouse(spark, args.warehouse))


def mask(spark: SparkSession, args: Namespace) -> None:
    """Publish a copy of a folder of tables with all personal identifiers tokenized."""
    publish_masked_copy(
        Tables(spark, args.tables), spark.conf.get(MASKING_SECRET_CONF), args.target
    )


def take_back(spark: SparkSession, args: Namespace) -> None:
    """Roll back the given transaction loads and repair the report."""
    load_ids = create_literal_df(spark, zip(args.loads), "load_id bigint")
    source = reporting.WarehouseSource(_build_rule_settings(args))
    repairs.roll_back_loads(
        Warehouse(spark, args.warehouse), load_ids, source, _get_run_time(args)
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the report and the terminal history as text, and print their folders."""
    warehouse = Warehouse(spark, args.warehouse)
    history = warehouse.read(catalog.TERMINAL_HISTORY)
    folders = exports.export_report(warehouse, args.days)
    print(
        *folders,
        *exports.export_history(warehouse, history, _get_run_time(args)),
        sep="\n",
    )


def export_tables(spark: SparkSession, args: Namespace) -> None:
    """Export terminals, blacklist, both histories and the registry, and print their folders."""
    print(
        *exports.export_tables(Warehouse(spark, args.warehouse), _get_run_time(args)),
        sep="\n",
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Copy the facts and the report into the session's database."""
    state = Warehouse(spark, args.warehouse).state()
    for table in (catalog.FACTS, catalog.FRAUD_MART):
        exports.publish(state, Database.of_session(spark), table, args.days)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left by repeated loads and resize the master tables' buckets."""
    warehouse = Warehouse(spark, args.warehouse)
    compact_days(warehouse, catalog.FACTS)
    resize_buckets(warehouse)
    for table in catalog.APPEND_TABLES:
        warehouse.compact(table)


def unused(spark: SparkSession, args: Namespace) -> None:
    """Print the warehouse and cold storage folders no longer referenced by any table."""
    warehouse = Warehouse(spark, args.warehouse)
    for location in filter(
        None, [warehouse.path, cold.get_cold_storage_path(warehouse.state())]
    ):
        for folder in warehouse.unused_folders(location):
            print(folder)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of tables."""
    result = available_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


_COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {
    daily: f"--landing --warehouse --run-time --new-days-only {_RULE_OPTIONS}",
    load: "--landing --warehouse --run-time --feeds",
    load_buckets: "--store --bucket-names --warehouse --run-time --feeds",
    watch: "--landing --warehouse --run-time --feeds --every",
    report: f"--warehouse --run-time --days --new-days-only {_RULE_OPTIONS}",
    take_over: "--tables --warehouse",
    append_staged: "--tables --warehouse --run-time --strict",
    load_master: "--tables --warehouse",
    pull_master: "--warehouse",
    sync_master: "--tables --warehouse",
    copy_master: "--tables --warehouse --run-time",
    block_cards: "--warehouse --run-time",
    colocate: "--warehouse --buckets",
    retain: "--warehouse --cold --cutoff",
    restore: "--warehouse --cutoff",
    upgrade: "--warehouse",
    mask: "--tables --target",
    take_back: f"--warehouse --loads --run-time {_RULE_OPTIONS}",
    export: "--warehouse --run-time --days",
    export_tables: "--warehouse --run-time",
    publish: "--warehouse --days",
    compact: "--warehouse",
    unused: "--warehouse",
    query: "name --tables --output",
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = ArgumentParser(
        prog="tillwatch", description="Card warehouse and fraud report."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating a session if needed."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.run is None:
        for name, query_fn in sorted(available_queries().items()):
            print(f"{name}: {query_fn.__doc__.splitlines()[0]}")
        return
    if args.run is query and args.name not in available_queries():
        parser.error(f"there is no query named {args.name}")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
