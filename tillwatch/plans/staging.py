"""Two-step load: stage records as text, then validate and append them to the fact table later."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tillwatch.frames import collect_distinct_days
from tillwatch.functions.time import moment, month_start
from tillwatch.operators.cleaning import parse_operations
from tillwatch.operators.intake import ACCEPTED, Intake, with_delivery_metadata
from tillwatch.operators.quality import find_violations
from tillwatch.operators.registry import build_registry_rows, with_load_id
from tillwatch.plans import ledger
from tillwatch.plans.late_data import track_new_operations
from tillwatch.plans.loading import LoadSummary
from tillwatch.schemas import TRANSACTION_FEED, Feed
from tillwatch.session import run_in_parallel
from tillwatch.storage import catalog
from tillwatch.storage.warehouse import PendingCommit, Warehouse


class ConstraintError(ValueError):
    """Raised when incoming data violates a warehouse constraint."""


def stage_files(warehouse: Warehouse, intake: Intake) -> None:
    """Stage the records of accepted files as text. Restaging a file replaces its rows."""
    summary = LoadSummary.of(intake)
    accepted_files = intake.with_status(ACCEPTED)

    def stage_feed(change: PendingCommit, feed: Feed) -> None:
        table = catalog.STAGING[feed]
        dates = summary.dates[feed.category]
        retained_rows = change.read(table, dates).join(
            accepted_files, ["branch", "file_name"], "anti"
        )
        new_rows = intake.text_rows(feed).select(*table.columns)
        change.replace(table, new_rows.unionByName(retained_rows), dates)

    with warehouse.change() as change:
        run_in_parallel(
            warehouse.spark,
            *[partial(stage_feed, change, feed) for feed in summary.feeds],
        )


def check_constraints(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], strict: bool = False
) -> DataFrame:
    """Store and return constraint violations in incoming tables; if ``strict``, raise on any."""
    with warehouse.change() as change:
        change.replace(catalog.VIOLATIONS, find_violations(tables))
    violations = warehouse.read(catalog.VIOLATIONS)
    if strict and (example := violations.first()):
        raise ConstraintError(
            f"see table {catalog.VIOLATIONS.name}, for example {example}"
        )
    return violations


def append_staged(
    warehouse: Warehouse, staged: DataFrame, run_time: datetime, strict: bool = False
) -> None:
    """Append staged transactions to the fact table, skipping already loaded branch/date pairs."""
    if strict:
        check_constraints(warehouse, {"staged_transactions": staged}, strict=True)
    feed = TRANSACTION_FEED
    enriched = with_delivery_metadata(staged, feed, feed.columns).withColumn(
        "refused_at", moment(run_time)
    )
    with warehouse.change() as change:
        loaded_keys = (
            ledger.read_registry_partitions(
                change, collect_distinct_days(staged, month_start("file_date"))
            )
            .filter(col("category_type") == feed.category)
            .select("branch", col("file_create_dt").alias("file_date"))
        )
        rows = with_load_id(
            parse_operations(enriched.join(loaded_keys, loaded_keys.columns, "anti"))
        )
        is_rejected = col("trans_date").isNull()
        rejected_rows = rows.filter(is_rejected).withColumnRenamed("status", "reason")
        affected_days, _ = run_in_parallel(
            warehouse.spark,
            lambda: ledger.append_facts(change, rows.filter(~is_rejected)),
            lambda: change.append(catalog.REJECTED_ROWS, rejected_rows),
        )
        track_new_operations(change, affected_days)
        file_counts = rows.groupBy(
            "load_id", "branch", "file_name", "category_type", "file_date"
        ).agg(count_if(~is_rejected).alias("row_count"))
        ledger.register(change, build_registry_rows(file_counts, run_time))
