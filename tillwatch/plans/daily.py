"""End-to-end daily pipeline: load the landed files, then generate reports."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from tillwatch.operators.report import STANDARD_RULES, RuleSettings
from tillwatch.plans.loading import LoadSummary, load_feeds
from tillwatch.plans.reporting import WarehouseSource, catch_up
from tillwatch.sources.landing import DeliverySource, Landing
from tillwatch.storage.warehouse import Warehouse


def run_daily(
    spark: SparkSession,
    landing: str | DeliverySource,
    warehouse_path: str,
    run_time: datetime,
    settings: RuleSettings = STANDARD_RULES,
    refresh: bool = True,
) -> tuple[LoadSummary, list[date]]:
    """Load all three feeds, then report each complete day that is new or has changed.

    ``landing`` is a landing directory path or a delivery source such as object store buckets.

    Reporting reads only committed tables, so the run can be restarted after a failure at any
    point. If ``refresh`` is false, only new days are reported and changed days stay pending for a
    later run. Returns the load summary and the days that were reported or corrected.
    """
    warehouse = Warehouse(spark, warehouse_path)
    source = Landing(spark, landing) if isinstance(landing, str) else landing
    summary = load_feeds(warehouse, source, run_time)
    return summary, catch_up(warehouse, WarehouseSource(settings), run_time, refresh)
