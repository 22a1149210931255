"""Data quality checks: constraints, control totals, orphan records and duplicates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    length,
    lit,
    struct,
    when,
)

from tillwatch.frames import union_all
from tillwatch.functions.identity import passport_key
from tillwatch.functions.operations import TOTAL_TYPE, null_as_zero, total_amount
from tillwatch.functions.parsing import parse_day_first_date, parse_time
from tillwatch.functions.time import to_day
from tillwatch.operators.terminals import TerminalLookup
from tillwatch.schemas import CATEGORIES, OPERATION_COLUMNS
from tillwatch.sources.tables import MasterData
from tillwatch.storage.scratch import materialize

# Column widths of the warehouse database, in characters.
MASTER_TEXT_WIDTH = 128
FEED_TEXT_WIDTH = 256
ADDRESS_WIDTH = 500


@dataclass(frozen=True)
class Constraints:
    """A table's constraints: each column maps to an expression that names the violated rule."""

    row_id: str
    broken_rules: Mapping[str, Column]


def _check_max_length(value: Column | str, width: int = FEED_TEXT_WIDTH) -> Column:
    return when(length(value) > width, "too_long")


def _check_required(value: Column) -> Column:
    return when(value.isNull(), "missing").otherwise(_check_max_length(value))


def warehouse_constraints() -> dict[str, Constraints]:
    """Return the length, not-null, date and allowed-value constraints for incoming tables."""
    text_columns = (
        "transaction_id",
        "card_num",
        "oper_type",
        "oper_result",
        "terminal",
    )
    time = parse_time(col("transaction_date"))
    day = parse_day_first_date(col("entry_date"))
    return {
        "staged_transactions": Constraints(
            "row_id",
            {name: _check_max_length(name) for name in text_columns}
            | {"transaction_date": when(time.isNull(), "bad_date")},
        ),
        "terminal_snapshots": Constraints(
            "row_id",
            {
                "terminal_id": _check_required(col("terminal_id")),
                "terminal_type": _check_max_length("terminal_type"),
                "terminal_city": _check_max_length("terminal_city"),
                "terminal_address": _check_max_length(
                    "terminal_address", ADDRESS_WIDTH
                ),
            },
        ),
        "blacklist_snapshots": Constraints(
            "row_id",
            {
                "passport": _check_required(passport_key("passport")),
                "entry_date": when(day.isNull(), "bad_date"),
            },
        ),
        "load_registry": Constraints(
            "load_id",
            {
                "category_type": when(
                    ~col("category_type").isin(*CATEGORIES), "not_allowed"
                )
            },
        ),
    }


def find_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per cell that violates a warehouse constraint, scanning each table once."""
    results = []
    for name, constraints in warehouse_constraints().items():
        if name not in tables:
            continue
        rules = constraints.broken_rules
        checks = tables[name].select(
            lit(name).alias("table_name"),
            col(constraints.row_id).alias("row_id"),
            *[violation.alias(column) for column, violation in rules.items()],
        )
        results.append(
            checks.unpivot(["table_name", "row_id"], None, "column_name", "violation")
        )
    return union_all(results).filter(col("violation").isNotNull())


def control_totals(
    registry: DataFrame, facts: DataFrame, snapshots: Sequence[DataFrame]
) -> DataFrame:
    """Compute row count, total amount, late rows and a duplicate-file flag per registered load."""
    loaded = union_all(
        [
            facts.select("load_id", "amt", "trans_date"),
            *[s.select("load_id") for s in snapshots],
        ]
    )
    daily_totals = loaded.groupBy(
        "load_id", to_day("trans_date").alias("trans_day")
    ).agg(count("*").alias("day_rows"), F.sum("amt").alias("day_amt"))
    sort_key = struct("process_dt", "load_id")
    first_loads = registry.groupBy("branch", "file_name").agg(
        F.min(sort_key).alias("first_load")
    )
    is_first_load = col("load_id") == col("first_load.load_id")
    days_late = datediff("file_create_dt", "trans_day")
    return (
        registry.join(daily_totals, "load_id", "left")
        .groupBy("load_id", "category_type", "file_create_dt")
        .agg(
            null_as_zero(F.sum("day_rows")).alias("row_count"),
            F.sum("day_amt").cast(TOTAL_TYPE).alias("total_amt"),
            null_as_zero(F.sum(when(days_late > 0, col("day_rows")))).alias(
                "late_rows"
            ),
            greatest(F.max(days_late), lit(0)).alias("max_days_late"),
        )
        .join(first_loads.select("first_load"), is_first_load, "left")
        .withColumn("is_repeat", col("first_load").isNull())
        .drop("first_load")
    )


def get_card_link_depth(master: MasterData) -> DataFrame:
    """Return each known card's deepest resolvable link: 1 = card, 2 = account, 3 = client."""
    depths = master.clients.groupBy(col("client_id").alias("found")).agg(
        lit(3).alias("reach")
    )
    for df, key, foreign_key, level in (
        (master.accounts, "account", "client", 2),
        (master.cards, "card_num", "account", 1),
    ):
        depths = (
            df.join(
                materialize(depths, "reach"), col(foreign_key) == col("found"), "left"
            )
            .groupBy(col(key).alias("found"))
            .agg(F.max(coalesce("reach", lit(level))).alias("reach"))
        )
    return materialize(depths.withColumnRenamed("found", "card_num"), "reach")


def count_orphans(
    operations: DataFrame, depths: DataFrame, terminals: TerminalLookup
) -> DataFrame:
    """Count operations per day whose card, account, client or terminal is unknown."""
    return (
        terminals.attach(operations.join(depths, "card_num", "left"))
        .groupBy(to_day("trans_date").alias("trans_day"))
        .agg(
            count("*").alias("operations"),
            count_if(col("reach").isNull()).alias("no_card"),
            count_if(col("reach") == 1).alias("no_account"),
            count_if(col("reach") == 2).alias("no_client"),
            count_if(col("terminal_id").isNull()).alias("no_terminal"),
        )
    )


def find_duplicate_ids(facts: DataFrame) -> DataFrame:
    """Return duplicate transaction IDs, their cause and the excess amount from exact duplicates."""
    # Scan only the ID column first, so that just the few duplicated rows are compared in full.
    duplicate_ids = (
        facts.groupBy("trans_id").count().filter(col("count") > 1).select("trans_id")
    )
    duplicates = facts.join(
        materialize(duplicate_ids, "repeated-ids"), "trans_id", "semi"
    )
    deliveries = duplicates.groupBy(*OPERATION_COLUMNS, "load_id").agg(
        count("*").alias("copies")
    )
    load_counts = deliveries.groupBy("trans_id").agg(
        count_distinct("load_id").alias("loads")
    )
    version_stats = (
        deliveries.groupBy(*OPERATION_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
        .groupBy("trans_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            total_amount(col("amt") * (col("copies") - 1)).alias("excess_amt"),
        )
    )
    kind = (
        when(col("versions") > 1, "conflict")
        .when(col("loads") > 1, "redelivered")
        .otherwise("repeated_in_file")
    )
    return version_stats.join(load_counts, "trans_id").select(
        "trans_id", "copies", "loads", "versions", kind.alias("kind"), "excess_amt"
    )
