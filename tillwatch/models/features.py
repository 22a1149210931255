"""Per-operation features shared by the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, log1p, when

from tillwatch.functions.operations import is_rejected

OPERATION_KEY = ("trans_id", "card_num", "trans_date")

_NIGHT_END_HOUR = 6


def flag(condition: Column) -> Column:
    """Return 1.0 if the condition is true, and 0.0 if it is false or null."""
    return when(condition, 1.0).otherwise(0.0)


def with_base_features(operations: DataFrame) -> DataFrame:
    """Add ``log_amt``, which is ``ln(1 + |amt|)``, and flags for result, type and time of day."""
    return operations.withColumns(
        {
            "log_amt": log1p(F.abs("amt").cast("double")),
            "is_rejected": flag(is_rejected()),
            "is_withdrawal": flag(col("oper_type") == "WITHDRAW"),
            "is_transfer": flag(col("oper_type") == "TRANSFER"),
            "is_night": flag(hour("trans_date") < _NIGHT_END_HOUR),
        }
    )


def max_score_per_operation(df: DataFrame, score: Column) -> DataFrame:
    """Deduplicate on ``OPERATION_KEY``, keeping the highest ``score`` and dropping null keys."""
    valid = df.dropna(subset=list(OPERATION_KEY))
    return valid.groupBy(*OPERATION_KEY).agg(F.max(score).alias("score"))
