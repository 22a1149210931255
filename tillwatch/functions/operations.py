"""Predicates and aggregates for card operations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillwatch.schemas import REJECT, SUCCESS

TOTAL_TYPE = "decimal(28,2)"


def is_successful() -> Column:
    """Check whether the operation's result is exactly ``SUCCESS``."""
    return col("oper_result") == SUCCESS


def is_rejected() -> Column:
    """Check whether the operation's result is exactly ``REJECT``."""
    return col("oper_result") == REJECT


def has_final_result() -> Column:
    """Check whether the result is ``SUCCESS`` or ``REJECT``, rather than pending or misspelled."""
    return col("oper_result").isin(SUCCESS, REJECT)


def null_as_zero(value: Column | str) -> Column:
    """Replace a null count or total with 0."""
    return coalesce(value, lit(0))


def total_amount(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return null_as_zero(F.sum(amount)).cast(TOTAL_TYPE)
