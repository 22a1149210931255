"""Parse raw transaction file records into typed fact rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillwatch.frames import with_parsed_columns
from tillwatch.functions.parsing import parse_amount, parse_time

# Maps transaction feed headers to fact table column names.
FACT_COLUMN_MAPPING = {
    "transaction_id": "trans_id",
    "transaction_date": "trans_date",
    "amount": "amt",
}

BAD_DATE = "bad_date"


def rename_to_fact_columns(staged: DataFrame) -> DataFrame:
    """Rename staged transaction columns to match the fact table, leaving values as strings."""
    return staged.withColumnsRenamed(FACT_COLUMN_MAPPING)


def parse_operations(staged: DataFrame) -> DataFrame:
    """Parse each row's timestamp and amount, and add a ``status``: bad_date, bad_amount or ok.

    Rows with a bad date cannot be assigned to a day or loaded. Rows with a bad amount still load.
    """
    status = (
        when(col("trans_date").isNull(), BAD_DATE)
        .when(col("amt").isNull(), "bad_amount")
        .otherwise("ok")
    )
    parsed = with_parsed_columns(
        rename_to_fact_columns(staged), trans_date=parse_time(col("trans_date"))
    )
    return parsed.withColumn("amt", parse_amount(col("amt"))).withColumn(
        "status", status
    )
