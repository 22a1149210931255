"""Helpers for building test tables and comparing results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.frames import struct_of
from tillwatch.schemas import INPUT_TABLES

RUN_TIME = datetime(2024, 3, 6, 6, 30)


def day(text):
    """Parse MM-DD as a date in 2024."""
    return date.fromisoformat(f"2024-{text}")


def make_timestamp(text):
    """Parse MM-DD HH:MM[:SS] as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def make_arrow_table(name, rows):
    """Build an Arrow input table from dictionaries, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(struct_of(INPUT_TABLES[name]))
    )


def table(spark, name, rows):
    return spark.createDataFrame(
        make_arrow_table(name, rows), struct_of(INPUT_TABLES[name])
    )


def write_tables(folder, tables):
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_operation(
    trans_id, time, result="SUCCESS", amt=100, card="C1", terminal="T1", load_id=1
):
    return {
        "trans_id": trans_id,
        "trans_date": time and make_timestamp(time),
        "card_num": card,
        "oper_type": "PAYMENT",
        "amt": None if amt is None else Decimal(amt),
        "oper_result": result,
        "terminal": terminal,
        "load_id": load_id,
    }


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return float(f"{value:.8g}") if isinstance(value, float) else value


def to_row_multiset(result):
    """Return DataFrame or Arrow table rows as a Counter, ignoring order but keeping duplicates."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    return Counter(
        zip(
            *[
                map(_normalize_value, column.to_pylist())
                for column in arrow_table.columns
            ]
        )
    )


def values(df, column):
    """Return a column's values sorted in ascending order, nulls last."""
    column_values = df.select(column).toArrow().column(0).to_pylist()
    return sorted(column_values, key=lambda value: (value is None, value))


def get_partitions_read(partition_reads, table):
    """Return the partitions of ``table`` whose reads were recorded by the ``opened`` fixture."""
    return {partition for name, partition in partition_reads if name == table.name}


def run_sql(sql, folder, **overrides):
    """Run SQL in DuckDB over the tables in ``folder``, optionally overriding rows by table name."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            if name in overrides:
                connection.register(name, make_arrow_table(name, overrides[name]))
            else:
                connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same column names and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert to_row_multiset(actual) == to_row_multiset(expected)
