"""DataFrame helpers shared by all layers."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@cache
def struct_of(ddl: str) -> StructType:
    """Parse a DDL schema string of the form ``name type, ...``."""
    return StructType.fromDDL(ddl)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a calendar, whose size is known to the optimizer."""
    schema = struct_of(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def collect_distinct_days(df: DataFrame, day_col: Column | str) -> list[date]:
    """Collect the sorted distinct non-null dates. The date range bounds the result size."""
    return sorted(
        row[0] for row in df.select(day_col).distinct().collect() if row[0] is not None
    )


def checksums(df: DataFrame, day_col: str) -> set[tuple]:
    """Return each day's row count and sum of row hashes as an order-independent checksum."""
    row_hash = xxhash64("*").cast("decimal(20,0)")
    return set(df.groupBy(day_col).agg(count("*"), F.sum(row_hash)).collect())


def with_parsed_columns(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns like ``withColumns``, evaluating each expensive expression once per row.

    The optimizer inlines an ordinary column's expression into every downstream filter and join
    condition. Wrapping the expressions in a generator prevents this.
    """
    parsed = struct(*[expr.alias(name) for name, expr in exprs.items()])
    passthrough_cols = [name for name in df.columns if name not in exprs]
    return df.select(*passthrough_cols, inline(array(parsed)))
