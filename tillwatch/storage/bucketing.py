"""Bucketed warehouse tables, which Spark can only read and write through its catalog.

They are registered as external tables, so dropping one does not delete its data files.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tillwatch.storage.warehouse import PendingCommit, Day, State, Table


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Bucketing:
    """A bucket spec. Tables that share one can be joined on its ``keys`` without a shuffle."""

    buckets: int
    keys: tuple[str, ...]

    def replace(
        self,
        commit: PendingCommit,
        table: Table,
        df: DataFrame,
        days: Sequence[Day] | None = None,
    ) -> None:
        """Overwrite like ``PendingCommit.replace``, writing one sorted file per day and bucket."""

        def save_bucketed(writer: DataFrameWriter, path: str) -> None:
            temp_table_name = f"tillwatch_{uuid4().hex}"
            bucketed_writer = writer.bucketBy(self.buckets, *self.keys).sortBy(
                *self.keys
            )
            bucketed_writer.saveAsTable(temp_table_name, path=path)
            commit.spark.sql(f"DROP TABLE {temp_table_name}")

        bucket_id = pmod(F.hash(*self.keys), lit(self.buckets))
        repartitioned_df = df.repartition(bucket_id, *filter(None, [table.kept_by]))
        commit.replace(
            table, repartitioned_df, days, presorted=True, save=save_bucketed
        )

    def read(self, state: State, table: Table) -> DataFrame:
        """Register the table's current directories in the session catalog and read it by name."""
        spark = state.spark
        table_path = state.folder_of(table)
        if not state.has(table):
            return state.read(table)
        table_name = f"{table.name}_{sha256(table_path.encode()).hexdigest()[:12]}"
        bucket_columns = ", ".join(self.keys)
        partition_clause = f"PARTITIONED BY ({table.kept_by})" if table.kept_by else ""
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        spark.sql(
            f"CREATE EXTERNAL TABLE {table_name} ({table.schema}) USING {table.file_format} {partition_clause} "
            f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {self.buckets} BUCKETS "
            f"LOCATION {_quote_sql_string(table_path if partition_clause else state.folders(table)[0])}"
        )
        if partition_clause:
            partition_specs = " ".join(
                f"PARTITION ({table.kept_by} = {_quote_sql_string(str(day)) if day else 'NULL'}) "
                f"LOCATION {_quote_sql_string(*state.folders(table, [day]))}"
                for day in state.days(table)
            )
            spark.sql(f"ALTER TABLE {table_name} ADD {partition_specs}")
        return spark.table(table_name)
