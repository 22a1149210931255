"""JDBC database access with partitioned reads and writes that are safe against task retries."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField

DATABASE_URL = "spark.tillwatch.databaseUrl"
STAGING_ATTEMPTS = 3


def _sortable_text_sql(column: StructField) -> str:
    """Return a sortable SQL expression for a text column; CLOBs cannot be sorted without a cast."""
    is_clob = column.metadata.get("jdbcClientType") == "CLOB"
    return f'CAST("{column.name}" AS VARCHAR(255))' if is_clob else f'"{column.name}"'


@dataclass(frozen=True)
class Database:
    """A JDBC database with Spark connection options and a limit on concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Create a ``Database`` from the JDBC URL in the session configuration."""
        if url := spark.conf.get(DATABASE_URL, None):
            return cls(spark, url)
        raise ValueError(
            f"set {DATABASE_URL} to a database that all executors can reach"
        )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self._reader().option("query", sql).load()

    def read(self, table: str, split_by: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on ``split_by``, including null keys.

        Date and numeric columns are split into equal-width ranges, and text columns by quantiles.
        """
        schema = self._reader().option("dbtable", table).load().schema
        column = next(
            column for column in schema if column.name.lower() == split_by.lower()
        )
        if isinstance(column.dataType, StringType):
            df = self._by_quantiles(table, _sortable_text_sql(column))
        else:
            df = self._by_width(table, column.name)
        return df.select(*[col(name).alias(name.lower()) for name in df.columns])

    def count_by(self, table: str, column: str) -> DataFrame:
        """Return the ``row_count`` for each value of ``column``, aggregated in the database."""
        counts = self.query(
            f'SELECT "{column}", COUNT(*) AS n FROM {table} GROUP BY "{column}"'
        )
        return counts.select(column, col("n").cast("bigint").alias("row_count"))

    def create_if_absent(self, table: str, df: DataFrame) -> None:
        """Create a table from ``df`` if it does not already exist."""
        self._write(table, df, "ignore")

    def replace(
        self,
        table: str,
        df: DataFrame,
        day_column: str | None = None,
        days: Sequence[date] | None = None,
    ) -> None:
        """Replace all rows in a table, or only those for ``days``, in a single transaction.

        Tasks commit independently, so a retried task could insert duplicates. Rows are therefore
        written to a new staging table and copied to the target only if the row count matches.
        On a mismatch, the write is retried with a fresh staging table.
        """
        if days is not None and not days:
            return
        where_clause = ""
        if days is not None:
            date_literals = ", ".join(f"{{d '{day.isoformat()}'}}" for day in days)
            where_clause = f' WHERE "{day_column}" IN ({date_literals})'
        columns = ", ".join(f'"{name}"' for name in df.columns)
        row_count = df.count()
        self.create_if_absent(table, df.limit(0))
        for _ in range(STAGING_ATTEMPTS):
            with self._staged(table, df) as staging:
                if (
                    self.query(f"SELECT COUNT(*) AS staged FROM {staging}").first()[0]
                    == row_count
                ):
                    self._execute(
                        f"DELETE FROM {table}{where_clause}",
                        f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}",
                    )
                    return
        raise RuntimeError(f"tasks kept writing twice, so {table} is unchanged")

    @contextmanager
    def _staged(self, table: str, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a new staging table, yield its name and drop it on exit."""
        staging = f"{table}_{uuid4().hex[:12]}"
        self._write(staging, df.limit(0), "errorifexists")
        try:
            self._write(staging, df, "append")
            yield staging
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _by_width(self, table: str, column: str) -> DataFrame:
        reader = self._reader().option("dbtable", table)
        lower_bound, upper_bound = self.query(
            f'SELECT MIN("{column}") AS low, MAX("{column}") AS high FROM {table}'
        ).first()
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=column,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
                numPartitions=self.connections,
            )
        return reader.load()

    def _by_quantiles(self, table: str, key: str) -> DataFrame:
        """Read a table partitioned by quantiles of ``key``.

        Each row is assigned by the first boundary above its key, so it belongs to exactly one
        partition under any collation.
        """
        key_count = self.query(f"SELECT COUNT({key}) AS n FROM {table}").first()[0]
        ordered_sql = (
            f"SELECT {key} AS cut FROM {table} WHERE {key} IS NOT NULL ORDER BY {key}"
        )
        numbered_sql = (
            f"SELECT cut, ROW_NUMBER() OVER () AS place FROM ({ordered_sql}) ordered"
        )
        stride = key_count // self.connections + 1
        bounds = self.query(
            f"SELECT * FROM ({numbered_sql}) numbered WHERE MOD(place, {stride}) = 0"
        )
        predicates = []
        lower_conditions = [f"{key} IS NOT NULL"]
        for bound, _ in (
            bounds.toDF("cut", "place").orderBy("place").take(self.connections - 1)
        ):
            literal = "'" + bound.replace("'", "''") + "'"
            predicates.append(" AND ".join([*lower_conditions, f"{key} < {literal}"]))
            lower_conditions.append(f"{key} >= {literal}")
        predicates.append(f"({' AND '.join(lower_conditions)}) OR {key} IS NULL")
        return self._reader().jdbc(self.url, table, predicates=predicates)

    def _reader(self) -> DataFrameReader:
        settings = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        return self.spark.read.format("jdbc").options(url=self.url, **settings)

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        settings = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.options,
        }
        df.write.jdbc(self.url, table, mode, settings)

    def _execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()
