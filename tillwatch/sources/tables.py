"""Read the bank's Parquet tables with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwatch.schemas import INPUT_TABLES


@dataclass(frozen=True)
class MasterData:
    """The three master data tables that link a card to its owner."""

    cards: DataFrame
    accounts: DataFrame
    clients: DataFrame


@dataclass(frozen=True)
class Tables:
    """A directory of ``<name>.parquet`` tables, accessed as ``Tables(spark, folder)["cards"]``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self._path(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its inferred schema, for validation against the declared schema."""
        return self.spark.read.parquet(self._path(name))

    @property
    def master(self) -> MasterData:
        """The card, account and client tables."""
        return MasterData(self["cards"], self["accounts"], self["bank_clients"])

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
