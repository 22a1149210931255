"""Object store source with one bucket per feed.

Object keys follow the landing folder layout, ``<branch>/<timestamp>/<name>``, and may omit prefix
segments. Processed objects are moved to their feed's archive bucket or to the damaged bucket.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from tillwatch.frames import union_all
from tillwatch.schemas import BLACKLIST_FEED, TERMINAL_FEED, TRANSACTION_FEED, Feed
from tillwatch.session import run_in_parallel
from tillwatch.sources import transfer
from tillwatch.sources.connection import ObjectStore
from tillwatch.sources.landing import (
    ARCHIVE,
    StorageArea,
    escape_path_segment,
    build_archive_path,
    build_relative_path,
)


@dataclass(frozen=True)
class BucketNames:
    """Bucket names and the suffixes for archive buckets and archived objects."""

    transactions: str = "transaction"
    terminals: str = "terminals"
    blacklist: str = "passport-blacklist"
    damaged: str = "damaged"
    archive_bucket_suffix: str = "-archive"
    archived_object_suffix: str = ".archive"

    @property
    def of_feeds(self) -> Mapping[Feed, str]:
        """Mapping from each feed to its landing bucket."""
        return {
            TRANSACTION_FEED: self.transactions,
            TERMINAL_FEED: self.terminals,
            BLACKLIST_FEED: self.blacklist,
        }


class Buckets:
    """Gives loaders access to the feed, archive and damaged buckets of an object store."""

    def __init__(
        self,
        spark: SparkSession,
        store: ObjectStore,
        names: BucketNames = BucketNames(),
    ):
        self.spark = spark
        self.names = names
        feed_buckets = list(names.of_feeds.values())
        archive_buckets = [name + names.archive_bucket_suffix for name in feed_buckets]
        all_buckets = [*feed_buckets, *archive_buckets, names.damaged]
        if len(set(all_buckets)) < len(all_buckets):
            raise ValueError(f"each bucket needs a name of its own: {all_buckets}")
        self._areas = {
            name: StorageArea(spark, store.connect(spark, name)) for name in all_buckets
        }

    def receive(self, files: DataFrame) -> "Buckets":
        """Upload files to their feed's bucket. Unrecognized names go to the terminals bucket."""
        file_name = col("file_name")
        bucket = (
            when(
                file_name.startswith(TRANSACTION_FEED.category), self.names.transactions
            )
            .when(file_name.startswith(BLACKLIST_FEED.category), self.names.blacklist)
            .otherwise(self.names.terminals)
        )
        objects = files.withColumn(
            "path", build_relative_path(escape_path_segment("file_name"))
        )
        uploads = [
            partial(self._areas[target].write, objects.filter(bucket == target))
            for target in self.names.of_feeds.values()
        ]
        run_in_parallel(self.spark, *uploads)
        return self

    def files(self) -> DataFrame:
        """List pending objects that match their feed's file extension, ignoring all others."""
        return union_all(
            [
                self._areas[bucket]
                .files()
                .filter(col("file_name").endswith(f".{feed.extension}"))
                for feed, bucket in self.names.of_feeds.items()
            ]
        )

    def put_away(self, files: DataFrame, area: Column) -> None:
        """Move objects to the archive or damaged ``area``, skipping rows where it is null."""
        target = concat(
            lit(f"{self._areas[self.names.damaged].path}/"), build_archive_path()
        )
        for bucket in self.names.of_feeds.values():
            archive = self._areas[bucket + self.names.archive_bucket_suffix]
            suffix = lit(self.names.archived_object_suffix)
            in_bucket = col("path").startswith(f"{self._areas[bucket].path}/")
            archive_path = concat(lit(f"{archive.path}/"), build_archive_path(), suffix)
            target = when(in_bucket & (area == ARCHIVE), archive_path).otherwise(target)
        moves = (
            files.filter(area.isNotNull())
            .select("path", target)
            .toDF("source", "target")
        )
        transfer.move_files(moves, [bucket.mount for bucket in self._areas.values()])

    def inventory(self) -> DataFrame:
        """List every object with its ``bucket`` and the ``sha256`` checksum of its stored bytes."""
        return union_all(
            [
                transfer.digest_files(area.files(), area.mount).withColumn(
                    "bucket", lit(name)
                )
                for name, area in self._areas.items()
            ]
        )
