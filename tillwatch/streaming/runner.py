"""Run streaming jobs that apply each micro-batch to the warehouse exactly once.

Rows can arrive arbitrarily late, so jobs cannot use a state store with watermark-based eviction.
State is stored in day-partitioned warehouse tables instead, and each batch reads and rewrites only
the partitions it affects.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillwatch.storage.folder import Folder
from tillwatch.storage.scratch import new_scratch_path, scratch_scope
from tillwatch.storage.warehouse import PendingCommit, Warehouse

REPLAY_BATCHES = 3


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` on each batch and checkpoints in the warehouse.

    Without a ``trigger_interval``, the query processes all available data and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(batch_handler).trigger(**trigger)
    return writer.start(checkpointLocation=f"{warehouse.path}/_streams/{name}")


@dataclass(frozen=True)
class StreamJob:
    """A named streaming job whose ``step`` processes one micro-batch in a warehouse transaction."""

    name: str
    step: Callable[[PendingCommit, DataFrame], object]

    def apply(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a batch atomically with its batch ID, so that replays are skipped."""
        last_batch_key = f"last_batch_of_{self.name}"
        with scratch_scope(warehouse.spark), warehouse.change() as txn:
            if batch_id > txn.marks.get(last_batch_key, -1):
                self.step(txn, batch_df)
                txn.marks[last_batch_key] = batch_id

    def start(
        self,
        stream_df: DataFrame,
        warehouse: Warehouse,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the job, resuming from its checkpoint if one exists."""

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(warehouse, batch_df, batch_id)

        return start_stream(
            stream_df, warehouse, self.name, handle_batch, trigger_interval
        )


def assign_batch_number(df: DataFrame, order_col: Column, num_batches: int) -> Column:
    """Return a zero-based batch number that splits rows roughly evenly by the numeric ``order_col``."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.select(order_col.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    return sum(((order_col > boundary).cast("int") for boundary in boundaries), lit(0))


def _publish_batches(
    df: DataFrame, batch_col: Column, replay_dir: Folder
) -> Iterator[None]:
    """Stage one batch per iteration and move its files into the stream's input directory.

    Writing all batches at once would force a sort in every task, which spills on large inputs.
    """
    for (batch_number,) in sorted(df.select(batch_col).distinct().collect()):
        batch_df = df.filter(batch_col.eqNullSafe(batch_number))
        batch_df.write.parquet(
            f"{replay_dir.path}/waiting/{batch_number}", compression="zstd"
        )
        replay_dir.rename(f"waiting/{batch_number}", f"inbox/{batch_number}")
        yield


def replay(
    job: StreamJob, df: DataFrame, warehouse: Warehouse, batch_col: Column | None = None
) -> Warehouse:
    """Replay stored rows through a job as a file stream, in ``load_id`` order by default.

    The stream stops after each batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    if batch_col is None:
        batch_col = assign_batch_number(df, col("load_id"), REPLAY_BATCHES)
    with scratch_scope(spark):
        replay_dir = Folder(spark, new_scratch_path(spark, "replay"))
        replay_dir.make("inbox")
        reader = spark.readStream.schema(df.schema)
        stream_df = reader.parquet(f"{replay_dir.path}/inbox", recursiveFileLookup=True)
        for _ in _publish_batches(df, batch_col, replay_dir):
            job.start(stream_df, warehouse).awaitTermination()
    return warehouse
