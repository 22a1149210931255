"""Store a tokenized corpus as ORC files sorted by ``doc_id``, for parallel scans and id lookups.

``<path>/tokens`` holds one row per document. ORC stores token ids as run-length encoded integers,
in stripes that tasks read independently. Every stripe has a row index and Bloom filters on
``doc_id``, so predicate pushdown on the id can skip stripes and row groups.
``<path>/shards`` records each file's start offset in the token stream. It is written last, and the
corpus cannot be read without it.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64

from tillwatch.llm.batches import split_batches
from tillwatch.llm.columns import select_id_and_text
from tillwatch.llm.tokenizing import broadcast_encoder

DOCUMENT_SCHEMA = "doc_id long, start_in_shard long, n_tokens long, ids array<int>"
SHARD_SCHEMA = "shard int, shard_start long"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to the new directory ``path``.

    Writes at most one file per shuffle partition. Each stripe's index has one entry per
    ``row_index_stride`` documents; ORC requires a stride of at least 1,000.

    Null and empty texts produce only ``end_id``, and long texts are not truncated. Every row is
    written: null ids sort first, and rows with the same id are ordered by a hash of their text.
    Other columns are ignored, and empty input produces a readable, empty corpus.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in split_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": offsets[1:] - offsets[:-1],
                    "ids": pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())),
                }
            )
            tokens_written += len(ids)

    sort_keys = ["doc_id", xxhash64("text")]
    (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_shard, DOCUMENT_SCHEMA)
        .withColumn("shard", spark_partition_id())
        .write.option("orc.stripe.size", stripe_bytes)
        .option("orc.rows.between.memory.checks", row_index_stride)
        .option("orc.row.index.stride", row_index_stride)
        .option("orc.bloom.filter.columns", "doc_id")
        .orc(f"{path}/tokens", compression="zstd")
    )
    shard_sizes_df = (
        _read_stored_documents(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes_df.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` in the token stream, ``n_tokens`` and ``ids``.

    The shard table (one row per file) is broadcast to avoid a shuffle. Filters on ``doc_id`` are
    pushed down to the ORC indexes.
    """
    shards_df = spark.read.schema(SHARD_SCHEMA).orc(f"{path}/shards")
    start = col("shard_start") + col("start_in_shard")
    return (
        _read_stored_documents(spark, path)
        .join(broadcast(shards_df), "shard")
        .select("doc_id", start.alias("start"), "n_tokens", "ids")
    )


def _read_stored_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{DOCUMENT_SCHEMA}, shard int").orc(f"{path}/tokens")
