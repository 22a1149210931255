"""Pack tokenized documents into training sequences by best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the packing plan for the whole corpus is computed
from the length histogram, which has at most one row per possible length. Each piece is then joined
to the plan on its length and its rank among the pieces of that length.
"""

from collections import Counter
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from tillwatch.frames import create_literal_df
from tillwatch.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from tillwatch.llm.columns import select_id_and_text
from tillwatch.llm.tokenizing import ENCODED_BYTES, broadcast_encoder
from tillwatch.session import rows_per_task
from tillwatch.storage.scratch import materialize

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
SLOT_SCHEMA = (
    "slot_length long, first_rank long, end_rank long, per_sequence long, first_sequence long,"
    " first_offset long"
)
# Pieces may include their token ids, so window partitions are limited by tokens as well as rows.
TOKENS_PER_WINDOW = 2_000_000


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and split those that exceed ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document, its
    ``length`` and its token ``ids`` as little-endian 32-bit integers. Only the first piece of a
    document can be shorter than ``capacity``.

    Null or empty text yields only ``end_id``. Duplicate rows and rows with a null id are processed
    too. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENCODED_BYTES):
            token_ids, doc_offsets = get_encoder().encode(batch["text"], end_id)
            full_pieces, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
            row_idx = np.repeat(np.arange(len(batch)), full_pieces + 1)
            piece_idx = concat_ranges(np.zeros_like(full_pieces), full_pieces + 1)
            lengths = np.where(piece_idx == 0, remainder[row_idx] + 1, capacity)
            piece_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_offsets[:-1] - doc_offsets[row_idx],
                    "length": lengths,
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
            )

    return select_id_and_text(documents).mapInArrow(tokenize_batches, PIECE_SCHEMA)


def _fill_greedily(available: np.ndarray, capacity: int) -> np.ndarray:
    """Fill one sequence, longest fitting piece first, and return the piece count per length."""
    selected = np.zeros_like(available)
    free_space = capacity
    max_length = capacity
    while len(
        candidates := np.flatnonzero(available[: min(free_space, max_length) + 1])
    ):
        length = candidates[-1]
        selected[length] = min(available[length], free_space // length)
        free_space = free_space - selected[length] * length
        max_length = length - 1
    return selected


def _find_best_fit_pair(available: np.ndarray, free_space: int) -> list[int]:
    """Return the two piece lengths that best fill ``free_space``, or ``[]`` if no pair fits.

    Ties go to the pair whose lengths are closest.
    """
    lengths = np.repeat(
        np.arange(free_space + 1), np.minimum(available[: free_space + 1], 2)
    )
    longer_idx = np.searchsorted(lengths, free_space - lengths, "right") - 1
    shorter_idx = np.flatnonzero(longer_idx > np.arange(len(lengths)))[::-1]
    if not len(shorter_idx):
        return []
    best_idx = shorter_idx[
        np.argmax(lengths[shorter_idx] + lengths[longer_idx[shorter_idx]])
    ]
    return [lengths[best_idx], lengths[longer_idx[best_idx]]]


def best_two_fit(
    histogram: dict[int, int], capacity: int
) -> Iterator[tuple[dict[int, int], int]]:
    """Yield each packing pattern (piece count per length) and how many sequences in a row use it.

    A sequence is filled greedily. If it holds several pieces, the shortest is swapped for two
    unpacked pieces when that leaves a smaller gap. A pattern repeats until too few pieces of one
    of its lengths remain, so the iteration count depends on the capacity, not the corpus size.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    available = np.zeros(capacity + 1, np.int64)
    available[list(histogram)] = list(histogram.values())
    while available.any():
        greedy = _fill_greedily(available, capacity)
        selected = greedy.copy()
        gap = capacity - greedy @ np.arange(capacity + 1)
        if gap and greedy.sum() > 1:
            shortest = np.flatnonzero(greedy)[0]
            pair = _find_best_fit_pair(available - greedy, gap + shortest)
            if sum(pair) > shortest:
                selected[shortest] -= 1
                np.add.at(selected, pair, 1)
        lengths = np.flatnonzero(selected)[::-1]
        repeats = 1 + int(
            (
                (available - np.maximum(greedy, selected))[lengths] // selected[lengths]
            ).min()
        )
        available -= repeats * selected
        yield dict(
            zip(lengths.tolist(), selected[lengths].tolist(), strict=True)
        ), repeats


def _plan_slots(histogram: dict[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield ``SLOT_SCHEMA`` rows that map each length's rank ranges to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def compute_shard_counts(histogram: dict[int, int], max_rows: int) -> dict[int, int]:
    """Return the number of window partitions to use for each piece length."""
    return {
        length: ceil(max(count / max_rows, count * length / TOKENS_PER_WINDOW))
        for length, count in histogram.items()
    }


def _rank_within_length(pieces: DataFrame, shards: dict[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0 by row hash, partitioning the window by hash range."""
    shard_counts = create_literal_df(
        pieces.sparkSession, shards.items(), "length long, shards long"
    )
    row_hash = shiftrightunsigned(xxhash64("*"), 1)
    df = pieces.select(struct("*").alias("row"), "length", row_hash.alias("spread"))
    shard = floor(col("spread") / 2.0**63 * col("shards"))
    df = df.join(broadcast(shard_counts), "length").withColumn("shard", shard)
    offset_window = Window.partitionBy("length").orderBy("shard")
    shard_offsets = (
        df.groupBy("length", "shard")
        .count()
        .select(
            "length",
            "shard",
            (F.sum("count").over(offset_window) - col("count")).alias("before"),
        )
    )
    rank_window = Window.partitionBy("length", "shard").orderBy("spread")
    return (
        df.withColumn("rank", row_number().over(rank_window) - 1)
        .join(shard_offsets, ["length", "shard"])
        .select("row", "length", (col("before") + col("rank")).alias("rank"))
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by ``length``, assigning a zero-based ``sequence_id`` and a contiguous ``offset``.

    Existing columns with those two names are overwritten and all others are preserved. Duplicate
    rows are packed separately. Rows of equal length are ordered by content hash, so the result
    does not depend on partitioning. Empty input returns an empty DataFrame.
    """
    spark = pieces.sparkSession
    pieces = materialize(
        pieces.drop("sequence_id", "offset"), "pieces", compression="zstd"
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = create_literal_df(spark, _plan_slots(histogram, capacity), SLOT_SCHEMA)
    shards = compute_shard_counts(histogram, rows_per_task(spark))
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return (
        _rank_within_length(pieces, shards)
        .join(broadcast(slots), join_condition)
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
