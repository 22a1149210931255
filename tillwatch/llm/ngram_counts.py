"""Compute corpus-wide counts for each document's n-grams without a single-machine count table.

Documents are packed into blocks of bounded size. Each block sends requests with its distinct
n-grams and their local counts to the shards that own their hashes. Each shard sums the counts and
responds in request order, so responses need no keys. An n-gram is shuffled once per block,
regardless of its frequency. N-grams are identified by 64-bit hashes.

Each block's fan-out is bounded. If the corpus needs more shards, relays perform a tree aggregation:
they merge the requests of several blocks, forward them to finer-grained shards, and route the
responses back. Each stage therefore shuffles rows in proportion to the corpus size, and group sizes
stay bounded, even for very frequent words.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.llm.batches import (
    as_bytes,
    to_binary_array,
    lengths_to_offsets,
    extend_hashes,
    get_bytes_and_offsets,
    split_batches,
    hash_words,
)
from tillwatch.storage.scratch import materialize

# Corpus splits. The "kept" counts cover the first split, and the "trained" counts the first two.
KEPT, DELETED, UNSEEN = range(3)
LAST_COUNTED_PART = {"kept": KEPT, "trained": DELETED}

# Sentinel hashes for the end token and the start-of-text context.
END, START = np.uint64(1), np.uint64(2)
# Multi-megabyte rows need Parquet row groups that are flushed after only a few rows.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
FAN_OUT = 256
REQUEST_SCHEMA = (
    "block long, part int, n int, shard long, size long, gaps binary, counts binary"
)
RESPONSE_SCHEMA = "block long, part int, n int, shard long, " + ", ".join(
    f"{name} binary, {name}_tokens long, {name}_types long"
    for name in LAST_COUNTED_PART
)
TOTAL_COLUMNS = [
    f"{name}_{total}" for name in LAST_COUNTED_PART for total in ("tokens", "types")
]


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode rows of unsigned integers as LEB128: seven bits per byte plus a continuation bit."""
    remaining = values.astype(np.uint64)
    limits = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)
    byte_offsets = lengths_to_offsets(limits.searchsorted(remaining, "right") + 1)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > 0x7F
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return to_binary_array(data, byte_offsets[offsets])


def decode_varints(rows: pa.ChunkedArray) -> np.ndarray:
    """Decode LEB128 rows into a flat array of integers, preserving order."""
    data, _ = get_bytes_and_offsets(rows.combine_chunks())
    ends = np.flatnonzero(data < 0x80)
    widths = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.uint64)
    for offset in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > offset)
        values[pending] = values[pending] << 7 | data[ends[pending] - offset] & 0x7F
    return values


def _build_blocks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's documents into compressed blocks, each from a single corpus split."""
    buffers = defaultdict(list)

    def flush_block(part: int) -> pa.RecordBatch:
        rows = pa.Table.from_batches(buffers.pop(part))
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 3), use_threads=False
        )
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_table(rows)
        content = sink.getvalue().to_pybytes()
        return pa.record_batch(
            {"part": np.int32([part]), "size": [rows.nbytes], "content": [content]}
        )

    for batch in split_batches(batches):
        parts = batch["part"].to_numpy()
        for part in np.unique(parts):
            buffers[part].append(batch.filter(parts == part))
            if sum(rows.nbytes for rows in buffers[part]) >= limit:
                yield flush_block(part)
    yield from map(flush_block, list(buffers))


class TokenBlock:
    """A block of tokenised documents, each stored as its word hashes followed by the end token."""

    def __init__(self, content: pa.Scalar):
        rows = pa.ipc.open_stream(content.as_buffer()).read_all()
        texts = as_bytes(rows["text"].combine_chunks())
        documents = [np.append(hash_words(text), END) for text in texts]
        self.rows = rows.drop_columns("text")
        self.tokens = np.concatenate(documents)
        self.bounds = lengths_to_offsets(list(map(len, documents)))

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n from 1 to ``order``."""
        yield (hashes := self.tokens)
        for _ in range(1, order):
            yield (hashes := extend_hashes(self.previous(hashes, START), self.tokens))


def _route_to_shards(
    keys: np.ndarray, counts: np.ndarray, shards: int, **sender: pa.Scalar
) -> pa.RecordBatch:
    """Range-partition sorted, distinct n-grams and counts into one request per non-empty shard."""
    shard_ids = ((keys >> 32) * np.uint64(shards) >> 32).astype(np.int64)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    offsets = np.append(starts, len(keys))
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[starts] = keys[starts]
    return pa.record_batch(
        {
            **{name: pa.repeat(value, len(starts)) for name, value in sender.items()},
            "shard": shard_ids[starts],
            "size": np.diff(offsets),
            "gaps": encode_varints(deltas, offsets),
            "counts": encode_varints(counts, offsets),
        }
    )


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, part, content in zip(
            batch["block"], batch["part"], batch["content"]
        ):
            for n, hashes in enumerate(TokenBlock(content).ngrams(order), 1):
                sender = {"block": block, "part": part, "n": pa.scalar(n, pa.int32())}
                yield _route_to_shards(
                    *np.unique(hashes, return_counts=True), shards, **sender
                )


def _decode_requested_ngrams(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode requests into distinct n-gram hashes, inverse indices and per-request offsets."""
    sizes = questions["size"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    prefix_sums = np.insert(decode_varints(questions["gaps"]).cumsum(), 0, 0)
    keys = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], sizes)
    return *np.unique(keys, return_inverse=True), offsets


def _build_count_responses(questions: pa.Table) -> pa.Table:
    """Return a shard's counts for each request. Only the first response has the shard totals."""
    _, ngram_indices, offsets = _decode_requested_ngrams(questions)
    counts = decode_varints(questions["counts"])
    parts = np.repeat(questions["part"].to_numpy(), np.diff(offsets))
    is_first = np.arange(len(questions)) == 0
    responses = {name: questions[name] for name in ("block", "part", "n", "shard")}
    for name, last_part in LAST_COUNTED_PART.items():
        totals = np.bincount(ngram_indices, counts * (parts <= last_part)).astype(
            np.int64
        )
        responses[name] = encode_varints(totals[ngram_indices], offsets)
        responses[f"{name}_tokens"] = is_first * totals.sum()
        responses[f"{name}_types"] = is_first * np.count_nonzero(totals)
    return pa.table(responses)


def _merge_relay_requests(questions: pa.Table, shards: int) -> pa.Table:
    """Aggregate a relay's requests and forward them as if they came from a single block."""
    keys, ngram_indices, _ = _decode_requested_ngrams(questions)
    counts = np.bincount(
        ngram_indices, decode_varints(questions["counts"]).astype(np.float64)
    )
    relay, part, n = (questions[name][0] for name in ("relay", "part", "n"))
    return pa.table(_route_to_shards(keys, counts, shards, block=relay, part=part, n=n))


def _resolve_relay_requests(questions: pa.Table, received: pa.Table) -> pa.Table:
    """Resolve a relay's requests using the responses received from finer-grained shards."""
    _, ngram_indices, offsets = _decode_requested_ngrams(questions)
    received, is_first = received.sort_by("finer_shard"), np.arange(len(questions)) == 0
    responses = {name: questions[name] for name in ("block", "part", "n", "shard")}
    for name in LAST_COUNTED_PART:
        responses[name] = encode_varints(
            decode_varints(received[name])[ngram_indices], offsets
        )
    return pa.table(
        responses
        | {name: is_first * received[name].to_numpy().sum() for name in TOTAL_COLUMNS}
    )


def _resolve(questions: DataFrame, shards: int, needed: int, fan_out: int) -> DataFrame:
    """Resolve count requests, adding relay levels until ``shards`` reaches ``needed``."""
    if shards >= needed:
        return questions.groupBy("n", "shard").applyInArrow(
            _build_count_responses, RESPONSE_SCHEMA
        )
    n_relays = ceil(needed / shards)
    relay_keys = ("relay", "part", "n", "shard")
    split_factor = min(n_relays, fan_out)
    salted = questions.withColumn("relay", pmod(xxhash64("block"), lit(n_relays)))
    requests = materialize(salted, "questions", **LARGE_ROW_WRITE_OPTIONS)
    forwarded = requests.groupBy(*relay_keys).applyInArrow(
        lambda group: _merge_relay_requests(group, shards * split_factor),
        REQUEST_SCHEMA,
    )
    responses = (
        materialize(
            _resolve(forwarded, shards * split_factor, needed, fan_out),
            "answers",
            **LARGE_ROW_WRITE_OPTIONS,
        )
        .withColumnsRenamed({"block": "relay", "shard": "finer_shard"})
        .withColumn("shard", expr(f"finer_shard DIV {split_factor}"))
    )
    return (
        requests.groupBy(*relay_keys)
        .cogroup(responses.groupBy(*relay_keys))
        .applyInArrow(_resolve_relay_requests, RESPONSE_SCHEMA)
    )


@dataclass(frozen=True)
class NgramCounts:
    """Document blocks, their count responses from the shards, and the corpus totals."""

    blocks: DataFrame
    answers: DataFrame
    totals: dict[str, int]
    order: int

    def size(self, counts: str) -> tuple[int, int]:
        """Return the token count and vocabulary size for the named set of counts."""
        return self.totals[f"{counts}_tokens"], self.totals[f"{counts}_types"]

    def map_blocks(
        self,
        func: Callable[[TokenBlock, list[np.ndarray]], pa.Table],
        schema: str,
        counts: str,
        parts: tuple[int, ...] = (KEPT, DELETED, UNSEEN),
    ) -> DataFrame:
        """Apply ``func`` to each block and its per-token n-gram counts for every order."""
        order = self.order
        part_filter = col("part").isin(*parts)

        def process_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
            block = TokenBlock(block_table["content"][0])
            counts_by_order = []
            responses = responses.sort_by("shard")
            for n, hashes in enumerate(block.ngrams(order), 1):
                totals = decode_varints(
                    responses[counts].filter(responses["n"].to_numpy() == n)
                )
                counts_by_order.append(
                    totals.astype(np.float64)[np.unique(hashes, return_inverse=True)[1]]
                )
            return func(block, counts_by_order)

        blocks = self.blocks.filter(part_filter).select("block", "content")
        responses = self.answers.filter(part_filter).select(
            "block", "n", "shard", counts
        )
        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)


def count_ngrams(texts: DataFrame, order: int, block_bytes: int) -> NgramCounts:
    """Count the n-grams in a DataFrame with ``doc_id``, non-null ``text`` and ``part`` columns."""
    blocks = texts.mapInArrow(
        partial(_build_blocks, limit=block_bytes), "part int, size long, content binary"
    ).withColumn("block", monotonically_increasing_id())
    blocks = materialize(
        blocks, "blocks", compression="none", **LARGE_ROW_WRITE_OPTIONS
    )

    # Size each shard to receive about half as many n-grams as a full block sends.
    required_shards = ceil(
        2 * (blocks.agg(F.sum("size")).first()[0] or 1) / block_bytes
    )
    shards = min(required_shards, FAN_OUT)
    requests = blocks.mapInArrow(
        partial(_build_count_requests, order=order, shards=shards), REQUEST_SCHEMA
    )
    responses = _resolve(requests, shards, required_shards, FAN_OUT)
    responses = responses.withColumn("kept", when(col("part") == DELETED, col("kept")))
    responses = materialize(
        responses, "ngram-counts", compression="zstd", **LARGE_ROW_WRITE_OPTIONS
    )
    totals = responses.filter("n = 1").agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in TOTAL_COLUMNS]
    )
    return NgramCounts(blocks, responses, totals.first().asDict(), order)
