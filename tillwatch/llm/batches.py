"""Process Arrow batches as flat NumPy arrays, where row ``i`` is ``offsets[i]:offsets[i + 1]``."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2 << 20


def _release_freed_memory() -> None:
    """Release unused pool memory so reused workers don't retain earlier tasks' peak allocations."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_texts_by_size(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``limit`` bytes each, to bound a task's working memory."""
    _release_freed_memory()
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    start_rows = np.flatnonzero(np.diff(end_offsets // limit, prepend=-1)).tolist()
    return (slice(*row_range) for row_range in pairwise([*start_rows, len(texts)]))


def split_batches(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about ``limit`` bytes of ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_texts_by_size(batch["text"], limit)
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row, returning 0 for an empty row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def as_bytes(values: pa.Array) -> np.ndarray:
    """Convert a string or binary array to a NumPy array of ``bytes`` objects."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def dictionary_encode_chunks(
    texts: pa.Array, mark_chunk_starts: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts before each byte flagged by ``mark_chunk_starts`` and dictionary-encode them.

    Returns the distinct chunks, each chunk's dictionary index, and row offsets into those indexes.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = np.append(mark_chunk_starts(data), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = to_binary_array(data, boundaries).dictionary_encode()
    return (
        as_bytes(chunks.dictionary),
        chunks.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def encode_byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each position as ``256 * previous byte + byte``, to index a 65,536-entry table."""
    pairs = data.astype(np.uint16)
    pairs[1:] |= pairs[:-1] << 8
    return pairs


def hash_words(text: bytes) -> np.ndarray:
    """Lowercase ASCII letters, split on ASCII whitespace and return a 64-bit hash per word."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def extend_hashes(prefixes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Combine n-gram hashes with the next word's hash to produce (n + 1)-gram hashes."""
    # The constants are the increment and the two multipliers of the SplitMix64 generator.
    mixed = prefixes * np.uint64(0x9E3779B97F4A7C15) + words
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
