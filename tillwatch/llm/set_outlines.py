"""Compact set sketches that filter out most dissimilar pairs, with no false negatives.

A sketch stores the set's size and a bitmap in which each element flips one bit. Shared elements
cancel out, so the Hamming distance between two bitmaps is a lower bound on the size of the sets'
symmetric difference (Sandes, Teodoro and Melo, 2017).
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np

_SIZE_BYTES = 4


def build_sketch(hashes: np.ndarray) -> bytes:
    """Build a sketch from distinct 64-bit hashes.

    The bitmap width is a power of two, with at least two bits per hash.
    """
    num_bits = max(2 << (len(hashes) - 1).bit_length(), 8)
    flip_counts = np.bincount(
        (hashes >> 32).astype(np.int64) & (num_bits - 1), minlength=num_bits
    )
    bitmap = np.packbits(flip_counts & 1, bitorder="little")
    return len(hashes).to_bytes(_SIZE_BYTES, "little") + bitmap.tobytes()


def _decode_sketch(stored: bytes) -> tuple[int, int, int]:
    size = stored[:_SIZE_BYTES]
    bitmap = stored[_SIZE_BYTES:]
    return (
        int.from_bytes(size, "little"),
        8 * len(bitmap),
        int.from_bytes(bitmap, "little"),
    )


def may_reach(outlines: tuple[bytes, ...], threshold: Fraction) -> Callable:
    """Return a function that flags which candidates may meet the Jaccard threshold with a set."""
    sketches = list(map(_decode_sketch, outlines))
    max_diff_numerator, max_diff_denominator = (
        (1 - threshold) / (1 + threshold)
    ).as_integer_ratio()

    def may_be_similar(query_idx: int, candidate_idx: int) -> bool:
        (small_size, small_width, small_bitmap), (
            large_size,
            large_width,
            large_bitmap,
        ) = sorted((sketches[query_idx], sketches[candidate_idx]))
        while large_width > small_width:
            large_width //= 2
            large_bitmap = (large_bitmap >> large_width) ^ (
                large_bitmap & ((1 << large_width) - 1)
            )
        min_diff = max(
            (small_bitmap ^ large_bitmap).bit_count(), large_size - small_size
        )
        return (
            min_diff * max_diff_denominator
            <= (small_size + large_size) * max_diff_numerator
        )

    return lambda query_idx, candidates: np.array(
        [may_be_similar(query_idx, idx) for idx in candidates.tolist()], bool
    )
