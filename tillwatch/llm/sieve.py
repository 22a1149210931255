"""A fixed-size Bloom filter that drops most unmatched rows before a join's shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

# The broadcast is capped at 65,536 rows of 16 64-bit words (8 MiB), regardless of input size.
SLOT_BITS = 16
WORDS_PER_SLOT = 16


def _bit_position(value: Column) -> tuple[Column, Column, Column]:
    """Hash a value to its slot, word index within the slot, and single-bit mask."""
    hash_value = xxhash64(value)
    return (
        shiftrightunsigned(hash_value, 64 - SLOT_BITS),
        shiftright(hash_value, 6).bitwiseAND(WORDS_PER_SLOT - 1).cast("int"),
        call_function(
            "shiftleft", lit(1).cast("long"), hash_value.bitwiseAND(63).cast("int")
        ),
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Return all rows of ``df`` whose ``join_key`` occurs in ``keys_df``, plus false positives.

    The key must have the same type on both sides. ``df`` is not shuffled. The false positive rate
    grows with the number of keys, so an exact join or filter must follow.
    """
    slot, word_idx, mask = _bit_position(col(join_key))
    words = [
        bit_or(when(word_idx == i, mask).otherwise(0)) for i in range(WORDS_PER_SLOT)
    ]
    bitmap_df = keys_df.groupBy(slot.alias("_slot")).agg(array(*words).alias("_words"))
    is_set = (slot == col("_slot")) & (col("_words")[word_idx].bitwiseAND(mask) != 0)
    return df.join(broadcast(bitmap_df), is_set, "semi")
