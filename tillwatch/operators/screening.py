"""Approximate key prefiltering to reduce shuffle volume ahead of an exact match."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_get, bit_or, call_function, get, lit, shiftright

from tillwatch.frames import create_literal_df

# Caps the bitmap at 8 MiB regardless of key count. Saturation only adds false positives.
MAX_WORDS = 1 << 20


@dataclass(frozen=True)
class Screen:
    """A single-hash Bloom filter. False positives are possible, false negatives are not."""

    words: Column
    size: int

    @classmethod
    def of(cls, df: DataFrame, key_hash: Column) -> "Screen":
        """Build a filter from a 64-bit hash expression evaluated over ``df``."""
        word, bit = _bit_position(key_hash, MAX_WORDS)
        mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
        masks = df.groupBy(word.alias("word")).agg(bit_or(mask).alias("bits")).toArrow()
        words = np.zeros(min(1 << masks.num_rows.bit_length(), MAX_WORDS), np.int64)
        np.bitwise_or.at(
            words, masks["word"].to_numpy() % len(words), masks["bits"].to_numpy()
        )
        # Pass the bitmap as data, not as a literal, to keep it out of query plans and event logs.
        bitmap = create_literal_df(df.sparkSession, [[words]], "words array<bigint>")
        return cls(bitmap.scalar(), len(words))

    def passes(self, key_hash: Column) -> Column:
        """Return a predicate that is true if the filter might contain the hash."""
        word, bit = _bit_position(key_hash, self.size)
        return bit_get(get(self.words, word), bit) == 1


def _bit_position(key_hash: Column, words: int) -> tuple[Column, Column]:
    word = shiftright(key_hash, 6).bitwiseAND(words - 1)
    bit = key_hash.bitwiseAND(63)
    return word.cast("int"), bit.cast("int")
