"""A Bloom filter stop list that holds no passport numbers and can be shared with branches.

The filter is a table of 256-bit blocks. Each passport hashes to a single block, so building takes
one aggregation, screening takes one join, and no task ever needs the whole filter.
"""

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillwatch.storage.scratch import materialize
from tillwatch.storage.warehouse import State, Table, Warehouse

_WORD_COLUMNS = ("word0", "word1", "word2", "word3")
_BLOCK_COUNT_KEY = "stop_list_blocks"

STOP_LIST = Table(
    "stop_list", "block int, " + ", ".join(f"{word} bigint" for word in _WORD_COLUMNS)
)

# 36 bytes per 12 passports, for a false positive rate of about 1 in 2,000.
PASSPORTS_PER_BLOCK = 12


def _block_index(passport_col: str, num_blocks: int) -> Column:
    return pmod(xxhash64(passport_col), lit(num_blocks)).cast("int")


def _bit_mask(passport_col: str, word: str) -> Column:
    """Return a mask of the two bits that a passport sets in one word of its block."""
    word_hash = xxhash64(passport_col, lit(word))
    one = lit(1).cast("bigint")
    first_bit, second_bit = (
        call_function(
            "shiftleft", one, shiftright(word_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6)
    )
    return first_bit.bitwiseOR(second_bit)


def store_stop_list(warehouse: Warehouse, passports: DataFrame) -> None:
    """Overwrite the stop list with a filter built from a single-column DataFrame of passports."""
    distinct_passports = materialize(
        passports.toDF("passport").dropna().distinct(), "listed"
    )
    num_blocks = max(ceil(distinct_passports.count() / PASSPORTS_PER_BLOCK), 1)
    blocks = distinct_passports.groupBy(
        _block_index("passport", num_blocks).alias("block")
    ).agg(*[bit_or(_bit_mask("passport", word)).alias(word) for word in _WORD_COLUMNS])
    with warehouse.change() as change:
        # Write about a million blocks per file to keep footer overhead negligible.
        change.replace(
            STOP_LIST, blocks.repartition(ceil(num_blocks / 1_000_000), "block")
        )
        change.marks[_BLOCK_COUNT_KEY] = num_blocks


def filter_stop_list_candidates(
    state: State, df: DataFrame, passport_col: str
) -> DataFrame:
    """Return rows whose passport may be on the stored stop list, with no false negatives."""
    block = _block_index(passport_col, state.marks[_BLOCK_COUNT_KEY])
    bit_checks = [
        col(w).bitwiseAND(_bit_mask(passport_col, w)) == _bit_mask(passport_col, w)
        for w in _WORD_COLUMNS
    ]
    return df.join(
        state.read(STOP_LIST), reduce(and_, bit_checks, block == col("block")), "semi"
    )
