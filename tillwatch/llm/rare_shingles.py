"""Regroup documents by their rarest shingles using prefix filtering, with no false negatives.

Pages built from the same template share much of their signatures without being duplicates. With
shingles sorted rarest first, two sets that meet a Jaccard threshold must share a shingle in a short
prefix of the smaller set and a longer prefix of the other (Xiao et al., WWW 2008). The prefixes
contain page-specific content rather than boilerplate, so the candidate groups are small.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tillwatch.storage.scratch import materialize

MIN_BLOCK = 16
SHINGLES_PER_TASK = 2_000_000
# Maximum number of counts to broadcast (16 MB). Larger tables use a join, with the same result.
MAX_BROADCAST_COUNTS = 1_000_000

Numbers = Column | np.ndarray


def _in_prefixes(
    remaining: Numbers, size: Numbers, threshold: Fraction
) -> list[Numbers]:
    """Return whether a shingle is in the long prefix and whether it is in the short prefix.

    ``remaining`` counts the shingles from this one to the end of the sorted set, inclusive.
    """
    min_overlaps = (threshold, 2 * threshold / (1 + threshold))
    return [
        remaining * ratio.denominator >= size * ratio.numerator
        for ratio in min_overlaps
    ]


def _count_repeated_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, counts = np.unique_counts(batch["shingles"].flatten().to_numpy())
        yield pa.record_batch({"shingle": shingles, "holders": counts}).filter(
            counts > 1
        )


def _find_frequent_shingles(sets_df: DataFrame) -> DataFrame:
    """Estimate the document frequency (``holders``) of shingles that repeat within a batch.

    Any shingle ordering preserves all pairs as long as every set uses the same one. Sets in the
    same bucket are counted together, which detects boilerplate without shuffling counts for
    page-specific shingles.
    """
    num_partitions = ceil(
        (sets_df.agg(F.sum(F.size("shingles"))).first()[0] or 1) / SHINGLES_PER_TASK
    )
    sorted_df = sets_df.repartitionByRange(
        num_partitions, "bucket", "id"
    ).sortWithinPartitions("bucket", "id")
    counts_df = sorted_df.select("shingles").mapInArrow(
        _count_repeated_shingles, "shingle long, holders long"
    )
    return materialize(
        counts_df.groupBy("shingle").agg(F.sum("holders").alias("holders")), "common"
    )


def _extract_prefix_batches(
    batches: Iterator[pa.RecordBatch], common: Broadcast, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    frequent_shingles, doc_freqs = common.value
    for batch in batches:
        shingles = batch["shingles"].flatten().to_numpy()
        sizes = batch["shingles"].value_lengths().to_numpy().astype(np.int64)
        row_idx = np.repeat(np.arange(len(batch)), sizes)
        lookup_idx = frequent_shingles.searchsorted(shingles)
        sorted_shingles = shingles[
            np.lexsort(
                (
                    shingles,
                    doc_freqs[lookup_idx] * (frequent_shingles[lookup_idx] == shingles),
                    row_idx,
                )
            )
        ]
        remaining = sizes.cumsum()[row_idx] - np.arange(len(row_idx))
        in_prefix, is_anchor = _in_prefixes(remaining, sizes[row_idx], threshold)
        columns = {
            "shingle": sorted_shingles,
            "id": batch["id"].take(row_idx),
            "is_anchor": is_anchor,
        }
        yield pa.record_batch(columns).filter(in_prefix)


def _build_prefixes(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a row per ``id`` and long-prefix ``shingle``; ``is_anchor`` flags the short prefix."""
    frequent_df = _find_frequent_shingles(sets_df)
    if frequent_df.count() <= MAX_BROADCAST_COUNTS:
        counts_table = frequent_df.toArrow().sort_by("shingle")
        frequent_shingles, doc_freqs = (
            column.to_numpy() for column in counts_table.columns
        )
        lookup = np.append(frequent_shingles, np.iinfo(np.int64).max), np.append(
            doc_freqs, 0
        )
        broadcast_lookup = sets_df.sparkSession.sparkContext.broadcast(lookup)
        extract_prefixes = partial(
            _extract_prefix_batches, common=broadcast_lookup, threshold=threshold
        )
        return sets_df.mapInArrow(
            extract_prefixes, "shingle long, id long, is_anchor boolean"
        )
    most_frequent_first = (desc_nulls_last("holders"), desc("shingle"))
    remaining = row_number().over(
        Window.partitionBy("id", "variant").orderBy(*most_frequent_first)
    )
    in_prefix, is_anchor = _in_prefixes(col("remaining"), col("size"), threshold)
    return (
        sets_df.selectExpr(
            "*", "xxhash64(shingles) AS variant", "bigint(size(shingles)) AS size"
        )
        .select("id", "variant", "size", explode("shingles").alias("shingle"))
        .join(frequent_df, "shingle", "left")
        .withColumn("remaining", remaining.cast("long"))
        .filter(in_prefix)
        .select("shingle", "id", is_anchor.alias("is_anchor"))
    )


def group_by_rare_shingles(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(group, id)`` rows such that every pair meeting the threshold shares a group.

    ``sets_df`` must contain distinct rows with an ``id``, its distinct ``shingles``, and a
    ``bucket`` shared with similar sets. It is scanned more than once.
    """
    prefixes_df = materialize(_build_prefixes(sets_df, threshold), "prefixes")
    # Only pairs that include an anchor matter, so hash non-anchors into blocks and replicate the
    # anchors to every block.
    num_anchors = count_if("is_anchor")
    num_blocks = F.ceil(count("*") / greatest(2 * num_anchors, lit(MIN_BLOCK)))
    has_candidates = (num_anchors > 0) & (count("*") > 1)
    block_counts_df = (
        prefixes_df.groupBy("shingle")
        .agg(when(has_candidates, num_blocks).alias("blocks"))
        .dropna()
    )
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_blocks = when(col("is_anchor"), all_blocks).otherwise(
        array(pmod(xxhash64("id"), "blocks"))
    )
    return (
        prefixes_df.join(materialize(block_counts_df, "prefix-groups"), "shingle")
        .withColumn("block", explode(assigned_blocks))
        .select(xxhash64("shingle", "block").alias("group"), "id")
    )
