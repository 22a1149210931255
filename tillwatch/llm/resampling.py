"""Sample documents that resemble a target corpus using importance resampling.

Both corpora are modelled as bags of hashed word n-grams (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023). Adding Gumbel noise to each document's log importance
weight and taking the top scores samples without replacement. Log values are stored as fixed-point
integers (thousandths), so sums do not depend on partitioning.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    concat_ws,
    conv,
    desc,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    shiftright,
    substring,
    when,
)

from tillwatch.frames import create_literal_df
from tillwatch.llm.batches import split_batches
from tillwatch.llm.columns import select_id_and_text, sanitized_text
from tillwatch.llm.word_features import WordFeatures
from tillwatch.storage.scratch import materialize

SCALE = 1000
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def _count_bucket_batches(
    batches: Iterator[pa.RecordBatch], features: WordFeatures
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(features.buckets, np.int64)
    for batch in split_batches(batches):
        for _, _, buckets in features.of(batch["text"]):
            counts += np.bincount(buckets, minlength=features.buckets)
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonempty_buckets, "n": counts[nonempty_buckets]})


def count_features_per_bucket(corpus: DataFrame, features: WordFeatures) -> list[int]:
    """Count ``text`` features per hash bucket. Each task shuffles at most one row per bucket."""
    texts_df = corpus.select(sanitized_text().alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_bucket_batches, features=features), "bucket long, n long"
    )
    totals = dict(partial_counts_df.groupBy("bucket").sum("n").collect())
    return [totals.get(bucket, 0) for bucket in range(features.buckets)]


def compute_bucket_weights(source: list[int], target: list[int]) -> np.ndarray:
    """Return each bucket's scaled target/source log probability ratio, with add-one smoothing."""
    source_total, target_total = (
        float(sum(counts) + len(counts)) for counts in (source, target)
    )
    ratios = (
        (t + 1) * source_total / ((s + 1) * target_total)
        for s, t in zip(source, target)
    )
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios])


def _compute_importance_weights(
    batches: Iterator[pa.RecordBatch], features: WordFeatures, gains: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        counts = np.zeros((features.longest, len(batch)), np.int64)
        weights = np.zeros(len(batch), np.int64)
        for ngram_size, row_idx, buckets in features.of(batch["text"]):
            counts[ngram_size - 1] += np.bincount(row_idx, minlength=len(batch))
            weights += np.bincount(row_idx, gains[buckets], len(batch)).astype(np.int64)
        columns = [batch["doc_id"], counts[0], counts.sum(axis=0), weights]
        yield pa.record_batch(columns, ["doc_id", "n_words", "n_features", "weight"])


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from only the seed and ``doc_id``, so task retries are deterministic."""
    digest = sha2(concat_ws(":", lit(seed), "doc_id"), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-SCALE * log(-log(uniform)))


def _rank_top_fraction(candidates_df: DataFrame, share: Fraction) -> DataFrame:
    """Rank the top ``share`` of rows with a distributed sort, collecting one row per partition."""
    sort_keys = (desc("score"), asc_nulls_last("doc_id"), "n_features")
    sorted_df = candidates_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df = materialize(
        sorted_df.withColumn("place", monotonically_increasing_id()), "ranked"
    )
    sorted_df = sorted_df.withColumn("range", shiftright("place", _ROW_BITS))
    partition_sizes = dict(sorted(sorted_df.groupBy("range").count().collect()))
    first_ranks = zip(partition_sizes, accumulate(partition_sizes.values(), initial=1))
    first_ranks = create_literal_df(
        candidates_df.sparkSession, first_ranks, "range long, first_rank long"
    )
    rank = col("first_rank") + col("place") % (1 << _ROW_BITS)
    sample_rank = when(
        rank <= math.floor(share * sum(partition_sizes.values())), rank
    ).alias("rank")
    return sorted_df.join(broadcast(first_ranks), "range").select(
        *candidates_df.columns, sample_rank
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    share: float = 0.05,
    min_words: int = 20,
    seed: int = 42,
    features: WordFeatures = WordFeatures(),
) -> DataFrame:
    """Score each document against ``target`` and rank the sampled rows.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` per row.
    The weight is the log importance weight of ``text`` relative to ``target``, and the score is
    the weight plus noise. Among rows with at least ``min_words`` words, the top ``share`` (rounded
    down) is sampled and ranked from 1; all other rows have a null rank. Ties are broken by
    ascending id (nulls last), then by ascending feature count.

    Null and empty texts have no features and a weight of 0. Long texts are not truncated. Duplicate
    rows are counted and sampled individually, and rows with the same id get the same noise. An
    empty target is treated as a uniform distribution. Other columns are ignored, and empty input
    produces empty output.
    """
    texts_df = select_id_and_text(documents)
    bucket_weights = compute_bucket_weights(
        count_features_per_bucket(texts_df, features),
        count_features_per_bucket(target, features),
    )
    weights_df = texts_df.mapInArrow(
        partial(
            _compute_importance_weights,
            features=features,
            gains=bucket_weights.astype(np.float64),
        ),
        "doc_id long, n_words long, n_features long, weight long",
    )
    scores_df = weights_df.withColumn("score", col("weight") + _gumbel_noise(seed))
    scores_df = materialize(scores_df, "importance")
    is_candidate = col("n_words") >= min_words
    ranked_df = _rank_top_fraction(scores_df.filter(is_candidate), Fraction(str(share)))
    return ranked_df.unionByName(
        scores_df.filter(~is_candidate), allowMissingColumns=True
    )


def sample_documents(documents: DataFrame, target: DataFrame, **options) -> DataFrame:
    """Return the original rows for the ids sampled by ``resample``, excluding null ids."""
    sampled_ids_df = (
        resample(documents, target, **options)
        .filter("rank IS NOT NULL")
        .select("doc_id")
    )
    return documents.join(
        materialize(sampled_ids_df, "drawn"), "doc_id", "semi"
    ).select(*documents.columns)
