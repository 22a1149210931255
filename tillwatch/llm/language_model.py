"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the uniform distribution and the maximum-likelihood estimates of
every order. The weights depend on the count of the token's longest known context. They are fitted
by expectation-maximisation on a validation split (``DELETED``) of the training texts, using the
counts from the remaining training texts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tillwatch.llm.batches import row_sums
from tillwatch.llm.columns import select_id_and_text, sanitized_text
from tillwatch.llm.ngram_counts import (
    DELETED,
    END,
    KEPT,
    UNSEEN,
    TokenBlock,
    NgramCounts,
    count_ngrams,
)
from tillwatch.storage.scratch import scratch_scope

# Buckets per context length: one for each power of two of the context count.
OCTAVES = 64
# Fitting groups validation tokens by their log2 estimates, quantised to a quarter of a bit.
STEPS_PER_BIT = 4
MAX_ITERATIONS = 200
TOLERANCE = 1e-6


def _iter_context_counts(
    block: TokenBlock, counts: list[np.ndarray], n_tokens: int
) -> Iterator[np.ndarray]:
    """Yield each token's context count per order. The start count equals the end token's count."""
    n_texts = counts[0][np.argmax(block.tokens == END)]
    yield np.full(len(block.tokens), float(n_tokens))
    yield from (block.previous(prefix_counts, n_texts) for prefix_counts in counts[:-1])


def _estimate_probabilities(
    block: TokenBlock, counts: list[np.ndarray], size: tuple[int, int]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability under the uniform model and every order."""
    n_tokens, vocab_size = size
    bucket = np.zeros(len(block.tokens), np.int32)
    estimates = [np.broadcast_to(1 / (vocab_size + 1), bucket.shape)]
    for n, context_counts in enumerate(
        _iter_context_counts(block, counts, n_tokens), 1
    ):
        bucket = np.where(
            context_counts > 0, n * OCTAVES + np.frexp(context_counts)[1], bucket
        )
        estimates.append(counts[n - 1] / np.maximum(context_counts, 1))
    return bucket, estimates


def _count_deleted_estimates(
    block: TokenBlock, counts: list[np.ndarray], size: tuple[int, int]
) -> pa.Table:
    """Count a block's tokens, grouped by bucket and quantised probability estimates."""
    bucket, estimates = _estimate_probabilities(block, counts, size)
    with np.errstate(divide="ignore"):
        rounded = [
            np.exp2(np.rint(np.log2(p) * STEPS_PER_BIT) / STEPS_PER_BIT)
            for p in estimates
        ]
    events = pa.table({"bucket": bucket} | {f"p{n}": p for n, p in enumerate(rounded)})
    return events.group_by(events.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )


def fit_mixture(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit one mixture weight per column of ``estimates`` by EM, weighting rows by ``counts``.

    Every column gets a pseudocount of one, so no weight ever reaches zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(MAX_ITERATIONS):
        expected_counts = 1 + weights * ((counts / (estimates @ weights)) @ estimates)
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < TOLERANCE:
            break
    return weights


def _fit_bucket(events: pa.Table) -> pa.Table:
    bucket = events["bucket"][0].as_py()
    prob_cols = [f"p{n}" for n in range(bucket // OCTAVES + 1)]
    events = events.sort_by([(name, "ascending") for name in prob_cols])
    weights = fit_mixture(
        np.column_stack(events.select(prob_cols).columns), events["times"].to_numpy()
    )
    return pa.table({"bucket": [bucket], "weights": [weights]})


def learn_weights(corpus: NgramCounts) -> np.ndarray:
    """Fit one row of mixture weights per bucket. Orders with an unseen context get zero weight.

    A bucket without validation tokens falls back to the nearest lower-count bucket of the same
    context length, or to uniform weights if none was fitted.
    """
    prob_cols = [f"p{n}" for n in range(corpus.order + 1)]
    fitted = (
        corpus.map_blocks(
            partial(_count_deleted_estimates, size=corpus.size("kept")),
            f"bucket int, {', '.join(f'{name} double' for name in prob_cols)}, count_all long",
            counts="kept",
            parts=(DELETED,),
        )
        .groupBy("bucket", *prob_cols)
        .agg(F.sum("count_all").alias("times"))
        .groupBy("bucket")
        .applyInArrow(_fit_bucket, "bucket long, weights array<double>")
    )
    uniform_weights = np.tri(len(prob_cols)) / np.arange(1, len(prob_cols) + 1)[:, None]
    weight_table = np.repeat(uniform_weights, OCTAVES, axis=0)
    for bucket, weights in sorted(fitted.collect()):
        weight_table[bucket : len(weights) * OCTAVES, : len(weights)] = weights
    return weight_table


def _score_block(
    block: TokenBlock,
    counts: list[np.ndarray],
    size: tuple[int, int],
    weights: np.ndarray,
) -> pa.Table:
    bucket, estimates = _estimate_probabilities(block, counts, size)
    interpolated_probs = sum(
        weights[:, n].take(bucket) * p for n, p in enumerate(estimates)
    )
    add_one_probs = (counts[0] + 1) / (sum(size) + 1)
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "held_out": block.rows["part"].to_numpy() == UNSEEN,
            "n_tokens": np.diff(block.bounds),
            "n_known": row_sums(counts[0] > 0, block.bounds),
            "train_tokens": np.full(len(block.rows), size[0]),
            "base_score": np.add.reduceat(np.log10(add_one_probs), block.bounds[:-1]),
            "score": np.add.reduceat(np.log10(interpolated_probs), block.bounds[:-1]),
        }
    )


def score_documents(
    documents: DataFrame,
    held_out: Column,
    order: int = 2,
    delete_one_in: int = 10,
    block_bytes: int = 10 << 20,
) -> DataFrame:
    """Train on all rows that are not ``held_out``, then score every row.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    (training corpus size), ``score`` (the text's log10 probability), ``base_score`` (the same under
    an add-one unigram model) and the per-token ``perplexity``.

    One in ``delete_one_in`` training texts forms the validation split that fits the weights. The
    split is by content hash, so duplicates cannot leak across it; the final counts include these
    texts. Each order adds about the size of the compressed corpus to the shuffle. ``block_bytes``
    bounds the text a task holds in memory, except that a longer document is never split.

    A null or empty text has only the end token. Every row is counted and scored, including
    duplicates and null ids; a null ``held_out`` is treated as false. Without training rows all
    scores are 0. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    is_validation = pmod(xxhash64(sanitized_text()), lit(delete_one_in)) == 0
    part = when(held_out, UNSEEN).when(is_validation, DELETED).otherwise(KEPT)
    with scratch_scope(documents.sparkSession) as persist_result:
        corpus = count_ngrams(
            select_id_and_text(documents, part.alias("part")), order, block_bytes
        )
        scores = corpus.map_blocks(
            partial(
                _score_block, size=corpus.size("trained"), weights=learn_weights(corpus)
            ),
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
            " base_score double, score double",
            counts="trained",
        )
        return persist_result(scores).withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )
