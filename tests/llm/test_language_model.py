"""Test sharded n-gram scoring against an in-memory reference, and fitted weights on held-out text."""

import random
from collections import Counter, defaultdict
from math import log2, log10

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    generate_text,
)
from tillwatch.llm import language_model, ngram_counts
from tillwatch.llm.batches import lengths_to_offsets
from tillwatch.llm.language_model import OCTAVES, fit_mixture, score_documents
from tillwatch.llm.ngram_counts import encode_varints, decode_varints
from tillwatch.storage.scratch import materialize


def generate_markov_text(seed):
    """Generate text from a Markov chain in which each word usually determines the next."""
    rng, words = random.Random(seed), [seed % 40]
    for _ in range(60):
        words.append(
            (words[-1] * 7 + 1) % 40 if rng.random() < 0.8 else rng.randrange(40)
        )
    return " ".join(f"W{word}" for word in words)


def ngrams(text, order):
    tokens = [*["start"] * order, *(text or "").encode().lower().split(), "end"]
    ends = range(order + 1, len(tokens) + 1)
    return [[tuple(tokens[end - n : end]) for n in range(1, order + 1)] for end in ends]


def expected_rows(rows, order, weights):
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 4]
    counts = Counter(
        gram for text in train_texts for grams in ngrams(text, order) for gram in grams
    )
    context_counts = Counter()
    for gram, count in counts.items():
        context_counts[gram[:-1]] += count
    total = context_counts[()]
    vocab_size = sum(len(gram) == 1 for gram in counts)
    for doc_id, text in rows:
        tokens = ngrams(text, order)
        num_known = 0
        base_score = 0
        score = 0
        for grams in tokens:
            seen = [gram for gram in grams if context_counts[gram[:-1]]]
            bucket = len(seen) * OCTAVES + context_counts[seen[-1][:-1]].bit_length()
            estimates = [
                1 / (vocab_size + 1),
                *(counts[gram] / context_counts[gram[:-1]] for gram in seen),
            ]
            score += log10(sum(w * p for w, p in zip(weights[bucket], estimates)))
            base_score += log10((counts[grams[0]] + 1) / (total + vocab_size + 1))
            num_known += counts[grams[0]] > 0
        yield doc_id, doc_id is not None and doc_id % 4 == 0, len(
            tokens
        ), num_known, total, base_score, score


@pytest.fixture
def learned(monkeypatch):
    weight_tables = []
    original_learn_weights = language_model.learn_weights

    def learn_weights_spy(corpus):
        weight_tables.append(original_learn_weights(corpus))
        return weight_tables[-1]

    monkeypatch.setattr(language_model, "learn_weights", learn_weights_spy)
    return weight_tables


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_in_memory_reference(spark, learned, order):
    rows = [
        (n, generate_markov_text(n) if n % 3 else generate_text(n, 50))
        for n in range(300)
    ] + EDGE_CASE_ROWS
    docs_df = make_documents_df(spark, rows).repartition(7)
    scores_df = score_documents(
        docs_df, col("doc_id") % 4 == 0, order, block_bytes=50_000
    )
    actual = sorted_rows(scores_df.drop("perplexity").collect())
    expected = sorted_rows(expected_rows(rows, order, learned[0].tolist()))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert np.allclose(
        [row[5:] for row in actual], [row[5:] for row in expected], rtol=1e-9
    )
    assert np.allclose(learned[0].sum(axis=1), 1)
    assert not learned[0][: 2 * OCTAVES, 2:].any()


def test_multilevel_lookup_bounds_group_sizes_and_preserves_scores(
    spark, learned, monkeypatch
):
    group_sizes = []
    original_resolve = ngram_counts._resolve

    def resolve_spy(requests_df, *args):
        requests_df = materialize(requests_df, "questions")
        group_sizes.append(
            [row[2] for row in requests_df.groupBy("n", "shard").count().collect()]
        )
        return original_resolve(requests_df, *args)

    monkeypatch.setattr(ngram_counts, "FAN_OUT", 4)
    monkeypatch.setattr(ngram_counts, "_resolve", resolve_spy)
    rows = [
        (n, generate_markov_text(n) if n % 3 else generate_text(n, 50))
        for n in range(300)
    ] + [(300, None)]
    docs_df = make_documents_df(spark, rows).repartition(8)
    scores_df = score_documents(docs_df, col("doc_id") % 4 == 0, block_bytes=4_000)
    actual = sorted_rows(scores_df.drop("perplexity").collect())
    expected = sorted_rows(expected_rows(rows, 2, learned[0].tolist()))
    assert np.allclose(actual, expected, rtol=1e-9)
    assert len(group_sizes) == 3
    assert len(group_sizes[0]) == 2 * 4
    assert max(group_sizes[-1]) <= 3 * 4


def test_weights_match_reference_expectation_maximisation(spark, learned):
    docs_df = make_documents_df(
        spark, [(n, generate_markov_text(n)) for n in range(400)]
    )
    score_documents(docs_df, lit(False))
    split = docs_df.selectExpr("text", "pmod(xxhash64(text), 10) = 0").collect()
    train, validation = (
        [
            grams
            for text, is_validation in split
            if is_validation == flag
            for grams in ngrams(text, 2)
        ]
        for flag in (False, True)
    )
    counts = Counter(gram for grams in train for gram in grams)
    context_counts = Counter(bigram[0] for _, bigram in train)
    estimates_by_bucket = defaultdict(list)
    uniform = 1 / (len({unigram for unigram, _ in train}) + 1)
    for unigram, bigram in validation:
        context_count = context_counts[bigram[0]]
        estimates_by_bucket[context_count.bit_length()].append(
            [uniform, counts[unigram] / len(train), counts[bigram] / context_count]
        )
    for bucket, estimates in estimates_by_bucket.items():
        quantised = [
            [p and 2 ** (round(4 * log2(p)) / 4) for p in row] for row in estimates
        ]
        weights = np.full(3, 1 / 3)
        for _ in range(200):
            weighted = weights * quantised
            weights = (1 + (weighted.T / weighted.sum(axis=1)).sum(axis=1)) / (
                3 + len(estimates)
            )
        assert learned[0][2 * OCTAVES + bucket] == pytest.approx(weights, abs=1e-3)


def test_held_out_texts_score_higher_with_natural_word_order(spark):
    scrambled_text = " ".join(sorted(generate_markov_text(300).split()))
    rows = [*((n, generate_markov_text(n)) for n in range(320)), (320, scrambled_text)]
    scores_df = score_documents(make_documents_df(spark, rows), col("doc_id") >= 300)
    *natural_rows, scrambled_row = (
        scores_df.filter("held_out").orderBy("doc_id").collect()
    )
    assert all(row.score > 0.7 * row.base_score for row in natural_rows)
    assert scrambled_row.perplexity > 5 * max(row.perplexity for row in natural_rows)


def test_fit_mixture_recovers_known_weights():
    components = np.array([[0.7, 0.1], [0.2, 0.2], [0.1, 0.7]])
    assert fit_mixture(components, components @ [3e6, 1e6]) == pytest.approx(
        [0.75, 0.25], abs=1e-3
    )


@given(st.lists(st.lists(st.integers(0, 2**64 - 1)), min_size=1))
def test_varint_encoding_round_trips(rows):
    values = np.array([value for row in rows for value in row], np.uint64)
    encoded = encode_varints(values, lengths_to_offsets(list(map(len, rows))))
    decoded = [
        decode_varints(pa.chunked_array([encoded[n : n + 1]])) for n in range(len(rows))
    ]
    assert [row.tolist() for row in decoded] == rows


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_documents(make_documents_df(spark, []), lit(False)).collect() == []
    scores_df = score_documents(make_documents_df(spark, [(1, "a b")]), lit(True))
    assert scores_df.collect() == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]
