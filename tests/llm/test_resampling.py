"""Test importance resampling against a reference implementation that enumerates every n-gram."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    get_executed_plan,
    generate_text,
)
from tillwatch.llm import queries, word_features
from tillwatch.llm.resampling import sample_documents, resample
from tillwatch.llm.word_features import WordFeatures


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def hash_ngrams_to_buckets(text):
    words = split_words(text)
    ngrams = (words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def expected_rows(rows, target, percent):
    doc_buckets = [hash_ngrams_to_buckets(text) for _, text in rows]
    source_counts = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_counts = Counter(
        bucket for text in target for bucket in hash_ngrams_to_buckets(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = {
        b: (target_counts[b] + 1)
        * source_total
        / ((source_counts[b] + 1) * target_total)
        for b in source_counts
    }
    log_ratios = {b: math.floor(1000 * math.log(ratio)) for b, ratio in ratios.items()}
    results = []
    for (doc_id, text), buckets in zip(rows, doc_buckets):
        id_hash = int(
            sha256(b"42" if doc_id is None else b"42:%d" % doc_id).hexdigest()[:8], 16
        )
        weight = sum(map(log_ratios.get, buckets))
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        results.append(
            [doc_id, len(split_words(text)), len(buckets), weight, score, None]
        )
    candidates = [row for row in results if row[1] >= 20]
    candidates.sort(key=lambda row: (-row[4], row[0] is None, row[0] or 0, row[2]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row[5] = rank
    return results


@settings(deadline=None)
@given(
    st.lists(st.text("aB9é ÿ_\n😀", max_size=30), min_size=1, max_size=6),
    st.integers(1, 60),
)
def test_features_are_correct_at_document_and_batch_boundaries(texts, bytes_per_pass):
    with patch.object(word_features, "BYTES_PER_PASS", bytes_per_pass):
        batches = list(WordFeatures().of(pa.array(texts)))
    actual = Counter(
        pair for _, rows, buckets in batches for pair in zip(rows, buckets)
    )
    assert actual == Counter(
        (n, b) for n, text in enumerate(texts) for b in hash_ngrams_to_buckets(text)
    )


@pytest.mark.parametrize(
    "target", [[generate_text(n, 40, 50) for n in range(9)] + [None, ""], []]
)
def test_weights_and_ranks_across_range_partitions_with_ties_and_edge_cases(
    spark, target
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicate_text = generate_text("copy", 20, 50)
    rows = [
        (n, generate_text(n, n % 60, 50 + n) if n < 300 else duplicate_text)
        for n in range(900)
    ]
    rows += [
        (7, duplicate_text),
        (7, duplicate_text),
        (None, duplicate_text),
        *EDGE_CASE_ROWS,
    ]
    result_df = resample(
        make_documents_df(session, rows),
        make_documents_df(session, list(enumerate(target))),
        0.57,
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(
        expected_rows(rows, target, 57)
    )
    assert "SinglePartition" not in get_executed_plan(result_df)


def test_samples_docs_similar_to_target_and_preserves_columns(spark):
    rows = [
        (n, generate_text(n, 50, 30).replace("w", "t" if n % 20 == 0 else "w"))
        for n in range(200)
    ]
    docs_df = make_documents_df(spark, rows)
    sampled_df = sample_documents(
        docs_df,
        make_documents_df(spark, [(1, generate_text("t", 3000, 30).replace("w", "t"))]),
    )
    assert sorted_rows(sampled_df.collect()) == sorted_rows(
        docs_df.filter("doc_id % 20 = 0").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        resample(
            make_documents_df(spark, []), make_documents_df(spark, [(1, "a target")])
        ).collect()
        == []
    )


def test_importance_sample_query_matches_reference(spark, data_folder):
    folder = str(data_folder / "sf0.01")
    rows = (
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    target = [
        row.text for row in queries.read_table(spark, folder, "benchmark").collect()
    ]
    result_df = queries.importance_sample(spark, folder)
    assert dict(result_df.dtypes) == dict.fromkeys(
        ["doc_id", "n_features", "weight", "score", "rank"], "bigint"
    )
    expected = [[row[0], *row[2:]] for row in expected_rows(rows, target, 5)]
    assert sorted_rows(result_df.collect()) == sorted_rows(expected)
