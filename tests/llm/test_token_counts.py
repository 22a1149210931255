"""Test trie-based token counts against a full-text Viterbi search and a unigram tokenizer."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    get_executed_plan,
)
from tillwatch.llm.token_counts import (
    FALLBACK_PENALTY,
    TrieCounter,
    count_tokens,
    load_vocabulary,
)
from tillwatch.llm.tokenizing import get_tokenizer_path

MODEL = get_tokenizer_path("piece_bpe_32k.model")
SENTENCES = [
    "The unbelievable internationalisation of interest rates interested nobody.",
    "  Zwei  Leerzeichen, eine Straßenbahnhaltestelle und 12345 Überraschungen!\nNeue Zeile",
    "Ceci n'est pas une pipe; это не трубка; これはパイプではない ▁marked",
]


def reference_token_count(text, vocabulary):
    fallback_cost = FALLBACK_PENALTY - min(vocabulary.values())
    best_paths = [(0, 0)]
    for end in range(1, len(text) + 1):
        paths = [
            (cost - vocabulary[text[start:end]], count + 1)
            for start, (cost, count) in enumerate(best_paths)
            if text[start:end] in vocabulary
        ]
        best_paths.append(
            min([*paths, (best_paths[-1][0] + fallback_cost, best_paths[-1][1] + 1)])
        )
    return best_paths[-1][1]


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(
        st.text("ab ", min_size=1, max_size=4), st.integers(-6, -1), min_size=1
    ),
    st.lists(st.text("abc ", max_size=30), max_size=6),
)
def test_trie_counts_match_viterbi_reference_including_ties(vocabulary, texts):
    _, counts = TrieCounter(vocabulary).count(pa.array(texts, pa.string()))
    assert counts.tolist() == [
        reference_token_count(text, vocabulary) for text in texts
    ]


def test_counts_match_unigram_tokenizer(spark):
    vocabulary = load_vocabulary(MODEL)
    byte_fallbacks = [(f"<0x{byte:02X}>", -20.0) for byte in range(256)]
    model = Unigram([("<unk>", -20.0), *byte_fallbacks, *vocabulary.items()], 0, True)
    rows = [*enumerate(SENTENCES), *EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(model.tokenize(f" {text}".replace(" ", "▁"))) if text else 0)
        for doc_id, text in rows
    ]
    counts_df = count_tokens(make_documents_df(spark, rows), vocabulary)
    assert sorted_rows(counts_df.select("doc_id", "n_tokens").collect()) == sorted_rows(
        expected
    )
    assert "Exchange" not in get_executed_plan(counts_df)


def test_counts_approximate_source_sentencepiece_model():
    _, counts = TrieCounter(load_vocabulary(MODEL)).count(
        pa.array(f" {s}" for s in SENTENCES)
    )
    expected_total = sum(
        map(len, SentencePieceProcessor(model_file=MODEL).encode(SENTENCES))
    )
    assert counts.sum() == pytest.approx(expected_total, rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(make_documents_df(spark, []), {"a": -1.0}).collect() == []
