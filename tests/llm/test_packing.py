"""Test packing against a naive best-two-fit implementation and check that token IDs round-trip."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    generate_text,
)
from tillwatch.llm import packing
from tillwatch.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from tillwatch.llm.tokenizing import get_tokenizer_path

TOKENIZER = get_tokenizer_path("byte_bpe_50k.json")


def reference_pack(lengths, capacity):
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        packed = []
        for length in list(unpacked):
            if sum(packed) + length <= capacity:
                packed.append(length)
                unpacked.remove(length)
        available = capacity - sum(packed[:-1])
        pairs = [
            (a + b, b, a) for i, a in enumerate(unpacked) for b in unpacked[i + 1 :]
        ]
        better_pairs = [pair for pair in pairs if packed[-1] < pair[0] <= available]
        if len(packed) > 1 and better_pairs:
            unpacked = sorted([*unpacked, packed.pop()], reverse=True)
            for length in max(better_pairs)[1:]:
                packed.append(length)
                unpacked.remove(length)
        bins.append(Counter(packed))
    return bins


def expand_packing_plan(lengths, capacity):
    plan = best_two_fit(Counter(lengths), capacity)
    return [contents for contents, repeats in plan for _ in range(repeats)]


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9), max_size=9))
def test_packing_plan_matches_reference(histogram):
    lengths = list(Counter(histogram).elements())
    assert expand_packing_plan(lengths, 30) == reference_pack(lengths, 30)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert expand_packing_plan([5, 4, 4, 3, 2, 2], 10) == [
        {5: 1, 3: 1, 2: 1},
        {4: 2, 2: 1},
    ]


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**9 // length for length in range(1, 2049)}
    plan = list(best_two_fit(histogram, 2048))
    total_tokens = sum(length * count for length, count in histogram.items())
    assert len(plan) < 3 * 2048
    assert sum(repeats for _, repeats in plan) < 1.001 * total_tokens / 2048


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError):
        expand_packing_plan([length], 10)


def test_packs_every_token_exactly_once_without_gaps(tight_spark):
    rows = [(n, generate_text(n, 1 + n * 7 % 190)) for n in range(60)] + EDGE_CASE_ROWS
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)):
            start = max(end - 256, 0)
            expected.append(
                (doc_id, piece, start, np.array(ids[start:end], "<u4").tobytes())
            )

    pieces_df = tokenize_and_split(
        make_documents_df(tight_spark, rows), TOKENIZER, 256, end_id=0
    )
    packed_df = pack_pieces(pieces_df, 256)
    placements = packed_df.collect()
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][4 * p.offset :][: 4 * p.length],
        )
        for p in placements
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    assert len({(p.sequence_id, p.offset) for p in placements}) == len(expected)
    assert max(map(len, sequences.values())) <= 4 * 256
    assert sorted(sequences) == list(
        range(len(expand_packing_plan([p.length for p in placements], 256)))
    )
    assert sorted_rows(
        pack_pieces(packed_df.repartition(5), 256).collect()
    ) == sorted_rows(placements)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_and_split(make_documents_df(spark, []), TOKENIZER, 8, 0), 8
        ).collect()
        == []
    )


def test_shard_counts_respect_token_and_row_limits():
    shard_counts = packing.compute_shard_counts(
        {2048: 100_000, 1: 1_000_000, 700: 3}, max_rows=250_000
    )
    assert shard_counts == {2048: 103, 1: 4, 700: 1}


def test_packing_is_independent_of_window_size(spark, monkeypatch):
    pieces_df = spark.range(600).selectExpr(
        "id", "IF(id % 3 = 0, 64, id % 50 + 1) AS length"
    )
    expected = sorted(pack_pieces(pieces_df, 64).collect())
    monkeypatch.setattr(packing, "TOKENS_PER_WINDOW", 100)
    assert sorted(pack_pieces(pieces_df, 64).collect()) == expected
