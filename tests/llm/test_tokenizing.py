"""Test that chunked encoding produces the same token IDs as tokenizing the full text."""

from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillwatch.llm import tokenizing
from tillwatch.llm.tokenizing import Encoder, get_tokenizer_path

FRAGMENTS = [
    *"'s 'll ' it The é ß Жук 漢 😀 12 ² , ... <|endoftext|> <| t|".split(),
    *" \n\t\x1c\x85\xa0 ",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.just(" ") | st.text(max_size=3)).map(
    "".join
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_encoder_matches_tokenizer_on_arbitrary_text(both, texts):
    assert_same_ids(*both, texts)


def test_encoder_matches_tokenizer_on_all_one_and_two_byte_characters(both):
    assert_same_ids(
        *both, [f" {chr(codepoint)}s{chr(codepoint)}" for codepoint in range(0x800)]
    )


def test_cache_eviction_does_not_change_token_ids(both, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_IDS", 2)
    for text in ["first words", "other words", "first again"]:
        assert_same_ids(*both, [text])


def test_cached_chunks_are_not_reencoded(monkeypatch):
    tokenizer_json = Path(get_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = ["".join(f" {n}" for n in range(0, 3000, step)) for step in (7, 3, 5)]
    for text in texts:
        assert_same_ids(encoder, tokenizer, [text])
    monkeypatch.setattr(
        encoder, "_chunk_ids", lambda chunk: pytest.fail(f"{chunk} was forgotten")
    )
    assert_same_ids(encoder, tokenizer, texts)
