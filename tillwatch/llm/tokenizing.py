"""Encode text with a ``tokenizers`` file, caching the token ids of each distinct chunk."""

import json
import os
from collections.abc import Callable, Iterable
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel
from xxhash import xxh3_128_digest

from tillwatch.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    encode_byte_pairs,
    dictionary_encode_chunks,
    concat_ranges,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
# A worker clears its chunk cache once it exceeds this many token ids.
REMEMBERED_IDS = 4_000_000
# Bytes to encode at a time, since the intermediate arrays are many times larger than the text.
ENCODED_BYTES = 1 << 20


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _is_plain_marker(token: dict) -> bool:
    """Return whether an added token is a non-word marker like ``<|end|>`` that ignores context."""
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not (
        is_context_sensitive or " " in token["content"] or token["content"].isalpha()
    )


def _splits_by_byte_level_pattern(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(_is_plain_marker, settings["added_tokens"]))
    )


def _flatten(rows: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = [], [0]
    for row in rows:
        ids += row
        offsets.append(len(ids))
    return np.array(ids, TOKEN_ID_DTYPE), np.array(offsets)


class _ChunkCache:
    """A cache of token ids per chunk, keyed by the two halves of a 128-bit digest.

    Sorted arrays use 24 bytes per chunk, far less than a dict of Python objects.
    """

    def __init__(self):
        self.ids = np.empty(0, TOKEN_ID_DTYPE)
        # A maximum-value sentinel keeps every binary search result in bounds.
        self._high = self._low = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._starts = self._lengths = np.zeros(1, np.uint32)

    def locate(
        self, chunks: np.ndarray, encode: Callable[[bytes], list[int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct chunk's start and length in ``ids``, encoding cache misses first."""
        digests = b"".join(map(xxh3_128_digest, chunks))
        high, low = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        positions = self._high.searchsorted(high)
        misses = np.flatnonzero(
            (self._high[positions] != high) | (self._low[positions] != low)
        )
        new_ids, new_offsets = _flatten(map(encode, chunks[misses]))
        starts = self._starts[positions].astype(int)
        lengths = self._lengths[positions].astype(int)
        starts[misses], lengths[misses] = len(self.ids) + new_offsets[:-1], np.diff(
            new_offsets
        )

        misses = misses[high[misses].argsort()]
        self.ids = np.append(self.ids, new_ids)
        self._high = np.insert(self._high, positions[misses], high[misses])
        self._low = np.insert(self._low, positions[misses], low[misses])
        self._starts = np.insert(self._starts, positions[misses], starts[misses])
        self._lengths = np.insert(self._lengths, positions[misses], lengths[misses])
        return starts, lengths


class Encoder:
    """Produces the same ids as tokenizing the full text without adding special tokens.

    The byte-level regex always starts a new pre-token between an ASCII letter and an ASCII
    non-letter, and at a space followed by a visible character. Texts are split at these boundaries,
    and only uncached chunks are tokenized. Other tokenizers fall back to encoding the full text.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        self._can_cut = _splits_by_byte_level_pattern(settings)
        self._model = self._tokenizer.model
        # The model maps each unprintable byte to a letter outside Latin-1.
        alphabet = sorted(map(ord, ByteLevel.alphabet()))
        unprintable = [byte for byte in range(256) if byte not in alphabet]
        byte_to_codepoint = dict(
            zip(unprintable, alphabet[-len(unprintable) :], strict=True)
        )
        self._spelling = [byte_to_codepoint.get(byte, byte) for byte in range(256)]

        byte = np.arange(256)
        is_letter = np.isin(byte, list(ascii_letters.encode()))
        self._ends_word = np.outer(is_letter, ~is_letter & (byte < 0x80)).ravel()
        # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
        self._is_visible = (byte > 0x20) & ~np.isin(byte, [0xC2, 0xE1, 0xE2, 0xE3])
        for token in settings["added_tokens"]:
            content = np.frombuffer(token["content"].encode(), np.uint8)
            self._ends_word[encode_byte_pairs(content)] = False
            self._is_visible[content[0]] = False
        self._cache = _ChunkCache()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and the row offsets."""
        if self._can_cut:
            ids, offsets = self._by_chunks(texts)
        else:
            ids, offsets = _flatten(map(self._text_ids, as_bytes(texts)))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _cuts_before(self, data: np.ndarray) -> np.ndarray:
        is_boundary = self._ends_word.take(encode_byte_pairs(data))
        is_boundary[:-1] |= (data[:-1] == 0x20) & self._is_visible.take(data[1:])
        return is_boundary

    def _text_ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(text.decode(), add_special_tokens=False).ids

    def _chunk_ids(self, chunk: bytes) -> list[int]:
        """Return the token ids of a chunk.

        A word of one- and two-byte letters is a single pre-token, so it skips pre-tokenization.
        """
        if not (chunk.decode().removeprefix(" ").isalpha() and max(chunk) < 0xE0):
            return self._text_ids(chunk)
        pretoken = chunk.decode("latin-1").translate(self._spelling)
        return [token.id for token in self._model.tokenize(pretoken)]

    def _by_chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._cache.ids) > REMEMBERED_IDS:
            self._cache = _ChunkCache()
        chunks, indices, offsets = dictionary_encode_chunks(texts, self._cuts_before)
        starts, lengths = (
            values[indices] for values in self._cache.locate(chunks, self._chunk_ids)
        )
        return (
            self._cache.ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[offsets],
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that gets the current worker's encoder."""
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def get_worker_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so the chunk cache is reused too.
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_worker_encoder
