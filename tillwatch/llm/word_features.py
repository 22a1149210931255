"""Hash the word n-grams of a text batch into CRC-32 buckets without building n-gram strings."""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwatch.llm.batches import as_bytes

# This byte never occurs in valid UTF-8, so it can safely delimit the texts in a batch.
SENTINEL = b"\xff"
_WORD_BYTES = rb"0-9a-z\x80-\xfe"
_WORD_OR_SENTINEL = re.compile(rb"[%s]+|%s" % (_WORD_BYTES, SENTINEL))
_REST_OF_WORD = re.compile(rb"[%s]*" % _WORD_BYTES)

BYTES_PER_PASS = 1 << 20


def _build_crc_shift_tables(lengths: np.ndarray) -> np.ndarray:
    """Build per-byte lookup tables that shift a CRC-32 checksum by each given byte length.

    CRC-32 is linear: ``crc(a + b)`` is ``crc(b)`` XOR the entries of ``crc(a)`` for ``len(b)``.
    """
    shifted_basis = [
        [zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros) for bit in range(32)]
        for zeros in map(bytes, lengths.tolist())
    ]
    bit_masks = np.array(shifted_basis, np.uint32).reshape(-1, 4, 8).transpose(2, 1, 0)
    tables = np.zeros((4, len(lengths), 1), np.uint32)
    for mask in bit_masks:
        tables = np.concatenate([tables, tables ^ mask[:, :, None]], axis=2)
    return tables.reshape(4, -1)


def _ngram_checksums(words: pa.DictionaryArray, longest: int) -> Iterator[np.ndarray]:
    """Yield the CRC-32 checksums of all space-joined n-grams, for n from 1 to ``longest``."""
    vocab = as_bytes(words.dictionary)
    codes = words.indices.to_numpy()
    word_crcs = np.fromiter(map(zlib.crc32, vocab), np.uint32, len(vocab))
    spaced_crcs = np.fromiter(
        (zlib.crc32(b" " + word) for word in vocab), np.uint32, len(vocab)
    )
    lengths, length_codes = np.unique_inverse(
        np.fromiter(map(len, vocab), np.int64) + 1
    )
    tables = _build_crc_shift_tables(lengths)
    table_offsets = (length_codes * 256)[codes]
    suffix_crcs = spaced_crcs[codes]
    checksums = word_crcs[codes]
    yield checksums
    for prefix_len in range(1, longest):
        prefix_crc_bytes = checksums[:-1].astype("<u4").view(np.uint8).reshape(-1, 4)
        checksums = suffix_crcs[prefix_len:].copy()
        for table, byte in zip(tables, prefix_crc_bytes.T, strict=True):
            checksums ^= table[table_offsets[prefix_len:] + byte]
        yield checksums


@dataclass(frozen=True)
class WordFeatures:
    """Feature hashing for n-grams of 1 to ``longest`` words, using CRC-32 modulo ``buckets``.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
    """

    longest: int = 3
    buckets: int = 10_000

    def of(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the features of valid UTF-8 texts in chunks of (n-gram size, row indices, buckets).

        The texts are concatenated and tokenised with a single regex. Sentinels give the word
        offsets of document boundaries, and n-grams that cross a boundary are masked out. Input is
        processed in chunks of about ``BYTES_PER_PASS`` to bound working memory for long texts.
        """
        joined = SENTINEL.join(as_bytes(texts)).lower()
        start, first_row, overlap = 0, 0, []
        while start < len(joined):
            end = _REST_OF_WORD.match(joined, start + BYTES_PER_PASS).end()
            tokens = overlap + _WORD_OR_SENTINEL.findall(joined, start, end)
            encoded = pa.array(tokens, pa.large_binary()).dictionary_encode()
            is_sentinel = (
                encoded.indices.to_numpy() == encoded.dictionary.index(SENTINEL).as_py()
            )
            offsets = np.flatnonzero(is_sentinel) - np.arange(is_sentinel.sum())
            words = encoded.filter(~is_sentinel)
            row_ids = first_row + np.searchsorted(
                offsets, np.arange(len(words)), side="right"
            )
            for prefix_len, checksums in enumerate(
                _ngram_checksums(words, self.longest)
            ):
                is_feature = row_ids[: len(checksums)] == row_ids[prefix_len:]
                is_feature[: max(len(overlap) - prefix_len, 0)] = False
                yield prefix_len + 1, row_ids[prefix_len:][is_feature], checksums[
                    is_feature
                ] % self.buckets
            start, first_row = end, first_row + len(offsets)
            overlap_size = min(np.count_nonzero(row_ids == first_row), self.longest - 1)
            overlap = tokens[len(tokens) - overlap_size :]
