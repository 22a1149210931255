"""Count tokens under a unigram model by running Viterbi search over a trie of pre-tokens.

A text's token count is the number of pieces in its most probable segmentation. Forward scores
depend only on the bytes read so far, so pre-tokens with a common prefix share them.
"""

from collections.abc import Iterable, Iterator, Mapping
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, replace, when
from sentencepiece import SentencePieceProcessor

from tillwatch.llm.batches import (
    encode_byte_pairs,
    dictionary_encode_chunks,
    row_sums,
    split_batches,
)
from tillwatch.llm.columns import select_id_and_text

# The character that represents a space in SentencePiece vocabularies.
SPACE_MARK = "▁"
# Byte fallback: an out-of-vocabulary byte is one token, this many nats below the rarest piece.
FALLBACK_PENALTY = 10.0
# A path cost packs the negative log probability (millionths of a nat) into an integer's high bits
# and the token count into its low bits. Sums are exact, and ties go to the path with fewest tokens.
COST_UNITS = 1_000_000
COUNT_BITS = 32
# A task clears its cache of pre-token counts once it exceeds this many entries.
PRETOKEN_CACHE_SIZE = 500_000


def load_vocabulary(model_path: str) -> dict[str, float]:
    """Load a SentencePiece model's non-special pieces and their natural log probabilities.

    Unigram models store these directly. BPE models store integer merge ranks, which are converted
    to probabilities using Zipf's law. Counts then approximate the BPE model's, but still come from
    the unigram segmentation.
    """
    model = SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    normalizer = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -log(rank * normalizer) for rank, piece in enumerate(ranked_pieces, 1)
    }


def _encode_cost(log_probability: float) -> int:
    return (round(-log_probability * COST_UNITS) << COUNT_BITS) + 1


class TrieCounter:
    """Counts tokens per text. Trie nodes map bytes to children, and None to the terminal value."""

    def __init__(self, vocabulary: Mapping[str, float]):
        piece_costs = {
            piece.replace(SPACE_MARK, " ").encode(): _encode_cost(score)
            for piece, score in vocabulary.items()
        }
        self._pieces = self._trie(piece_costs.items())
        self._fallback = _encode_cost(
            min(vocabulary.values(), default=0.0) - FALLBACK_PENALTY
        )
        # Split pre-tokens at byte pairs that occur in no piece. This preserves the segmentation.
        self._separates = np.ones(1 << 16, bool)
        self._separates[
            encode_byte_pairs(
                np.frombuffer(b"\xff".join([b"", *piece_costs]), np.uint8)
            )
        ] = False
        self._terminal_counts: dict[bytes, int] = {}

    @staticmethod
    def _trie(entries: Iterable[tuple[bytes, object]]) -> dict:
        root = {}
        for key, value in entries:
            node = root
            for byte in key:
                node = node.get(byte) or node.setdefault(byte, {})
            node[None] = value
        return root

    def _count_terminals(self, pretoken_trie: dict) -> None:
        """Cache token counts, visiting each prefix once with its best cost and partial matches."""
        stack = [(pretoken_trie, 0, [])]
        while stack:
            node, best_cost, partial_matches = stack.pop()
            partial_matches.append((self._pieces, best_cost))
            for byte, child in node.items():
                if byte is None:
                    self._terminal_counts[child] = best_cost & ((1 << COUNT_BITS) - 1)
                    continue
                child_cost = best_cost + self._fallback
                child_matches = []
                for piece_node, prefix_cost in partial_matches:
                    if next_node := piece_node.get(byte):
                        child_matches.append((next_node, prefix_cost))
                        if (
                            piece_cost := next_node.get(None)
                        ) and prefix_cost + piece_cost < child_cost:
                            child_cost = prefix_cost + piece_cost
                stack.append((child, child_cost, child_matches))

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the pre-token count and token count of each text."""
        cached_counts = self._terminal_counts
        if len(cached_counts) > PRETOKEN_CACHE_SIZE:
            cached_counts.clear()
        pretokens, indices, offsets = dictionary_encode_chunks(
            texts, lambda data: self._separates.take(encode_byte_pairs(data))
        )
        self._count_terminals(
            self._trie(
                (pretoken, pretoken)
                for pretoken in pretokens
                if pretoken not in cached_counts
            )
        )
        token_counts = np.fromiter(
            map(cached_counts.get, pretokens), np.int64, len(pretokens)
        )
        return np.diff(offsets), row_sums(token_counts[indices], offsets)


def count_tokens(documents: DataFrame, vocabulary: Mapping[str, float]) -> DataFrame:
    """Return each row's ``doc_id``, ``n_pretokens`` and ``n_tokens``, without a shuffle.

    ``vocabulary`` maps pieces to log probabilities. As in SentencePiece, a space is prepended to
    the text, and out-of-vocabulary characters count as one token per byte.

    Each row is counted independently and without truncation, including duplicates and rows with a
    null id. Null and empty texts have no tokens. Ties between segmentations go to the one with the
    fewest tokens. Other columns are ignored, and empty input produces empty output.
    """
    piece_scores = dict(vocabulary)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TrieCounter(piece_scores)
        for batch in split_batches(batches):
            pretoken_counts, token_counts = counter.count(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_pretokens": pretoken_counts,
                    "n_tokens": token_counts,
                }
            )

    leading_space = when(col("text") != "", " ").otherwise("")
    return (
        select_id_and_text(documents)
        .withColumn(
            "text", concat(leading_space, replace("text", lit(SPACE_MARK), lit(" ")))
        )
        .mapInArrow(count_batches, "doc_id long, n_pretokens long, n_tokens long")
    )
