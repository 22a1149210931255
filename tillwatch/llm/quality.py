"""Score text quality with gradient-boosted trees over language-agnostic features."""

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from tillwatch.llm.batches import (
    as_bytes,
    extend_hashes,
    slice_texts_by_size,
    hash_words,
)
from tillwatch.llm.boosting import BoostingConfig, Forest, fit_forest
from tillwatch.llm.columns import select_id_and_text, sanitized_text

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "markup": b"|<>{}[]=/\\",
    "symbols": b"#$%&*+@^_~",
    "rare_punctuation": string.punctuation.encode().translate(None, b".,;:'\"()-"),
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_MASKS = np.array(
    [[byte in members for byte in range(256)] for members in BYTE_CLASSES.values()]
)


def text_statistics(text: bytes) -> dict[str, float]:
    """Compute size, character class, word length and repetition features (all 0 for empty text)."""
    data = np.frombuffer(text, np.uint8)
    n_bytes = max(len(data), 1)
    class_ratios = _BYTE_CLASS_MASKS @ np.bincount(data, minlength=256) / n_bytes

    words = hash_words(text)
    n_words = max(len(words), 1)
    word_counts = np.unique(words, return_counts=True)[1]
    bigram_counts = np.unique(extend_hashes(words[:-1], words[1:]), return_counts=True)[
        1
    ]
    lengths = (
        np.diff(np.concatenate([[-1], np.flatnonzero(data <= 0x20), [len(data)]])) - 1
    )

    line_counts = Counter(filter(None, map(bytes.strip, text.splitlines())))
    n_lines = max(line_counts.total(), 1)
    n_punctuated_lines = sum(
        count for line, count in line_counts.items() if line[-1] in b'.!?"'
    )
    return dict(zip(BYTE_CLASSES, class_ratios.tolist(), strict=True)) | {
        "bytes": len(data),
        "words": len(words),
        "mean_word_length": lengths.sum() / n_words,
        "mean_square_word_length": lengths @ lengths / n_words,
        "longest_word": lengths.max(),
        "short_words": np.count_nonzero((lengths > 0) & (lengths <= 3)) / n_words,
        "distinct_words": len(word_counts) / n_words,
        "commonest_word": word_counts.max(initial=0) / n_words,
        "word_entropy": word_counts @ np.log2(n_words / word_counts) / n_words,
        "doubled_words": np.count_nonzero(words[:-1] == words[1:]) / n_words,
        "repeated_pairs": (bigram_counts.sum() - len(bigram_counts)) / n_words,
        "commonest_pair": bigram_counts.max(initial=0) / n_words,
        "lines": line_counts.total(),
        "words_per_line": len(words) / n_lines,
        "longest_line": max(map(len, line_counts), default=0),
        "closed_lines": n_punctuated_lines / n_lines,
        "repeated_lines": (line_counts.total() - len(line_counts)) / n_lines,
        "repeated_line_bytes": sum(
            len(line) * (count - 1) for line, count in line_counts.items()
        )
        / n_bytes,
    }


STATISTICS = tuple(text_statistics(b""))


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    encoded_texts = (
        text
        for batch_slice in slice_texts_by_size(texts)
        for text in as_bytes(texts[batch_slice])
    )
    rows = (tuple(text_statistics(text).values()) for text in encoded_texts)
    return np.fromiter(rows, (np.float64, len(STATISTICS)), len(texts))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    settings: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a model to predict ``labels.quality`` (0 or 1) from text, joining on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by id hash. This also limits the size
    of the label broadcast and of the features collected to the driver for training.

    Null labels, null ids and labels with no matching document are skipped. Multiple labels for one
    id are averaged, and duplicate documents count once per occurrence. With no training examples,
    every text scores 0.5. Other columns are ignored.
    """

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_statistics_matrix(texts)), pa.list_(pa.float64()))

    texts = select_id_and_text(documents)
    sampled_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", extract_features("text").alias("statistics"))
        .orderBy(xxhash64("doc_id", "statistics"))
        .limit(max_examples)
        .toArrow()
    )
    features = examples["statistics"].combine_chunks().flatten().to_numpy()
    return fit_forest(
        features.reshape(-1, len(STATISTICS)), examples["label"].to_numpy(), settings
    )


def quality_score(text: Column, model: Forest) -> Column:
    """Return the predicted probability that a text is high quality.

    The score depends only on the row's full text, so no shuffle is needed and identical texts get
    identical scores. Null is scored as an empty string.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(_statistics_matrix(texts)))

    return score(sanitized_text(text))
