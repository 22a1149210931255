"""Identify languages with multinomial naive Bayes over hashed character n-grams.

Training aggregates n-gram counts over all labelled texts. The model is a languages-by-buckets
matrix of log probabilities, which executors multiply by each batch's sparse count matrix.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tillwatch.llm.batches import split_batches, slice_texts_by_size
from tillwatch.llm.columns import sanitized_text

UNDETERMINED = "und"
# Size limit for the collected and broadcast matrix: 128 MiB, or 512 languages by default.
MAX_MODEL_CELLS = 1 << 25
CHARACTERS_PER_STEP = 1 << 17
# A task flushes its partial counts at this many cells, regardless of the number of labels.
CELLS_PER_TASK = 1 << 23

_SPACE = ord(" ")
_BOUNDARY, _MARK, _LETTER = range(3)
# 2 ** 32 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _build_character_class_runs() -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode the class of every code point: letter, combining mark or boundary."""
    class_by_category = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.fromiter(
        (class_by_category.get(name[0], _BOUNDARY) for name in categories), np.int8
    )
    starts = np.flatnonzero(np.diff(classes, prepend=-1))
    return classes[starts], np.diff(starts, append=len(classes))


@dataclass(frozen=True)
class CharacterNgrams:
    """Character n-grams of length 1 to ``longest``, hashed into ``2 ** bucket_bits`` buckets.

    Texts are lowercased, and the characters between words are collapsed into a single space.
    """

    longest: int = 4
    bucket_bits: int = 16
    kinds: tuple = field(
        default_factory=_build_character_class_runs, repr=False, compare=False
    )

    @property
    def buckets(self) -> int:
        """The number of hash buckets."""
        return 1 << self.bucket_bits

    def normalise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return normalised code points, their row indices, and a mask of rows with a letter."""
        padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, padded), np.int64)
        classes = np.repeat(*self.kinds)[code_points]
        starts = np.cumsum(lengths) - lengths
        in_word = classes != _BOUNDARY
        keep_mask = in_word | np.roll(in_word, 1)
        keep_mask[starts] = True
        row_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)
        has_letter = np.maximum.reduceat(classes, starts) == _LETTER
        return (
            np.where(in_word, code_points, _SPACE)[keep_mask],
            row_ids[keep_mask],
            has_letter,
        )

    def count(
        self, code_points: np.ndarray, row_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield partial sparse counts as sorted (rows, buckets, counts) for the caller to sum."""
        for start in range(0, len(code_points), CHARACTERS_PER_STEP):
            window = slice(start, start + CHARACTERS_PER_STEP + self.longest - 1)
            chunk = code_points[window]
            local_rows = row_ids[window] - row_ids[start]
            cell_dtype = np.min_scalar_type(
                (int(local_rows[-1]) + 1) << self.bucket_bits
            )
            hashes = np.ones(min(len(chunk), CHARACTERS_PER_STEP), np.uint32)
            cells = []
            for offset in range(min(self.longest, len(chunk))):
                size = min(len(hashes), len(chunk) - offset)
                hashes = hashes[:size]
                hashes = (
                    (hashes ^ (hashes >> 15)) + chunk[offset : offset + size]
                ) * _HASH_MULTIPLIER
                cell_ids = local_rows[:size].astype(cell_dtype) << self.bucket_bits
                cell_ids |= hashes >> (32 - self.bucket_bits)
                cells.append(
                    cell_ids[local_rows[:size] == local_rows[offset : offset + size]]
                )
            keys, counts = np.unique_counts(np.concatenate(cells))
            keys = keys.astype(np.int64)
            yield (keys >> self.bucket_bits) + row_ids[start], keys & (
                self.buckets - 1
            ), counts


@dataclass(frozen=True)
class LanguageClassifier:
    """A log prior and a row of bucket log probabilities for each of the sorted ``languages``."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    grams: CharacterNgrams

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        code_points, row_ids, has_letter = self.grams.normalise(texts)
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        log_joint = np.tile(self.log_priors[:, None], len(texts))
        for rows, buckets, counts in self.grams.count(code_points, row_ids):
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            for scores, weights in zip(log_joint, self.log_probabilities, strict=True):
                scores[rows[starts]] += np.add.reduceat(
                    weights[buckets] * counts, starts
                )
        labels = np.array(self.languages, object)[log_joint.argmax(axis=0)]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        return np.where(has_letter, labels, UNDETERMINED), posterior * has_letter


def _count_by_language(
    batches: Iterator[pa.RecordBatch], grams: CharacterNgrams
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket. An extra last bucket counts the texts."""
    totals: dict[str, np.ndarray] = {}

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while totals:
            language, counts = totals.popitem()
            nonzero = np.flatnonzero(counts)
            columns = pa.repeat(language, len(nonzero)), nonzero, counts[nonzero]
            yield pa.record_batch(list(columns), ["lang", "bucket", "n"])

    for batch in split_batches(batches):
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            bucket_totals = totals.setdefault(
                language, np.zeros(grams.buckets + 1, np.int64)
            )
            code_points, row_ids, has_letter = grams.normalise(texts)
            bucket_totals[-1] += has_letter.sum()
            for rows, buckets, counts in grams.count(code_points, row_ids):
                np.add.at(bucket_totals, buckets, counts * has_letter[rows])
            if len(totals) * grams.buckets >= CELLS_PER_TASK:
                yield from flush_counts()
    yield from flush_counts()


def train_language_classifier(
    documents: DataFrame, grams: CharacterNgrams | None = None, smoothing: float = 0.1
) -> LanguageClassifier:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    ``smoothing`` is added to every n-gram count. Rows are not deduplicated, and other columns are
    ignored. If no rows qualify, the model has no languages. Raises ``ValueError`` if the model
    would exceed ``MAX_MODEL_CELLS``; use fewer buckets to fit more languages.
    """
    grams = grams or CharacterNgrams()
    labelled = documents.filter(col("lang").isNotNull()).select(
        sanitized_text(col("lang").cast("string")).alias("lang"),
        sanitized_text().alias("text"),
    )
    if (
        n_labels := labelled.select("lang").distinct().count()
    ) * grams.buckets > MAX_MODEL_CELLS:
        raise ValueError(
            f"{n_labels} languages of {grams.buckets} buckets are too many to broadcast"
        )
    totals = (
        labelled.mapInArrow(
            partial(_count_by_language, grams=grams), "lang string, bucket long, n long"
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((len(languages), grams.buckets + 1))
    indices = (
        pc.index_in(totals["lang"], languages).to_numpy(),
        totals["bucket"].to_numpy(),
    )
    counts[indices] = totals["n"].to_numpy()
    text_counts = counts[:, -1]
    smoothed = counts[:, :-1] + smoothing
    log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    log_priors = np.log(text_counts / text_counts.sum())
    return LanguageClassifier(
        tuple(languages.to_pylist()), log_priors, log_probs, grams
    )


def identify_languages(documents: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability, ``score``, based only on the full ``text``.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model
    has no languages. Ties are broken alphabetically. All rows, including duplicates, and all other
    columns are preserved. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    broadcast_log_probs = documents.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    model_metadata = replace(model, log_probabilities=np.empty(0))

    @arrow_udf("struct<lang: string, score: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        classifier = replace(
            model_metadata, log_probabilities=broadcast_log_probs.value
        )
        results = [
            classifier.predict(texts[rows]) for rows in slice_texts_by_size(texts)
        ]
        labels, scores = map(np.concatenate, zip(*results, strict=True))
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )

    prediction = predict_language(sanitized_text())
    return documents.withColumns(
        {"lang_pred": prediction.lang, "score": prediction.score}
    )
