"""Test the Naive Bayes classifier against a non-vectorized reference on synthetic languages."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import expr

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, get_executed_plan
from tillwatch.llm import language_id, queries
from tillwatch.llm.language_id import (
    CharacterNgrams,
    identify_languages,
    train_language_classifier,
)

SYLLABLES = {"aa": "ta ko mi ra", "bb": "ta sch ün ra", "cc": "да ко ми नि"}
NGRAMS = CharacterNgrams(longest=3, bucket_bits=10)


def generate_sentence(language, seed):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language].split(), k=2))
        for _ in range(1 + seed % 5)
    )
    return ", ".join(words).title()


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string").coalesce(3)


def plain_buckets(text):
    normalized = regex.sub(
        r"[^\p{L}\p{M}]+", " ", f" {''.join(c.lower()[0] for c in text)} "
    )
    ngram_counts = Counter(
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )
    bucket_counts = Counter()
    for ngram, count in ngram_counts.items():
        hash_value = 1
        for character in ngram:
            hash_value = (
                ((hash_value ^ hash_value >> 15) + ord(character)) * 0x9E3779B1 % 2**32
            )
        bucket_counts[hash_value >> 22] += count
    return bucket_counts


def train_reference_classifier(examples):
    counts_by_lang = defaultdict(Counter)
    doc_counts = Counter()
    for text, language in examples:
        if language and any(map(str.isalpha, text or "")):
            counts_by_lang[language] += plain_buckets(text)
            doc_counts[language] += 1

    def predict(text):
        if not any(map(str.isalpha, text or "")):
            return "und", 0
        features, log_joint = plain_buckets(text), {}
        for lang, counts in sorted(counts_by_lang.items()):
            total = counts.total() + 0.1 * 1024
            terms = (
                n * math.log((counts[bucket] + 0.1) / total)
                for bucket, n in features.items()
            )
            log_joint[lang] = math.log(doc_counts[lang]) + sum(terms)
        best = max(log_joint, key=log_joint.get)
        return best, 1 / sum(
            math.exp(value - log_joint[best]) for value in log_joint.values()
        )

    return predict


def test_predictions_match_reference_including_edge_cases(spark):
    examples = [
        (generate_sentence(lang, n), lang)
        for k, lang in enumerate(SYLLABLES)
        for n in range(9 + k)
    ]
    examples += [
        *examples[:3],
        (None, "aa"),
        ("", "dd"),
        ("12 !", "bb"),
        ("unlabelled", None),
    ]
    texts = [generate_sentence(lang, n) for lang in SYLLABLES for n in range(100, 130)]
    rows = [*enumerate([*texts, "tara", "1234 ́ ²½ 😀"]), *EDGE_CASE_ROWS]
    docs_df = make_documents_df(spark, rows)
    predictions_df = identify_languages(
        docs_df, train_language_classifier(make_labelled_df(spark, examples), NGRAMS)
    )
    assert predictions_df.columns == [*docs_df.columns, "lang_pred"]
    assert get_executed_plan(predictions_df).count("likeliest_language") == 1
    predict = train_reference_classifier(examples)
    actual = predictions_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        language, score = predict(row.text)
        assert (row.lang_pred, row.score) == (language, pytest.approx(score, abs=1e-4))
    assert any(0.4 < row.score < 0.99 for row in actual)


def test_chunking_preserves_ngram_counts(monkeypatch):
    monkeypatch.setattr(language_id, "CHARACTERS_PER_STEP", 5)
    texts = ["", "a", generate_sentence("bb", 4), "?", generate_sentence("cc", 9)]
    actual = defaultdict(Counter)
    for chunk in NGRAMS.count(*NGRAMS.normalise(pa.array(texts))[:2]):
        for row, bucket, count in zip(*chunk):
            actual[row][bucket] += count
    assert actual == dict(enumerate(map(plain_buckets, texts)))


def test_breaks_ties_alphabetically_and_scores_full_text(spark):
    examples = [("tako", "b"), ("tako", "a"), ("дако", "c")]
    model = train_language_classifier(make_labelled_df(spark, examples), NGRAMS)
    rows = [(1, "tako"), (2, "tako " * 100_000 + "дако " * 150_000)]
    tied, mixed = (
        identify_languages(make_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (tied.lang_pred, tied.score, mixed.lang_pred) == (
        "a",
        pytest.approx(0.5),
        "c",
    )


def test_handles_empty_training_set_and_empty_input(spark):
    model = train_language_classifier(make_labelled_df(spark, []), NGRAMS)
    row = identify_languages(make_documents_df(spark, [(1, "words")]), model).first()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too many"):
        train_language_classifier(
            make_labelled_df(spark, [("a", f"{n}") for n in range(513)])
        )


def test_accuracy_on_held_out_sample_documents(spark, data_folder):
    sf_dir = str(data_folder / "sf0.01")
    labels_df = queries.read_table(spark, sf_dir, "documents").select("doc_id", "lang")
    predictions_df = queries.document_languages(spark, sf_dir)
    assert predictions_df.columns == ["doc_id", "held_out", "lang_pred", "score"]
    rows = (
        predictions_df.join(labels_df, "doc_id")
        .withColumn("right", expr("lang = lang_pred"))
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [row.right for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)
