"""Queries that run each corpus operator on a folder of tables and return compact, auditable output."""

import zlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from tillwatch.llm.batches import as_bytes, to_binary_array
from tillwatch.llm.boosting import Forest
from tillwatch.llm.columns import in_fold, use_small_arrow_batches
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.embedding_duplicates import find_embedding_duplicate_groups
from tillwatch.llm.language_id import identify_languages, train_language_classifier
from tillwatch.llm.language_model import score_documents
from tillwatch.llm.near_duplicates import find_near_duplicate_groups
from tillwatch.llm.packing import tokenize_and_split, pack_pieces
from tillwatch.llm.personal_data import DETECTORS, sanitise
from tillwatch.llm.quality import quality_score, train_quality_model
from tillwatch.llm.resampling import resample
from tillwatch.llm.secret_scan import GENERIC_RULES, scan_secrets
from tillwatch.llm.token_counts import count_tokens, load_vocabulary
from tillwatch.llm.token_files import read_token_files, write_token_files
from tillwatch.llm.tokenizing import TOKEN_ID_DTYPE, get_tokenizer_path
from tillwatch.storage.scratch import new_scratch_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
PACKED_END_ID = 0
STORED_END_ID = 2
MIN_QUALITY = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``.

    Every built-in job reads its input here, so this is the only place that sets the Arrow batch size.
    """
    use_small_arrow_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fit_quality_model(spark: SparkSession, folder: str) -> Forest:
    """Train the quality model on the labelled documents, holding out 20% as a test set."""
    labels = read_table(spark, folder, "labels").filter(~_is_quality_test_row())
    return train_quality_model(read_table(spark, folder, "documents"), labels)


def split_with_checksums(documents: DataFrame) -> DataFrame:
    """Tokenize and split documents for packing, adding a CRC-32 of each piece's token ids."""
    tokenizer_path = get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    pieces = tokenize_and_split(
        documents, tokenizer_path, SEQUENCE_TOKENS, PACKED_END_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _is_quality_test_row() -> Column:
    return in_fold(0, folds=5)


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a SHA-256 digest of the ``base_kinds`` spans, plus all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return detections.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Locate secret assignments, access keys, hex keys and other credentials in each document."""
    detections = scan_secrets(read_table(spark, folder, "documents"))
    return _build_span_report(detections, [rule.kind for rule in GENERIC_RULES])


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sequence id, offset and token id checksum of every document piece."""
    pieces = split_with_checksums(read_table(spark, folder, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, or terms that disclose it."""
    detections = sanitise(read_table(spark, folder, "documents"))
    return _build_span_report(detections, [detector.kind for detector in DETECTORS])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    score = quality_score(col("text"), fit_quality_model(spark, folder))
    return (
        read_table(spark, folder, "documents")
        .select(
            "doc_id", _is_quality_test_row().alias("held_out"), score.alias("score")
        )
        .withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token files and read back each document's location and checksum."""

    @arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        binary_ids = to_binary_array(
            ids.values.to_numpy().astype(TOKEN_ID_DTYPE), ids.offsets.to_numpy()
        )
        return pa.array(map(zlib.crc32, as_bytes(binary_ids)), pa.int64())

    path = new_scratch_path(spark, "token-files")
    tokenizer_path = get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    write_token_files(
        read_table(spark, folder, "documents"), path, tokenizer_path, STORED_END_ID
    )
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", checksum("ids"))
        .drop("ids")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and duplicate group within its label (cosine >= 0.93)."""
    return find_embedding_duplicate_groups(
        read_table(spark, folder, "embeddings"), threshold=0.93
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark, by matched words and items."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a bigram model trained on 6/7 of the corpus."""
    return score_documents(
        read_table(spark, folder, "documents"), held_out=in_fold(2, folds=7)
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group (word bigram Jaccard similarity >= 0.8)."""
    documents = read_table(spark, folder, "documents")
    return find_near_duplicate_groups(documents, shingle_words=2, threshold=0.8)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens using a unigram model with a 32,000-piece vocabulary."""
    vocabulary = load_vocabulary(get_tokenizer_path(PIECE_VOCABULARY))
    return count_tokens(read_table(spark, folder, "documents"), vocabulary)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 2/3 of the corpus."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(1, folds=3)
    model = train_language_classifier(documents.filter(~held_out))
    texts = documents.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(texts, model).drop("text")


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's similarity to the benchmark, and its rank if in the 5% sample."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return resample(documents, benchmark, share=0.05, min_words=20, seed=42).drop(
        "n_words"
    )
