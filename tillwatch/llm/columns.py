"""Column expressions on documents, which are rows with a ``doc_id`` and a ``text``."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    A batch is copied several times off-heap, so Spark's default size costs hundreds of megabytes
    per core. Batch size does not affect results, and a text larger than the limit is not split.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def sanitized_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_id_and_text(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, sanitised ``text`` and ``extra_columns`` to avoid name collisions."""
    return documents.select(
        col("doc_id").cast("long"), sanitized_text().alias("text"), *extra_columns
    )


def document_key() -> Column:
    """Build a non-null join key from the document id and a hash of its text."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitized_text()).alias("text_hash"),
    )


def in_fold(fold_index: int, folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``folds`` is ``fold_index``; false if null."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold_index)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses the much faster built-in ``lower``."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
