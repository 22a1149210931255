"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All stages
but the last preserve the input columns, regardless of their names; empty input gives empty output.
See each operator's docstring for how it handles nulls, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tillwatch.llm import queries
from tillwatch.llm.decontamination import drop_contaminated
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.llm.packing import pack_pieces
from tillwatch.llm.quality import quality_score
from tillwatch.llm.secret_scan import find_secrets
from tillwatch.storage.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by a quality model fitted on the labels in ``sf_dir``. Null text counts as empty."""
    model = queries.fit_quality_model(spark, sf_dir)
    return docs.filter(quality_score(col("text"), model) >= queries.MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, and deduplicate on id and text.

    Different texts that share an id are evaluated independently. Rows with null or empty text or
    a null id are retained.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, or an entire shorter item.

    Each row is checked on its full text, including duplicate rows and rows with a null id. Rows
    with null text are retained.
    """
    return drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` if present. Keep all rows; clean rows are unchanged."""
    spans, redacted = find_secrets(col("text"))
    updated_columns = {"text": redacted}
    if length_type := dict(docs.dtypes).get("n_chars"):
        new_length = when(size(spans) > 0, length(redacted).cast(length_type))
        updated_columns["n_chars"] = new_length.otherwise(col("n_chars"))
    return docs.withColumns(updated_columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ``ids``, ``sequence_id`` and ``offset``.

    Null or empty text yields only the end token. Duplicate rows are packed separately.
    """
    packed_df = pack_pieces(queries.split_with_checksums(docs), queries.SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
