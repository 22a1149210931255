"""Test the corpus queries on the sample tables."""

from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import avg
from tokenizers import Tokenizer

from tests.llm import test_personal_data, test_secret_scan
from tests.llm.corpus import sorted_rows
from tillwatch.llm import queries, queries_sql
from tillwatch.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="module")
def folder(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.near_duplicates, queries_sql.NEAR_DUPLICATES, id="texts"),
        pytest.param(
            queries.embedding_duplicates, queries_sql.EMBEDDING_DUPLICATES, id="vectors"
        ),
        pytest.param(
            queries.benchmark_contamination,
            queries_sql.BENCHMARK_CONTAMINATION,
            id="leaks",
        ),
    ],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    conn = duckdb.connect()
    for name in ("documents", "embeddings", "benchmark"):
        conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    actual = query(spark, folder)
    expected = conn.sql(sql)
    assert actual.columns == expected.columns
    assert sorted_rows(actual.collect()) == sorted_rows(expected.fetchall())


def test_synthetic_embedding_duplicates_match_reference_sql(spark, folder, tmp_path):
    conn = duckdb.connect()
    conn.execute(f"""
        CREATE TABLE embeddings AS
        SELECT vec_id * 3 + step AS vec_id, label,
            list_transform(embedding, lambda x, i: x * (1 + step * (i % 2)))::FLOAT[] AS embedding
        FROM '{folder}/embeddings.parquet', range(3) AS steps(step);
        COPY embeddings TO '{tmp_path}/embeddings.parquet'""")
    expected = conn.sql(queries_sql.EMBEDDING_DUPLICATES).fetchall()
    actual = queries.embedding_duplicates(spark, str(tmp_path)).collect()
    assert sorted_rows(actual) == sorted_rows(expected)
    assert {row.n_links for row in actual} >= {1, 2}


@pytest.mark.parametrize(
    "query",
    [
        queries.secret_spans,
        queries.personal_data_spans,
        queries.language_model_scores,
        queries.token_counts,
    ],
)
def test_query_returns_one_row_per_document(spark, folder, query):
    rows = query(spark, folder).collect()
    id_rows = queries.read_table(spark, folder, "documents").select("doc_id").collect()
    assert sorted(row.doc_id for row in rows) == sorted(row.doc_id for row in id_rows)
    assert all(None not in tuple(row) for row in rows)


@pytest.mark.parametrize(
    ("query", "plain", "kinds"),
    [
        (queries.secret_spans, test_secret_scan, ("assign", "access", "hex")),
        (
            queries.personal_data_spans,
            test_personal_data,
            ("email", "ip", "card", "phone"),
        ),
    ],
    ids=["secrets", "personal data"],
)
def test_span_counts_and_digests_match_reference_regexes(
    spark, folder, texts, query, plain, kinds
):
    rows = query(spark, folder).collect()
    assert any(row.spans for row in rows)
    for row in rows:
        base_spans = [
            span for span in plain.expected_spans(texts[row.doc_id]) if span[0] in kinds
        ]
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in base_spans)
            for kind in kinds
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_packed_and_stored_id_checksums_match_tokenizer(spark, folder, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids_by_doc = {
        doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings, strict=True)
    }
    for row in queries.stored_token_ids(spark, folder).collect():
        assert row.ids_crc32 == crc32(np.array([*ids_by_doc[row.doc_id], 2], "<u4"))
    for row in queries.packed_pieces(spark, folder).collect():
        piece = [*ids_by_doc[row.doc_id], 0][row.start : row.start + row.length]
        assert row.ids_crc32 == crc32(np.array(piece, "<u4"))


@pytest.mark.parametrize(
    ("query", "folds", "withheld"),
    [(queries.quality_scores, 5, 0), (queries.language_model_scores, 7, 2)],
)
def test_held_out_fold_is_assigned_by_doc_id_checksum(
    spark, folder, query, folds, withheld
):
    rows = query(spark, folder).collect()
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % folds == withheld) for row in rows
    )


def test_packed_and_stored_token_counts_match_and_sequences_are_nearly_full(
    spark, folder
):
    packed_df = queries.packed_pieces(spark, folder)
    stored_counts = dict(
        queries.stored_token_ids(spark, folder).select("doc_id", "n_tokens").collect()
    )
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == stored_counts
    n_sequences = packed_df.select("sequence_id").distinct().count()
    assert n_sequences <= sum(stored_counts.values()) / queries.SEQUENCE_TOKENS + 2


def test_quality_predictions_agree_with_held_out_labels(spark, folder):
    labels_df = queries.read_table(spark, folder, "labels")
    held_out_df = (
        queries.quality_scores(spark, folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    acceptance_rates = dict(
        held_out_df.groupBy("quality").agg(avg("predicted")).collect()
    )
    assert acceptance_rates[1] >= 0.97
    assert acceptance_rates[0] <= 0.15
