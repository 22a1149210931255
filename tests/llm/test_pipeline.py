"""Test the pipeline on synthetic low-quality text, duplicates, contamination and a secret."""

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    mutate_text,
    generate_text,
)
from tillwatch.llm.tokenizing import get_tokenizer_path
from tillwatch.storage.scratch import materialize

BENCHMARK_TEXT = generate_text("item", 25)
CLEAN_DOCS = {n: generate_text(n, 80 + 9 * n) for n in range(120)}
LOW_QUALITY_DOCS = {
    200 + n: "!! ".join(generate_text(n, 60).upper().split()) for n in range(60)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[50], 301: mutate_text(CLEAN_DOCS[60], 2, 1)}
CONTAMINATED_DOCS = {
    310: f"{generate_text('before', 70)} {BENCHMARK_TEXT} {generate_text('after', 70)}"
}
DOCS_WITH_SECRETS = {320: f"{generate_text('secret', 200)} password=madeupforthetest1"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | DOCS_WITH_SECRETS
        ).items(),
        *EDGE_CASE_ROWS,
    ]
    labels = [(n, int(n in CLEAN_DOCS)) for n in CLEAN_DOCS | LOW_QUALITY_DOCS if n % 3]
    tables = {
        "documents": make_documents_df(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_TEXT)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def collect_generated_docs(df):
    return {row.doc_id: row for row in df.filter("doc_id < 9000").collect()}


def test_each_stage_removes_expected_docs_and_handles_edge_cases(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    for (name, stage), removed_docs in zip(
        corpus_pipeline.STAGES,
        [LOW_QUALITY_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, {}],
    ):
        result_df = materialize(stage(spark, docs_df, folder), name)
        assert result_df.dtypes == docs_df.dtypes
        assert (
            collect_generated_docs(result_df).keys()
            == collect_generated_docs(docs_df).keys() - removed_docs.keys()
        )
    (redacted_row,) = result_df.exceptAll(docs_df).collect()
    assert redacted_row.text == f"{generate_text('secret', 200)} [REDACTED]"
    assert redacted_row.n_chars == len(redacted_row.text)
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    assert packed_df.filter("piece = 0").count() == docs_df.count()


def test_packed_ids_decode_to_clean_and_redacted_texts(spark, folder):
    pieces = (
        corpus_pipeline.run(spark, folder)
        .filter("doc_id < 9000")
        .orderBy("piece")
        .collect()
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    ids_by_doc = {}
    for piece in pieces:
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == CLEAN_DOCS | {320: f"{generate_text('secret', 200)} [REDACTED]"}


def test_stages_require_only_doc_id_and_text_columns(spark, folder):
    docs_df = spark.createDataFrame(
        [*DOCS_WITH_SECRETS.items()], "doc_id long, text string"
    ).coalesce(1)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == ["doc_id", "text"]
        docs_df = materialize(stage(spark, docs_df, folder), name)
    assert docs_df.count() == 1


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(
        stage(spark, empty_df, folder).isEmpty() for _, stage in corpus_pipeline.STAGES
    )
