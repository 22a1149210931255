"""Test that token files round-trip all IDs and that ORC metadata enables data skipping."""

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    generate_text,
)
from tillwatch.llm.token_files import read_token_files, write_token_files
from tillwatch.llm.tokenizing import get_tokenizer_path

TOKENIZER = get_tokenizer_path("byte_bpe_50k.json")


def test_token_ids_round_trip_in_doc_id_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (n * 37 % 101 - 20, generate_text(n, n)) for n in range(101)
    ] + EDGE_CASE_ROWS
    write_token_files(
        make_documents_df(session, rows), str(tmp_path), TOKENIZER, end_id=2
    )
    stored = read_token_files(session, str(tmp_path)).orderBy("start").collect()

    encode = Tokenizer.from_file(TOKENIZER).encode
    expected = [
        (n, [*encode(text or "", add_special_tokens=False).ids, 2]) for n, text in rows
    ]
    assert sorted_rows((row.doc_id, row.ids) for row in stored) == sorted_rows(expected)
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in stored] == [
        0,
        *(row.start + len(row.ids) for row in stored[:-1]),
    ]
    assert all(row.n_tokens == len(row.ids) for row in stored)
    assert len(list(tmp_path.glob("tokens/*.orc"))) > 1


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_indexes_and_bloom_filters_skip_rows_and_stripes_are_read_in_parallel(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    even_ids_df = session.range(20_000).selectExpr(
        "2 * id AS doc_id", "md5(string(id)) AS text"
    )
    write_token_files(
        even_ids_df, str(tmp_path), TOKENIZER, end_id=2, stripe_bytes=1 << 16
    )
    stored_df = read_token_files(session, str(tmp_path))

    (orc_path,) = tmp_path.glob("tokens/*.orc")
    assert orc.ORCFile(orc_path).nstripes > 3
    assert stored_df.selectExpr("spark_partition_id()").distinct().count() > 3
    assert 0 < count_scanned_rows(stored_df.filter("doc_id = 12346")) <= 1000
    assert count_scanned_rows(stored_df.filter("doc_id = 12345")) == 0


def test_empty_corpus_is_readable_and_overwrite_is_rejected(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), TOKENIZER, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException):
        write_token_files(
            make_documents_df(spark, []), str(tmp_path), TOKENIZER, end_id=2
        )
