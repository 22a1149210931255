"""Tests for text exports and JDBC transfers, using an embedded in-process Derby database."""

import csv
from datetime import timedelta
from uuid import uuid4

import pytest
from pyspark.sql.functions import lit, spark_partition_id
from tests.support.frames import (
    RUN_TIME,
    make_timestamp,
    to_row_multiset,
    day,
    table,
    values,
)
from tillwatch.frames import create_literal_df
from tillwatch.operators.report import build_mart_rows
from tillwatch.queries.fraud_sql import FRAUD_REPORT
from tillwatch.sources.database import STAGING_ATTEMPTS, Database
from tillwatch.storage.catalog import DIMENSIONS, FACTS, FRAUD_MART

FIRST, SECOND = day("03-10"), day("03-11")
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    'a;"b"',
    "two\r\nlines",
    "\\N",
    "#",
    "Ёж ",
    "\ufeff",
]


def findings(spark, start, count):
    rows = [
        (
            make_timestamp(start) + timedelta(seconds=n // 2, microseconds=n),
            text,
            f"{text} ",
            text,
            "type",
        )
        for n in range(count)
        for text in [EDGE_CASE_STRINGS[n % len(EDGE_CASE_STRINGS)]]
    ]
    schema = "event_dt timestamp_ntz, passport string, fio string, phone string, event_type string"
    findings_df = create_literal_df(spark, rows, schema).withColumn(
        "report_period", lit(make_timestamp(start).date())
    )
    return build_mart_rows(findings_df, RUN_TIME.date())


@pytest.fixture
def database(spark):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database(spark, f"jdbc:derby:memory:test{uuid4().hex};create=true")


def test_session_without_database_url_raises(spark):
    with pytest.raises(ValueError, match="databaseUrl"):
        Database.of_session(spark)


def test_range_partitioned_read_returns_all_rows(spark, database):
    dates = [None, *[FIRST + timedelta(offset) for offset in range(40)]]
    cards_df = table(
        spark,
        "cards",
        [{"card_num": "0 1 ", "create_dt": create_dt} for create_dt in dates],
    )
    database.create_if_absent("cards", cards_df)
    result_df = database.read("cards", split_by="create_dt")
    assert (
        result_df.select(spark_partition_id()).distinct().count()
        == database.connections
    )
    assert to_row_multiset(result_df) == to_row_multiset(cards_df)


@pytest.mark.parametrize("key_type", ["CLOB", "VARCHAR(400)"])
def test_string_key_balances_partitions_when_all_dates_are_equal(
    spark, database, key_type
):
    keys = [f"{prefix}'{n}" for prefix in "aBя\\" for n in range(20)]
    keys += [None, "", "7", "7", "7 ", "7" * 300]
    cards_df = table(
        spark, "cards", [{"card_num": key, "create_dt": FIRST} for key in keys]
    )
    database.create_if_absent("cards", cards_df)
    database._execute(
        f"CREATE TABLE keyed (card_num {key_type}, create_dt DATE)",
        f'INSERT INTO keyed SELECT CAST("card_num" AS {key_type}), "create_dt" FROM cards',
    )
    result_df = database.read("keyed", split_by="card_num")
    partition_sizes = values(result_df.groupBy(spark_partition_id()).count(), "count")
    assert len(partition_sizes) == database.connections
    assert max(partition_sizes) <= len(keys) // database.connections + 2
    assert to_row_multiset(result_df) == to_row_multiset(
        cards_df.select(result_df.columns)
    )


def test_duplicates_from_task_retries_are_never_published(spark, database, monkeypatch):
    original_write = Database._write
    duplicate_flags = iter([True] * STAGING_ATTEMPTS + [True, False])

    def write_with_duplicates(self, name, df, mode):
        original_write(
            self,
            name,
            df.union(df) if mode == "append" and next(duplicate_flags) else df,
            mode,
        )

    database.replace("numbers", spark.range(1))
    monkeypatch.setattr(Database, "_write", write_with_duplicates)
    with pytest.raises(RuntimeError, match="unchanged"):
        database.replace("numbers", spark.range(3))
    assert values(database.read("numbers", "id"), "id") == [0]
    database.replace("numbers", spark.range(3))
    assert values(database.read("numbers", "id"), "id") == [0, 1, 2]
