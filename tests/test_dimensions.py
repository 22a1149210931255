"""Tests for loading and refreshing the card, account and client dimensions across runs."""

import pytest

from tests.support.crowded_bank import generate_bank_tables
from tests.support.frames import make_timestamp, table, write_tables
from tillwatch.plans.master_buckets import estimate_bucket_count
from tillwatch.sources.tables import Tables
from tillwatch.storage.catalog import DIMENSION_HISTORIES, DIMENSIONS, MASTER_EVENTS

CLIENTS = DIMENSIONS["bank_clients"]
CLIENT_HISTORY = DIMENSION_HISTORIES["bank_clients"]
BUCKETED_TABLES = [*DIMENSIONS.values(), *DIMENSION_HISTORIES.values(), MASTER_EVENTS]


@pytest.fixture
def tables(spark, tmp_path):
    return Tables(spark, write_tables(tmp_path, generate_bank_tables(seed=2)))


@pytest.fixture
def sources(tables):
    return {name: tables[name] for name in DIMENSIONS}


def folders(warehouse):
    state = warehouse.state()
    return {
        folder
        for bucketed_table in BUCKETED_TABLES
        for folder in state.folders(bucketed_table)
    }


def parse_table_partitions(paths):
    return sorted(
        {(path.split("/")[-3], int(path.rpartition("=")[2])) for path in paths}
    )


def test_bucket_count_scales_with_table_size_up_to_maximum(tight_spark):
    row_counts = [0, 12 * 16, 12 * 16 + 1, 10**6]
    assert [estimate_bucket_count([tight_spark.range(n)]) for n in row_counts] == [
        16,
        16,
        32,
        4096,
    ]
