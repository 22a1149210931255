"""Test that windows over split groups match a plain Python reference and mitigate skew."""

from collections import Counter
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support.frames import to_row_multiset
from tillwatch.frames import create_literal_df
from tillwatch.operators.joins import join_as_of, join_null_safe
from tillwatch.operators.ordered import OrderedGroups
from tillwatch.session import ROWS_PER_TASK

SCHEMA = "key string, place int, tag string, value int"


def nulls_last(row):
    return [(value is None, value) for value in row]


@pytest.fixture(scope="module")
def records():
    rng = Random(5)
    unique_keys = {
        (
            rng.choice(["hot"] * 6 + [None] * 3 + [f"cold{rng.randrange(9)}"]),
            rng.choice([None, 7, 7, rng.randrange(60)]),
            rng.choice([None, "", "я", "z", "😀", "\uffff", str(rng.randrange(30))]),
        )
        for _ in range(700)
    }
    sorted_keys = sorted(unique_keys, key=nulls_last)
    return [(*row, rng.choice([None, rng.randrange(-5, 99)])) for row in sorted_keys]


def group_by_key(records):
    return [list(group) for _, group in groupby(records, lambda row: row[0])]


@pytest.fixture(params=["whole", "cut", "cut with sparse pieces"])
def case(request, spark, tight_spark, records):
    session = spark if request.param == "whole" else tight_spark
    full_df = create_literal_df(session, records, SCHEMA)
    groups = OrderedGroups.measure(full_df, ["key"], ["place", "tag"])
    assert groups.is_split == (request.param != "whole")
    input_records = records[::7] if "sparse" in request.param else records
    return groups, create_literal_df(session, input_records, SCHEMA), input_records


def test_shift(case):
    groups, df, records = case
    offsets = (-3, -1, 2)
    expected = [
        (
            *row,
            *[
                group[i + offset][3] if 0 <= i + offset < len(group) else None
                for offset in offsets
            ],
        )
        for group in group_by_key(records)
        for i, row in enumerate(group)
    ]
    shifted_df = groups.shift(
        df, **{f"by{abs(offset)}": ("value", offset) for offset in offsets}
    )
    assert to_row_multiset(shifted_df) == Counter(expected)


def test_accumulate(case):
    groups, df, records = case
    expected = [
        (
            *row,
            total,
            max((r[3] for r in group[: i + 1] if r[3] is not None), default=None),
        )
        for group in group_by_key(records)
        for i, (row, total) in enumerate(
            zip(group, accumulate(r[3] or 0 for r in group))
        )
    ]
    value_col = col("value")
    assert to_row_multiset(
        groups.accumulate(df, {"total": value_col}, {"peak": value_col})
    ) == Counter(expected)


@pytest.mark.parametrize("time", ["id", "0", "if(id % 50 = 0, id, 0)"])
def test_skewed_key_is_split_within_rows_per_task_limit(spark, time):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "5000")
    df = session.range(150_000).selectExpr(
        "if(id % 3 = 0, -1, id) key", f"{time} time", "id"
    )
    groups = OrderedGroups.measure(df, ["key"], ["time", "id"])
    split_sizes_df = groups.with_piece(df).groupBy("key", "_piece").count()
    assert split_sizes_df.agg(F.max("count")).first()[0] <= 5000
    assert df.filter(groups.is_large).count() == 50_000


def test_duplicates_in_large_groups_are_aggregated_before_windowing(tight_spark):
    df = create_literal_df(
        tight_spark, [("hot", 1, "", 1)] * 99 + [("cold", 1, "", 1)] * 2, SCHEMA
    )
    groups = OrderedGroups.measure(df, ["key"], ["place"])
    aggregated_df = groups.shift_folding_copies(df, before=("value", -1))
    assert to_row_multiset(aggregated_df.select("key", "copies")) == {
        ("hot", 99): 1,
        ("cold", 1): 2,
    }


def test_lag_is_correct_for_each_duplicate_row(case):
    groups, df, records = case
    duplicated_records = [
        row for i, row in enumerate(records) for _ in range((1, 2, 1, 3, 30)[i % 5])
    ]
    expected = [
        (*row, *[group[i - offset][3] if i >= offset else None for offset in (1, 3)])
        for group in group_by_key(duplicated_records)
        for i, row in enumerate(group)
    ]
    df = create_literal_df(df.sparkSession, duplicated_records, SCHEMA)
    lagged_df = groups.lag_every_copy(df, one=("value", -1), three=("value", -3))
    assert to_row_multiset(lagged_df) == Counter(expected)


def test_join_as_of(tight_spark, records):
    versions = [
        (key, n, n % 3 or None) for key in ("hot", None) for n in range(5, 50, 2)
    ]

    def get_version_as_of(key, as_of):
        is_joinable = key is not None and as_of is not None
        candidates = [
            v
            for k, valid_from, v in versions
            if is_joinable and k == key and valid_from <= as_of
        ]
        return candidates[-1] if candidates else None

    joined_df = join_as_of(
        create_literal_df(tight_spark, records, SCHEMA),
        create_literal_df(tight_spark, versions, "key string, since int, version int"),
        "key",
        at="place",
        since="since",
    )
    assert to_row_multiset(joined_df) == Counter(
        (*row, get_version_as_of(*row[:2])) for row in records
    )


def test_null_safe_full_join_matches_null_keys(spark):
    left_df = create_literal_df(spark, [(None, 1), ("a", 2)], "key string, x int")
    right_df = create_literal_df(spark, [(None, 3), ("b", 4)], "key string, y int")
    expected = [(None, 1, 3), ("a", 2, None), ("b", None, 4)]
    assert to_row_multiset(
        join_null_safe(left_df, right_df, ["key"], "full")
    ) == Counter(expected)
