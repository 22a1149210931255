"""Tests for parsing, identity and time functions. All passports, phones and names are synthetic."""

import csv
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import plain_loader
from tests.support.frames import day, table, values
from tillwatch.frames import create_literal_df
from tillwatch.functions import identity, parsing, time

batch_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def batch_strategy(element_strategy):
    return st.lists(element_strategy, min_size=30, max_size=60)


def evaluate(spark, function, inputs, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return df.select(function(col("value"))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            parsing.parse_amount,
            {
                "12,50": Decimal("12.50"),
                " 12.50 ": Decimal("12.50"),
                "0,125": Decimal("0.13"),
                "-0,125": Decimal("-0.13"),
                "0" * 50 + "7": Decimal(7),
                "0." + "0" * 60 + "9": Decimal(0),
                "9999999999999999,994": Decimal("9999999999999999.99"),
                **dict.fromkeys(
                    ["9999999999999999,995", "9" * 45, "1 012,50", "NaN", "1e3"]
                ),
                **dict.fromkeys(["12,", ",5", "\t1", "1\n", "١٢", "", None]),
            },
        ),
        (
            parsing.parse_time,
            {
                "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
                "0001-01-01 00:00:00": datetime.min,
                **dict.fromkeys(["2023-02-29 00:00:00", "2024-01-01 24:00:00"]),
                **dict.fromkeys(
                    ["2024-01-01 23:59:60", "0000-01-01 00:00:00", "2024-01-01"]
                ),
                **dict.fromkeys(["2024-01-01T00:00:00", "2024-01-01 00:00:00\n", None]),
            },
        ),
        (
            parsing.parse_day_first_date,
            {
                "1.2.2024": day("02-01"),
                "31.01.2024": day("01-31"),
                **dict.fromkeys(
                    ["31.02.2024", "7.2.24", "2024-02-05", "001.2.2024", " 1.2.2024"]
                ),
            },
        ),
        (
            parsing.parse_file_name,
            {
                "terminals01022024.xlsx": {
                    "category_type": "terminals",
                    "file_date": day("02-01"),
                },
                **dict.fromkeys(["terminals.xlsx", "terminals_31022024.xlsx"]),
                **dict.fromkeys(["Terminals_01022024.xlsx", "terminals_01022024.txt"]),
                **dict.fromkeys(
                    ["terminals__01022024.xlsx", "terminals_01022024.xlsx\n"]
                ),
            },
        ),
        (
            identity.passport_key,
            {" 00 01 ": "0001", "00\u00a001": "00\u00a001", "  ": None},
        ),
        (identity.phone_key, {"+0 (12) 3-4": "01234", "нет ١": None}),
    ],
)
def test_known_cases(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


@batch_settings
@given(
    batch_strategy(st.from_regex(r" ?[+-]?[0-9]{0,18}[., ]?[0-9]{0,4}", fullmatch=True))
)
def test_amounts_match_decimal_arithmetic(spark, texts):
    assert evaluate(spark, parsing.parse_amount, texts) == [
        *map(plain_loader.read_amount, texts)
    ]


@batch_settings
@given(batch_strategy(st.text(';" aя\\', min_size=1, max_size=12)))
def test_split_fields_matches_csv_module(spark, lines):
    expected = [next(csv.reader([line], delimiter=";")) for line in lines]
    assert evaluate(spark, parsing.split_fields, lines) == expected


def test_long_quoted_field_is_not_truncated(spark):
    field = 'ab"; ' * 50_000
    escaped = field.replace('"', '""')
    assert evaluate(spark, parsing.split_fields, [f'x;"{escaped}"']) == [["x", field]]


def test_only_numeric_cells_are_parsed_as_serial_dates(spark):
    def parse_cells(is_numeric):
        cells = ["45352.9", "4.5352E4", "1e300", "NaN", "1.3.2024"]
        return evaluate(
            spark, lambda cell: parsing.parse_sheet_date(cell, lit(is_numeric)), cells
        )

    assert parse_cells(True) == [day("03-01"), day("03-01"), None, None, None]
    assert parse_cells(False) == [None, None, None, None, day("03-01")]


def test_full_name_keeps_separators_for_null_parts(spark):
    clients_df = table(
        spark, "bank_clients", [{"last_name": "Ким", "first_name": "Саша"}, {}]
    )
    assert values(clients_df, identity.full_name()) == ["  ", "Ким Саша "]


def test_surrogate_keys_do_not_collide_for_similar_rows(spark):
    pairs = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("null", "ab"),
        ('a","b', None),
    ]
    df = create_literal_df(spark, pairs, "x string, y string")
    assert len(set(values(df, identity.surrogate_key("x", "y")))) == len(pairs)


def test_epoch_micros_are_exact_across_full_datetime_range(spark):
    timestamps = [datetime.min, datetime(2024, 3, 10, 2, 30, 0, 1), datetime.max]
    expected = [(value - datetime(1970, 1, 1)) // time.TICK for value in timestamps]
    assert evaluate(spark, time.micros, timestamps, "timestamp_ntz") == expected


def test_expand_days_clamps_to_supported_date_range():
    expanded_days = time.expand_days(
        [date.min, day("03-01")], before=timedelta(hours=25)
    )
    assert expanded_days == [date.min, day("02-28"), day("02-29"), day("03-01")]
