"""Tests that estimates and samples stay within their stated error bounds."""

from collections import defaultdict
from decimal import Decimal
from math import sqrt
from statistics import fmean

import pytest
from pyspark.sql.functions import col, format_string

from tests.support.files import to_local_path
from tests.support.frames import to_row_multiset, make_operation, run_sql, table
from tillwatch.analytics import findings, stop_list
from tillwatch.analytics.estimates import estimate_amount_quantiles, find_hot_keys
from tillwatch.queries import estimates, fraud_sql, investigation, report_steps_sql


@pytest.fixture(scope="module")
def folder(data_folder):
    return str(data_folder / "sf0.01")


def test_active_card_estimates_are_within_five_percent(spark, folder):
    activity_sql = f"""WITH {fraud_sql.LOCATED_OPERATIONS}
        SELECT terminal_city, trans_date::DATE, card_num FROM located
        WHERE card_num IS NOT NULL AND terminal_city IS NOT NULL"""
    active_cards = defaultdict(set)
    for city, day, card in to_row_multiset(run_sql(activity_sql, folder)):
        active_cards[city, day.toordinal()].add(card)
    estimated_rows = list(
        to_row_multiset(estimates.approx_active_cards(spark, folder)).elements()
    )
    assert sorted(
        (city, day.toordinal()) for city, day, *_ in estimated_rows
    ) == sorted(active_cards)
    for city, day, *approx_counts in estimated_rows:
        for approx_count, window_days in zip(approx_counts, (1, 7)):
            exact_count = len(
                set().union(
                    *[
                        active_cards[city, day.toordinal() - lag]
                        for lag in range(window_days)
                    ]
                )
            )
            assert abs(approx_count - exact_count) <= max(0.05 * exact_count, 2)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    sorted_amounts_sql = """SELECT oper_type, oper_result, list(amt ORDER BY amt) FROM card_transactions
        WHERE amt IS NOT NULL GROUP BY ALL"""
    amounts_by_group = {
        row[:2]: row[2] for row in to_row_multiset(run_sql(sorted_amounts_sql, folder))
    }
    rows = list(
        to_row_multiset(estimates.approx_amount_quantiles(spark, folder)).elements()
    )
    assert len(rows) == len(amounts_by_group)
    for oper_type, oper_result, count, min_amount, *quantiles, max_amount in rows:
        amounts = amounts_by_group[oper_type, oper_result]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.002 * count + 1
            )


def test_quantiles_preserve_amounts_beyond_double_precision(spark):
    amounts = {
        None: "9999999999999999.99",
        "a": "-1234567890123456.78",
        "b": "9999999999999.99",
    }
    rows = [
        make_operation("1", None, result, amount) for result, amount in amounts.items()
    ]
    medians_df = estimate_amount_quantiles(
        table(spark, "card_transactions", rows)
    ).select("oper_result", "p50")
    assert dict(medians_df.collect()) == {
        result: Decimal(text) for result, text in amounts.items()
    }


def test_hot_keys_are_exactly_those_above_frequency_threshold(spark, folder):
    exact_sql = """SELECT * EXCLUDE (total) FROM (
            SELECT key_type, key_value, count(*) AS n, sum(n) OVER (PARTITION BY key_type) AS total
            FROM card_transactions UNPIVOT (key_value FOR key_type IN (card_num AS card, terminal))
            GROUP BY key_type, key_value)
        WHERE n > 0.002 * total"""
    assert to_row_multiset(
        estimates.approx_busy_keys(spark, folder)
    ) == to_row_multiset(run_sql(exact_sql, folder))


def test_hot_key_is_detected_in_mostly_null_column(spark):
    key_expr = "CASE WHEN id % 4000 = 0 THEN 'busy' WHEN id % 10 = 0 THEN string(id) END AS key"
    hot_keys_df = find_hot_keys(
        spark.range(200_000).selectExpr(key_expr), {"card": "key"}
    )
    assert to_row_multiset(hot_keys_df) == {("card", "busy", 50): 1}


def test_prescreen_has_no_false_negatives_and_few_false_positives(spark, folder):
    clients_sql = """SELECT DISTINCT client_id, replace(passport_num, ' ', '') AS cleaned,
            cleaned IN (SELECT replace(passport, ' ', '') FROM blacklist_snapshots)
        FROM bank_clients WHERE client_id IS NOT NULL AND cleaned <> ''"""
    blacklist_status = {
        row[:2]: row[2] for row in to_row_multiset(run_sql(clients_sql, folder))
    }
    candidates = to_row_multiset(estimates.blacklist_prescreen(spark, folder))
    blacklisted = {
        client for client, is_blacklisted in blacklist_status.items() if is_blacklisted
    }
    assert set(candidates.values()) == {1}
    assert blacklisted <= set(candidates) <= set(blacklist_status)
    assert len(candidates) - len(blacklisted) <= 3


def test_large_stop_list_is_compact_with_low_false_positive_rate(spark, warehouse):
    count = 50_000
    passports_df = spark.range(2 * count).select(
        "id", format_string("%010d", "id").alias("number")
    )
    stop_list.store_stop_list(
        warehouse, passports_df.filter(col("id") < count).select("number")
    )
    file_sizes = [
        path.stat().st_size
        for path in to_local_path(warehouse.path).rglob("*")
        if path.is_file()
    ]
    assert sum(file_sizes) <= 4 * count + 4096
    candidates_df = stop_list.filter_stop_list_candidates(
        warehouse.state(), passports_df, "number"
    )
    assert candidates_df.filter(col("id") < count).count() == count
    assert candidates_df.filter(col("id") >= count).count() <= 0.001 * count


def test_stratified_sample_has_exact_sizes_is_unbiased_and_ignores_row_order(
    spark, folder
):
    report = run_sql(report_steps_sql.FINDINGS, folder)
    strata = defaultdict(list)
    for *finding, event_type, day in to_row_multiset(report):
        strata[day, event_type].append(tuple(finding))
    sample = to_row_multiset(investigation.review_sample(spark, folder))
    report_df = spark.createDataFrame(report).withColumn(
        "event_dt", col("event_dt").cast("timestamp_ntz")
    )
    assert (
        to_row_multiset(findings.stratified_sample(report_df.repartition(3))) == sample
    )

    sampled_rows = defaultdict(set)
    for day, event_type, *finding, size, weight in sample.elements():
        assert (size, weight) == (
            len(strata[day, event_type]),
            pytest.approx(size / min(size, 10)),
        )
        sampled_rows[day, event_type].add(tuple(finding))
    assert sample.total() == sum(map(len, sampled_rows.values()))
    for stratum, rows in strata.items():
        assert (
            len(sampled_rows[stratum] & set(rows))
            == len(sampled_rows[stratum])
            == min(len(rows), 10)
        )

    def passport_sort_key(row):
        return row[1] is None, row[1] or ""

    for sort_key in (
        lambda row: (row[0], passport_sort_key(row)),
        lambda row: (passport_sort_key(row), row[0]),
    ):
        relative_ranks = [
            (rank + 0.5) / len(rows)
            for stratum, rows in strata.items()
            for rank, row in enumerate(sorted(rows, key=sort_key))
            if len(rows) > 10 and row in sampled_rows[stratum]
        ]
        assert abs(fmean(relative_ranks) - 0.5) <= 1.2 / sqrt(len(relative_ranks))
