"""Tests for model quality on held-out data and for leakage from future data."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support.crowded_bank import generate_bank_tables
from tests.support.frames import (
    assert_tables_equal,
    to_row_multiset,
    day,
    make_operation,
    run_sql,
    write_tables,
)
from tillwatch.models.features import OPERATION_KEY
from tillwatch.models.segments import USAGE_FEATURES
from tillwatch.queries import estimates

SCORERS = {"fraud_score_model": 0.85, "operation_anomaly_scores": 0.75}


def build_operations_since_sql(start_date):
    return f"""SELECT DISTINCT trans_id, card_num, trans_date FROM card_transactions
        WHERE trans_id IS NOT NULL AND card_num IS NOT NULL AND trans_date >= '2024-{start_date}'"""


@pytest.fixture(scope="module")
def folder(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="module")
def earlier_folder(folder, tmp_path_factory):
    """Copy the sample data with only transactions before February 19 and training-period labels."""
    output_dir = tmp_path_factory.mktemp("earlier")
    for name in ("terminal_snapshots", "load_registry"):
        shutil.copyfile(f"{folder}/{name}.parquet", output_dir / f"{name}.parquet")
    cutoff_queries = {
        "card_transactions": "FROM card_transactions WHERE trans_date < '2024-02-19' ORDER BY amt",
        "fraud_labels": """FROM fraud_labels WHERE trans_id IN
            (SELECT trans_id FROM card_transactions WHERE trans_date < '2024-02-12')""",
    }
    for name, sql in cutoff_queries.items():
        pq.write_table(run_sql(sql, folder), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def crowded_folder(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("crowded"), generate_bank_tables(seed=3)
    )


@pytest.fixture(scope="module", params=SCORERS)
def scores(request, spark, tight_spark, folder, earlier_folder, crowded_folder):
    query = getattr(estimates, request.param)
    inputs = {
        "all": (spark, folder),
        "earlier": (spark, earlier_folder),
        "crowded": (tight_spark, crowded_folder, day("02-01")),
    }
    with ThreadPoolExecutor() as pool:
        results = pool.map(lambda args: query(*args).toArrow(), inputs.values())
    return dict(zip(inputs, results), required=SCORERS[request.param])


def test_auc_meets_threshold_on_held_out_labels(scores, folder):
    labels_pdf = pq.read_table(f"{folder}/fraud_labels.parquet").to_pandas()
    labeled_pdf = scores["all"].to_pandas().merge(labels_pdf, on="trans_id")
    fraud_scores, legit_scores = (
        labeled_pdf.score[labeled_pdf.is_fraud == label].to_numpy()
        for label in (True, False)
    )
    assert min(len(fraud_scores), len(legit_scores)) >= 50
    assert (np.sign(fraud_scores[:, None] - legit_scores).mean() + 1) / 2 >= scores[
        "required"
    ]


def test_each_held_out_operation_gets_one_finite_score(scores, folder, crowded_folder):
    for name, data_dir, start_date in (
        ("all", folder, "02-12"),
        ("crowded", crowded_folder, "02-01"),
    ):
        assert_tables_equal(
            scores[name].select(OPERATION_KEY),
            run_sql(build_operations_since_sql(start_date), data_dir),
        )
        assert np.isfinite(scores[name]["score"].to_numpy()).all()


def test_scores_do_not_depend_on_future_operations_or_labels(scores):
    joined_pdf = (
        scores["earlier"]
        .to_pandas()
        .merge(scores["all"].to_pandas(), on=list(OPERATION_KEY))
    )
    assert len(joined_pdf) == scores["earlier"].num_rows > 0
    np.testing.assert_allclose(joined_pdf.score_x, joined_pdf.score_y, atol=1e-8)


def test_segments_explain_at_least_45_percent_of_variance(spark, folder):
    cards_pdf = (
        estimates.card_segments(spark, folder)
        .toArrow()
        .to_pandas()
        .sort_values("card_num")
    )
    reference_sql = """SELECT ln(count(*)), avg(ln(1 + abs(amt))),
            count(*) FILTER (oper_type = 'WITHDRAW') / count(*),
            count(*) FILTER (oper_result = 'REJECT') / count(*)
        FROM card_transactions WHERE card_num IS NOT NULL AND amt IS NOT NULL
        GROUP BY card_num ORDER BY card_num"""
    features = cards_pdf[list(USAGE_FEATURES)]
    np.testing.assert_allclose(features, run_sql(reference_sql, folder).to_pandas())
    standardized = (features - features.mean()) / features.std(ddof=0)
    residuals = standardized - standardized.groupby(cards_pdf.segment).transform("mean")
    assert set(cards_pdf.segment) == {0, 1, 2, 3, 4}
    assert (residuals**2).sum().sum() <= 0.55 * (standardized**2).sum().sum()


def test_cards_with_identical_features_share_one_segment(spark, tmp_path):
    rows = [make_operation("1", None, card=card) for card in ("a", "b", "c", None)]
    cards_df = estimates.card_segments(
        spark, write_tables(tmp_path, {"card_transactions": rows})
    )
    assert to_row_multiset(cards_df.select("segment")) == {(0,): 3}


def test_forecast_beats_four_week_mean_without_data_leakage(
    spark, folder, earlier_folder
):
    daily_volume_sql = """SELECT branch, trans_date::DATE AS trans_day, count(DISTINCT trans_id) AS volume
        FROM card_transactions JOIN load_registry USING (load_id)
        WHERE trans_date >= '2024-01-22' GROUP BY ALL"""
    volumes_pdf = run_sql(daily_volume_sql, folder).to_pandas()
    branch_means = (
        volumes_pdf[volumes_pdf.trans_day < day("02-19")].groupby("branch").volume.sum()
        / 28
    )
    full_forecast_pdf, cutoff_forecast_pdf = (
        estimates.feed_volume_forecast(spark, data_dir).toArrow().to_pandas()
        for data_dir in (folder, earlier_folder)
    )
    week_pdf = full_forecast_pdf.merge(volumes_pdf).merge(
        cutoff_forecast_pdf, on=["branch", "trans_day"], suffixes=("", "_blind")
    )
    assert len(week_pdf) == len(full_forecast_pdf) == 7 * len(branch_means)
    assert (week_pdf.actual == week_pdf.volume).all()
    assert (week_pdf.actual_blind == 0).all()
    np.testing.assert_allclose(week_pdf.forecast, week_pdf.forecast_blind)
    baseline_error = (week_pdf.branch.map(branch_means) - week_pdf.actual).abs().sum()
    assert (week_pdf.forecast - week_pdf.actual).abs().sum() <= 0.8 * baseline_error
