"""Sketch-based approximate queries, and model-based scores, segments and forecasts."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.analytics import estimates, stop_list
from tillwatch.frames import create_literal_df
from tillwatch.functions.identity import passport_key
from tillwatch.functions.time import to_day
from tillwatch.models import anomaly, forecast, fraud_score, segments
from tillwatch.operators.terminals import TerminalLookup
from tillwatch.queries.defaults import FORECAST_START_DATE, TRAINING_END_DATE
from tillwatch.sources.tables import Tables
from tillwatch.storage.catalog import MODEL_QUALITY
from tillwatch.storage.scratch import materialize, new_scratch_path
from tillwatch.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def approx_active_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct cards per city, by day and trailing week, from stored sketches."""
    tables = Tables(spark, sf_dir)
    terminals = TerminalLookup.from_snapshots(tables["terminal_snapshots"])
    sketches = estimates.sketch_active_cards(tables["card_transactions"], terminals)
    stored_sketches = Warehouse.temporary(spark).store(
        estimates.CARD_SKETCHES, sketches
    )
    return estimates.estimate_active_cards(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate amount quantiles by operation type and result, for setting limits."""
    return estimates.estimate_amount_quantiles(
        Tables(spark, sf_dir)["card_transactions"]
    )


def approx_busy_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find cards and terminals with over 0.2% of all transactions, without counting every key."""
    transactions = Tables(spark, sf_dir)["card_transactions"]
    return estimates.find_hot_keys(
        transactions, {"card": "card_num", "terminal": "terminal"}
    )


def blacklist_prescreen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find possibly blacklisted clients using a compact stop list with no passport numbers."""
    tables = Tables(spark, sf_dir)
    warehouse = Warehouse.temporary(spark)
    blacklisted_passports = tables["blacklist_snapshots"].select(
        passport_key("passport")
    )
    stop_list.store_stop_list(warehouse, blacklisted_passports)
    clients = tables["bank_clients"].select(
        "client_id", passport_key("passport_num").alias("passport_num")
    )
    return stop_list.filter_stop_list_candidates(
        warehouse.state(), clients.dropna(), "passport_num"
    ).distinct()


def fraud_score_model(
    spark: SparkSession,
    sf_dir: str,
    training_ends: date = TRAINING_END_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Train a fraud model on earlier labels and score transactions from ``training_ends`` onward.

    The model's ROC AUC on the holdout labels is appended to the warehouse's ``model_quality``.
    """
    tables = Tables(spark, sf_dir)
    model_path = new_scratch_path(spark, "fraud-model")
    terminals = TerminalLookup.from_snapshots(tables["terminal_snapshots"])
    labels = tables["fraud_labels"]
    is_training = to_day("trans_date") < training_ends
    features = fraud_score.build_features(tables["card_transactions"], terminals)
    # Unlabeled transactions in the training period are only needed to compute the features.
    features_with_labels = features.join(labels, "trans_id", "left")
    model_input = features_with_labels.filter(
        ~is_training | col("is_fraud").isNotNull()
    ).drop("is_fraud")
    features = materialize(model_input, "features")
    fraud_score.fit(features.filter(is_training), labels, model_path)
    scores = fraud_score.score(features.filter(~is_training), model_path)
    roc_auc = fraud_score.compute_roc_auc(scores, labels)
    log.info("area under the ROC curve on later verdicts: %.3f", roc_auc)
    with (warehouse or Warehouse.temporary(spark)).change() as change:
        row = ("fraud_score", training_ends, roc_auc)
        change.append(
            MODEL_QUALITY, create_literal_df(spark, [row], MODEL_QUALITY.schema)
        )
    return scores


def operation_anomaly_scores(
    spark: SparkSession, sf_dir: str, training_ends: date = TRAINING_END_DATE
) -> DataFrame:
    """Compute anomaly scores from ``training_ends`` onward against each card's earlier profile."""
    transactions = Tables(spark, sf_dir)["card_transactions"]
    warehouse = Warehouse.temporary(spark)
    anomaly.fit_card_profiles(warehouse, transactions, before=training_ends)
    return anomaly.score(warehouse.state(), transactions, since=training_ends)


def card_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster cards into five segments by usage and return each card's features and segment."""
    usage = materialize(
        segments.build_usage_features(Tables(spark, sf_dir)["card_transactions"]),
        "usage",
    )
    if not segments.has_distinct_usage(usage):
        return usage.withColumn("segment", lit(0))
    model_path = new_scratch_path(spark, "segment-model")
    segments.fit(usage, model_path)
    return segments.assign_segments(usage, model_path)


def feed_volume_forecast(
    spark: SparkSession, sf_dir: str, first_day: date = FORECAST_START_DATE
) -> DataFrame:
    """Return forecast and actual transaction counts per branch for the week from ``first_day``."""
    tables = Tables(spark, sf_dir)
    volumes = forecast.daily_volumes(
        tables["card_transactions"], tables["load_registry"]
    )
    return forecast.forecast_volumes(materialize(volumes, "volumes"), first_day)
