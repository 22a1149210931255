"""Supervised fraud scoring, trained on investigators' verdicts.

Features use only the operation itself and strictly earlier operations on the same card. The model
is a logistic regression: unlike tree models that sample rows, its fit does not depend on
partitioning, and investigators can interpret its coefficients.
"""

from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, log1p, struct, try_divide

from tillwatch.frames import create_literal_df, union_all
from tillwatch.functions.time import HOUR, is_within_interval
from tillwatch.models.features import (
    OPERATION_KEY,
    flag,
    max_score_per_operation,
    with_base_features,
)
from tillwatch.operators.lookback import LookBack
from tillwatch.operators.terminals import TerminalLookup
from tillwatch.storage.scratch import materialize


def _card_lookback() -> LookBack:
    return LookBack(
        sums={
            "ops_20m": (lit(1), timedelta(minutes=20)),
            "ops_1h": (lit(1), HOUR),
            "amounts": (flag(col("log_amt").isNotNull()), None),
            "amount_sum": (col("log_amt"), None),
        },
        maxima={
            "previous": struct("trans_date", "is_rejected", "log_amt", "terminal_city")
        },
    )


def _feature_columns() -> dict[str, Column]:
    amount = col("log_amt")
    previous = col("previous")
    is_quick = flag(
        is_within_interval(previous.trans_date, "trans_date", timedelta(minutes=10))
    )
    is_online = flag(col("terminal_type") == "WEB")
    is_rejected = col("is_rejected")
    is_withdrawal = col("is_withdrawal")
    city_changed = col("terminal_city") != previous.terminal_city
    log_history_count = log1p("amounts")
    return {
        "amount": amount,
        "lacks_amount": flag(amount.isNull()),
        "above_usual": amount - try_divide("amount_sum", "amounts"),
        "night": col("is_night"),
        "rejected": is_rejected,
        "withdrawal": is_withdrawal,
        "transfer": col("is_transfer"),
        "online": is_online,
        "rejected_withdrawal": is_rejected * is_withdrawal,
        "withdrawal_at_atm": is_withdrawal * flag(col("terminal_type") == "ATM"),
        "experience": log_history_count,
        "quick": is_quick,
        "quick_online": is_quick * is_online,
        "quick_on_busy_card": is_quick * log_history_count,
        "quick_after_reject": is_quick * previous.is_rejected,
        "quick_and_lower": is_quick * flag(amount < previous.log_amt),
        "third_in_20_minutes": flag(col("ops_20m") >= 2),
        "fifth_in_an_hour": flag(col("ops_1h") >= 4),
        "other_city": flag(city_changed),
        "city_hop": flag(
            city_changed
            & is_within_interval(previous.trans_date, "trans_date", 2 * HOUR)
        ),
    }


def build_features(operations: DataFrame, terminals: TerminalLookup) -> DataFrame:
    """Return ``OPERATION_KEY`` and non-null features for each row with a card and a timestamp."""
    enriched = _card_lookback().apply(
        with_base_features(terminals.attach(operations)), spread_like=operations
    )
    features = [
        coalesce(value, lit(0.0)).alias(name)
        for name, value in _feature_columns().items()
    ]
    return enriched.select(*OPERATION_KEY, *features)


def _with_label(df: DataFrame, verdicts: DataFrame) -> DataFrame:
    return df.join(verdicts, "trans_id").withColumn("label", flag(col("is_fraud")))


def fit(features: DataFrame, verdicts: DataFrame, path: str) -> None:
    """Train on operations that have a verdict and save the model. ``path`` must not exist yet."""
    feature_cols = [name for name in features.columns if name not in OPERATION_KEY]
    # Add one all-zero example per class so the model can be fitted even with few or no verdicts.
    dummy_examples = create_literal_df(
        features.sparkSession, [(0.0,), (1.0,)], "label double"
    )
    examples = union_all([_with_label(features, verdicts), dummy_examples]).distinct()
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.002, maxIter=30, tol=1e-5),
    ]
    training_data = materialize(
        examples.select(*feature_cols, "label").fillna(0.0), "examples"
    )
    Pipeline(stages=stages).fit(training_data).save(path)


def score(features: DataFrame, path: str) -> DataFrame:
    """Predict each operation's fraud probability using a saved model."""
    scored = PipelineModel.load(path).transform(features)
    return max_score_per_operation(scored, vector_to_array("probability")[1])


def compute_roc_auc(scores: DataFrame, verdicts: DataFrame) -> float:
    """Compute the area under the ROC curve, using the verdicts as labels."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    return evaluator.evaluate(_with_label(scores, verdicts))
