"""Cluster cards by usage so that each card can be compared with its peers."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, log

from tillwatch.models.features import with_base_features

USAGE_FEATURES = ("log_operations", "mean_log_amt", "withdraw_share", "reject_share")


def build_usage_features(operations: DataFrame) -> DataFrame:
    """Compute ``USAGE_FEATURES`` per card from operations with a non-null amount."""
    return (
        with_base_features(operations.dropna(subset=["card_num", "amt"]))
        .groupBy("card_num")
        .agg(
            log(count("*")).alias("log_operations"),
            avg("log_amt").alias("mean_log_amt"),
            avg("is_withdrawal").alias("withdraw_share"),
            avg("is_rejected").alias("reject_share"),
        )
    )


def has_distinct_usage(usage: DataFrame) -> bool:
    """Return whether any two cards differ in usage. If none do, there is nothing to cluster."""
    return any(
        usage.agg(*[F.min(name) < F.max(name) for name in USAGE_FEATURES]).first()
    )


def fit(usage: DataFrame, path: str, num_segments: int = 5, seed: int = 1) -> None:
    """Standardise the features, cluster them with k-means and save the fitted pipeline."""
    stages = [
        VectorAssembler(inputCols=list(USAGE_FEATURES), outputCol="usage"),
        StandardScaler(inputCol="usage", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, seed=seed, maxIter=30, tol=0.01, predictionCol="segment"
        ),
    ]
    Pipeline(stages=stages).fit(usage).save(path)


def assign_segments(usage: DataFrame, path: str) -> DataFrame:
    """Add each card's ``segment`` using a saved model."""
    return PipelineModel.load(path).transform(usage).select(*usage.columns, "segment")
