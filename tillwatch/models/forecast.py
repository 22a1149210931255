"""Daily volume forecasts per branch, used to detect incomplete or missing deliveries."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    dayofweek,
    explode,
    lit,
    median,
    sequence,
)

from tillwatch.functions.operations import null_as_zero
from tillwatch.functions.time import DAY, to_day

# Half-life of the exponential decay used to weight historical days.
HALF_LIFE_DAYS = 21


def daily_volumes(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Count distinct operations per branch and transaction day. Days with none are omitted."""
    return (
        facts.dropna(subset=["trans_id", "trans_date"])
        .join(registry.select("load_id", "branch"), "load_id")
        .groupBy("branch", to_day("trans_date").alias("trans_day"))
        .agg(count_distinct("trans_id").alias("actual"))
    )


def forecast_volumes(
    volumes: DataFrame, start_date: date, horizon_days: int = 7
) -> DataFrame:
    """Return forecast and actual volumes per branch for ``horizon_days`` from ``start_date``.

    The forecast uses only earlier days and is the branch's recent level times a weekday factor.
    The factor is pooled across branches because it would be noisy for a small branch alone.
    Days without a delivery do not lower the level.
    """
    # Each branch has one row per day, so window partition size is bounded by the number of days.
    branch_window = Window.partitionBy("branch")
    history = volumes.filter(col("trans_day") < start_date)
    ratios = (
        history.withColumn("typical", median("actual").over(branch_window))
        .groupBy(dayofweek("trans_day"))
        .agg(F.sum("actual") / F.sum("typical"))
    )
    weekday_factors = dict(ratios.collect())
    factor = lit([weekday_factors.get(day, 1.0) for day in range(1, 8)])[
        dayofweek("trans_day") - 1
    ]
    age_days = datediff(F.max("trans_day").over(branch_window), "trans_day")
    weight = col("weight")
    forecast_dates = sequence(
        lit(start_date), lit(start_date + (horizon_days - 1) * DAY)
    )
    return (
        history.withColumn("weight", F.pow(lit(0.5), age_days / HALF_LIFE_DAYS))
        .groupBy("branch")
        .agg((F.sum(weight * col("actual")) / F.sum(weight * factor)).alias("level"))
        .withColumn("trans_day", explode(forecast_dates))
        .join(volumes, ["branch", "trans_day"], "left")
        .select(
            "branch",
            "trans_day",
            null_as_zero("actual").alias("actual"),
            (col("level") * factor).alias("forecast"),
        )
    )
