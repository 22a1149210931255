"""Fraud report analytics: summaries, offender rankings, sampling and rule evaluation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    create_map,
    date_sub,
    desc,
    flatten,
    grouping_id,
    inline,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    xxhash64,
)

from tillwatch.frames import create_literal_df, union_all
from tillwatch.functions.identity import passport_key, surrogate_key
from tillwatch.operators.owners import CONTACT_COLUMNS
from tillwatch.operators.report import FINDING_KEY


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Count findings and distinct passports by day and type, with subtotals and a grand total."""
    # An uncounted placeholder row ensures the grand total is emitted even for an empty report.
    placeholder_df = create_literal_df(
        findings.sparkSession, [(None,)], "event_dt timestamp_ntz"
    )
    grains = lit(["day_type", "day", "type", "total"])
    summary = (
        union_all([findings, placeholder_df])
        .cube("report_period", "event_type")
        .agg(
            grains[grouping_id()].alias("grain"),
            count("event_dt").alias("findings"),
            count_distinct(passport_key("passport")).alias("passports"),
            F.min("event_dt").alias("first_event"),
            F.max("event_dt").alias("last_event"),
        )
        .filter((col("findings") > 0) | (col("grain") == "total"))
    )
    return summary.select("grain", *summary.drop("grain").columns)


def rank_top_offenders(findings: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` passports by number of fraud types, then active days, then findings.

    Each row includes the passport's longest streak of consecutive days with findings.
    """
    daily_stats = (
        findings.withColumn("passport_num", passport_key("passport"))
        .filter(col("passport_num").isNotNull())
        .groupBy("passport_num", "report_period")
        .agg(
            collect_set("event_type").alias("types"),
            count("*").alias("findings"),
            F.max("event_dt").alias("last_event"),
        )
    )
    # With one row per passport and day, the number of days bounds window and collected list sizes.
    passport_window = Window.partitionBy("passport_num").orderBy("report_period")
    distinct_types = array_distinct(flatten(collect_list("types")))
    common_aggs = (
        F.sum("findings").alias("findings"),
        F.max("last_event").alias("last_event"),
    )
    offenders = (
        daily_stats.withColumn(
            "streak", date_sub("report_period", row_number().over(passport_window))
        )
        .groupBy("passport_num", "streak")
        .agg(distinct_types.alias("types"), count("*").alias("days"), *common_aggs)
        .groupBy("passport_num")
        .agg(
            F.size(distinct_types).alias("event_types"),
            F.sum("days").cast("int").alias("active_days"),
            F.max("days").cast("int").alias("longest_streak"),
            *common_aggs,
        )
    )
    sort_order = (
        desc("event_types"),
        desc("active_days"),
        desc("findings"),
        "passport_num",
    )
    return (
        offenders.orderBy(*sort_order)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("place"),
            "passport_num",
            "event_types",
            "active_days",
            "findings",
            "longest_streak",
            "last_event",
        )
    )


def stratified_sample(findings: DataFrame, size: int = 10, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` findings per day and type by key hash, adding a sampling ``weight``.

    Each task keeps only its local top ``size`` rows per stratum before the shuffle. ``findings``
    is scanned twice.
    """
    stratum_cols = ["report_period", "event_type"]
    finding_key = surrogate_key(*FINDING_KEY)
    sample_window = Window.partitionBy(*stratum_cols).orderBy(
        xxhash64(finding_key, lit(seed)), finding_key
    )
    stratum_sizes = findings.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return (
        findings.withColumn("lot", row_number().over(sample_window))
        .filter(col("lot") <= size)
        .join(stratum_sizes, stratum_cols)
        .select(
            *stratum_cols,
            "event_dt",
            *CONTACT_COLUMNS,
            "stratum_size",
            weight.alias("weight"),
        )
    )


def evaluate_rules(
    hits: DataFrame, verdicts: DataFrame, display_names: Mapping[str, str]
) -> DataFrame:
    """Compute precision and recall against investigator verdicts, per rule and for ``any`` rule.

    ``display_names`` maps each ``rule_name`` in ``hits`` to the name used in the output.
    """
    rule_bits = {rule: 1 << index for index, rule in enumerate(display_names)}
    rule_bit_lookup = create_map(
        *[lit(value) for pair in rule_bits.items() for value in pair]
    )
    operation_flags = (
        union_all(
            [
                hits.select("trans_id", rule_bit_lookup[col("rule_name")].alias("bit")),
                verdicts,
            ]
        )
        .filter(col("trans_id").isNotNull())
        .groupBy("trans_id")
        .agg(bit_or("bit").alias("rules"), bool_or("is_fraud").alias("is_fraud"))
    )
    rule_masks = {display_names[rule]: mask for rule, mask in rule_bits.items()} | {
        "any": sum(rule_bits.values())
    }
    rule_metrics = []
    for name, mask in rule_masks.items():
        is_flagged = col("rules").bitwiseAND(mask) != 0
        reviewed_count = count_if(is_flagged & col("is_fraud").isNotNull())
        true_positives = count_if(is_flagged & col("is_fraud"))
        rule_metrics.append(
            struct(
                lit(name).alias("rule_name"),
                count_if(is_flagged).alias("flagged"),
                reviewed_count.alias("reviewed"),
                true_positives.alias("confirmed"),
                count_if(is_flagged & (bit_count("rules") == 1)).alias(
                    "only_this_rule"
                ),
                try_divide(true_positives, reviewed_count).alias("precision_share"),
                try_divide(true_positives, count_if("is_fraud")).alias("recall_share"),
            )
        )
    return operation_flags.agg(array(*rule_metrics).alias("scores")).select(
        inline("scores")
    )
