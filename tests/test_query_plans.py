"""Test that the physical plans are suitable for large, skewed datasets."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from tests.support.frames import day
from tillwatch.operators.document_rules import find_banned_operations
from tillwatch.operators.sequence_rules import CardSequences
from tillwatch.plans.reporting import build_archive_rules, filter_by_days
from tillwatch.queries import investigation, loads
from tillwatch.queries.index import available_queries
from tillwatch.session import ROWS_PER_TASK
from tillwatch.sources.tables import Tables
from tillwatch.storage import scratch
from tillwatch.storage.scratch import materialize


@pytest.fixture(scope="module")
def tables(spark, data_folder):
    """Return the sample tables in a session with auto-broadcast off and low skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return Tables(session, str(data_folder / "sf0.01"))


@pytest.fixture(scope="module")
def rules(tables):
    return build_archive_rules(tables)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_report_plan_has_no_broadcast_python_udf_or_single_partition(
    rules, tables, plan_of
):
    plan = plan_of(rules.findings(tables["card_transactions"]))
    assert not re.search("Broadcast|Cartesian|Python|Arrow|SinglePartition", plan)
    assert plan.count("card_transactions.parquet") == 3
    assert "oper_type" not in plan
    assert "EqualTo(oper_result,SUCCESS)" in plan


def test_hot_cards_and_terminals_trigger_skew_joins(rules, tables, plan_of):
    is_hot = pmod(F.hash("trans_id"), lit(3)) == 0
    skewed_cols = {
        name: when(is_hot, "hot").otherwise(col(name))
        for name in ("card_num", "terminal")
    }
    facts_df = materialize(
        tables["card_transactions"].withColumns(skewed_cols).repartition(8), "skewed"
    )
    for joined_df in (
        find_banned_operations(facts_df, rules.bans),
        rules.terminals.attach(facts_df),
    ):
        joined_df.collect()
        assert "skew=true" in plan_of(joined_df)


@pytest.fixture(scope="module")
def hot_card_folder(tables, tmp_path_factory):
    """Create a skewed version of the sample tables with half of all operations on one card."""
    output_dir = tmp_path_factory.mktemp("hot")
    facts_file = "card_transactions.parquet"
    for table_path in Path(tables.folder).glob("*.parquet"):
        if table_path.name != facts_file:
            (output_dir / table_path.name).symlink_to(table_path)
    card_col = when(F.hash("trans_id") % 2 == 0, "hot").otherwise(col("card_num"))
    skewed_df = tables["card_transactions"].withColumn("card_num", card_col)
    skewed_df.repartition(8).write.parquet(str(output_dir / facts_file))
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "fraud_expired_passport",
        "fraud_blacklisted_passport",
        "fraud_invalid_contract",
        "blacklist_interval_join",
        "compromised_terminals",
        "operation_anomaly_scores",
        "fraud_contract_as_of",
        "stream_document_alerts",
    ],
)
def test_end_to_end_queries_use_skew_join_for_hot_card(
    tables, hot_card_folder, plan_of, monkeypatch, name
):
    session = tables.spark.newSession()
    joins = []
    original_write = scratch._write_and_read
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(ROWS_PER_TASK, "3000")
    card_join_pattern = r"SortMergeJoin\S* \[cast\(card_num#\d+ as binary\)\]"

    def record_card_joins(df):
        if re.search(card_join_pattern, plan_of(df)):
            df.collect()
            joins.extend(re.findall(card_join_pattern, plan_of(df)))
        return df

    monkeypatch.setattr(
        scratch,
        "_write_and_read",
        lambda df, path: original_write(record_card_joins(df), path),
    )
    record_card_joins(available_queries()[name](session, hot_card_folder))
    assert any("skew=true" in join for join in joins)


def test_split_groups_add_no_scans_or_windows_to_report_plan(
    spark, hot_card_folder, plan_of
):
    tables = Tables(spark.newSession(), hot_card_folder)
    tables.spark.conf.set(ROWS_PER_TASK, "200")
    tables.spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_of(build_archive_rules(tables).findings(tables["card_transactions"]))
    assert "_piece" in plan
    assert plan.count("card_transactions.parquet") == 3
    assert plan.count("Window [") == 2


def test_date_range_filter_is_pushed_down_to_scan(tables, plan_of):
    plan = plan_of(
        filter_by_days(tables["card_transactions"], [day("02-01"), day("02-03")])
    )
    assert "GreaterThanOrEqual(trans_date,2024-02-01T00:00)" in plan
    assert "LessThan(trans_date,2024-02-04T00:00)" in plan


def test_sequences_and_velocity_shuffle_once_and_cleaning_does_not_shuffle(
    tables, plan_of
):
    guesses_df = CardSequences(tables["card_transactions"]).guessed_amounts()
    assert plan_of(guesses_df).count("Exchange") == 1
    assert (
        plan_of(investigation.card_velocity(tables.spark, tables.folder)).count(
            "Exchange"
        )
        == 1
    )
    assert "Exchange" not in plan_of(
        loads.clean_transactions(tables.spark, tables.folder)
    )


def test_review_sample_applies_window_group_limit_before_shuffle(tables, plan_of):
    plan = plan_of(investigation.review_sample(tables.spark, tables.folder))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
