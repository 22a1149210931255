"""Test boosted trees on known functions and the quality classifier on held-out documents."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tillwatch.llm.boosting import BoostingConfig, fit_forest
from tillwatch.llm.quality import quality_score, text_statistics, train_quality_model

LABELS_SCHEMA = "doc_id long, quality int, text string"
SMALL_BOOSTING_CONFIG = BoostingConfig(trees=30)


def test_forest_learns_xor_and_matches_manual_tree_traversal():
    rows = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.2)).astype(float)
    forest = fit_forest(rows[:3000], labels[:3000], SMALL_BOOSTING_CONFIG)
    assert ((forest.predict(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97

    for row in rows[:20]:
        margin = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert forest.predict(row[None])[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_tree_splits_match_exhaustive_search():
    rng = np.random.default_rng(1)
    rows = rng.integers(12, size=(600, 5)).astype(float)
    labels = (rows[:, 1] + rows[:, 3] + rng.normal(0, 3, 600) > 11).astype(float)
    config = BoostingConfig(trees=1, depth=3)
    forest = fit_forest(rows, labels, config)
    mean = 1 / (1 + np.exp(-forest.prior))

    def score_node(mask):
        return (mean - labels[mask]).sum() ** 2 / (
            mean * (1 - mean) * mask.sum() + config.l2
        )

    node_masks = [np.ones(600, bool)]
    for mask, feature, threshold in zip(
        node_masks, forest.features[0], forest.thresholds[0]
    ):
        splits = [column <= value for column in rows.T for value in range(12)]
        best_score = max(
            score_node(mask & left) + score_node(mask & ~left) for left in splits
        )
        left = rows[:, feature] <= threshold
        assert score_node(mask & left) + score_node(mask & ~left) == pytest.approx(
            best_score
        )
        node_masks += [mask & left, mask & ~left]


def test_statistics_cover_full_text():
    assert not any(text_statistics(b"").values())
    stats = text_statistics(b"One two.\n" * 3 + b"spam SPAM")
    assert (stats["words"], stats["lines"], stats["repeated_lines"]) == (8, 4, 0.5)
    assert (stats["distinct_words"], stats["doubled_words"]) == (3 / 8, 1 / 8)


def generate_low_quality_text(seed):
    words = generate_text(seed, 30 + seed % 50).split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 20)][
        seed % 3
    ]


def collect_scores(df, model):
    return df.select("doc_id", quality_score(col("text"), model)).collect()


def test_classifies_held_out_docs_and_scores_edge_case_rows(spark):
    rows = [
        (n, generate_text(n, 30 + n % 50) if n % 2 else generate_low_quality_text(n))
        for n in range(400)
    ]
    labels = [(n, n % 2, "extra") for n in range(300)]
    labels += [
        (1, 1, None),
        (2, None, None),
        (None, 0, None),
        (777, 1, None),
        (9005, 1, None),
    ]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    model = train_quality_model(
        docs_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        200,
        SMALL_BOOSTING_CONFIG,
    )
    scored_rows = collect_scores(docs_df, model)
    scores_by_id = dict(scored_rows)
    assert all((scores_by_id[n] >= 0.3) == n % 2 for n in range(300, 400))
    assert len(scored_rows) == len(rows + EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert scores_by_id[9001] == scores_by_id[9002]


def test_score_is_one_half_without_training_data(spark):
    empty_df = make_documents_df(spark, [])
    model = train_quality_model(
        empty_df,
        spark.createDataFrame([], LABELS_SCHEMA),
        settings=SMALL_BOOSTING_CONFIG,
    )
    assert collect_scores(make_documents_df(spark, [(1, "text")]), model) == [(1, 0.5)]
    assert collect_scores(empty_df, model) == []
