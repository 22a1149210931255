"""Test embedding duplicate groups against brute-force pairwise cosine similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import sorted_rows, reference_connected_components
from tillwatch.llm.embedding_duplicates import find_embedding_duplicate_groups
from tillwatch.llm.quantisation import Quantiser


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return df.withColumns(
        dict.fromkeys(["id", "kept", "n_links", "vector"], lit("extra"))
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def get_actual_and_expected_groups(spark, vectors, labels, **options):
    rows = list(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    )
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels == labels[:, None]
    )
    roots = reference_connected_components(np.argwhere(adjacency).tolist())
    expected = [
        (n, int(adjacency[n].sum()) - 1, roots[n], roots[n] == n)
        for n in range(len(rows))
    ]
    groups_df = find_embedding_duplicate_groups(
        make_embeddings_df(spark, rows), **options
    )
    return sorted(map(tuple, groups_df.collect())), expected


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    vectors = normalize_vectors(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [vectors, 3 * rotate_vectors(vectors, rng.uniform(0.92, 0.94, 2000), rng)]
    )
    actual, expected = get_actual_and_expected_groups(
        spark, vectors, np.arange(4000) % 2, sample_rows=1000
    )
    actual_degrees, expected_degrees = (
        np.array([row[1] for row in rows]) for rows in (actual, expected)
    )
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() >= 0.99 * expected_degrees.sum() > 1500


def test_dense_cluster_link_counts_are_exact_across_tiles(spark):
    rng = np.random.default_rng(2)
    background = normalize_vectors(rng.normal(size=(300, 30)))
    cluster = rotate_vectors(
        np.tile(background[0], (300, 1)), rng.uniform(0.94, 1, 300), rng
    )
    vectors = np.vstack([background, cluster, cluster[:40], cluster[:40]])
    actual, expected = get_actual_and_expected_groups(
        spark, vectors, np.arange(680) % 5 // 4, tile_rows=50, recall=1.0
    )
    assert actual == expected


def test_estimated_distances_are_within_quantisation_error():
    vectors = normalize_vectors(np.random.default_rng(3).normal(size=(3000, 32)))
    quantiser = Quantiser.fit(vectors, 50, 0.93, 0.99)
    list_ids, probe_mask = quantiser.route(vectors)
    members = vectors[list_ids == 7]
    codes, errors = quantiser.encode(members, np.full(len(members), 7))
    exact = np.linalg.norm(members[:, None] - vectors[:100], axis=2)
    estimated = quantiser.distances(vectors[:100], 7, codes)
    assert (abs(estimated - exact) <= errors[:, None] + 1e-3).all()
    assert errors.mean() < 0.4
    assert probe_mask.sum(axis=1).mean() < 15


@pytest.mark.parametrize(("dimensions", "lists"), [(768, 1000), (32, 200)])
def test_probes_meet_target_recall_for_vectors_in_subspace(dimensions, lists):
    rng = np.random.default_rng(4)
    basis = np.linalg.qr(rng.normal(size=(dimensions, 32)))[0].T
    sample, vectors = (normalize_vectors(rng.normal(size=(8000, 32))) for _ in range(2))
    neighbours = rotate_vectors(vectors, rng.uniform(0.931, 0.95, 8000), rng)
    quantiser = Quantiser.fit(sample @ basis, lists, 0.93, recall=0.999)
    list_ids, probe_mask = quantiser.route(vectors @ basis)
    neighbour_list_ids, neighbour_probe_mask = quantiser.route(neighbours @ basis)
    pairs = np.arange(8000)
    assert (
        probe_mask[pairs, neighbour_list_ids] | neighbour_probe_mask[pairs, list_ids]
    ).mean() >= 0.999
    assert probe_mask.mean() < 0.15


def test_exact_mode_matches_brute_force_at_threshold(spark):
    rng = np.random.default_rng(5)
    vectors = normalize_vectors(rng.normal(size=(2000, 8)))
    vectors = np.vstack(
        [vectors, rotate_vectors(vectors, np.full(2000, 0.930001), rng)]
    )
    actual, expected = get_actual_and_expected_groups(
        spark, vectors, np.zeros(4000, int), recall=1.0, tile_rows=700
    )
    assert actual == expected


def test_invalid_and_unmatched_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    singletons = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0], 2)]
    singletons += [(None, [1.0, 0.0], 1), (33, [-1.0, 0.0], 1)]
    rows = [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, 1e298], 1),
        (3, [1e-300, 0.0], 1),
    ]
    rows += [(4, [1.0, *[0.0] * 8], 1), (5, [1.0, *[0.01] * 8], 1)]
    expected = [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    expected += [
        (4, 1, 4, True),
        (5, 1, 4, False),
        *((n, 0, n, True) for n, _, _ in singletons),
    ]
    groups_df = find_embedding_duplicate_groups(
        make_embeddings_df(spark, rows + singletons)
    )
    assert sorted_rows(groups_df.collect()) == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicate_groups(make_embeddings_df(spark, [])).collect() == []
    )
