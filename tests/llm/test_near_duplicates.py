"""Test near-duplicate groups against brute-force pairwise Jaccard similarity."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import collect_set, expr

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    mutate_text,
    sorted_rows,
    generate_text,
    reference_connected_components,
)
from tillwatch.llm import linking, rare_shingles
from tillwatch.llm.near_duplicates import (
    HammingIndex,
    drop_near_duplicates,
    hamming_join,
    find_near_duplicate_groups,
)
from tillwatch.llm.rare_shingles import group_by_rare_shingles
from tillwatch.llm.set_outlines import may_reach, build_sketch


def expected_rows(rows, width):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width, 0) + 1)
        return {tuple(words[i : i + width]) for i in starts} - {()}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    eligible = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    roots = reference_connected_components(
        (a, b)
        for (a, x), (b, y) in combinations(eligible, 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    )
    return [
        (n, len(shingles), roots.get(n, n), roots.get(n, n) == n)
        for n, shingles in shingle_sets
    ]


def make_numbered_text(start, end):
    return " ".join(f"n{i}" for i in range(start, end))


def test_groups_match_brute_force_when_large_buckets_are_split(spark):
    original = generate_text("original", 120)
    passage = generate_text("passage", 60)
    texts = [
        *[mutate_text(original, n % 16, n) for n in range(150)],
        *[original.upper().replace(" ", "\n")] * 40,
        *[make_numbered_text(8 * n, 8 * n + 100) for n in range(40)],
        *[f"{passage} {generate_text(n, 5 + n)}" for n in range(60)],
        # One pair exactly at the Jaccard threshold and one just below it.
        *[
            make_numbered_text(900, 909),
            make_numbered_text(900, 911),
            make_numbered_text(1000, 1080),
            make_numbered_text(1000, 1101),
        ],
        *[
            "alone",
            "and also quite another",
            "a row without an id",
            mutate_text(EDGE_CASE_ROWS[-1][1], 9, 1),
        ],
    ]
    rows = [(n * 89 % 401, text) for n, text in enumerate(texts)] + EDGE_CASE_ROWS
    index = HammingIndex(signatures_per_block=40, shingles_per_block=3000)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), shingle_words=2, index=index
    )
    assert sorted_rows(groups_df.collect()) == sorted_rows(expected_rows(rows, 2))


def test_hamming_join_finds_pairs_within_radius_with_worst_case_mismatches(spark):
    index = HammingIndex()
    rng = np.random.default_rng(0)
    rows = []
    for pair in range(60):
        signature = rng.integers(256, size=index.length, dtype=np.uint8)
        positions = rng.permuted(
            np.arange(index.length).reshape(index.chunks, -1), axis=1
        )
        mutated = signature.copy()
        mutated[
            rng.permutation(positions[:, :2].ravel())[: index.radius + pair % 2]
        ] ^= 1
        rows += [(pair, signature.tobytes()), (pair + 100, mutated.tobytes())]
    links_df = hamming_join(
        spark.createDataFrame(rows, "id long, signature binary"), index
    )
    assert sorted(links_df.collect()) == [
        (pair, pair + 100) for pair in range(0, 60, 2)
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 300)
    rows = [
        (3, text),
        (2, mutate_text(text, 2, 1)),
        (4, mutate_text(text, 60, 2)),
        *EDGE_CASE_ROWS,
    ]
    rows += [(5, text), (5, "a text of its own under the id of a copy")]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert set(deduped_df.collect()) <= set(docs_df.collect())
    expected_ids = [None, None, 2, 4, 5, 9006, *range(9001, 9010)]
    assert sorted_rows(deduped_df.select("doc_id").collect()) == sorted_rows(
        zip(expected_ids)
    )
    assert deduped_df.filter("doc_id = 5").first().text == rows[-1][1]


@pytest.mark.parametrize(
    "limit", [rare_shingles.MAX_BROADCAST_COUNTS, 0], ids=["lookup", "join"]
)
def test_rare_shingle_blocking_retains_all_pairs_meeting_threshold(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(rare_shingles, "MAX_BROADCAST_COUNTS", limit)
    rng = random.Random(1)
    shingle_sets = [
        set(rng.sample(range(14), rng.randrange(1, 13))) for _ in range(400)
    ]
    rows = [(n, 0, list(shingles)) for n, shingles in enumerate(shingle_sets)]
    shingles_df = spark.createDataFrame(
        rows, "id long, bucket long, shingles array<long>"
    )
    members_df = group_by_rare_shingles(shingles_df.coalesce(1), Fraction(4, 5))
    groups_by_id = dict(members_df.groupBy("id").agg(collect_set("group")).collect())
    pairs = combinations(enumerate(shingle_sets), 2)
    similar_pairs = [
        (a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)
    ]
    assert len(similar_pairs) > 300
    assert all(set(groups_by_id[a]) & set(groups_by_id[b]) for a, b in similar_pairs)


def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    hashes = np.random.default_rng(0).integers(2**64, size=3000, dtype=np.uint64)

    def passes_filter(left, right):
        return may_reach((build_sketch(left), build_sketch(right)), Fraction(4, 5))(
            0, np.array([1])
        )[0]

    for n in range(1, 300):
        assert passes_filter(hashes[: 4 * n], hashes[: 5 * n])
        assert passes_filter(hashes[n : 10 * n], hashes[: 9 * n])
        assert n < 10 or not passes_filter(hashes[2 * n : 10 * n], hashes[: 8 * n])


def test_finds_duplicates_among_templated_pages_with_few_comparisons(
    spark, monkeypatch
):
    comparison_counts = []
    original_link_tiles = linking._link_tiles

    def link_tiles_spy(tiled_df, *args):
        tile_sizes_df = tiled_df.groupBy("group", "tile").count()
        comparison_counts.append(
            tile_sizes_df.agg(expr("sum(count * (count - 1) / 2)")).first()[0]
        )
        return original_link_tiles(tiled_df, *args)

    monkeypatch.setattr(linking, "_link_tiles", link_tiles_spy)
    pages = [
        f"{make_numbered_text(0, 150)} {generate_text(n, 65)}" for n in range(2000)
    ]
    rows = list(
        enumerate(
            pages + [mutate_text(page, 6, n) for n, page in enumerate(pages[:20])]
        )
    )
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), shingle_words=2
    )
    duplicates = groups_df.filter("NOT kept").select("doc_id", "component_id").collect()
    assert sorted(duplicates) == [(2000 + n, n) for n in range(20)]
    assert sum(comparison_counts) < len(rows)
    assert comparison_counts[-1] == 20


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
