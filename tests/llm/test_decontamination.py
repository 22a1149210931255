"""Test the prefix-filtered join against a brute-force comparison of all windows and passages."""

import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    mutate_text,
    sorted_rows,
    generate_text,
)
from tillwatch.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_TEXT = generate_text("item", 30)
BENCHMARK_ITEMS = [
    (1, BENCHMARK_TEXT),
    (2, f"{BENCHMARK_TEXT} with a longer ending"),
    (3, "Very same"),
    (4, "ALONE!"),
    (5, "ÀÉ İ"),
    (6, "la " * 12),
    (7, "first text"),
    (7, "quite another"),
    (8, None),
    (9, "?!"),
    (None, "without an id"),
    (10, "long7 long8 long9 long10"),
    (11, "àé İ"),
]
DOCUMENT_ROWS = [
    (1, BENCHMARK_TEXT.upper().replace(" ", ",\n")),
    (
        2,
        f"{generate_text(2, 40)} {' '.join(BENCHMARK_TEXT.split()[5:15])} {generate_text(3, 40)}",
    ),
    (3, " ".join(BENCHMARK_TEXT.split()[5:14])),
    (4, " ".join(reversed(BENCHMARK_TEXT.split()))),
    (5, "la " * 25 + "stop " + "la " * 9),
    *[
        (10 + n, f"{generate_text(n, n)} {mutate_text(BENCHMARK_TEXT, 1 + n % 4, n)}")
        for n in range(30)
    ],
]


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def contains(passage, window, share):
    offsets = range(max(len(window) - 2, 1))
    num_matches = sum(passage[i : i + 3] == window[i : i + 3] for i in offsets)
    return num_matches >= share * len(offsets)


def expected_row(doc_id, text, share):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = split_words(item)
        size = min(len(item), 10)
        if set(item).isdisjoint(words):
            continue
        for window in (item[i : i + size] for i in range(len(item) - size + 1)):
            for start in range(len(words) - size + 1):
                if contains(words[start : start + size], window, share):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        sorted(matched_positions),
        sorted(matched_item_ids - {None}),
    )


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("share", [1.0, 0.6])
def test_find_contamination_matches_brute_force(spark, share):
    rows = DOCUMENT_ROWS + EDGE_CASE_ROWS
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        containment=share,
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(
        expected_row(*row, share) for row in rows
    )


def test_preserves_clean_rows_and_columns_with_auto_broadcast_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = make_documents_df(session, DOCUMENT_ROWS + EDGE_CASE_ROWS)
    expected = [
        row
        for row in docs_df.collect()
        if not expected_row(row.doc_id, row.text, 1.0)[2]
    ]
    clean_df = drop_contaminated(docs_df, make_benchmark_df(session, BENCHMARK_ITEMS))
    assert clean_df.columns == docs_df.columns
    assert sorted_rows(clean_df.collect()) == sorted_rows(expected)


def test_empty_inputs_return_no_rows_or_no_matches(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert result_df.collect() == [(1, 2, [], [])]
