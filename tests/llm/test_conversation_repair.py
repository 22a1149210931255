"""Test conversation repair against a reference edit-sequence search, using synthetic chat turns."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from tests.llm.corpus import sorted_rows, get_executed_plan
from tests.llm.plain_repair import expected_report
from tillwatch.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from tillwatch.llm.grammar import re_pair
from tillwatch.llm.turn_edits import EditCosts

CONFLICTING_COLUMNS = "part position copies fault last initial rows plan cost audit messages count".split()
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "agent", "", None]


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.coalesce(3).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def generate_turns(conv_id, length):
    rng = random.Random(f"{conv_id}")
    for _ in range(length):
        content = f"é{rng.randrange(2 * length)}"
        sentences = [f"{content}.", f"{content}? \n", f"{content}!"]
        text = rng.choice([*sentences, content, ".\xa0", " \x0b", "", None])
        row = conv_id, rng.choice([None, *range(2 * length)]), rng.choice(ROLES), text
        yield from [row] * rng.choice([1] * 8 + [2, 3])


@given(st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=40), max_size=8))
def test_re_pair_round_trips_and_leaves_no_repeated_pairs(sequences):
    rules, compressed = re_pair(sequences, terminals=3)

    def expand(symbols):
        return [
            leaf for s in symbols for leaf in ([s] if s < 3 else expand(rules[s - 3]))
        ]

    assert list(map(expand, compressed)) == sequences
    pair_counts = Counter(
        pair for sequence in compressed for pair in pairwise(sequence)
    )
    assert set(pair_counts.values()) <= {1}


def test_alternating_sequences_share_logarithmic_number_of_rules():
    rules, compressed = re_pair([[0, 1] * 4096, [2] + [0, 1] * 4096], terminals=3)
    assert len(rules) == 13
    assert compressed == [[15], [2, 15]]


def test_all_short_role_and_fault_patterns_match_reference_repair(spark):
    turn_types = list(
        product(["system", "user", "assistant", "tool"], ["{}.", "{}"])
    ) + [("user", "")]
    patterns = [
        pattern
        for length in range(1, 5)
        for pattern in product(turn_types, repeat=length)
    ]
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, pattern in enumerate(patterns)
        for turn, (role, text) in enumerate(pattern)
    ]
    report_df = build_repair_report(repair_conversations(make_turns_df(spark, rows)))
    assert get_executed_plan(report_df).count("Exchange") == 1
    assert sorted_rows(report_df.collect()) == sorted_rows(expected_report(rows))


@pytest.mark.parametrize("part_rows", [1024, 7])
def test_edge_cases_and_long_conversations_match_reference_repair(
    tight_spark, part_rows
):
    lengths = {None: 9, -1: 150, **{n: 1 + n % 12 for n in range(60)}}
    rows = [
        row for conversation in lengths.items() for row in generate_turns(*conversation)
    ]
    rows += [(-2, 1, "user", "Again.")] * 200 + [(-3, None, "user", "long " * 200_000)]
    repaired_df = repair_conversations(
        make_turns_df(tight_spark, rows), part_rows=part_rows
    )
    assert sorted_rows(build_repair_report(repaired_df).collect()) == sorted_rows(
        expected_report(rows)
    )
    assert repaired_df.agg(F.max(size("messages"))).first()[0] <= 2 * part_rows + 1


def test_repaired_messages_depend_on_edit_costs(spark):
    messages = [
        ("system", "Be kind."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Anyone?"),
    ]
    turns_df = make_turns_df(
        spark, [(1, 2 * n, *message) for n, message in enumerate(messages)]
    )
    relabelled = repair_conversations(turns_df).first()
    assert (relabelled.audit, relabelled.cost, relabelled.gaps) == ("KKDR", 5, 3)
    assert relabelled.messages == [
        (0, *messages[0]),
        (2, *messages[1]),
        (6, "assistant", "Anyone?"),
    ]
    padded = repair_conversations(turns_df, EditCosts(rerole=9, delete=9)).first()
    assert padded.audit == "KKDIKI"
    assert padded.messages[2] == (None, "assistant", "")


def test_repaired_turns_are_numbered_across_parts_and_alternate_roles(tight_spark):
    lengths = {None: 20, -1: 150, **{n: 1 + n % 6 for n in range(20)}}
    rows = [
        row for conversation in lengths.items() for row in generate_turns(*conversation)
    ]
    repaired_df = repair_conversations(make_turns_df(tight_spark, rows), part_rows=7)
    turns_by_conv_id = defaultdict(list)
    for row in sorted(
        explode_repaired_turns(repaired_df, first_turn=1).collect(),
        key=lambda row: row.turn,
    ):
        turns_by_conv_id[row.conv_id].append(row)
    for conv_id, *_, audit, digest in expected_report(rows):
        turns, edits = turns_by_conv_id.pop(conv_id, []), audit.replace("D", "")
        assert [row.turn for row in turns] == list(range(1, len(edits) + 1))
        assert re.fullmatch("(s?(ua)+)?", "".join(row.role[0] for row in turns))
        assert all(
            row.source_turn is None for row, edit in zip(turns, edits) if edit == "I"
        )
        transcript = "\n".join(f"{row.role}:{row.text}" for row in turns)
        assert sha256(transcript.encode()).hexdigest() == digest
    assert not turns_by_conv_id


def test_empty_input_returns_no_rows(spark):
    repaired_df = repair_conversations(make_turns_df(spark, []))
    assert (
        build_repair_report(repaired_df).collect()
        == explode_repaired_turns(repaired_df).collect()
        == []
    )
