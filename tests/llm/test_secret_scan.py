"""Test the secret scanner's automaton against Python regexes. All credentials are fake."""

import re
from time import process_time
from timeit import repeat

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_rows,
    get_executed_plan,
)
from tillwatch.llm.automaton import compile_patterns
from tillwatch.llm.secret_scan import FORMAT_RULES, RULES, Scanner, scan_secrets

SCANNER = Scanner(RULES)
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *"token SeCrEt api_key apikey passwd AKIA 0123456789 abcdef ABCDEFG ghp_ eyJ :// xoxb-".split(),
    *"=:\"' .@\né😀K",
    " " * 300,
    "a1" * 200,
]


def expected_spans(text):
    matches = [
        *[
            ("assign", m)
            for m in re.finditer(ASSIGNMENT_PATTERN, text)
            if len(m[2]) >= 12
        ],
        *[("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        *[("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
        *[
            (rule.kind, m)
            for rule in FORMAT_RULES
            for m in re.finditer(rule.pattern, text)
            if re.fullmatch(rule.confirm or rule.pattern, m[0])
        ],
    ]
    return sorted([(kind, *m.span()) for kind, m in matches], key=lambda span: span[1])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5)
)
def test_scanner_matches_reference_regexes(texts):
    assert SCANNER.scan(pa.array(texts, pa.string())) == list(
        map(expected_spans, texts)
    )


def test_rejected_match_is_not_rescanned():
    assert SCANNER.scan(pa.array(["token=secret = zzzzzzzzzzzzzz"])) == [[]]


def test_automaton_is_minimal():
    # The textbook DFA has four states, plus a dead state for all other bytes.
    automaton = compile_patterns(["(a|b)*abb"], anchored=True, backwards=False)
    assert len(automaton.transitions) == 5


def test_automaton_state_propagates_across_lanes():
    automaton = compile_patterns(["<x*>"], anchored=False, backwards=False)
    data = np.frombuffer(b"<" + b"x" * 5000 + b">" + b"x" * 5000 + b">", np.uint8)
    assert np.flatnonzero(automaton.accepts[automaton.states(data), 0]).tolist() == [
        5001
    ]


def test_long_whitespace_run_scans_faster_than_10x_as_much_prose():
    def time_scan(text):
        return min(
            repeat(lambda: SCANNER.scan(pa.array([text])), timer=process_time, number=1)
        )

    assert time_scan(" " * 200_000 + "x") < time_scan("some prose" * 200_000)


@pytest.mark.parametrize("pattern", ["a*", r"\d+", "a(?=b)", "a+?", "[ab]*a[ab]{15}"])
def test_rejects_unsupported_or_overly_complex_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern], anchored=True, backwards=False)


def test_redacts_secrets_and_leaves_other_rows_unchanged(spark):
    body = "TWFkZSB1cA==\n" * 60
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{body}-----END RSA PRIVATE KEY-----"
    cases = {
        'é😀 Token = "0123456789abcdef0123" ok': 'é😀 [REDACTED]" ok',
        "AKIAMADEUPFORATEST1 and AKIASHORT": "[REDACTED] and AKIASHORT",
        f"key:\n{pem}\ndone": "key:\n[REDACTED]\ndone",
        f"ghp_{'Z' * 36} ghp_short": "[REDACTED] ghp_short",
        "ftp://someone:madeup@example.org": "ftp[REDACTED]example.org",
        "f" * 300_000: "[REDACTED]",
    }
    rows = [*enumerate(cases), *EDGE_CASE_ROWS]
    result_df = scan_secrets(make_documents_df(spark, rows))
    actual = [
        (r.doc_id, list(map(tuple, r.spans)), r.text) for r in result_df.collect()
    ]
    expected = [
        (n, expected_spans(text or ""), cases.get(text, text)) for n, text in rows
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    assert "Exchange" not in get_executed_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(make_documents_df(spark, [])).collect() == []
