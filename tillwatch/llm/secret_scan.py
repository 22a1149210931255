"""Find and redact credentials, with all rules compiled into one deterministic automaton (DFA)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col
from pyspark.sql.pandas.types import to_arrow_type

from tillwatch.frames import struct_of
from tillwatch.llm.automaton import SEPARATOR, compile_patterns
from tillwatch.llm.batches import get_bytes_and_offsets, slice_texts_by_size
from tillwatch.llm.columns import sanitized_text

PLACEHOLDER = "[REDACTED]"
SCAN_RESULT_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long>>, redacted string"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost-longest, non-overlapping matches of ``pattern``.

    If ``confirm`` is set, a match that does not also fully match it is discarded and not retried.
    """

    kind: str
    pattern: str
    confirm: str | None = None


def make_prefix_rule(kind: str, prefix: str, char_class: str, min_length: int) -> Rule:
    """Build a rule for a prefix followed by at least ``min_length`` characters from ``char_class``.

    Checking the length only in the confirmation pattern keeps the combined DFA small.
    """
    return Rule(
        kind, f"{prefix}{char_class}+", f"{prefix}{char_class}{{{min_length},}}"
    )


GENERIC_RULES = (
    make_prefix_rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "[A-Za-z0-9+/_.=-]",
        12,
    ),
    make_prefix_rule("access", "AKIA", "[A-Z0-9]", 14),
    Rule("hex", "[0-9a-f]{16,}"),
)
# The published formats of common credentials.
FORMAT_RULES = (
    make_prefix_rule("github", "(gh[opsur]|github_pat)_", "[A-Za-z0-9_]", 36),
    make_prefix_rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 20),
    make_prefix_rule("stripe", "[rs]k_live_", "[A-Za-z0-9]", 20),
    make_prefix_rule("google", "AIza", "[A-Za-z0-9_-]", 35),
    make_prefix_rule("bearer", "Bearer ", "[A-Za-z0-9._~+/=-]", 32),
    make_prefix_rule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 16
    ),
    Rule("login", "://[A-Za-z0-9._%-]+:[A-Za-z0-9._%!$&*+=~-]+@"),
    Rule(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]+(-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


class _MatchEndFinder:
    """Finds the end offsets of one rule's matches, given their start offsets."""

    def __init__(self, rule: Rule):
        patterns = [rule.pattern, rule.confirm or rule.pattern]
        automaton = compile_patterns(patterns, anchored=True, backwards=False)
        self._moves = automaton.transitions[:, automaton.classes].tolist()
        self._matches, self._confirms = automaton.accepts.T.tolist()
        self._start = automaton.start

    def spans(self, data: memoryview, starts: np.ndarray) -> Iterator[tuple[int, int]]:
        dead_state = self._moves[self._start][SEPARATOR]
        index = 0
        while index < len(starts):
            start, state = int(starts[index]), self._start
            for position, byte in enumerate(data[start:], start + 1):
                state = self._moves[state][byte]
                if state == dead_state:
                    break
                if self._matches[state]:
                    end, confirmed = position, self._confirms[state]
            if confirmed:
                yield start, end
            index = starts.searchsorted(end)


class Scanner:
    """Finds the match start offsets for all rules in a single backward pass over the bytes.

    Only the matches are rescanned, to find their end offsets.
    """

    def __init__(self, rules: Sequence[Rule]):
        self._kinds = [rule.kind for rule in rules]
        self._extents = [_MatchEndFinder(rule) for rule in rules]
        self._combined = compile_patterns(
            [rule.pattern for rule in rules], anchored=False, backwards=True
        )

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return ``(kind, start, end)`` code point spans per text, sorted by start, then rule."""
        data, text_offsets = get_bytes_and_offsets(texts)
        data = np.insert(data, text_offsets[1:], SEPARATOR)
        text_offsets = text_offsets + np.arange(len(text_offsets))
        states = self._combined.states(data[::-1])[::-1]
        accepts = self._combined.accepts
        starts = np.flatnonzero(accepts.any(axis=1).take(states))
        matches = sorted(
            (start, rule_idx, end)
            for rule_idx, end_finder in enumerate(self._extents)
            for start, end in end_finder.spans(
                data.data, starts[accepts[states[starts], rule_idx]]
            )
        )

        continuation_offsets = np.flatnonzero(data >> 6 == 0b10)
        spans = [[] for _ in range(len(texts))]
        for start, rule_idx, end in matches:
            row = text_offsets.searchsorted(start, "right") - 1
            byte_offsets = np.array([text_offsets[row], start, end])
            text_start, start, end = (
                byte_offsets - continuation_offsets.searchsorted(byte_offsets)
            ).tolist()
            spans[row].append(
                (self._kinds[rule_idx], start - text_start, end - text_start)
            )
        return spans


def _redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, last_end = [], 0
    for _, start, end in spans:
        if start >= last_end:
            parts += [text[last_end:start], PLACEHOLDER]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])


@cache
def _get_scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def find_secrets(text: Column, rules: Sequence[Rule] = RULES) -> tuple[Column, Column]:
    """Return columns for the secret spans and the redacted text. Selecting both scans only once."""
    scanner = _get_scanner(tuple(rules))
    result_type = to_arrow_type(struct_of(SCAN_RESULT_SCHEMA))

    @arrow_udf(SCAN_RESULT_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        spans_by_row = [
            spans
            for row_slice in slice_texts_by_size(texts)
            for spans in scanner.scan(texts[row_slice])
        ]
        results = [
            (spans, _redact(texts[row].as_py(), spans) if spans else None)
            for row, spans in enumerate(spans_by_row)
        ]
        return pa.array(results, result_type)

    result = scan(sanitized_text(text))
    return result["spans"], coalesce(result["redacted"], text)


def scan_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, secret ``spans`` and redacted ``text``.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Spans of different
    kinds may overlap, in which case they share one placeholder. No shuffle is required.

    Each row is scanned independently and without truncation, including duplicates and rows with a
    null id. Null and empty texts have no spans and are returned unchanged. Other columns are
    ignored, and empty input produces empty output.
    """
    spans, redacted = find_secrets(col("text"), rules)
    return documents.select("doc_id", spans.alias("spans"), redacted.alias("text"))
