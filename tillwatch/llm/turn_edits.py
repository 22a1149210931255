"""Find the minimum-cost edits that make conversation roles match ``(system? (user assistant)+)?``.

A conversation is encoded as one character per row, representing its role and fault, then ``END``.
An ``audit`` is an edit script, in which insertions belong to the row they precede. This makes a
segment's edit scripts prefix-free, so the lexicographically smallest script for a conversation is
the concatenation of the smallest scripts for its segments.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_position, arrow_udf, char, lit

from tillwatch.llm.batches import slice_texts_by_size
from tillwatch.llm.grammar import SolvedGrammar

KEEP, REROLE, DELETE, INSERT = "KRDI"
SOUND, TRUNCATED, UNUSABLE = range(3)
ROLE_INITIALS = "?sua"

# The automaton's state is the last role emitted. ``END`` resets it to ``OUTSIDE``.
OUTSIDE, SYSTEM, USER, ASSISTANT = STATES = range(4)
_NEXT_ROLE = {OUTSIDE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

_FIRST_LETTER = ord("a")
_END_SYMBOL = 3 * len(ROLE_INITIALS)
END = chr(_FIRST_LETTER + _END_SYMBOL)

SYMBOLS_PER_GRAMMAR = 200_000
_TRANSFER_SHAPE = (2, len(STATES), len(STATES))
_PLAN_SCHEMA = "struct<cost: long, audit: string, written: array<struct<source: int, role: string>>>"
_WRITTEN_TYPE = pa.list_(pa.struct({"source": pa.int32(), "role": pa.string()}))
_ROUTE_TYPE = pa.list_(pa.struct({"entry": pa.int32(), "exit": pa.int32()}))


@dataclass(frozen=True)
class EditCosts:
    """The positive cost of each edit, and the penalty for retaining a ``truncated`` row."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


def encode_turn(role_initial: Column, fault: Column) -> Column:
    """Encode a row's role initial and fault code as a single character."""
    role = array_position(lit(list(ROLE_INITIALS[1:])), role_initial)
    return char(_FIRST_LETTER + fault * len(ROLE_INITIALS) + role)


def _moves(symbol: int, state: int, costs: EditCosts) -> Iterator[tuple[int, str, int]]:
    """Yield ``(cost, edit script, next state)`` for each transition on ``symbol``."""
    fault, role = divmod(symbol, len(ROLE_INITIALS))
    penalty = costs.truncated if fault == TRUNCATED else 0
    # A third insertion would only revisit a state that was already reached.
    for insertions in range(3):
        insert_cost = insertions * costs.insert
        script = INSERT * insertions
        if symbol == _END_SYMBOL:
            if state in (OUTSIDE, ASSISTANT):
                yield insert_cost, script, OUTSIDE
        else:
            yield insert_cost + costs.delete, script + DELETE, state
            if fault != UNUSABLE:
                yield insert_cost + penalty + costs.rerole, script + REROLE, _NEXT_ROLE[
                    state
                ]
                if role == _NEXT_ROLE[state] or (state, role) == (OUTSIDE, SYSTEM):
                    yield insert_cost + penalty, script + KEEP, role
        state = _NEXT_ROLE[state]


class EditPlanner:
    """Column functions that plan edits for encoded conversations, sharing one grammar per batch."""

    def __init__(self, costs: EditCosts):
        self._terminals = np.zeros((_END_SYMBOL + 1, *_TRANSFER_SHAPE))
        self._audits: dict[tuple[int, int, int], str] = {}
        for symbol, entry_state in product(range(_END_SYMBOL + 1), STATES):
            best = dict.fromkeys(STATES, (np.inf, ""))
            for cost, script, exit_state in _moves(symbol, entry_state, costs):
                best[exit_state] = min(best[exit_state], (cost, script))
            for rank, exit_state in enumerate(
                sorted(STATES, key=lambda state: best[state][1])
            ):
                self._terminals[symbol, :, entry_state, exit_state] = (
                    best[exit_state][0],
                    rank,
                )
                self._audits[symbol, entry_state, exit_state] = best[exit_state][1]

    def plan(
        self, encoded_turns: Column, entry_state: Column, exit_state: Column
    ) -> Column:
        """Return the best plan between two states: ``cost``, ``audit`` and ``written`` messages.

        Each output message has a ``source`` index into the usable rows (null if inserted) and a
        new ``role`` (null if unchanged).
        """

        @arrow_udf(_PLAN_SCHEMA)
        def plan_edits(
            encoded_turns: pa.Array, entry_states: pa.Array, exit_states: pa.Array
        ) -> pa.Array:
            state_pairs = list(
                zip(entry_states.to_pylist(), exit_states.to_pylist(), strict=True)
            )
            plans = []
            for row_slice, grammar, roots in self._solve(encoded_turns):
                plan_keys = [
                    (root, *states)
                    for root, states in zip(roots, state_pairs[row_slice], strict=True)
                ]
                plans_by_key = {
                    key: self._follow(grammar, *key) for key in set(plan_keys)
                }
                plans += map(plans_by_key.get, plan_keys)
            fields = {
                "cost": pa.int64(),
                "audit": pa.string(),
                "written": _WRITTEN_TYPE,
            }
            return pa.array(plans, pa.struct(fields))

        return plan_edits(encoded_turns, entry_state, exit_state)

    def transfer(self, encoded_turns: Column) -> Column:
        """Return the transfer matrix of an encoded conversation segment, serialized as bytes."""

        @arrow_udf("binary")
        def compute_transfer(encoded_turns: pa.Array) -> pa.Array:
            solutions = (
                (grammar, roots) for _, grammar, roots in self._solve(encoded_turns)
            )
            matrices = (
                grammar.transfers[root]
                for grammar, roots in solutions
                for root in roots
            )
            return pa.array((matrix.tobytes() for matrix in matrices), pa.binary())

        return compute_transfer(encoded_turns)

    def _solve(
        self, encoded_turns: pa.Array
    ) -> Iterator[tuple[slice, SolvedGrammar, list[int]]]:
        for row_slice in slice_texts_by_size(encoded_turns, SYMBOLS_PER_GRAMMAR):
            dict_array = encoded_turns[row_slice].dictionary_encode()
            distinct_texts = dict_array.dictionary.to_pylist()
            sequences = [
                [ord(letter) - _FIRST_LETTER for letter in text]
                for text in distinct_texts
            ]
            grammar = SolvedGrammar(sequences, self._terminals)
            yield row_slice, grammar, [
                grammar.roots[idx] for idx in dict_array.indices.to_pylist()
            ]

    def _follow(
        self, grammar: SolvedGrammar, root: int, entry_state: int, exit_state: int
    ) -> tuple:
        scripts, messages, source_idx = [], [], 0
        for symbol, state, next_state in grammar.path(root, entry_state, exit_state):
            scripts.append(script := self._audits[symbol, state, next_state])
            for edit in script.removesuffix(DELETE):
                state = _NEXT_ROLE[state]
                role = None if edit == KEEP else _ROLE_NAMES[state]
                messages.append((None if edit == INSERT else source_idx, role))
            source_idx += symbol // len(ROLE_INITIALS) < UNUSABLE
        cost, _ = grammar.transfers[root, :, entry_state, exit_state]
        return int(cost), "".join(scripts), messages


def _chain(transfers: bytes) -> tuple[SolvedGrammar, int]:
    matrices = np.frombuffer(transfers).reshape(-1, *_TRANSFER_SHAPE)
    grammar = SolvedGrammar([range(len(matrices))], matrices)
    return grammar, grammar.roots[0]


def compose_transfers(transfers: Column) -> Column:
    """Compose the concatenated transfer matrices of consecutive segments into a single matrix."""

    @arrow_udf("binary")
    def multiply_transfers(matrix_chains: pa.Array) -> pa.Array:
        solutions = map(_chain, matrix_chains.to_pylist())
        return pa.array(
            (grammar.transfers[root].tobytes() for grammar, root in solutions),
            pa.binary(),
        )

    return multiply_transfers(transfers)


def find_best_route(
    transfers: Column, entry_state: Column, exit_state: Column
) -> Column:
    """Return each consecutive segment's ``entry`` and ``exit`` state on the minimum-cost path."""

    @arrow_udf("array<struct<entry: int, exit: int>>")
    def find_segment_states(
        matrix_chains: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        path_queries = zip(
            map(_chain, matrix_chains.to_pylist()),
            entry_states.to_pylist(),
            exit_states.to_pylist(),
        )
        paths = (
            grammar.path(root, *states) for (grammar, root), *states in path_queries
        )
        return pa.array(([step[1:] for step in path] for path in paths), _ROUTE_TYPE)

    return find_segment_states(transfers, entry_state, exit_state)
