"""Compile multiple regular expressions into a single minimal DFA over UTF-8 bytes."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can safely delimit texts.
SEPARATOR = 0xFF
MAX_STATES = 20_000
LANE_BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """A DFA with initial state ``start`` and next state ``transitions[state, classes[byte]]``.

    ``accepts[state, i]`` is true if ``state`` is an accepting state for pattern ``i``.
    """

    classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run in lockstep, each speculatively from the start
        state. If the previous lane ends in a different state, the lane is rerun until it converges
        with its first pass, usually within a few bytes. Corrections that extend past a whole lane
        are then propagated sequentially.
        """
        padded = np.pad(data, (0, -len(data) % LANE_BYTES), constant_values=SEPARATOR)
        symbols = np.ascontiguousarray(
            self.classes.take(padded).reshape(-1, LANE_BYTES).T
        )
        table = self.transitions.ravel()
        num_classes = self.transitions.shape[1]
        states = np.empty(symbols.shape, table.dtype)
        current = entry_states = np.full(symbols.shape[1], self.start, table.dtype)
        for step in range(LANE_BYTES):
            current = states[step] = table.take(current * num_classes + symbols[step])
        lanes = np.flatnonzero(entry_states[1:] != states[-1, :-1]) + 1
        current = entry_states[lanes] = states[-1, lanes - 1]
        for step in range(LANE_BYTES):
            current = table.take(current * num_classes + symbols[step, lanes])
            differs = current != states[step, lanes]
            lanes, current = lanes[differs], current[differs]
            if not len(lanes):
                break
            states[step, lanes] = current
        for lane in range(lanes.min(initial=len(entry_states)) + 1, len(entry_states)):
            if states[-1, lane - 1] != entry_states[lane]:
                states[:, lane] = self._walk(states[-1, lane - 1], symbols[:, lane])
        return states.T.ravel()[: len(data)]

    def _walk(self, state: int, symbols: np.ndarray) -> int | list[int]:
        """Return the state after each symbol in a lane, or a scalar if it never changes."""
        if (self.transitions[state, symbols] == state).all():
            return state
        return list(accumulate(symbols.tolist(), self.transitions.item, initial=state))[
            1:
        ]


class _Fragment(NamedTuple):
    """A subpattern's first and last positions as bitsets, and whether it can match empty input."""

    first: int = 0
    last: int = 0
    optional: bool = True


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (highest_bit := bits.bit_length() - 1)
        bits ^= 1 << highest_bit


def _matching_bytes(items: list, ignore_case: bool) -> set[int]:
    class_bytes = bytearray()
    for opcode, value in items:
        if opcode is syntax.LITERAL:
            class_bytes.append(value)
        elif opcode is syntax.RANGE:
            class_bytes.extend(range(value[0], value[1] + 1))
        elif opcode is not syntax.NEGATE:
            raise ValueError(f"spell out the character class {value}")
    byte_set = set(class_bytes + class_bytes.swapcase() if ignore_case else class_bytes)
    return set(range(256)) - byte_set if items[0][0] is syntax.NEGATE else byte_set


class _GlushkovNFA:
    """A Glushkov NFA, with one state per literal byte or character class in the patterns."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.follow: list[int] = []
        self.reading = [0] * 256

    def sequence(self, items: Sequence, ignore_case: bool) -> _Fragment:
        ordered = reversed(list(items)) if self.backwards else items
        return reduce(
            self._chain,
            [self._item(*item, ignore_case) for item in ordered],
            _Fragment(),
        )

    def _chain(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for position in _iter_set_bits(head.last):
            self.follow[position] |= tail.first
        return _Fragment(
            head.first | (tail.first if head.optional else 0),
            tail.last | (head.last if tail.optional else 0),
            head.optional and tail.optional,
        )

    def _item(self, opcode, value, ignore_case: bool) -> _Fragment:
        match opcode:
            case syntax.LITERAL:
                return self._item(syntax.IN, [(opcode, value)], ignore_case)
            case syntax.NOT_LITERAL:
                negated_class = [(syntax.NEGATE, None), (syntax.LITERAL, value)]
                return self._item(syntax.IN, negated_class, ignore_case)
            case syntax.IN:
                position_bit = 1 << len(self.follow)
                self.follow.append(0)
                for byte in _matching_bytes(value, ignore_case) - {SEPARATOR}:
                    self.reading[byte] |= position_bit
                return _Fragment(position_bit, position_bit, False)
            case syntax.SUBPATTERN:
                _, add_flags, del_flags, items = value
                fold_case = (
                    ignore_case or add_flags & re.IGNORECASE
                ) and not del_flags & re.IGNORECASE
                return self.sequence(items, bool(fold_case))
            case syntax.BRANCH:
                branches = [self.sequence(items, ignore_case) for items in value[1]]
                return _Fragment(
                    *[reduce(or_, field) for field in zip(*branches, strict=True)]
                )
            case syntax.MAX_REPEAT:
                return self._repeat(*value, ignore_case)
        raise ValueError(f"{opcode} is not supported in a scanning rule")

    def _repeat(
        self, min_count: int, max_count: int, items: Sequence, ignore_case: bool
    ) -> _Fragment:
        unbounded = max_count is syntax.MAXREPEAT
        copies = [
            self.sequence(items, ignore_case)
            for _ in range(min_count + 1 if unbounded else max_count)
        ]
        copies[min_count:] = [
            copy._replace(optional=True) for copy in copies[min_count:]
        ]
        if unbounded:
            self._chain(copies[-1], copies[-1])
        return reduce(self._chain, copies, _Fragment())


def compile_patterns(
    patterns: Sequence[str], *, anchored: bool, backwards: bool
) -> Automaton:
    """Compile patterns into one DFA by subset construction, then minimise it.

    Patterns may use literals, ASCII classes, groups, ``|``, greedy quantifiers and the ``i`` flag.
    Unless ``anchored``, a match may begin at any byte. With ``backwards``, the automaton reads
    reversed text, so it accepts at the start of each match.
    """
    nfa = _GlushkovNFA(backwards)
    trees = [syntax.parse(pattern.encode()) for pattern in patterns]
    fragments = [
        nfa.sequence(tree, bool(tree.state.flags & re.IGNORECASE)) for tree in trees
    ]
    if any(fragment.optional for fragment in fragments):
        raise ValueError("a scanning rule must not match the empty text")
    start_bit = 1 << len(nfa.follow)
    nfa.follow.append(reduce(or_, [fragment.first for fragment in fragments], 0))

    class_masks = list(dict.fromkeys(nfa.reading))
    subsets = [start_bit]
    state_ids = {start_bit: 0}
    transitions = []
    for subset in subsets:
        reachable = reduce(
            or_, [nfa.follow[position] for position in _iter_set_bits(subset)], 0
        )
        targets = [
            reachable & mask | (0 if anchored else start_bit) for mask in class_masks
        ]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(f"the rules need more than {MAX_STATES} states")
        transitions.append([state_ids[target] for target in targets])
    return _minimise(
        Automaton(
            np.array([class_masks.index(mask) for mask in nfa.reading], np.uint8),
            np.array(transitions),
            np.array(
                [
                    [bool(subset & fragment.last) for fragment in fragments]
                    for subset in subsets
                ]
            ),
            start=0,
        )
    )


def _minimise(dfa: Automaton) -> Automaton:
    """Merge equivalent states using Moore's partition refinement algorithm."""
    signatures, num_blocks = dfa.accepts, 0
    while True:
        _, representatives, block_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == num_blocks:
            transitions = block_ids[dfa.transitions[representatives]].astype(np.int32)
            return Automaton(
                dfa.classes,
                transitions,
                dfa.accepts[representatives],
                int(block_ids[0]),
            )
        signatures = np.column_stack([block_ids, block_ids[dfa.transitions]])
        num_blocks = len(representatives)
