"""Minimum-cost paths of a small automaton over many sequences, using grammar compression.

Re-Pair (Larsson and Moffat, 2000) compresses the sequences into one grammar of binary rules. A
symbol's effect on the automaton is a min-plus matrix from entry to exit state, and a rule's matrix
is the product of its children's. Each phrase is therefore solved once, however often it occurs.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import accumulate, batched

import numpy as np

Pair = tuple[int, int]

COST, RANK = 0, 1
_GAP = -1


def re_pair(
    sequences: Sequence[Sequence[int]], terminals: int
) -> tuple[list[Pair], list[list]]:
    """Replace the most frequent adjacent pair with a new symbol until no pair repeats.

    Returns the rules, numbered starting at ``terminals``, and the compressed sequences.
    """
    text = [_GAP, *(symbol for sequence in sequences for symbol in (*sequence, _GAP))]
    prev_pos = list(range(-1, len(text) - 1))
    next_pos = list(range(1, len(text) + 1))
    occurrences: dict[Pair, set[int]] = defaultdict(set)
    for pos, pair in enumerate(zip(text, text[1:])):
        occurrences[pair].add(pos)
    queue = [
        (-len(positions), pair)
        for pair, positions in occurrences.items()
        if _GAP not in pair
    ]
    heapify(queue)

    rules = []
    while queue:
        queued_count, pair = heappop(queue)
        count = len(occurrences[pair])
        if count < 2:
            continue
        if count != -queued_count:
            heappush(queue, (-count, pair))
            continue
        symbol, new_pairs = terminals + len(rules), set()
        rules.append(pair)
        for pos in sorted(occurrences[pair]):
            # Occurrences overlap in a run of one symbol; skip any consumed by the last replacement.
            if pos not in occurrences[pair]:
                continue
            left, second = prev_pos[pos], next_pos[pos]
            for start in (left, pos, second):
                occurrences[text[start], text[next_pos[start]]].discard(start)
            text[pos], next_pos[pos], prev_pos[next_pos[second]] = (
                symbol,
                next_pos[second],
                pos,
            )
            for start in (left, pos):
                new_pairs.add(new_pair := (text[start], text[next_pos[start]]))
                occurrences[new_pair].add(start)
        for new_pair in new_pairs:
            if _GAP not in new_pair:
                heappush(queue, (-len(occurrences[new_pair]), new_pair))

    def iter_sequence(separator_pos: int) -> Iterator[int]:
        pos = next_pos[separator_pos]
        while text[pos] != _GAP:
            yield text[pos]
            pos = next_pos[pos]

    separators = list(
        accumulate((len(sequence) + 1 for sequence in sequences), initial=0)
    )
    return rules, [
        list(iter_sequence(separator_pos)) for separator_pos in separators[:-1]
    ]


def _min_plus_multiply(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return batched min-plus products of transfer matrices and each path's intermediate state."""
    costs = left[:, COST, :, :, None] + right[:, COST, None, :, :]
    n_states = costs.shape[-1]
    mid_state = (costs * n_states + left[:, RANK, :, :, None]).argmin(axis=2)
    sort_key = np.take_along_axis(left[:, RANK], mid_state, axis=2) * n_states
    sort_key += np.take_along_axis(right[:, RANK], mid_state, axis=1)
    return (
        np.stack([costs.min(axis=2), sort_key.argsort(axis=2).argsort(axis=2)], axis=1),
        mid_state,
    )


class SolvedGrammar:
    """A shared grammar for non-empty sequences, with a transfer matrix for every rule.

    A transfer has shape ``(2, states, states)``. ``[COST]`` is the minimum cost from each entry
    state to each exit state, or infinity if unreachable. ``[RANK]`` orders the paths from one entry
    state by preference. Cost ties are broken by preference at the first step where paths differ.
    Each rule stores its paths as ropes: its two children and the intermediate state.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], terminals: np.ndarray):
        self._first_rule = len(terminals)
        self.rules, compressed = re_pair(sequences, self._first_rule)
        self.roots = [self._join(symbols) for symbols in compressed]

        heights = [0] * self._first_rule
        for left, right in self.rules:
            heights.append(1 + max(heights[left], heights[right]))
        children = np.array([(0, 0)] * self._first_rule + self.rules)
        self.transfers = np.resize(terminals, (len(heights), *terminals.shape[1:]))
        self._middles = np.zeros((len(heights), *terminals.shape[2:]), np.int8)
        by_height = np.argsort(heights, kind="stable")
        for level in np.split(by_height, np.cumsum(np.bincount(heights)))[1:-1]:
            left, right = self.transfers[children[level].T]
            self.transfers[level], self._middles[level] = _min_plus_multiply(
                left, right
            )

    def path(
        self, symbol: int, entry_state: int, exit_state: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the terminals a symbol expands to, with entry and exit states on the best path."""
        stack = [(symbol, entry_state, exit_state)]
        while stack:
            symbol, entry_state, exit_state = stack.pop()
            if symbol < self._first_rule:
                yield symbol, entry_state, exit_state
            else:
                left, right = self.rules[symbol - self._first_rule]
                mid_state = self._middles.item(symbol, entry_state, exit_state)
                stack += [
                    (right, mid_state, exit_state),
                    (left, entry_state, mid_state),
                ]

    def _join(self, symbols: list[int]) -> int:
        """Reduce a compressed sequence to one root symbol by adding a balanced tree of rules."""
        while len(symbols) > 1:
            unpaired = [symbols.pop()] if len(symbols) % 2 else []
            first_new_symbol = self._first_rule + len(self.rules)
            self.rules += batched(symbols, 2)
            symbols = [
                *range(first_new_symbol, self._first_rule + len(self.rules)),
                *unpaired,
            ]
        return symbols[0]
