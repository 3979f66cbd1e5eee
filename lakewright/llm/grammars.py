"""Batch evaluation of many similar sequences using a shared, compressed grammar.

Re-Pair (Larsson and Moffat, 1999) replaces the most frequent adjacent pair with a new symbol until no pair occurs
twice. For an associative operation, each rule's value is then computed once from its two child symbols and reused
wherever the rule occurs, in any sequence.
"""

import heapq
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple, TypeVar

T = TypeVar("T")

# Separator between sequences; never part of a pair.
_SEQUENCE_BOUNDARY = -1


class Grammar(NamedTuple):
    """Grammar-compressed sequences. Terminals are numbered first, followed by one symbol per pair in ``rules``."""

    rules: list[tuple[int, int]]
    sequences: list[list[int]]

    def evaluate(
        self, terminal_values: Sequence[T], combine: Callable[[T, T], T]
    ) -> list[T]:
        """Return the value of each sequence, evaluating the rules bottom-up from the terminal values."""
        values = list(terminal_values)
        for left, right in self.rules:
            values.append(combine(values[left], values[right]))
        return [
            reduce(combine, (values[symbol] for symbol in sequence))
            for sequence in self.sequences
        ]


def build_re_pair_grammar(
    sequences: Sequence[Sequence[int]], num_terminals: int
) -> Grammar:
    """Build a grammar for non-empty sequences of symbols below ``num_terminals``, in O(n log n) time for n symbols."""
    symbols = [
        _SEQUENCE_BOUNDARY,
        *(
            symbol
            for sequence in sequences
            for symbol in (*sequence, _SEQUENCE_BOUNDARY)
        ),
    ]
    next_pos = list(range(1, len(symbols) + 1))
    prev_pos = list(range(-1, len(symbols) - 1))
    pair_positions = defaultdict(set)
    dirty_pairs = set()
    pair_heap = []
    rules = []

    def index_pair(pos: int) -> None:
        if _SEQUENCE_BOUNDARY not in (pair := (symbols[pos], symbols[next_pos[pos]])):
            pair_positions[pair].add(pos)
            dirty_pairs.add(pair)

    def replace_pair(pos: int, symbol: int) -> None:
        right_pos = next_pos[pos]
        for start in prev_pos[pos], pos, right_pos:
            pair_positions[symbols[start], symbols[next_pos[start]]].discard(start)
        symbols[pos], next_pos[pos], prev_pos[next_pos[right_pos]] = (
            symbol,
            next_pos[right_pos],
            pos,
        )
        index_pair(prev_pos[pos])
        index_pair(pos)

    for pos in range(len(symbols) - 1):
        index_pair(pos)
    while True:
        while dirty_pairs:
            if len(pair_positions[pair := dirty_pairs.pop()]) > 1:
                heapq.heappush(pair_heap, (-len(pair_positions[pair]), pair))
        if not pair_heap:
            break
        neg_count, pair = heapq.heappop(pair_heap)
        if -neg_count != len(pair_positions[pair]):
            dirty_pairs.add(pair)
            continue
        for pos in sorted(pair_positions[pair]):
            # Occurrences overlap in a run of identical symbols, so replacing one invalidates the next.
            if pos in pair_positions[pair]:
                replace_pair(pos, num_terminals + len(rules))
        rules.append(pair)

    compressed, pos = [], 0
    while pos < len(symbols) - 1:
        if symbols[pos] == _SEQUENCE_BOUNDARY:
            compressed.append([])
        else:
            compressed[-1].append(symbols[pos])
        pos = next_pos[pos]
    return Grammar(rules, compressed)
