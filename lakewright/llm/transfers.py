"""Min-plus transfer matrices for finding the minimum-cost repair of a sequence of conversation turns.

A valid conversation is either empty or consists of user/assistant pairs after an optional system turn. A four-state
automaton accepts exactly these. For each start and end state, a sequence's matrix holds the minimum-cost edits that
move the automaton between them. The matrix of two consecutive sequences is the product of their matrices.

Each entry stores its edits as a *rope*, a binary tree that shares subtrees with the factors, so products copy nothing.
Entries in a row are ordered lexicographically by their audit strings (edit codes). That order alone breaks ties, so
only the selected rope is ever flattened.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any

# Automaton states, and transitions keyed by (state, role initial).
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
NEXT_STATE = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
FINAL_STATES = START, AFTER_ASSISTANT

DELETE, INSERT, KEEP, REROLE = "DIKR"

# A rope is a pair of ropes or a leaf. In a leaf, each edit is two characters: its code and the resulting role initial.
Rope = Any
# One row per start state, with an ``(end state, cost, rope)`` entry for each reachable end state.
Matrix = tuple[tuple[tuple[int, int, Rope], ...], ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type, and the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit has a positive cost, and a truncated turn no negative one"
            )


def turn_matrix(
    role_initial: str, must_delete: bool, is_truncated: bool, costs: EditCosts
) -> Matrix:
    """Build the matrix for one turn and any insertions before it. ``must_delete`` forces the turn's deletion."""
    penalty = costs.truncated * is_truncated

    def candidate_edits(state: int) -> Iterator[tuple]:
        yield state, costs.delete, DELETE + " "
        if not must_delete and (state, role_initial) in NEXT_STATE:
            yield NEXT_STATE[state, role_initial], penalty, KEEP + role_initial
        if not must_delete:
            yield NEXT_STATE[
                state, _expected_role(state)
            ], costs.rerole + penalty, REROLE + _expected_role(state)

    return _prepend_insertions(
        [list(candidate_edits(state)) for state in STATES], costs
    )


def closing_matrix(costs: EditCosts) -> Matrix:
    """Build the end-of-conversation matrix: the insertions that complete the conversation, leading back to START."""
    return _prepend_insertions(
        [[(START, 0, "")] * (state in FINAL_STATES) for state in STATES], costs
    )


def product(first: Matrix, second: Matrix) -> Matrix:
    """Return the min-plus product, which is the matrix for ``first`` followed by ``second``."""
    return tuple(
        _min_cost_paths(
            (end, cost1 + cost2, (rope1, rope2))
            for mid, cost1, rope1 in row
            for end, cost2, rope2 in second[mid]
        )
        for row in first
    )


def entry(matrix: Matrix, before: int, after: int) -> tuple[int, list]:
    """Return the cost of the minimum-cost path between two states and the leaves of its rope, in order."""
    [(cost, rope)] = [
        (cost, rope) for end, cost, rope in matrix[before] if end == after
    ]
    leaves, stack = [], [rope]
    while stack:
        if isinstance(rope := stack.pop(), tuple):
            stack += reversed(rope)
        else:
            leaves.append(rope)
    return cost, leaves


def _expected_role(state: int) -> str:
    return "a" if state == AFTER_USER else "u"


def _prepend_insertions(transitions: list[list[tuple]], costs: EditCosts) -> Matrix:
    """Build a matrix that allows up to two insertions before each transition. A third would only revisit a state."""

    def build_row(state: int) -> tuple:
        paths, insertions = [], ""
        for count in range(3):
            paths += [
                (end, count * costs.insert + cost, insertions + edit)
                for end, cost, edit in transitions[state]
            ]
            state, insertions = NEXT_STATE[
                state, _expected_role(state)
            ], insertions + INSERT + _expected_role(state)
        return _min_cost_paths(sorted(paths, key=lambda path: path[2][::2]))

    return tuple(map(build_row, STATES))


def _min_cost_paths(paths: Iterable[tuple]) -> tuple:
    """Keep the first minimum-cost path to each end state, preserving the input's lexicographic order."""
    best = {}
    for path in paths:
        if path[0] not in best or path[1] < best[path[0]][1]:
            best.pop(path[0], None)
            best[path[0]] = path
    return tuple(best.values())
