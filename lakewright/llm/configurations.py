"""Plan sequence packing using only the histogram of piece lengths.

A *configuration* is a list of lengths that fit in one sequence. The configuration linear program (LP) chooses how often
to use each one so that every piece has a slot and the number of sequences is minimized (Gilmore and Gomory, 1961).

1. Adjacent lengths are grouped into classes, each represented by its longest length (Karmarkar and Karp, 1982).
2. The LP over the classes is solved with multiplicative weights (Plotkin, Shmoys and Tardos, 1995). Each class has a
   price, a knapsack solver finds the highest-value configuration, and using it lowers the prices of its classes.
3. The solution is rounded to whole sequences, and their slots are assigned actual lengths. Leftovers are replanned.

The running time depends on the capacity and the number of classes, and is nearly independent of the number of pieces.
"""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

Configuration = tuple[int, ...]

MAX_LENGTH_CLASSES = 64
# The solver covers the full demand this many times, each time lowering a class's price by the fraction STEP_SIZE.
COVERING_ITERATIONS = 24
STEP_SIZE = 0.04


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, max_classes: int = MAX_LENGTH_CLASSES
) -> dict[Configuration, int]:
    """Return the number of sequences per configuration, with exactly ``histogram[length]`` total slots per length."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Only lengths from 1 to {capacity} can be packed")
    unassigned = _UnassignedPieces(histogram)
    plan = Counter()
    while unassigned.counts:
        amounts = solve_lp_relaxation(
            coarsen_histogram(unassigned.counts, max_classes), capacity
        )
        for slots, copies in _round_amounts(amounts):
            while copies and unassigned.counts:
                configuration, num_filled = unassigned.fill(slots, copies, capacity)
                plan[configuration] += num_filled
                copies -= num_filled
    return dict(plan)


def coarsen_histogram(histogram: Mapping[int, int], max_classes: int) -> dict[int, int]:
    """Greedily merge bins into the next longer one, least added padding first, until at most ``max_classes`` remain."""
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[length] for length in lengths])
    while len(lengths) > max_classes:
        index = np.argmin(np.diff(lengths) * counts[:-1])
        counts[index + 1] += counts[index]
        lengths, counts = np.delete(lengths, index), np.delete(counts, index)
    return dict(zip(lengths.tolist(), counts.tolist()))


def solve_lp_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Return fractional configuration amounts that cover every piece with a near-minimal total.

    Prices start proportional to the lengths, which is optimal when a zero-waste packing exists. The first pass only
    warms up the prices; the returned amounts come from the second pass.
    """
    lengths = np.array(list(histogram))
    demands = np.array(list(histogram.values()))
    knapsack = KnapsackSolver(lengths, demands, capacity)
    prices = lengths / capacity
    for _ in ("learning", "solving"):
        amounts = defaultdict(float)
        coverage = np.zeros(len(lengths))
        while (is_active := coverage < COVERING_ITERATIONS).any():
            counts = knapsack.best(prices * is_active)
            amount = float(1 / (counts / demands).max())
            amounts[
                tuple(sorted(np.repeat(lengths, counts).tolist(), reverse=True))
            ] += (amount / COVERING_ITERATIONS)
            coverage_gain = amount * counts / demands
            coverage += coverage_gain
            prices = prices * (1 - STEP_SIZE) ** coverage_gain
            if is_active.all():
                learned_prices = prices / prices.max()
        prices = learned_prices
    return dict(amounts)


class KnapsackSolver:
    """Bounded knapsack solver that finds the highest-value configuration by dynamic programming over the capacity.

    The available copies of each length that fit are split into 0/1 bundles of 1, 2, 4 and so on (binary splitting).
    Row ``n`` of the DP table holds the maximum value achievable with the first ``n`` bundles at each capacity.
    """

    def __init__(self, lengths: np.ndarray, available: np.ndarray, capacity: int):
        self.bundles = [
            (class_index, copies, copies * length)
            for class_index, (length, max_copies) in enumerate(
                zip(lengths.tolist(), available.tolist())
            )
            for copies in _binary_split(min(max_copies, capacity // length))
        ]
        self.table = np.zeros((len(self.bundles) + 1, capacity + 1), np.float32)

    def best(self, prices: np.ndarray) -> np.ndarray:
        """Return the count of each length in the highest-value configuration at the given prices."""
        values = prices.tolist()
        steps = list(
            zip(
                (bundle for bundle in self.bundles if values[bundle[0]]),
                self.table,
                self.table[1:],
            )
        )
        for (class_index, copies, size), prev_row, row in steps:
            row[:size] = prev_row[:size]
            np.maximum(
                prev_row[size:],
                prev_row[:-size] + copies * values[class_index],
                out=row[size:],
            )
        counts = np.zeros(len(prices), int)
        remaining_capacity = self.table.shape[1] - 1
        for (class_index, copies, size), prev_row, row in reversed(steps):
            if row[remaining_capacity] > prev_row[remaining_capacity]:
                counts[class_index] += copies
                remaining_capacity -= size
        return counts


def _binary_split(total: int) -> Iterator[int]:
    """Split ``total`` into powers of two plus a remainder, so that every smaller number is a subset sum."""
    part = 1
    while total > 0:
        yield min(part, total)
        total, part = total - part, 2 * part


def _round_amounts(
    amounts: Mapping[Configuration, float],
) -> Iterator[tuple[Configuration, int]]:
    """Round amounts to integers, longest slots first, carrying the rounding error to the next, similar configuration."""
    exact_total, rounded_total = 0.0, 0
    for slots in sorted(amounts, reverse=True):
        exact_total += amounts[slots]
        yield slots, math.ceil(exact_total) - rounded_total
        rounded_total = math.ceil(exact_total)


class _UnassignedPieces:
    """Tracks the pieces not yet assigned to a sequence."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = {length: count for length, count in histogram.items() if count}
        self.lengths = sorted(self.counts)

    def fill(
        self, slots: Configuration, max_copies: int, capacity: int
    ) -> tuple[Configuration, int]:
        """Assign pieces to up to ``max_copies`` identical sequences; return their configuration and how many were filled.

        Each slot takes the longest piece that fits the slot plus the slack. Remaining slack is used to add more pieces,
        then to swap in longer ones. This never requires an extra sequence, because a displaced shorter piece fits in
        the slot of the piece that replaced it.
        """
        selected, slack = Counter(), capacity - sum(slots)
        for slot in slots:
            slack += slot - self._take_best_fit(slot + slack, selected)
        while length := self._take_best_fit(slack, selected):
            slack -= length
        for length in sorted(selected.elements(), reverse=True):
            selected[length] -= 1
            slack += length - self._take_best_fit(length + slack, selected)

        selected = +selected
        num_filled = min(
            max_copies,
            *(self.counts[length] // count for length, count in selected.items()),
        )
        for length, count in selected.items():
            self.counts[length] -= num_filled * count
            if not self.counts[length]:
                del (
                    self.counts[length],
                    self.lengths[bisect_right(self.lengths, length) - 1],
                )
        return tuple(sorted(selected.elements(), reverse=True)), num_filled

    def _take_best_fit(self, max_length: int, selected: Counter) -> int:
        """Add the longest available piece of at most ``max_length`` to ``selected``; return its length, or 0 if none."""
        for index in reversed(range(bisect_right(self.lengths, max_length))):
            if selected[length := self.lengths[index]] < self.counts[length]:
                selected[length] += 1
                return length
        return 0
