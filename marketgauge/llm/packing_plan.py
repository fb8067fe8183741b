"""Plan sequence packing from a histogram of chunk lengths.

Uses linear grouping (Fernandez de la Vega and Lueker, 1981): large lengths are rounded up within groups of equal
cardinality, a linear program selects configurations of the rounded sizes, actual lengths are substituted for the
rounded ones, and the remaining chunks are packed by best fit. Identical sequences are stored as one pattern with a
count, so the cost depends on the capacity rather than the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# Relative gap to the lower bound on the sequence count at which the linear program stops.
TOLERANCE = 1e-4
EPSILON = 1e-9
# Pairs of (large-chunk threshold as a fraction of capacity, number of groups). A lower threshold optimises more
# chunks, but allows so many configurations that it needs coarser rounding.
GROUPINGS = ((1 / 3, 512), (1 / 5, 128), (1 / 10, 64))


class PackingPattern(NamedTuple):
    """``count`` identical sequences, each with ``parts`` as (length, repeats) pairs and ``room`` unused tokens."""

    room: int
    count: int
    parts: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, repeats: int, count: int) -> PackingPattern:
        return PackingPattern(
            self.room - length * repeats, count, (*self.parts, (length, repeats))
        )


def plan_sequences(
    counts: Mapping[int, int],
    capacity: int,
    groupings: Sequence[tuple[float, int]] = GROUPINGS,
) -> list[PackingPattern]:
    """Pack ``counts[length]`` chunks of each length with every grouping; return the plan with the fewest sequences."""
    plans = [
        _pack_with_linear_grouping(counts, capacity, n_groups, fraction * capacity)
        for fraction, n_groups in groupings
    ]
    return min(plans, key=lambda plan: sum(pattern.count for pattern in plan))


def _pack_with_linear_grouping(
    counts: Mapping[int, int], capacity: int, n_groups: int, large_threshold: float
) -> list[PackingPattern]:
    groups = split_into_equal_groups(
        {length: n for length, n in counts.items() if length > large_threshold},
        n_groups,
    )
    sizes = list(groups)
    patterns = []
    if sizes:
        demands = [sum(n for _, n in groups[size]) for size in sizes]
        for configuration, count in solve_configuration_lp(
            np.array(sizes), np.array(demands), capacity
        ):
            config_patterns = [PackingPattern(capacity, count)]
            for size in np.repeat(sizes, configuration).tolist():
                config_patterns = [
                    updated
                    for pattern in config_patterns
                    for updated in _assign_group_pieces(pattern, groups[size])
                ]
            patterns += [pattern for pattern in config_patterns if pattern.parts]

    remaining = Counter(counts)
    for pattern in patterns:
        for length, repeats in pattern.parts:
            remaining[length] -= repeats * pattern.count
    return best_fit_decreasing(patterns, +remaining, capacity)


def split_into_equal_groups(
    counts: Mapping[int, int], n_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Split chunks, longest first, into equal-cardinality groups, mapping rounded size to (length, count) members."""
    cardinality = -(-sum(counts.values()) // n_groups)
    groups, free_slots = {}, 0
    for length, n in sorted(counts.items(), reverse=True):
        while n:
            if not free_slots:
                members = groups.setdefault(length, deque())
                free_slots = cardinality
            n_assigned = min(n, free_slots)
            members.append((length, n_assigned))
            n = n - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return sequence configurations (a chunk count per size) and the usage count of each, rounded down.

    Solves the configuration LP by column generation (Gilmore and Gomory, 1961). Every iterate is feasible, so
    stopping early may use extra sequences but never drops chunks.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / np.diag(basis))
    # Perturb the demands: equal values would cause a tie at nearly every pivot.
    solution = basis_inv @ (
        demands + np.random.default_rng(0).uniform(1e-4, 1e-3, len(sizes))
    )
    for _ in range(20 * len(sizes)):
        candidates = _solve_pricing_knapsack(sizes, basis_inv.sum(axis=0), capacity)
        if (candidates @ basis_inv.sum(axis=0)).max() <= 1 + TOLERANCE:
            break
        for _ in sizes:
            total_prices = candidates @ basis_inv.sum(axis=0)
            if total_prices.max() <= 1 + EPSILON:
                break
            entering = candidates[total_prices.argmax()]
            direction = basis_inv @ entering
            leaving = np.argmin(
                np.divide(
                    solution,
                    direction,
                    out=np.full(len(solution), np.inf),
                    where=direction > EPSILON,
                )
            )
            step = solution[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            solution, basis_inv = np.maximum(
                solution - step * direction, 0
            ), basis_inv - np.outer(direction, pivot_row)
            basis[leaving], solution[leaving], basis_inv[leaving] = (
                entering,
                step,
                pivot_row,
            )
    return [
        (configuration, int(count + 0.01))
        for configuration, count in zip(basis, solution)
        if count >= 0.99
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack, returning one row per size: the highest-priced configuration that contains it."""
    best_prices = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for item in np.flatnonzero(prices > EPSILON):
        size = sizes[item]
        for start in range(size, capacity + 1, size):
            block = slice(start, min(start + size, capacity + 1))
            candidate_prices = (
                best_prices[start - size : block.stop - size] + prices[item]
            )
            last_added[block][candidate_prices > best_prices[block]] = item
            np.maximum(best_prices[block], candidate_prices, out=best_prices[block])

    configurations = np.eye(len(sizes), dtype=np.int64)
    remaining_capacity = capacity - sizes
    while len(rows := np.flatnonzero(last_added[remaining_capacity] >= 0)):
        items = last_added[remaining_capacity[rows]]
        configurations[rows, items] += 1
        remaining_capacity[rows] -= sizes[items]
    return configurations


def _assign_group_pieces(
    pattern: PackingPattern, members: deque[tuple[int, int]]
) -> Iterator[PackingPattern]:
    """Assign one chunk from ``members`` to each sequence in the pattern, until the group is exhausted."""
    n_pending = pattern.count
    while n_pending and members:
        length, n = members.popleft()
        n_assigned = min(n, n_pending)
        yield pattern.adding(length, 1, n_assigned)
        n_pending -= n_assigned
        if n_assigned < n:
            members.appendleft((length, n - n_assigned))
    if n_pending:
        yield pattern._replace(count=n_pending)


def best_fit_decreasing(
    patterns: list[PackingPattern], counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Add each chunk, longest first, to the fullest sequence it fits in, opening a new sequence if there is none."""
    patterns = sorted(patterns)
    for length, n in sorted(counts.items(), reverse=True):
        while n:
            best_fit_idx = bisect_left(patterns, (length,))
            pattern = (
                patterns.pop(best_fit_idx)
                if best_fit_idx < len(patterns)
                else PackingPattern(capacity, n)
            )
            # The chosen sequence remains the best fit for this length until no more chunks fit.
            repeats = min(pattern.room // length, n)
            n_used = min(pattern.count, n // repeats)
            insort(patterns, pattern.adding(length, repeats, n_used))
            if pattern.parts and n_used < pattern.count:
                insort(patterns, pattern._replace(count=pattern.count - n_used))
            n -= n_used * repeats
    return patterns
