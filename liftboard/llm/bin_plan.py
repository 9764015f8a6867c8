"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), computed from a histogram of item lengths.

Large items are split into groups of equal count and rounded up to the maximum length in their group. A linear
programme (LP) over these few sizes determines how many bins use each configuration. The actual items then replace
the rounded ones, and the remaining items, mostly small ones, are packed with best-fit decreasing.

Bins with identical contents are processed together, so time and memory are independent of the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The LP solver stops when no configuration can reduce the objective by more than this fraction.
_TOLERANCE = 1e-4
_PIVOTS_PER_SIZE = 30


class Bins(NamedTuple):
    """A group of ``count`` identical bins. ``contents`` lists the items in each bin as (length, copies) pairs."""

    count: int
    contents: tuple[tuple[int, int], ...]

    def plus(self, count: int, length: int, copies: int = 1) -> "Bins":
        return Bins(count, (*self.contents, (length, copies)))


def _dequeue_items(queue: deque, limit: int) -> Iterator[tuple[int, int]]:
    """Pop and yield up to ``limit`` items from the front of a queue of (length, count) pairs."""
    while limit and queue:
        length, count = queue.popleft()
        if count > limit:
            queue.appendleft((length, count - limit))
        yield length, min(count, limit)
        limit -= min(count, limit)


def linear_groups(histogram: dict[int, int], n_groups: int) -> dict[int, deque]:
    """Group items by their rounded-up size, merging groups that round to the same size."""
    queue = deque(sorted(histogram.items(), reverse=True))
    group_size = -(-sum(histogram.values()) // n_groups)
    groups: dict[int, deque] = {}
    while queue:
        groups.setdefault(queue[0][0], deque()).extend(
            _dequeue_items(queue, group_size)
        )
    return groups


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem by dynamic programming.

    Capacities that differ by less than the smallest size are independent, so they are solved in one vectorised step.
    """
    # Negative indices wrap into the second half, where -inf marks an item that does not fit.
    best_value = np.append(np.zeros(capacity + 1), np.full(capacity, -np.inf))
    step = sizes.min()
    for start in range(step, capacity + 1, step):
        capacities = np.arange(start, min(start + step, capacity + 1))
        best_value[capacities] = (best_value[capacities[:, None] - sizes] + prices).max(
            axis=1, initial=0
        )
    configuration = np.zeros(len(sizes))
    while best_value[capacity] > 0:
        best_idx = (best_value[capacity - sizes] + prices).argmax()
        configuration[best_idx] += 1
        capacity -= sizes[best_idx]
    return configuration


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bin configurations (item counts per size) and their fractional bin counts, minimising the total.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961). Every iteration satisfies the demand.
    """
    configurations = np.diag(capacity // sizes).astype(float)
    basis_inv = np.diag(1 / (capacity // sizes))
    bin_counts = basis_inv @ demand
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        prices = basis_inv.sum(axis=0)
        entering = _solve_knapsack(sizes, prices, capacity)
        if prices @ entering <= 1 + _TOLERANCE:
            break
        direction = (basis_inv[:, entering > 0] * entering[entering > 0]).sum(axis=1)
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[(bin_counts[candidates] / direction[candidates]).argmin()]
        pivot_row = basis_inv[leaving] / direction[leaving]
        step = bin_counts[leaving] / direction[leaving]
        basis_inv -= np.outer(direction, pivot_row)
        bin_counts = np.maximum(bin_counts - step * direction, 0)
        basis_inv[leaving], bin_counts[leaving], configurations[leaving] = (
            pivot_row,
            step,
            entering,
        )
    return configurations.astype(np.int64), bin_counts


def _fill_slots(count: int, slots: list[deque]) -> list[Bins]:
    """Fill each slot of ``count`` bins with the next actual items from that slot's size group."""
    filled = [Bins(count, ())]
    for queue in slots:
        previous, filled = filled, []
        for bins in previous:
            assigned = [
                bins.plus(n_items, length)
                for length, n_items in _dequeue_items(queue, bins.count)
            ]
            n_unassigned = bins.count - sum(group.count for group in assigned)
            filled += assigned + [Bins(n_unassigned, bins.contents)] * bool(
                n_unassigned
            )
    return [bins for bins in filled if bins.contents]


def best_fit_decreasing(
    open_bins: list[Bins], histogram: dict[int, int], capacity: int
) -> list[Bins]:
    """Place each item, longest first, in the fullest bin that fits it, opening a new bin if none does."""

    def insert_sorted(bins: Bins) -> None:
        if bins.count:
            insort(
                bins_by_free_space,
                (
                    capacity - sum(length * copies for length, copies in bins.contents),
                    bins,
                ),
            )

    bins_by_free_space: list[tuple[int, Bins]] = []
    for bins in [*open_bins, Bins(sum(histogram.values()), ())]:
        insert_sorted(bins)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, bins = bins_by_free_space.pop(
                bisect_left(bins_by_free_space, (length,))
            )
            # The chosen bin remains the best fit for items of this length until no more of them fit.
            copies = min(free_space // length, remaining)
            n_used = min(bins.count, remaining // copies)
            insert_sorted(bins.plus(n_used, length, copies))
            insert_sorted(Bins(bins.count - n_used, bins.contents))
            remaining -= n_used * copies
    return [bins for _, bins in bins_by_free_space if bins.contents]


def plan_bins(
    histogram: dict[int, int], capacity: int, n_groups: int, small_share: float
) -> list[Bins]:
    """Pack all items into bins. Small items (up to ``small_share`` of the capacity) and full-size items skip the LP."""
    large_items = {
        length: count
        for length, count in histogram.items()
        if small_share * capacity < length < capacity
    }
    remaining = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_items
        }
    )
    open_bins = []
    if large_items:
        groups = linear_groups(large_items, n_groups)
        sizes = np.array(list(groups))
        demand = [sum(count for _, count in queue) for queue in groups.values()]
        for configuration, bin_count in zip(
            *solve_configuration_lp(sizes, np.array(demand, float), capacity)
        ):
            open_bins += _fill_slots(
                int(bin_count + 1e-6),
                [groups[size] for size in np.repeat(sizes, configuration)],
            )
        for length, count in (entry for queue in groups.values() for entry in queue):
            remaining[length] += count
    return best_fit_decreasing(open_bins, remaining, capacity)
