"""Plan a bin packing from a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

A plan stores the number of sequences per layout, so its size depends on the capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from math import ceil
from typing import NamedTuple

import numpy as np

_MAX_PRICING_ROUNDS = 300
_TOLERANCE = 1e-4


class Layout(NamedTuple):
    """A packing pattern shared by ``n_sequences`` sequences: ordered ``(length, copies)`` slots and ``free`` space."""

    free: int
    slots: tuple[tuple[int, int], ...]
    n_sequences: int

    def with_slot(self, length: int, copies: int, n_sequences: int) -> "Layout":
        return Layout(
            self.free - length * copies, (*self.slots, (length, copies)), n_sequences
        )


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_share: float
) -> list[Layout]:
    """Return layouts with exactly one position for each chunk in ``histogram``, which maps lengths to counts.

    Chunks longer than ``small_share * capacity`` are large. They are split into ``n_groups`` equal-count groups and
    rounded up to their group's maximum length. A linear program finds the best configurations for this reduced set of
    sizes, and these are filled with the actual lengths. Small chunks, and the few large ones left over from rounding
    down the fractional solution, are packed using best-fit decreasing.
    """
    full_layouts = (
        [Layout(0, ((capacity, 1),), histogram[capacity])]
        if histogram.get(capacity)
        else []
    )
    large = {
        length: count
        for length, count in histogram.items()
        if small_share * capacity < length < capacity
    }
    groups = _linear_groups(large, n_groups)
    sizes = np.array(list(groups), np.int64)
    demands = np.array(
        [sum(count for _, count in group) for group in groups.values()], float
    )
    layouts = []
    for configuration, n_sequences in _solve_configuration_lp(sizes, demands, capacity):
        filled = [Layout(capacity, (), n_sequences)]
        for size in np.repeat(sizes, configuration):
            filled = [
                extended
                for layout in filled
                for extended in _fill_layout_from_group(layout, groups[size])
            ]
        layouts += filled
    remaining = Counter(
        {
            length: n
            for length, n in histogram.items()
            if length not in large and length < capacity
        }
    )
    for group in groups.values():
        remaining.update(dict(group))
    return full_layouts + _best_fit_decreasing(layouts, remaining, capacity)


def _linear_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to its descending ``(length, count)`` pairs, merging groups with the same rounded size."""
    group_size = ceil(sum(histogram.values()) / n_groups)
    groups: dict[int, deque] = {}
    n_free = 0
    for length, count in sorted(histogram.items(), reverse=True):
        if n_added := min(n_free, count):
            next(reversed(groups.values())).append((length, n_added))
        if count > n_free:
            groups[length] = deque([(length, count - n_free)])
        n_free = (n_free - count) % group_size
    return groups


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Solve the configuration LP using the simplex method with column generation, and round the counts down.

    Every basis is feasible, so stopping short of the optimum at worst uses some extra sequences.
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    # Perturb the demands, since equal group sizes would make most pivots degenerate.
    counts = inverse @ (demands + np.linspace(1e-7, 1e-6, len(sizes)))
    for _ in range(_MAX_PRICING_ROUNDS):
        column_pool = _solve_pricing_knapsack(sizes, inverse.sum(axis=0), capacity)
        if (column_pool @ inverse.sum(axis=0)).max() <= 1 + _TOLERANCE:
            break
        for _ in sizes:
            prices = column_pool @ inverse.sum(axis=0)
            if prices.max() <= 1 + _TOLERANCE:
                break
            entering = column_pool[prices.argmax()]
            direction = inverse @ entering
            leaving = np.where(
                direction > 1e-7, counts / direction.clip(min=1e-7), np.inf
            ).argmin()
            pivot, direction[leaving] = direction[leaving], direction[leaving] - 1
            counts -= direction * (counts[leaving] / pivot)
            inverse -= np.outer(direction, inverse[leaving] / pivot)
            basis[leaving] = entering
    unmet_demands = demands.astype(np.int64)
    for configuration, count in zip(basis, np.linalg.solve(basis.T, demands)):
        is_used = configuration > 0
        n_sequences = min(
            int(count + 1e-6),
            int((unmet_demands[is_used] // configuration[is_used]).min()),
        )
        if n_sequences > 0:
            unmet_demands -= n_sequences * configuration
            yield configuration, n_sequences


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each size, the highest-priced configuration that contains it."""
    best_price = np.zeros(capacity + 1)
    last_choice = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        residuals = capacities[:, None] - sizes
        totals = np.where(residuals >= 0, best_price[residuals] + prices, 0)
        best_price[capacities] = totals.max(axis=1).clip(min=0)
        last_choice[capacities] = np.where(
            best_price[capacities] > 0, totals.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(last_choice[capacities] >= 0)):
        size_indices = last_choice[capacities[active]]
        configurations[active, size_indices] += 1
        capacities[active] -= sizes[size_indices]
    return configurations


def _fill_layout_from_group(
    layout: Layout, group: deque[tuple[int, int]]
) -> Iterator[Layout]:
    """Consume one chunk from ``group`` for each of the layout's sequences and yield the extended layouts."""
    n_needed = layout.n_sequences
    while n_needed:
        length, count = group.popleft()
        if count > n_needed:
            group.appendleft((length, count - n_needed))
        yield layout.with_slot(length, 1, min(count, n_needed))
        n_needed -= min(count, n_needed)


def _best_fit_decreasing(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack chunks using best-fit decreasing, batching chunks by length and sequences by layout."""
    layouts = sorted(layouts)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(layouts, (length,))
            best_fit = (
                layouts.pop(index)
                if index < len(layouts)
                else Layout(capacity, (), count)
            )
            copies = min(count, best_fit.free // length)
            n_filled = min(best_fit.n_sequences, count // copies)
            insort(layouts, best_fit.with_slot(length, copies, n_filled))
            if best_fit.slots and n_filled < best_fit.n_sequences:
                insort(
                    layouts,
                    best_fit._replace(n_sequences=best_fit.n_sequences - n_filled),
                )
            count -= copies * n_filled
    return layouts
