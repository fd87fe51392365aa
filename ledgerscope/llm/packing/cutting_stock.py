"""Cutting-stock solver over a histogram of lengths (Gilmore and Gomory, 1961).

A pattern specifies the number of items of each size in one bin. Runtime depends on the number of
sizes and on the capacity, but not on the number of items.
"""

from dataclasses import dataclass

import numpy as np

_EPSILON = 1e-9


@dataclass(frozen=True)
class CuttingPlan:
    """A solution in which `repeats[i]` bins each hold `patterns[i, j]` items of size class `j`."""

    patterns: np.ndarray
    repeats: np.ndarray


def size_classes(lengths: np.ndarray, counts: np.ndarray, max_sizes: int) -> np.ndarray:
    """Select up to `max_sizes` of the ascending `lengths`, greedily minimizing round-up waste."""
    sizes = lengths.copy()
    counts = counts.astype(float)
    while len(sizes) > max_sizes:
        merge_idx = np.argmin(counts[:-1] * np.diff(sizes))
        counts[merge_idx + 1] += counts[merge_idx]
        sizes = np.delete(sizes, merge_idx)
        counts = np.delete(counts, merge_idx)
    return sizes


def plan_cuts(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> CuttingPlan:
    """Return an integer plan that packs exactly `demand` items of the ascending `sizes`.

    The LP solution is rounded down. The residual demand, less than one bin per size, is packed
    using first-fit decreasing.
    """
    relaxed = solve_relaxation(sizes, demand, capacity, gap)
    remaining, repeats = demand.copy(), []
    for pattern, amount in zip(relaxed.patterns, relaxed.repeats, strict=True):
        used = pattern > 0
        repeats.append(
            min(int(max(amount, 0) + 1e-6), (remaining[used] // pattern[used]).min())
        )
        remaining -= repeats[-1] * pattern
    residual_bins = _first_fit_decreasing(sizes, remaining, capacity)
    repeats = np.array(repeats + [1] * len(residual_bins), np.int64)
    return CuttingPlan(
        np.vstack([relaxed.patterns, residual_bins])[repeats > 0], repeats[repeats > 0]
    )


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> CuttingPlan:
    """Solve the LP relaxation to within a guaranteed relative optimality `gap`.

    Uses the revised simplex method with column generation: a knapsack subproblem finds the
    patterns whose value at the current dual prices exceeds the cost of one bin.
    """
    basis, inverse = _build_greedy_basis(sizes, demand, capacity)
    amounts = np.maximum(inverse @ demand, 0)
    prices = inverse.sum(axis=0)
    lower_bound = float(sizes @ demand) / capacity
    while True:
        columns = best_patterns(sizes, prices, capacity)
        column_idx, item_idx = np.nonzero(columns)
        item_counts = columns[column_idx, item_idx]
        column_values = np.bincount(column_idx, item_counts * prices[item_idx])
        lower_bound = max(lower_bound, amounts.sum() / max(column_values.max(), 1))
        if amounts.sum() <= lower_bound * (1 + gap + 2 * _EPSILON):
            return CuttingPlan(basis, amounts)
        # Dual prices change with every pivot, so regenerate the columns once they are stale.
        stale_threshold = 1 + max((column_values.max() - 1) / 10, _EPSILON)
        while column_values[entering := column_values.argmax()] > stale_threshold:
            used = np.flatnonzero(columns[entering])
            direction = inverse[:, used] @ columns[entering, used]
            leaving = _leaving_row(amounts, direction)
            step = amounts[leaving] / direction[leaving]
            pivot_row = inverse[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
            inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            amounts = np.maximum(amounts - step * direction, 0)
            basis[leaving], inverse[leaving], amounts[leaving] = (
                columns[entering],
                pivot_row,
                step,
            )
            prices -= (column_values[entering] - 1) * pivot_row
            column_values = np.bincount(column_idx, item_counts * prices[item_idx])


def best_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each size."""
    value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item, (size, price) in enumerate(
        zip(sizes.tolist(), prices.tolist(), strict=True)
    ):
        if price <= value[size]:
            continue
        while size <= capacity:
            value_with_item = value[:-size] + price
            is_better = value_with_item > value[size:] + _EPSILON / capacity
            np.copyto(value[size:], value_with_item, where=is_better)
            last_item[size:][is_better] = item
            size, price = 2 * size, 2 * price

    patterns = np.eye(len(sizes), dtype=np.int64)
    active_rows = np.arange(len(sizes))
    free_space = capacity - sizes
    while (fits := last_item[free_space] >= 0).any():
        active_rows = active_rows[fits]
        free_space = free_space[fits]
        patterns[active_rows, last_item[free_space]] += 1
        free_space = free_space - sizes[last_item[free_space]]
    return patterns


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial feasible basis and its inverse.

    Each pattern fills a bin largest first and is repeated until the demand for one size is met.
    No later pattern contains that size, so the inverse can be computed by substitution.
    """
    basis = np.zeros((len(sizes), len(sizes)), np.int64)
    inverse = np.eye(len(sizes))
    remaining = demand.astype(float)
    available = np.arange(len(sizes))
    while len(available):
        pattern = np.zeros(len(sizes), np.int64)
        free_space = capacity
        while n_fitting := np.searchsorted(sizes[available], free_space, side="right"):
            item = available[n_fitting - 1]
            pattern[item], free_space = divmod(free_space, sizes[item])
        used = np.flatnonzero(pattern)
        limiting_item = used[np.argmin(remaining[used] / pattern[used])]
        remaining -= pattern * (remaining[limiting_item] / pattern[limiting_item])
        for prev_row in np.flatnonzero(basis[:, limiting_item]):
            inverse[limiting_item] -= basis[prev_row, limiting_item] * inverse[prev_row]
        inverse[limiting_item] /= pattern[limiting_item]
        basis[limiting_item], available = pattern, available[available != limiting_item]
    return basis, inverse


def _leaving_row(amounts: np.ndarray, direction: np.ndarray) -> int:
    """Apply the minimum ratio test. A small perturbation breaks ties toward large, stable pivots."""
    rows = np.flatnonzero(direction > 1e-7)
    return rows[np.argmin((amounts[rows] + _EPSILON) / direction[rows])]


def _first_fit_decreasing(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    # First fit leaves at most one bin half empty, which bounds the number of bins needed.
    free_space = np.full(2 * int(sizes @ demand) // capacity + 1, capacity)
    bins = np.zeros((len(free_space), len(sizes)), np.int64)
    for item in np.flatnonzero(demand)[::-1]:
        cumulative_packed = np.minimum(
            np.cumsum(free_space // sizes[item]), demand[item]
        )
        bins[:, item] = np.diff(cumulative_packed, prepend=0)
        free_space -= bins[:, item] * sizes[item]
    return bins[free_space < capacity]
