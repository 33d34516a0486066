"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

Given item `sizes` in ascending order and a positive `demand` for each, pack the items into as few bins as possible.
A pattern is the number of items of each size in one bin. Runtime depends on the number of sizes, not on the demand.
"""

from collections import Counter

import numpy as np

_EPSILON = 1e-7
# Relative optimality gap at which the linear program is considered solved.
_GAP_TOLERANCE = 3e-4
# Degenerate pivots can stall the solver. Every basis is feasible, so stopping early only adds some padding.
_MAX_PRICINGS = 600
_PIVOTS_PER_PRICING = 12


def quantize_sizes(sizes: np.ndarray, demand: np.ndarray, max_sizes: int) -> np.ndarray:
    """Round each size up so that at most `max_sizes` distinct sizes remain.

    Each step merges the size that adds the least total padding into the next larger one, so common sizes stay exact.
    """
    bucket_sizes = sizes
    bucket_counts = demand.astype(float)
    while len(bucket_sizes) > max_sizes:
        merge_index = (bucket_counts[:-1] * np.diff(bucket_sizes)).argmin()
        bucket_counts[merge_index + 1] += bucket_counts[merge_index]
        bucket_sizes = np.delete(bucket_sizes, merge_index)
        bucket_counts = np.delete(bucket_counts, merge_index)
    return bucket_sizes[np.searchsorted(bucket_sizes, sizes)]


def plan_bins(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that satisfy the demand exactly.

    The fractional solution is rounded down, then up where the remaining demand allows. The few leftover items are
    packed greedily: each bin takes the largest remaining item and the items that best fill the rest of its capacity.
    """
    remaining = demand.astype(np.int64)
    bin_counts = Counter()

    def allocate_bins(pattern: np.ndarray, max_bins: int) -> None:
        in_pattern = pattern > 0
        count = min(max_bins, int((remaining[in_pattern] // pattern[in_pattern]).min()))
        if count > 0:
            bin_counts[tuple(pattern.tolist())] += count
            remaining[:] -= count * pattern

    patterns, amounts = solve_relaxation(sizes, demand, capacity)
    floored = np.floor(amounts + _EPSILON)
    for pattern, count in zip(patterns, floored):
        allocate_bins(pattern, int(count))
    for index in np.argsort(floored - amounts, kind="stable"):
        if amounts[index] - floored[index] > _EPSILON:
            allocate_bins(patterns[index], 1)

    while remaining.any():
        allocate_bins(
            _fill_bin_with_largest(sizes, remaining, capacity), int(remaining.max())
        )
    return [(np.array(pattern), count) for pattern, count in bin_counts.items()]


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by revised simplex, returning patterns (one per row) and their fractional bin counts.

    The pricing subproblem is a knapsack whose item values are the dual prices of the sizes. Its best patterns enter
    the basis as long as their value exceeds their cost of one bin.
    """
    basis, amounts, basis_inverse = _build_initial_basis(sizes, demand, capacity)
    lower_bound = demand.astype(float) @ sizes / capacity

    for _ in range(_MAX_PRICINGS if len(sizes) else 0):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _find_best_patterns(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, amounts.sum() / (candidates @ dual_prices).max())
        if amounts.sum() <= lower_bound * (1 + _GAP_TOLERANCE):
            break
        directions = basis_inverse @ candidates.T
        for _ in range(_PIVOTS_PER_PRICING):
            # Steepest-edge rule: pick the column that saves the most bins per unit of distance.
            slopes = (directions.sum(axis=0) - 1) / np.sqrt(
                1 + np.einsum("ij,ij->j", directions, directions)
            )
            entering = slopes.argmax()
            if slopes[entering] <= _EPSILON:
                break
            direction = directions[:, entering].copy()
            ratios = np.divide(
                amounts,
                direction,
                out=np.full(len(sizes), np.inf),
                where=direction > _EPSILON,
            )
            leaving = ratios.argmin()
            _pivot(basis_inverse, direction, leaving)
            _pivot(directions, direction, leaving)
            amounts = np.maximum(amounts - ratios[leaving] * direction, 0)
            basis[leaving], amounts[leaving] = candidates[entering], ratios[leaving]
    return basis, amounts


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a starting basis greedily and return its patterns, their fractional bin counts and the basis inverse.

    Each pattern is used until the demand for one of its sizes is met, and is stored in that size's row.
    """
    patterns = np.eye(len(sizes), dtype=np.int64)
    amounts = np.zeros(len(sizes))
    basis_inverse = np.eye(len(sizes))
    remaining = demand.astype(float)
    supply = capacity // sizes
    while supply.any():
        pattern = _fill_bin_with_largest(sizes, supply, capacity)
        ratios = np.divide(
            remaining, pattern, out=np.full(len(sizes), np.inf), where=pattern > 0
        )
        row = ratios.argmin()
        patterns[row], amounts[row], supply[row] = pattern, ratios[row], 0
        remaining = np.maximum(remaining - amounts[row] * pattern, 0)
        _pivot(basis_inverse, pattern, row)
    return patterns, amounts, basis_inverse


def _pivot(matrix: np.ndarray, direction: np.ndarray, row: int) -> None:
    pivot_row = matrix[row] / direction[row]
    matrix -= np.outer(direction, pivot_row)
    matrix[row] = pivot_row


def _find_best_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, filling the rest of the bin as an unbounded knapsack.

    One dynamic program solves all of these knapsacks. It tries each size in quantities of 1, 2, 4 and so on,
    vectorized over all capacities, and records the last improving item and quantity per capacity for backtracking.
    """
    best_values = np.zeros(capacity + 1)
    last_item, last_quantity = np.zeros((2, capacity + 1), np.int64)
    for item, (size, price) in enumerate(zip(sizes.tolist(), dual_prices.tolist())):
        if price <= best_values[size]:
            continue
        for quantity in (2**power for power in range((capacity // size).bit_length())):
            values = best_values[: -quantity * size] + quantity * price
            improved = np.flatnonzero(values > best_values[quantity * size :])
            capacities = improved + quantity * size
            (
                best_values[capacities],
                last_item[capacities],
                last_quantity[capacities],
            ) = (values[improved], item, quantity)

    patterns = np.eye(len(sizes), dtype=np.int64)
    capacities = capacity - sizes
    while last_quantity[capacities].any():
        patterns[np.arange(len(sizes)), last_item[capacities]] += last_quantity[
            capacities
        ]
        capacities = (
            capacities - last_quantity[capacities] * sizes[last_item[capacities]]
        )
    return patterns


def _fill_bin_with_largest(
    sizes: np.ndarray, supply: np.ndarray, capacity: int
) -> np.ndarray:
    """Pack the largest available item, then fill the rest of the bin by bitset subset sum, preferring large items."""
    pattern = (sizes == sizes[supply > 0][-1]).astype(np.int64)
    free_capacity = int(capacity - pattern @ sizes)
    items = np.repeat(
        np.arange(len(sizes)), np.minimum(supply - pattern, free_capacity // sizes)
    )
    reachable = [1]
    capacity_mask = 2 ** (free_capacity + 1) - 1
    for size in sizes[items[::-1]].tolist():
        reachable.append((reachable[-1] | reachable[-1] << size) & capacity_mask)
    target_sum = reachable[-1].bit_length() - 1
    for item, reachable_without_item in zip(items.tolist(), reversed(reachable[:-1])):
        if not reachable_without_item >> target_sum & 1:
            pattern[item] += 1
            target_sum -= int(sizes[item])
    return pattern
