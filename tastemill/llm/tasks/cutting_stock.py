"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

The problem size depends only on the number of distinct widths, not on the number of items.
"""

from __future__ import annotations

import numpy as np

# Column generation stops at this relative optimality gap, or after this many pricing rounds.
GAP = 1e-6
MAX_PRICINGS = 200
_MIN_GAIN = 1e-7
_EPSILON = 1e-9


def cut_stock(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return cutting patterns (rows of item counts per width) and repeat counts that meet the demand exactly."""
    patterns, amounts = solve_relaxation(widths, demand, capacity)
    repeats = np.zeros(len(patterns), np.int64)
    remaining = demand.copy()
    rounding_order = np.argsort(np.floor(amounts) - amounts, kind="stable")
    for targets in (np.floor(amounts + 1e-6), np.ceil(amounts - 1e-3)):
        for row in rounding_order:
            used = patterns[row] > 0
            increment = max(
                0,
                min(
                    int(targets[row]) - repeats[row],
                    np.min(remaining[used] // patterns[row, used]),
                ),
            )
            repeats[row] += increment
            remaining -= increment * patterns[row]
    greedy_patterns, greedy_repeats = _fill_greedily(widths, remaining, capacity)
    return np.vstack([patterns[repeats > 0], *greedy_patterns]), np.array(
        [*repeats[repeats > 0], *greedy_repeats], np.int64
    )


def solve_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation with the revised simplex method.

    Return the patterns and fractional amounts that meet the demand with the fewest bins.

    The initial columns are the first-fit patterns. Dual prices oscillate between bases, so pricing
    smooths them towards the best feasible duals found so far (Wentges, 1997).
    """
    basis = np.diag(capacity // widths)
    basis_inv = np.diag(1 / (capacity // widths))
    # A small deterministic perturbation of the demand prevents cycling on degenerate pivots.
    amounts = basis_inv @ (demand + 1e-6 * np.random.default_rng(0).random(len(widths)))
    columns = np.array(_fill_greedily(widths, demand, capacity)[0], np.float64)
    best_duals = widths / capacity
    for _ in range(MAX_PRICINGS):
        for _ in range(4 * len(widths)):
            column_values = columns @ basis_inv.sum(axis=0)
            if column_values.max() <= 1 + _MIN_GAIN:
                break
            basis[_pivot(basis_inv, amounts, columns[column_values.argmax()])] = (
                columns[column_values.argmax()]
            )
        duals = basis_inv.sum(axis=0)
        for smoothing in (0.9, 0.5, 0.0):
            smoothed_duals = smoothing * best_duals + (1 - smoothing) * duals
            columns = price_patterns(widths, smoothed_duals, capacity).astype(
                np.float64
            )
            best_duals = max(
                best_duals,
                smoothed_duals / np.max(columns @ smoothed_duals),
                key=demand.dot,
            )
            if np.max(columns @ duals) > 1 + _MIN_GAIN:
                break
        if duals @ demand <= (1 + GAP) * (best_duals @ demand):
            break
    return basis, np.maximum(basis_inv @ demand, 0)


def price_patterns(widths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each width, using a single unbounded knapsack table."""
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, np.int64)
    last_count = np.zeros(capacity + 1, np.int64)
    for item in np.argsort(widths).tolist():
        width = int(widths[item])
        price = prices[item]
        count = 1
        if price <= best_value[width] + _EPSILON:
            continue
        while count * width <= capacity:
            candidates = best_value[: capacity + 1 - count * width] + count * price
            improved = np.flatnonzero(
                candidates > best_value[count * width :] + _EPSILON
            )
            capacities = improved + count * width
            best_value[capacities], last_item[capacities], last_count[capacities] = (
                candidates[improved],
                item,
                count,
            )
            count *= 2
    patterns = np.eye(len(widths), dtype=np.int64)
    capacities = capacity - widths
    while (counts := last_count[capacities]).any():
        patterns[np.arange(len(widths)), last_item[capacities]] += counts
        capacities = capacities - counts * widths[last_item[capacities]]
    return patterns


def _pivot(basis_inv: np.ndarray, amounts: np.ndarray, pattern: np.ndarray) -> int:
    """Pivot a pattern into the basis, updating ``basis_inv`` and ``amounts`` in place. Return the pivot row."""
    used = np.flatnonzero(pattern)
    direction = basis_inv[:, used] @ pattern[used]
    candidate_rows = np.flatnonzero(direction > 1e-7)
    pivot_row = candidate_rows[
        np.argmin(amounts[candidate_rows] / direction[candidate_rows])
    ]
    step = amounts[pivot_row] / direction[pivot_row]
    new_row = basis_inv[pivot_row] / direction[pivot_row]
    affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
    amounts[affected_rows] = np.maximum(
        amounts[affected_rows] - step * direction[affected_rows], 0
    )
    basis_inv[affected_rows] -= np.outer(direction[affected_rows], new_row)
    amounts[pivot_row], basis_inv[pivot_row] = step, new_row
    return pivot_row


def _fill_greedily(
    widths: np.ndarray, remaining: np.ndarray, capacity: int
) -> tuple[list[np.ndarray], list[int]]:
    """Pack the remaining demand using first-fit decreasing. Return the patterns and their repeat counts."""
    patterns, repeats = [], []
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_capacity = capacity
        for item in sorted(np.flatnonzero(remaining), key=lambda item: -widths[item]):
            pattern[item] = min(remaining[item], free_capacity // widths[item])
            free_capacity -= pattern[item] * widths[item]
        patterns.append(pattern)
        repeats.append(np.min(remaining[pattern > 0] // pattern[pattern > 0]))
        remaining = remaining - repeats[-1] * pattern
    return patterns, repeats
