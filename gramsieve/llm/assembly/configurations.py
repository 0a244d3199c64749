"""The configuration linear program (LP) for bin packing (Gilmore and Gomory, 1961), for a few distinct sizes."""

import numpy as np

# Stop once no configuration's dual value exceeds the cost of a bin by more than this, which bounds the optimality gap.
_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_SIZE = 20


def solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return ``(configuration, bin count)`` pairs, where a configuration is a count per size that fits in one bin.

    The LP solution is rounded down, then up wherever enough items remain to fill another bin. No demand is
    exceeded, and the unassigned items amount to fewer bins than there are sizes.
    """
    configurations, lp_counts = _solve_lp_relaxation(sizes, demands, capacity)
    remaining = demands.copy()
    bin_counts = np.zeros(len(sizes), np.int64)
    for target_counts in (np.floor(lp_counts + 1e-6), np.ceil(lp_counts - 1e-6)):
        for index in np.argsort(-(lp_counts % 1), kind="stable"):
            slots = configurations[index]
            extra_bins = max(
                0,
                min(
                    int(target_counts[index]) - bin_counts[index],
                    (remaining[slots > 0] // slots[slots > 0]).min(),
                ),
            )
            bin_counts[index] += extra_bins
            remaining -= extra_bins * slots
    return [
        (slots, int(count)) for slots, count in zip(configurations, bin_counts) if count
    ]


def _solve_lp_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP by revised simplex with column generation, using a knapsack as the pricing subproblem."""
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / basis.diagonal())
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if (entering * dual_prices).sum() <= 1 + _OPTIMALITY_GAP:
            break
        solution = (basis_inverse * demands).sum(axis=1)
        direction = (basis_inverse * entering).sum(axis=1)
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving], basis[leaving] = pivot_row, entering
    return basis, (basis_inverse * demands).sum(axis=1)


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value configuration, found by extending non-dominated states one item at a time."""
    items = _pareto_frontier(sizes, prices)
    weights = sizes[items]
    values = prices[items]
    contents = items[:, None]
    best_value, best_items = -np.inf, None
    while len(weights):
        if values[-1] > best_value:
            best_value, best_items = values[-1], contents[-1]
        state_idx, item_idx = np.nonzero(weights[:, None] + sizes[items] <= capacity)
        weights = weights[state_idx] + sizes[items[item_idx]]
        values = values[state_idx] + prices[items[item_idx]]
        frontier = _pareto_frontier(weights, values)
        weights = weights[frontier]
        values = values[frontier]
        contents = np.column_stack(
            [contents[state_idx[frontier]], items[item_idx[frontier]]]
        )
    return np.bincount(best_items, minlength=len(sizes))


def _pareto_frontier(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices of entries with a higher value than all lighter entries, in ascending order of weight."""
    max_by_weight = np.zeros(weights.max(initial=0) + 1)
    np.maximum.at(max_by_weight, weights, values)
    non_dominated = np.flatnonzero(
        (values == max_by_weight[weights])
        & (values > np.maximum.accumulate(max_by_weight)[weights - 1])
    )
    return non_dominated[np.unique(weights[non_dominated], return_index=True)[1]]
