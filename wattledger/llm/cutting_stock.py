"""Cutting-stock solver for sequence packing, using column generation (Gilmore and Gomory, 1961).

The input is a length histogram, so the problem size depends on the capacity rather than the corpus.
A linear program (LP) decides how often to use each known pattern of lengths. Its dual prices feed
a knapsack pricing subproblem, whose best solutions are the patterns that would improve the LP.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Pattern = tuple[int, ...]

_EPSILON = 1e-7
# Rerun pricing after this many pivots, since the dual prices will have changed.
_PIVOTS_PER_PRICING = 64


def plan_patterns(
    demand: Mapping[int, int],
    capacity: int,
    tolerance: float = 0.002,
    spare_bins: int = 1,
) -> Counter[Pattern]:
    """Return the number of bins per pattern that exactly meets the demand for each length.

    The LP relaxation is solved to within `tolerance` (relative) or `spare_bins` (absolute) of its
    optimum. Counts are rounded down, then up where demand allows; the rest is packed longest first.
    """
    if not all(0 < length <= capacity for length in demand):
        raise ValueError("every length must be positive and fit the capacity")
    remaining, plan = +Counter(demand), Counter()

    def allocate_bins(pattern: Pattern, max_bins: int) -> None:
        copies = Counter(pattern)
        bins = min(max_bins, *(remaining[length] // n for length, n in copies.items()))
        plan[pattern] += bins
        remaining.subtract({length: bins * n for length, n in copies.items()})

    relaxed = (
        solve_relaxed(remaining, capacity, tolerance, spare_bins) if remaining else {}
    )
    for pattern, bins in relaxed.items():
        allocate_bins(pattern, int(bins))
    for pattern in sorted(relaxed, key=lambda pattern: -(relaxed[pattern] % 1)):
        allocate_bins(pattern, 1)
    while lengths := sorted(+remaining):
        pattern = _fill_bin_longest_first(lengths, remaining, capacity)
        allocate_bins(pattern, remaining[pattern[0]])
    return +plan


def solve_relaxed(
    demand: Mapping[int, int], capacity: int, tolerance: float, spare_bins: int = 1
) -> dict[Pattern, float]:
    """Solve the LP relaxation and return the fractional bin count of each pattern used."""
    solver = _SimplexSolver(demand, capacity)
    lower_bound = (solver.lengths * solver.demand).sum() / capacity
    while True:
        bins = solver.bins.sum()
        prices = np.maximum(solver.prices, 0)
        columns = _solve_pricing_knapsack(solver.lengths, prices, capacity)
        # Scaling the dual prices so that no pattern's value exceeds 1 gives a lower bound.
        max_pattern_value = np.append(prices, 0)[columns].sum(1).max()
        lower_bound = max(
            lower_bound, (prices * solver.demand).sum() / max_pattern_value
        )
        if bins - lower_bound <= max(
            tolerance * bins, spare_bins
        ) or not solver.improve(columns):
            return solver.solution()


class _SimplexSolver:
    """Revised simplex solver that minimizes the bin count while meeting the demand exactly.

    A column lists the row indices of a pattern's lengths, optionally padded with the row count.
    BLAS and LAPACK are not used: their thread pool can hang in a process that has forked a JVM.
    """

    def __init__(self, demand: Mapping[int, int], capacity: int):
        self.lengths = np.array(sorted(demand))
        # Perturb the demand to break ties, which prevents degenerate pivots and cycling.
        jitter = np.random.default_rng(0).uniform(1e-5, 1e-4, len(demand))
        self.demand = (
            np.array([demand[length] for length in self.lengths], float) + jitter
        )
        self.basis = []
        matrix, self.inverse = np.zeros((2, len(demand), len(demand)))
        # Later patterns never use an exhausted length, so the basis is inverted by substitution.
        for column, (pattern, exhausted) in enumerate(self._greedy_patterns(capacity)):
            self.basis.append(np.searchsorted(self.lengths, pattern))
            row = np.searchsorted(self.lengths, exhausted)
            earlier = np.flatnonzero(matrix[row])
            matrix[:, column] = np.bincount(self.basis[-1], minlength=len(demand))
            self.inverse[column, row] = 1
            self.inverse[column] -= _weighted_row_sum(
                matrix[row, earlier], self.inverse[earlier]
            )
            self.inverse[column] /= matrix[row, column]
        self.bins = np.maximum(_weighted_row_sum(self.demand, self.inverse.T), 0)
        self.prices = self.inverse.sum(0)

    def _greedy_patterns(self, capacity: int) -> Iterator[tuple[Pattern, int]]:
        """Yield an initial feasible basis, as each pattern and the length that it exhausts."""
        remaining = dict(zip(self.lengths.tolist(), self.demand.tolist()))
        while remaining:
            pattern = _fill_bin_longest_first(list(remaining), remaining, capacity)
            copies = Counter(pattern)
            bins, exhausted = min(
                (remaining[length] / n, length) for length, n in copies.items()
            )
            for length, n in copies.items():
                remaining[length] -= bins * n
            del remaining[exhausted]
            yield pattern, exhausted

    def improve(self, columns: np.ndarray) -> bool:
        """Pivot the best columns into the basis. Return False if none improves the objective.

        Each pivot is a rank-one update of the inverse. Updates are accumulated in two thin matrices
        and applied as a batch, which is several times faster than applying them individually.
        """
        left, right = np.zeros((2, _PIVOTS_PER_PRICING, len(self.lengths)))
        pivots = 0
        while pivots < _PIVOTS_PER_PRICING:
            gains = np.append(self.prices, 0)[columns].sum(1) - 1
            entering = gains.argmax()
            if gains[entering] <= _EPSILON:
                break
            rows = columns[entering][columns[entering] < len(self.lengths)]
            pending_update = _weighted_row_sum(
                right[:pivots, rows].sum(1), left[:pivots]
            )
            direction = self.inverse[:, rows].sum(1) - pending_update
            leaving = self._exchange(rows, direction)
            pivot_row = self.inverse[leaving] - _weighted_row_sum(
                left[:pivots, leaving], right[:pivots]
            )
            left[pivots], right[pivots] = direction, pivot_row / direction[leaving]
            left[pivots, leaving] -= 1
            self.prices -= gains[entering] * right[pivots]
            pivots += 1
        self.inverse -= np.einsum("ki,kj->ij", left[:pivots], right[:pivots])
        return pivots > 0

    def _exchange(self, rows: np.ndarray, direction: np.ndarray) -> int:
        """Swap a pattern into the basis using the minimum ratio test; return the leaving index."""
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[(self.bins[candidates] / direction[candidates]).argmin()]
        step = self.bins[leaving] / direction[leaving]
        self.bins = np.maximum(self.bins - step * direction, 0)
        self.bins[leaving], self.basis[leaving] = step, rows
        return leaving

    def solution(self) -> dict[Pattern, float]:
        """Return the bin count of each basis pattern, with its lengths in descending order."""
        return {
            tuple(sorted(self.lengths[rows].tolist(), reverse=True)): bins
            for rows, bins in zip(self.basis, self.bins.tolist())
            if bins > 1e-3
        }


def _weighted_row_sum(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.einsum("k,kj->j", weights, rows)


def _solve_pricing_knapsack(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each length by solving one unbounded knapsack."""
    sentinel = len(lengths)
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, sentinel)
    fit_counts = np.searchsorted(lengths, np.arange(capacity + 1), "right").tolist()
    for space in range(lengths[0], capacity + 1):
        candidates = (
            prices[: fit_counts[space]] + value[space - lengths[: fit_counts[space]]]
        )
        best = len(candidates) - 1 - candidates[::-1].argmax()
        if candidates[best] > 0:
            value[space], choice[space] = candidates[best], best

    selected = [np.arange(sentinel)]
    space = capacity - lengths
    while (choice[space] != sentinel).any():
        selected.append(choice[space])
        space = space - np.append(lengths, 0)[selected[-1]]
    return np.stack(selected, 1)


def _fill_bin_longest_first(
    lengths: list[int], remaining: Mapping[int, float], capacity: int
) -> Pattern:
    """Greedily fill one bin with the longest lengths that fit. `lengths` must be ascending."""
    pattern, end = [], len(lengths)
    while end := bisect_right(lengths, capacity, hi=end):
        end -= 1
        copies = min(capacity // lengths[end], max(int(remaining[lengths[end]]), 1))
        pattern += [lengths[end]] * copies
        capacity -= lengths[end] * copies
    return tuple(pattern)
