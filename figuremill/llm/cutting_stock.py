"""Solve the cutting-stock problem for a length histogram by column generation (Gilmore and Gomory, 1961).

A pattern specifies how many chunks of each length are packed into one sequence. Runtime depends on the
number of distinct lengths and on the capacity, not on the number of chunks.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
# Rounding the LP relaxation can add this many sequences, which should not trigger any splitting.
_SPARE_SEQUENCES = 2


class PackingPlan(NamedTuple):
    """The ``parts`` each chunk length is split into, and the ``patterns`` of bucket ``widths`` that pack them."""

    parts: dict[int, list[int]]
    widths: np.ndarray
    patterns: list[tuple[np.ndarray, int]]

    @property
    def has_cuts(self) -> bool:
        return any(len(parts) > 1 for parts in self.parts.values())

    @property
    def n_sequences(self) -> int:
        return sum(n for _, n in self.patterns)

    @property
    def width_of(self) -> dict[int, int]:
        """Mapping from each part length to the smallest bucket width that fits it."""
        lengths = sorted({length for parts in self.parts.values() for length in parts})
        return dict(
            zip(
                lengths,
                self.widths[np.searchsorted(self.widths, lengths)].tolist(),
                strict=True,
            )
        )


def bucket_lengths(
    lengths: np.ndarray, demand: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round ascending ``lengths`` up into at most ``n_buckets`` buckets, greedily minimising added padding."""
    demand = demand.copy()
    while len(lengths) > n_buckets:
        merge_index = np.argmin(demand[:-1] * np.diff(lengths))
        demand[merge_index + 1] += demand[merge_index]
        lengths = np.delete(lengths, merge_index)
        demand = np.delete(demand, merge_index)
    return lengths, demand


def price_patterns(lengths: np.ndarray, duals: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the pricing subproblem for all lengths using a single unbounded knapsack table.

    Row ``i`` of the result is the highest-value pattern that contains a chunk of length ``lengths[i]``.
    """
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(duals > 0)[::-1]:
        space, value = lengths[item], duals[item]
        while space <= capacity:
            candidate_values = best_values[:-space] + value
            improved = np.flatnonzero(candidate_values > best_values[space:] + 1e-12)
            best_values[improved + space], last_item[improved + space] = (
                candidate_values[improved],
                item,
            )
            space, value = 2 * space, 2 * value

    patterns = np.eye(len(lengths))
    space = capacity - lengths
    while len(unfilled := np.flatnonzero(last_item[space] >= 0)):
        items = last_item[space[unfilled]]
        patterns[unfilled, items] += 1
        space[unfilled] -= lengths[items]
    return patterns


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Multiply a matrix by a vector on one thread; at this size a thread pool competing with Spark is far slower."""
    return np.einsum("ij,j->i", matrix, vector)


def _pivot_into_basis(
    basis: np.ndarray, basis_inv: np.ndarray, demand: np.ndarray, candidates: np.ndarray
) -> None:
    """Pivot ``candidates`` into ``basis`` in place (revised simplex) while they reduce the sequence count."""
    for _ in candidates:
        pattern_values = _matvec(candidates, basis_inv.sum(axis=0))
        if pattern_values.max() <= 1 + _TOLERANCE:
            return
        entering = candidates[pattern_values.argmax()]
        direction = _matvec(basis_inv, entering)
        solution = np.maximum(_matvec(basis_inv, demand), 0)
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            np.argmin(solution[eligible_rows] / direction[eligible_rows])
        ]
        pivot_row = basis_inv[leaving] / direction[leaving]
        basis_inv -= np.outer(direction, pivot_row)
        basis_inv[leaving], basis[leaving] = pivot_row, entering


def _apply_pattern(
    remaining_demand: np.ndarray, pattern: np.ndarray, max_sequences: float = np.inf
) -> tuple[np.ndarray, int]:
    """Subtract ``pattern`` from ``remaining_demand`` in place as many times as it fits, up to ``max_sequences``.

    Returns the pattern and the number of times it was applied.
    """
    n_sequences = int(
        min(
            max_sequences, (remaining_demand[pattern > 0] // pattern[pattern > 0]).min()
        )
    )
    remaining_demand -= n_sequences * pattern
    return pattern, n_sequences


def first_fit_decreasing(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Pack chunks using first-fit decreasing and return each pattern with its sequence count."""
    plan, remaining_demand = [], demand.copy()
    while remaining_demand.any():
        pattern = np.zeros_like(remaining_demand)
        remaining_capacity = capacity
        for item in np.flatnonzero(remaining_demand)[::-1]:
            pattern[item] = min(
                remaining_demand[item], remaining_capacity // lengths[item]
            )
            remaining_capacity -= pattern[item] * lengths[item]
        plan.append(_apply_pattern(remaining_demand, pattern))
    return plan


def solve_relaxation(
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    gap: float = 2e-4,
    max_iterations: int = 200,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation that meets ``demand`` with the fewest sequences.

    Returns the patterns, one per row, and their fractional sequence counts. Stops when the dual bound proves
    the solution is within the relative ``gap`` of the optimum, plus one sequence. Every iteration satisfies
    the full demand, so reaching ``max_iterations`` can only result in extra padding.
    """
    basis = np.diag(capacity // lengths)
    basis_inv = np.diag(1 / (capacity // lengths))
    # Perturb the demand by small, unequal amounts to prevent simplex cycling on degenerate bases.
    perturbed_demand = demand + np.random.default_rng(0).uniform(
        1e-5, 1e-4, len(demand)
    )
    greedy_patterns = [
        pattern for pattern, _ in first_fit_decreasing(lengths, demand, capacity)
    ]
    # Duals oscillate between iterations, so smooth them towards those with the best bound so far (Wentges, 1997).
    best_duals = lengths / capacity
    for _ in range(max_iterations):
        duals = basis_inv.sum(axis=0)
        candidates = [greedy_patterns]
        for trial_duals in (duals, 0.9 * best_duals + 0.1 * duals):
            candidates.append(price_patterns(lengths, trial_duals, capacity))
            best_duals = max(
                best_duals,
                trial_duals / _matvec(candidates[-1], trial_duals).max(),
                key=perturbed_demand.dot,
            )
        if (
            perturbed_demand.dot(duals)
            <= (1 + gap) * perturbed_demand.dot(best_duals) + 1
        ):
            break
        _pivot_into_basis(
            basis, basis_inv, perturbed_demand, np.concatenate(candidates)
        )
    return basis, np.maximum(_matvec(basis_inv, demand), 0)


def plan_patterns(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return patterns with integer sequence counts that provide exactly one slot per chunk.

    The LP solution is rounded down. The residual demand, less than one sequence per length, is packed using
    first-fit decreasing.
    """
    if not demand.any():
        return []
    remaining_demand = demand.copy()
    lp_solution = zip(*solve_relaxation(lengths, demand, capacity), strict=True)
    rounded = [
        _apply_pattern(remaining_demand, pattern, count + _TOLERANCE)
        for pattern, count in lp_solution
    ]
    return [(pattern, n) for pattern, n in rounded if n] + first_fit_decreasing(
        lengths, remaining_demand, capacity
    )


def _plan_parts(
    parts: dict[int, list[int]],
    histogram: dict[int, int],
    capacity: int,
    n_buckets: int,
) -> PackingPlan:
    counts = Counter()
    for length, count in histogram.items():
        for part in parts[length]:
            counts[part] += count
    widths, demand = bucket_lengths(
        *np.array(sorted(counts.items()), np.int64).reshape(-1, 2).T, n_buckets
    )
    return PackingPlan(parts, widths, plan_patterns(widths, demand, capacity))


def _split_wasteful_pieces(
    plan: PackingPlan, capacity: int, max_padding: float
) -> dict[int, list[int]]:
    """Return the parts after splitting the longest unaligned length in each pattern that exceeds ``max_padding``.

    Aligned lengths (a half, quarter, eighth, etc. of the capacity) fill a sequence when repeated. Any other
    length is unaligned, and is split into the largest aligned length it contains and a remainder.
    """
    aligned_lengths = [capacity >> shift for shift in range(capacity.bit_length())]
    unaligned_widths = {
        length: width
        for length, width in plan.width_of.items()
        if length not in aligned_lengths
    }
    has_unaligned = np.isin(plan.widths, list(unaligned_widths.values()))
    widths_to_split = {
        plan.widths[has_unaligned & (pattern > 0)].max(initial=0)
        for pattern, _ in plan.patterns
        if pattern @ plan.widths < (1 - max_padding) * capacity
    }

    def split_length(length: int) -> list[int]:
        head = next(aligned for aligned in aligned_lengths if aligned <= length)
        return (
            [head, length - head]
            if unaligned_widths.get(length) in widths_to_split
            else [length]
        )

    return {
        length: [*parts[:-1], *split_length(parts[-1])]
        for length, parts in plan.parts.items()
    }


def plan_sequences(
    histogram: dict[int, int], capacity: int, n_buckets: int, max_padding: float = 1.0
) -> PackingPlan:
    """Build a packing plan from a ``histogram`` of chunk lengths, with one LP constraint per bucket width.

    Chunks are not split if the padding fraction is at most ``max_padding``. Otherwise, poorly fitting lengths
    are split and the LP is re-solved until the target is met or no pattern exceeds ``max_padding``.
    """
    n_tokens = sum(length * count for length, count in histogram.items())
    plan = _plan_parts(
        {length: [length] for length in histogram}, histogram, capacity, n_buckets
    )
    while n_tokens < (1 - max_padding) * capacity * (
        plan.n_sequences - _SPARE_SEQUENCES
    ):
        parts = _split_wasteful_pieces(plan, capacity, max_padding)
        if parts == plan.parts:
            break
        plan = _plan_parts(parts, histogram, capacity, n_buckets)
    return plan
