"""Build a sequence packing plan from a histogram of piece lengths.

The plan's size and cost depend on the sequence length, not on the number of pieces.
"""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PRICING_STEPS = 8
_DESCENT_STEPS = 150

Pattern = tuple[tuple[int, int], ...]
"""The layout of one sequence, as (piece length, piece count) pairs."""


class Slot(NamedTuple):
    """Maps a rank range of equal-length pieces to consecutive sequences, ``per_sequence`` pieces in each."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def enumerate_exact_fit_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that exactly fill a sequence, one per column.

    ``histogram[n]`` counts the pieces with n tokens, up to the sequence length. Shorter patterns are zero-padded.
    """
    capacity = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True
    patterns = []
    for shortest in np.flatnonzero(is_present[: capacity // 3 + 1]):
        middle = np.arange(shortest, (capacity - shortest) // 2 + 1)
        middle = middle[is_present[middle] & is_present[capacity - shortest - middle]]
        patterns.append(
            np.stack(
                [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
            )
        )
    return np.concatenate(patterns, axis=1)


def _compute_residual(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    residual = histogram - np.bincount(
        patterns.ravel(), np.tile(repeats, len(patterns)), len(histogram)
    )
    residual[0] = 0
    return residual


def _run_gradient_descent(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent. Row sums of the normal matrix give safe step sizes."""
    usage_counts = np.bincount(patterns.ravel(), minlength=len(histogram))
    usage_counts[0] = 0
    step_sizes = 1 / usage_counts[patterns].sum(axis=0)
    lookahead = repeats
    for step in range(_DESCENT_STEPS):
        neg_gradient = _compute_residual(patterns, lookahead, histogram)[patterns].sum(
            axis=0
        )
        next_repeats = np.maximum(lookahead + step_sizes * neg_gradient, 0)
        repeats, lookahead = next_repeats, next_repeats + step / (step + 3) * (
            next_repeats - repeats
        )
    return repeats


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit each pattern's repeat count to the histogram using non-negative least squares.

    Each iteration adds only the highest-scoring pattern per length to the active set. This keeps the
    solution sparse, which limits rounding loss.
    """
    repeats = np.zeros(patterns.shape[1])
    # Break ties with deterministic jitter so a uniform histogram does not activate all patterns at once.
    jitter = np.random.default_rng(0).uniform(0, 1e-3, len(repeats))
    residual = histogram.astype(float)
    for _ in range(_PRICING_STEPS):
        # Score each pattern by the minimum number of unassigned pieces across its lengths.
        scores = np.where(patterns > 0, residual[patterns], np.inf).min(axis=0) + jitter
        best_scores = np.full(len(histogram), -np.inf)
        for lengths in patterns:
            np.maximum.at(best_scores, lengths, scores)
        active_set = np.flatnonzero(
            (repeats > 0) | (scores == best_scores[patterns]).any(axis=0)
        )
        repeats[active_set] = _run_gradient_descent(
            patterns[:, active_set], repeats[active_set], histogram
        )
        residual = _compute_residual(
            patterns[:, active_set], repeats[active_set], histogram
        )
    return repeats


def _best_fit_decreasing(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Run best-fit decreasing bin packing, filling sequences with the same pattern as a group."""
    capacity = len(histogram) - 1
    groups_by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    groups_by_free_space[capacity].append(((), int(histogram.sum()) + 1))
    free_spaces = [capacity]

    def add_group(free_space: int, pattern: Pattern, n_sequences: int) -> None:
        if n_sequences:
            bisect.insort(free_spaces, free_space)
            groups_by_free_space[free_space].append((pattern, n_sequences))

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = free_spaces.pop(bisect.bisect_left(free_spaces, length))
            pattern, n_sequences = groups_by_free_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            add_group(free_space, pattern, n_sequences - n_filled)
            add_group(
                free_space - per_sequence * length,
                (*pattern, (length, per_sequence)),
                n_filled,
            )
            remaining -= per_sequence * n_filled
    return [
        group
        for free_space in sorted(groups_by_free_space)
        if free_space < capacity
        for group in groups_by_free_space[free_space]
    ]


def plan_patterns(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Return (pattern, sequence count) pairs that exactly cover the pieces in the histogram."""
    patterns = enumerate_exact_fit_patterns(histogram)
    remaining = histogram.copy()
    plan = []
    repeats = fit_repeats(patterns, histogram)
    selected = np.flatnonzero(repeats >= 0.5)
    for idx in selected[np.argsort(-repeats[selected], kind="stable")]:
        pattern = tuple(
            Counter(length for length in patterns[:, idx].tolist() if length).items()
        )
        if n_sequences := min(
            int(repeats[idx] + 0.5),
            *(int(remaining[length]) // count for length, count in pattern),
        ):
            plan.append((pattern, n_sequences))
            for length, count in pattern:
                remaining[length] -= count * n_sequences
    return plan + _best_fit_decreasing(remaining)


def slots(plan: list[tuple[Pattern, int]]) -> Iterator[Slot]:
    """Yield slots that assign the pieces of each length, in rank order, to sequences numbered from 0."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, count in pattern:
            yield Slot(
                length,
                assigned_counts[length],
                count * n_sequences,
                count,
                first_sequence,
                offset,
            )
            assigned_counts[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences
