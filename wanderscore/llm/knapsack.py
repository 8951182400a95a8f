"""Choose how many documents of each length to select to meet a word budget.

This is a bounded knapsack problem in which value equals weight. The dynamic program starts from a
selection near the budget and is *balanced*: it adds a document only while the total is too low, and
removes one only while it is too high. Every optimal solution is reachable this way, and no total
deviates from the budget by more than the longest document (Pisinger, "Linear time algorithms for
knapsack problems with bounded weights", 1999). The result is exact, and the size of the DP table
does not grow with the budget.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class _LengthPool(NamedTuple):
    """The documents of one length that are available to add or remove."""

    place: int
    length: int
    count: int


class _Move(NamedTuple):
    """The addition or removal of one document, with the resulting ``excess`` words over budget.

    Documents are removed in a fixed order. ``cursor`` holds the current pool's index and the number
    of documents removed from it. For the same total, a smaller cursor leaves more removals available.
    """

    excess: int
    cursor: tuple[int, int] = (0, 0)
    place: int = 0
    change: int = 0
    before: _Move | None = None


def fit_counts(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of the ``counts`` documents of each length to select for ``budget`` words.

    Lengths must be positive. The total is as close to the budget as possible, with ties going to the
    lower total. Roughly the same fraction of each length is selected, preserving the distribution.
    """
    if budget >= lengths @ counts:
        return counts
    selected = _allocate_proportionally(lengths, counts, budget, rng)
    addable, removable = (
        _build_length_pools(lengths, pool_counts, rng)
        for pool_counts in (counts - selected, selected)
    )

    gcd = int(np.gcd.reduce(lengths[counts > 0]))
    ideal_excess = min(-(budget % gcd), -budget % gcd, key=abs)
    best = _Move(int(lengths @ selected) - budget)
    for move in _balanced_moves(best, addable, removable):
        best = min(
            best, move, key=lambda candidate: (abs(candidate.excess), candidate.excess)
        )
        if best.excess == ideal_excess:
            break
    while best:
        selected[best.place] += best.change
        best = best.before
    return selected


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select the same fraction of each length, randomly rounding up while the budget allows."""
    quotas = counts * (budget / int(lengths @ counts))
    selected = np.floor(quotas).astype(np.int64)
    remaining_budget = budget - int(lengths @ selected)
    for i in np.argsort((selected - quotas) / (1 - rng.random(len(lengths)))):
        if lengths[i] <= remaining_budget and selected[i] < counts[i]:
            selected[i] += 1
            remaining_budget -= int(lengths[i])
    return selected


def _build_length_pools(
    lengths: np.ndarray, counts: np.ndarray, rng: np.random.Generator
) -> list[_LengthPool]:
    indices = rng.permutation(np.flatnonzero(counts)).tolist()
    return [_LengthPool(i, int(lengths[i]), int(counts[i])) for i in indices]


def _balanced_moves(
    start: _Move, addable: list[_LengthPool], removable: list[_LengthPool]
) -> Iterator[_Move]:
    """Yield each move that reaches a new total, or a known total with a smaller cursor."""
    best_by_excess = {start.excess: start}
    queue = deque()

    def record_if_better(move: _Move) -> Iterator[_Move]:
        best_cursor = (
            best_by_excess[move.excess].cursor
            if move.excess in best_by_excess
            else (len(removable), 1)
        )
        if move.cursor < best_cursor:
            best_by_excess[move.excess] = move
            # Pools after the previous best cursor have already been explored from this total.
            queue.append((move, min(best_cursor[0] + 1, len(removable))))
            yield move

    def try_removals(move: _Move, pool_end: int) -> Iterator[_Move]:
        pool_index, n_removed = move.cursor
        for length_index, length, count in removable[pool_index:pool_end]:
            if n_removed < count:
                yield from record_if_better(
                    _Move(
                        move.excess - length,
                        (pool_index, n_removed + 1),
                        length_index,
                        -1,
                        move,
                    )
                )
            pool_index, n_removed = pool_index + 1, 0

    yield start
    for length_index, length, count in addable:
        under_budget = [move for move in best_by_excess.values() if move.excess < 0]
        while under_budget and count:
            for move in under_budget:
                yield from record_if_better(
                    _Move(move.excess + length, move.cursor, length_index, 1, move)
                )
            under_budget, count = [], count - 1
            while queue:
                move, pool_end = queue.popleft()
                if move.excess < 0:
                    under_budget.append(move)
                else:
                    yield from try_removals(move, pool_end)
