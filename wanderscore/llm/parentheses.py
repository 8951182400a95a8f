"""A succinct balanced-parentheses tree, indexed by a range min-max tree.

A node is identified by the position of its opening parenthesis. The *excess* at a position is the
number of unclosed parentheses before it, which for a node equals its depth. Each block stores its
minimum and maximum excess, and a binary tree over the blocks finds the nearest position with a given
excess (Navarro and Sadakane, "Fully functional static and dynamic succinct trees", 2014).

All methods are vectorized over arrays of positions.
"""

from __future__ import annotations

import numpy as np

_BLOCK_BITS = 16
_WORD_DTYPE = np.dtype("<u2")
_OFFSETS = np.arange(_BLOCK_BITS)


class _RankBitVector:
    """A packed bit vector with rank queries, which count the set bits before a position."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(bits, bitorder="little").view(_WORD_DTYPE)
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(popcounts) - popcounts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        blocks, offsets = np.divmod(positions, _BLOCK_BITS)
        return self._before[blocks] + np.bitwise_count(
            self._words[blocks] & ((1 << offsets) - 1)
        )


class BalancedParenthesesTree:
    """A tree encoded by ``is_open``: true for an opening parenthesis, false for a closing one."""

    def __init__(self, is_open: np.ndarray):
        self._n_blocks = 1 << (len(is_open) // _BLOCK_BITS).bit_length()
        padded = np.pad(is_open, (0, self._n_blocks * _BLOCK_BITS - len(is_open)))
        self._opens = _RankBitVector(padded)
        self._leaves = _RankBitVector(padded & ~np.roll(padded, -1))

        excess = self.excess(np.arange(len(padded))).reshape(-1, _BLOCK_BITS)
        self._least = _build_segment_tree(np.minimum, excess.min(axis=1))
        self._greatest = _build_segment_tree(np.maximum, excess.max(axis=1))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the nodes opened before each position. For a node, this is its preorder index."""
        return self._opens.rank(positions)

    def leaf_rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves, or ``()`` pairs, opened before each position."""
        return self._leaves.rank(positions)

    def excess(self, positions: np.ndarray) -> np.ndarray:
        """Count the unclosed parentheses before each position."""
        return 2 * self.rank(positions) - positions

    def find_close(self, nodes: np.ndarray) -> np.ndarray:
        """Return the position of each node's closing parenthesis."""
        return self._nearest(nodes, self.excess(nodes), backward=False) - 1

    def enclose(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's parent. ``nodes`` must not include the root, which has no parent."""
        return self._nearest(nodes, self.excess(nodes) - 1, backward=True)

    def _nearest(
        self, starts: np.ndarray, target_excess: np.ndarray, backward: bool
    ) -> np.ndarray:
        """Find the nearest position with ``target_excess`` after or before each start."""
        positions = self._scan(starts // _BLOCK_BITS, starts, target_excess, backward)
        not_found = positions < 0
        blocks = self._nearest_block(
            starts[not_found] // _BLOCK_BITS, target_excess[not_found], backward
        )
        positions[not_found] = self._scan(
            blocks, starts[not_found], target_excess[not_found], backward
        )
        return positions

    def _scan(
        self,
        blocks: np.ndarray,
        starts: np.ndarray,
        target_excess: np.ndarray,
        backward: bool,
    ) -> np.ndarray:
        """Search like ``_nearest`` within one block per start; return -1 where nothing matches."""
        positions = blocks[:, None] * _BLOCK_BITS + (
            _OFFSETS[::-1] if backward else _OFFSETS
        )
        is_past_start = (
            positions < starts[:, None] if backward else positions > starts[:, None]
        )
        is_match = is_past_start & (self.excess(positions) == target_excess[:, None])
        return np.where(
            is_match.any(axis=1),
            positions[np.arange(len(blocks)), is_match.argmax(axis=1)],
            -1,
        )

    def _nearest_block(
        self, blocks: np.ndarray, target_excess: np.ndarray, backward: bool
    ) -> np.ndarray:
        """Ascend until a sibling in the search direction contains the excess, then descend it."""

        def contains_target(
            tree_indices: np.ndarray, query_indices: np.ndarray
        ) -> np.ndarray:
            excess = target_excess[query_indices]
            return (self._least[tree_indices] <= excess) & (
                excess <= self._greatest[tree_indices]
            )

        cursors = blocks + self._n_blocks
        ascending = np.arange(len(blocks))
        for _ in range(self._n_blocks.bit_length() - 1):
            current = cursors[ascending]
            sibling_matches = (current % 2 == backward) & contains_target(
                current ^ 1, ascending
            )
            cursors[ascending] = np.where(sibling_matches, current ^ 1, current // 2)
            ascending = ascending[~sibling_matches]
        if len(ascending):
            raise ValueError("the parentheses are not balanced")
        while len(descending := np.flatnonzero(cursors < self._n_blocks)):
            near_child = 2 * cursors[descending] + backward
            cursors[descending] = np.where(
                contains_target(near_child, descending), near_child, near_child ^ 1
            )
        return cursors - self._n_blocks


def _build_segment_tree(combine: np.ufunc, leaves: np.ndarray) -> np.ndarray:
    """Build an array-backed segment tree in which entry ``n`` combines ``2n`` and ``2n + 1``."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(combine(levels[-1][::2], levels[-1][1::2]))
    return np.concatenate([[0], *reversed(levels)])
