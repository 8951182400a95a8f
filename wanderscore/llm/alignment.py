"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def find_lcs_indices(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    common_items = set(left).intersection(right)
    if not common_items:
        return []
    left_indices = [index for index, item in enumerate(left) if item in common_items]
    left_items = np.array([left[index] for index in left_indices])
    right_items = np.array([item for item in right if item in common_items])
    return sorted(
        left_indices[index] for index in _iter_lcs_indices(left_items, right_items, 0)
    )


def _iter_lcs_indices(
    left: np.ndarray, right: np.ndarray, offset: int
) -> Iterator[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    yield from range(offset, offset + prefix_len)
    yield from range(offset + len(left) - suffix_len, offset + len(left))
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    offset += prefix_len

    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        forward = _lcs_lengths(left[:mid], right)
        backward = _lcs_lengths(left[mid:][::-1], right[::-1])
        split_index = int(np.argmax(forward + backward[::-1]))
        yield from _iter_lcs_indices(left[:mid], right[:split_index], offset)
        yield from _iter_lcs_indices(left[mid:], right[split_index:], offset + mid)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the common prefix of two arrays."""
    size = min(len(left), len(right))
    return int(np.argmax(np.append(left[:size] != right[:size], True)))


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == item))
        )
    return lengths
