"""Elias-Fano encoding of non-decreasing integers, with ``select`` for random access.

Each of ``n`` values up to ``u`` is split into its low ``log2(u / n)`` bits, stored verbatim, and
its high bits, stored by setting position ``high + rank`` in a bit vector. This takes less than
``log2(u / n) + 3`` bits per value (Vigna, "Quasi-succinct indices", 2013).
"""

from __future__ import annotations

import struct

import numpy as np

# Header fields: value count, low bits per value, and number of blocks in the bit vector.
_HEADER_FORMAT = "<IBI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_BLOCK_BYTES = 64
_BLOCK_BITS = 8 * _BLOCK_BYTES


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit integers."""
    values = np.asarray(values, np.uint64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("the values must not descend")
    if not len(values):
        return struct.pack(_HEADER_FORMAT, 0, 0, 0)
    low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    lows = np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little")

    one_positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
        len(values)
    )
    n_blocks = int(one_positions[-1]) // _BLOCK_BITS + 1
    highs = np.zeros(n_blocks * _BLOCK_BITS, bool)
    highs[one_positions] = True
    ones_before = np.searchsorted(
        one_positions, np.arange(n_blocks) * _BLOCK_BITS
    ).astype("<u4")

    packed = (np.packbits(bits, bitorder="little").tobytes() for bits in (highs, lows))
    header = struct.pack(_HEADER_FORMAT, len(values), low_bits, n_blocks)
    return b"".join([header, ones_before.tobytes(), *packed])


class EliasFano:
    """Random-access reader for an encoded sequence that never decompresses it in full."""

    def __init__(self, encoded: bytes):
        self._count, self._low_bits, n_blocks = struct.unpack_from(
            _HEADER_FORMAT, encoded
        )
        self._ones_before = np.frombuffer(encoded, "<u4", n_blocks, _HEADER_BYTES)
        bits = np.frombuffer(encoded, np.uint8)[
            _HEADER_BYTES + self._ones_before.nbytes :
        ]
        self._highs = bits[: n_blocks * _BLOCK_BYTES].reshape(n_blocks, _BLOCK_BYTES)
        self._lows = bits[n_blocks * _BLOCK_BYTES :]

    def __len__(self) -> int:
        return self._count

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the values at the given zero-based ranks."""
        ranks = np.asarray(ranks, np.int64)
        if np.any((ranks < 0) | (ranks >= self._count)):
            raise IndexError(f"there are {self._count} values")
        values = (self._select_ones(ranks) - ranks).astype(np.uint64) << np.uint64(
            self._low_bits
        )
        for bit in range(self._low_bits):
            bit_offsets = ranks * self._low_bits + bit
            is_set = (self._lows[bit_offsets // 8] >> (bit_offsets % 8)) & 1
            values |= is_set.astype(np.uint64) << np.uint64(bit)
        return values

    def _select_ones(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit of each rank, searching by block, byte, then bit."""
        blocks = (
            np.searchsorted(self._ones_before, ranks.astype(np.uint32), side="right")
            - 1
        )
        popcounts = np.bitwise_count(self._highs[blocks])
        byte_indices, ranks_in_byte = _locate_set_bit(
            popcounts, ranks - self._ones_before[blocks]
        )
        bits = np.unpackbits(
            self._highs[blocks, byte_indices][:, None], axis=1, bitorder="little"
        )
        bit_indices, _ = _locate_set_bit(bits, ranks_in_byte)
        return blocks * _BLOCK_BITS + byte_indices * 8 + bit_indices


def _locate_set_bit(
    popcounts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Per row, return the cell containing the set bit of that rank, and its rank in the cell."""
    is_before = np.cumsum(popcounts, axis=1, dtype=np.int16) <= ranks[:, None]
    return is_before.sum(axis=1), ranks - (popcounts * is_before).sum(
        axis=1, dtype=np.int64
    )
