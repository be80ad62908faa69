"""Vectorized 64-bit hashing of byte ranges, and a compact hash table keyed by those hashes."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LANE = 8
_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(LANE + 1)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def positions_within(sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0, 1, ..., size - 1`` for each size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def read_lanes(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Read the eight bytes at each offset as one integer, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(LANE, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of all the bytes in each range ``data[start:end]``."""
    lanes, sizes = read_lanes(data), ends - starts
    sums = (
        mix(lanes[starts] & _LANE_MASKS[np.minimum(sizes, LANE)])
        + sizes.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_ranges = np.flatnonzero(sizes > LANE)
    n_extra_lanes = (sizes[long_ranges] - 1) // LANE
    range_idx = np.repeat(long_ranges, n_extra_lanes)
    lane_idx = positions_within(n_extra_lanes) + 1
    extra_lanes = (
        lanes[starts[range_idx] + LANE * lane_idx]
        & _LANE_MASKS[np.minimum(sizes[range_idx] - LANE * lane_idx, LANE)]
    )
    np.add.at(
        sums, range_idx, mix(extra_lanes + lane_idx.astype(np.uint64) * GOLDEN_RATIO_64)
    )
    return mix(sums)


class HashTable:
    """Open-addressing map from distinct 64-bit hashes to non-negative integers, backed by two flat arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        size = 1 << (2 * len(keys)).bit_length()
        self._mask = size - 1
        self._keys = np.zeros(size, np.uint64)
        self._values = np.full(size, -1, np.int32)
        slots = self._home(keys)
        while len(keys):
            is_free = self._values[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) & self._mask

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & self._mask

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        slots = self._home(keys)
        values = self._values[slots]
        probing = np.flatnonzero((values >= 0) & (self._keys[slots] != keys))
        while len(probing):
            slots[probing] = (slots[probing] + 1) & self._mask
            values[probing] = self._values[slots[probing]]
            probing = probing[
                (values[probing] >= 0) & (self._keys[slots[probing]] != keys[probing])
            ]
        return values
