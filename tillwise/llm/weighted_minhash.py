"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010), with LSH band keys."""

from __future__ import annotations

import numpy as np

from tillwise.llm.hashing import GOLDEN_RATIO_64, mix

_TABLE_BITS = 14
_CHUNK_SIZE = 2048


class WeightedMinHash:
    """A sampler whose collision probability for two weighted sets equals their weighted Jaccard similarity.

    Each element's three random variates are looked up in seeded tables, each indexed by different bits of its hash.
    """

    def __init__(self, bands: int, rows: int, seed: int):
        rng = np.random.default_rng(seed)
        shape = (1 << _TABLE_BITS, bands * rows)
        self._bands = bands
        self._columns = np.arange(bands * rows)
        self._rates = rng.gamma(2.0, size=shape).astype(np.float32)
        self._log_scales = np.log(rng.gamma(2.0, size=shape)).astype(np.float32)
        self._shifts = rng.random(shape, np.float32)

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a fingerprint of the minimum-cost element and its quantised weight for each hash function."""
        min_costs = np.full(len(self._columns), np.inf, np.float32)
        signature = np.zeros(len(self._columns), np.uint64)
        for start in range(0, len(elements), _CHUNK_SIZE):
            costs, samples = self._race(
                elements[start : start + _CHUNK_SIZE],
                weights[start : start + _CHUNK_SIZE],
            )
            signature = np.where(costs < min_costs, samples, signature)
            min_costs = np.minimum(costs, min_costs)
        return signature

    def band_keys(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Samples are salted by position, so a key alone identifies a bucket."""
        salted = mix(self.samples(elements, weights) + self._columns.astype(np.uint64))
        return salted.reshape(self._bands, -1).sum(axis=1).view(np.int64)

    def _race(
        self, elements: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rates, log_scales, shifts = (
            table[
                (elements >> _TABLE_BITS * table_index).view(np.int64)
                & (len(table) - 1)
            ]
            for table_index, table in enumerate(
                (self._rates, self._log_scales, self._shifts)
            )
        )
        levels = np.floor(np.log(weights, dtype=np.float32)[:, None] / rates + shifts)
        costs = log_scales - rates * (levels - shifts + 1)
        min_indices = costs.argmin(axis=0)
        selected_levels = (
            levels[min_indices, self._columns].astype(np.int64).view(np.uint64)
        )
        return costs[min_indices, self._columns], mix(
            elements[min_indices] + selected_levels * GOLDEN_RATIO_64
        )
