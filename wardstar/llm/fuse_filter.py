"""Binary fuse filters (Graf and Lemire, 2022): static set membership in about nine bits per key.

There are no false negatives, and the false positive rate is 1 in 256.
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from wardstar.llm.arrays import hash_int64


class FuseFilter(NamedTuple):
    """A filter mapping each key to three cells in adjacent segments that XOR to its fingerprint."""

    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        keys = np.unique(keys)
        # The paper's sizing rules for three cells per key.
        log_n_keys = math.log(max(len(keys), 2))
        segment_length = 2 ** min(18, int(log_n_keys / math.log(3.33) + 2.25))
        cells_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6) / log_n_keys)
        n_cells = segment_length * max(
            3, math.ceil(len(keys) * cells_per_key / segment_length)
        )
        attempts = (
            cls(seed, segment_length, np.zeros(n_cells, np.uint8)) for seed in count()
        )
        return next(attempt for attempt in attempts if attempt._fill(keys))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        positions, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[positions], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = hash_int64(keys, self.seed)
        first_segment = (hashes >> np.uint64(8)).astype(np.int64) % (
            len(self.cells) // self.segment_length - 2
        )
        offsets = (
            hash_int64(hashes).view(np.int64)[:, None] >> [0, 21, 42]
        ) % self.segment_length
        return (
            first_segment[:, None] + [0, 1, 2]
        ) * self.segment_length + offsets, hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells, then assign those cells in reverse order.

        Returns False if some keys can't be peeled, in which case another seed is needed.
        """
        positions, fingerprints = self._locate(keys)
        key_counts = np.bincount(positions.ravel(), minlength=len(self.cells))
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(key_index_sums, positions.ravel(), np.arange(len(keys)).repeat(3))
        layers = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            layers.append((peeled, singletons[first_indices]))
            affected_cells = positions[peeled].ravel()
            np.subtract.at(key_counts, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, peeled.repeat(3))
            singletons = affected_cells[key_counts[affected_cells] == 1]
        for peeled, assigned_cells in reversed(layers):
            other_cells_xor = np.bitwise_xor.reduce(
                self.cells[positions[peeled]], axis=1
            )
            self.cells[assigned_cells] = fingerprints[peeled] ^ other_cells_xor
        return not key_counts.any()
