"""A keyed permutation of ``range(size)`` that any task can evaluate at any index without a lookup table."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pricemend.llm.words import mix64

_N_PASSES = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation built on a Feistel network whose domain is the smallest power of four covering ``size``.

    An index that maps out of range is permuted again until it is below ``size`` (cycle-walking),
    which takes at most four steps on average and keeps the mapping bijective.
    """

    size: int
    key: str

    def apply(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._subkeys())

    def invert(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index of each permuted position."""
        return self._walk(positions, self._subkeys()[::-1])

    def _subkeys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_256(self.key.encode()).digest(8 * _N_PASSES), "<u8"
        )

    def _walk(self, values: np.ndarray, subkeys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only 0 to {self.size - 1} can be permuted")
        half_bits = np.uint64(max(1, ((self.size - 1).bit_length() + 1) // 2))
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for subkey in subkeys:
                left, right = right, left ^ (mix64(right + subkey) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def permute_within_ranges(
    indices: np.ndarray, bounds: Sequence[int], key: str
) -> np.ndarray:
    """Return each index's position after independently permuting each range between consecutive ``bounds``."""
    positions = np.empty(len(indices), np.int64)
    ends = np.searchsorted(bounds, indices, "right")
    for end in np.unique(ends):
        offset, in_range = bounds[end - 1], ends == end
        positions[in_range] = offset + FeistelPermutation(
            bounds[end] - offset, key
        ).apply(indices[in_range] - offset)
    return positions
