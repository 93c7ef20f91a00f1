"""Vectorized 64-bit hashing for NumPy arrays."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RangeHashes:
    """Hashes any range of a ``uint64`` sequence in constant time using polynomial prefix sums."""

    def __init__(self, values: np.ndarray) -> None:
        self._prefixes = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=self._prefixes[1:])
        self._undo = _powers(pow(_BASE, -1, 1 << 64), len(values) + 1)

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a signed hash of each range's contents, independent of its position."""
        sums = (self._prefixes[stops] - self._prefixes[starts]) * self._undo[starts]
        return splitmix64_finalize(sums).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
