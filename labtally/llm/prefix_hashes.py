"""Polynomial hashes of all prefixes of a text, from which any part's hash follows at once."""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class HashFamily:
    """One random base and one random value per symbol byte, with the base's powers kept for reuse."""

    def __init__(self, seed: int):
        draw = np.random.default_rng(seed)
        self._values = draw.integers(0, 2**64, 256, np.uint64)
        self._base = int(draw.integers(0, 2**62)) * 4 + 3  # odd, so it has an inverse
        self._powers = self._inverses = np.empty(0, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self._powers) < size:
            steps = np.full(size, self._base, np.uint64), np.full(size, pow(self._base, -1, 2**64), np.uint64)
            for step in steps:
                step[0] = 1
            self._powers, self._inverses = (np.cumprod(step, dtype=np.uint64) for step in steps)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        """Hashes of the first 0 to len(data) bytes."""
        self._grow(len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._values[data] * self._powers[:len(data)], out=out[1:])
        return out

    def parts(self, prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of data[start:end], the same wherever the part stands."""
        mixed = (prefixes[ends] - prefixes[starts]) * self._inverses[starts]
        return (mixed ^ (mixed >> _HALF)) * _MIX

    def windows(self, prefixes: np.ndarray, size: int) -> np.ndarray:
        """Hashes of all parts of ``size`` bytes, by start."""
        mixed = (prefixes[size:] - prefixes[:-size]) * self._inverses[:len(prefixes) - size]
        return (mixed ^ (mixed >> _HALF)) * _MIX
