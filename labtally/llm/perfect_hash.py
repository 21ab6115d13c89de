"""A minimal perfect hash over 128-bit keys, built and read with array operations.

Each level is a bit set twice as long as the keys still to place.  Keys alone
in their slot are placed there, the others go on to the next level.  A key's
number is the count of set bits before its own, so n keys get 0 to n - 1.
"""

from __future__ import annotations

import numpy as np

_STEP, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xFF51AFD7ED558CCD)
_SHIFT = np.uint64(33)


def _slots(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (high ^ (low + np.uint64((level + 1) * _STEP % 2**64))) * _MIX
    mixed = (mixed ^ (mixed >> _SHIFT)) * np.uint64(_STEP)
    return ((mixed ^ (mixed >> _SHIFT)) % np.uint64(size)).astype(np.int64)


def build(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(level sizes in bits, packed bits of all levels) for distinct keys."""
    sizes, levels = [], []
    while len(high):
        size = 2 * len(high) + 8 - 2 * len(high) % 8
        slots = _slots(high, low, len(sizes), size)
        alone = np.bincount(slots, minlength=size) == 1
        sizes.append(size)
        levels.append(np.packbits(alone))
        crowded = ~alone[slots]
        high, low = high[crowded], low[crowded]
    return np.array(sizes, np.int64), np.concatenate([*levels, np.empty(0, np.uint8)])


def numbers(high: np.ndarray, low: np.ndarray, sizes: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Each key's number; a key that was never placed gets -1 or another key's number."""
    bits = np.unpackbits(packed)
    before = np.cumsum(bits, dtype=np.int64) - bits
    found, open_, base = np.full(len(high), -1, np.int64), np.arange(len(high)), 0
    for level, size in enumerate(sizes.tolist()):
        slots = base + _slots(high[open_], low[open_], level, size)
        hit = bits[slots] == 1
        found[open_[hit]] = before[slots[hit]]
        open_, base = open_[~hit], base + size
    return found
