"""Words of many texts at once, and hashes of byte runs, on numpy arrays."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (in place when it can)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class RunHasher:
    """64-bit polynomial hashes of any runs of bytes in an array, from one
    prefix sum. Equal runs have equal hashes wherever they stand."""

    def __init__(self) -> None:
        self.values = mix(np.arange(1, 257, dtype=np.uint64))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def load(self, data: np.ndarray) -> None:
        if len(self.powers) <= len(data):
            n = len(data) + 1
            for name, base in (("powers", _BASE), ("inverses", _INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=self.sums[1:])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])

    def all_runs(self, length: int) -> np.ndarray:
        """The hash of the `length` bytes from each position on."""
        n = len(self.sums) - length
        if n <= 0:
            return np.empty(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverses[:n])


def lower_ascii() -> np.ndarray:
    """Byte table that lower-cases A to Z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of bytes marked in the table
    `in_word`) of all rows, and the index of each row's first word (one more
    than rows). No word crosses rows."""
    inside = in_word[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each `length` consecutive word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = words[:n].copy()
    for i in range(1, length):
        total *= np.uint64(_BASE)
        total += words[i:i + n]
    return mix(total)
