"""Words of a batch of texts as numpy arrays: where they stand and a 64-bit hash of each.

A word is a run of bytes other than ASCII white space.  A string's hash is a polynomial in
its bytes, taken from running sums over the whole batch, so any stretch of text can be
hashed in constant time.
"""

from __future__ import annotations

import numpy as np

from innkeep.functions.shipping import ship_by_value

ship_by_value(__name__)

BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True
#: Random numbers for bytes; folded, capital letters share those of small ones.
EXACT = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        out = np.full(n, base, np.uint64)
        out[:1] = 1
        return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole number."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class StretchHashes:
    """Hashes of stretches of one byte string, equal for equal stretches."""

    def __init__(self, numbers: np.ndarray):
        self.sums = np.zeros(len(numbers) + 1, np.uint64)
        np.cumsum(numbers * powers(BASE, len(numbers)), out=self.sums[1:])
        self.shift = powers(INVERSE, len(numbers) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.shift[starts])


def word_bounds(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after it; words don't run on into the next text."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~BLANK[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = ends[(ends > 0) & (ends < len(data))]
    begins[cuts] = inside[cuts]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    stops[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def windows(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hash of every run of ``words`` consecutive word hashes."""
    n = max(0, len(hashes) - words + 1)
    out = np.zeros(n, np.uint64)
    for i in range(words):
        out = mixed(out + hashes[i:i + n] + np.uint64(i + 1))
    return out
