"""Sets of word shingles, as sorted 64-bit hashes, computed for a slice of texts at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from innkeep.functions.shipping import ship_by_value
from innkeep.llm.batches import text_bytes
from innkeep.llm.words import FOLDED, StretchHashes, mixed, windows, word_bounds

ship_by_value(__name__)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``words`` lower-cased words, sorted, end to end, and
    where each set begins.  A text of fewer words is one shingle; without words, none."""
    data, ends = text_bytes(texts)
    starts, stops = word_bounds(data, ends)
    first = np.searchsorted(starts, ends)
    hashes = StretchHashes(FOLDED[data]).of(starts, stops)
    runs = windows(hashes, words)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            own = np.sort(runs[a:b - words + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            sets.append(windows(hashes[a:b], b - a) if b > a else hashes[:0])
    return np.concatenate([hashes[:0], *sets]), np.cumsum([0] + [len(s) for s in sets])


def set_hash(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each set, from the sum of its mixed members and its size."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(tokens))])
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def parities(tokens: np.ndarray, bounds: np.ndarray, bits: int) -> np.ndarray:
    """For each set, which of ``bits`` slots hold an odd number of members.  Two sets differ in
    at least as many members as their parities differ in slots."""
    sets = len(bounds) - 1
    slot = np.repeat(np.arange(sets), np.diff(bounds)) * bits + (tokens >> np.uint64(20)).astype(np.int64) % bits
    return np.packbits((np.bincount(slot, minlength=sets * bits) & 1).astype(bool).reshape(sets, bits), axis=1)
