"""Words of many texts at once as 64-bit hashes, computed on the UTF-8 bytes with NumPy.

A word is a run of bytes other than the ASCII space and the control characters 9 to 13. ASCII
bytes never occur inside a multi-byte UTF-8 character, so cutting bytes cuts characters rightly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from roadledger.llm.common import text_bytes

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLAIN = np.arange(1, 257, dtype=np.uint64)
_LOWER = _PLAIN.copy()
_LOWER[65:91] += np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def odd_multipliers(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 40)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, whether a word starts there; a text's first byte starts a new one."""
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    first[cuts] = inside[cuts]
    return first


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, all texts in a row, and the bounds: text i has words [b[i], b[i + 1]).

    ``lower`` makes A-Z equal to a-z. A word's hash is a sum of its bytes, each multiplied by a
    random odd number of its place, so two different words meet with odds of about 2**-56.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    first = word_starts(data, offsets)
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    letters = data[inside]
    heads = np.flatnonzero(first[inside])
    if not len(heads):
        return np.zeros(0, np.uint64), bounds
    lengths = np.diff(heads, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(heads, lengths)
    terms = (_LOWER if lower else _PLAIN)[letters] * odd_multipliers(int(lengths.max()))[place]
    return mix(np.add.reduceat(terms, heads)), bounds


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive words from each place on; empty if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    factors = odd_multipliers(size, seed=size)
    total = words[:n] * factors[0]
    for j in range(1, size):
        total += words[j : j + n] * factors[j]
    return mix(total)
