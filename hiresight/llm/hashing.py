"""Vectorised 64-bit hashes of the words of a UTF-8 text.

A running polynomial sum over the bytes gives the hash of every word by one subtraction, so
no Python object is made per word. The hashes are the same in every process.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
STRETCH = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_ALL = np.arange(256)
#: Bytes that belong to words when white space alone divides them.
NOT_SPACE = ~((_ALL == 32) | ((_ALL >= 9) & (_ALL <= 13)))
#: Bytes of letters and digits; every byte of a non-ASCII character counts as one.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
EXACT = mix(np.arange(1, 257, dtype=np.uint64))
#: As EXACT, but ASCII capitals count as small letters.
FOLDED = EXACT[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        factors = np.full(max(n, STRETCH), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def word_hashes(
    text: bytes, inside: np.ndarray = NOT_SPACE, codes: np.ndarray = EXACT
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word of ``text``, a word being a run of ``inside``."""
    data = np.frombuffer(text, np.uint8)
    within = np.zeros(len(data) + 2, np.int8)
    within[1:-1] = inside[data]
    edges = np.flatnonzero(np.diff(within))
    starts, ends = edges[0::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # stretches of whole words, so that long texts need little memory
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + STRETCH, "right")))
        low, high = starts[first], ends[last - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * _power(BASE, high - low), out=sums[1:])
        begin = starts[first:last] - low
        hashes[first:last] = (sums[ends[first:last] - low] - sums[begin]) * _power(INVERSE, high - low)[begin]
        first = last
    return mix(hashes), starts, ends


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter text is one shingle, an empty one none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + words[k : k + n]
    return mix(total)
