"""Hashed words and word shingles of texts, as numpy arrays."""

from __future__ import annotations

import numpy as np

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word, one to one."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, in order.

    Words are what ASCII white space separates, with A-Z lower-cased.  A null
    or blank text has none.
    """
    data = _LOWER[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    inside = ~_BLANK[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = ends - starts
    powers = np.multiply.accumulate(np.full(sizes.max(), _FACTOR))
    letters = mix(data[inside].astype(np.uint64) + np.uint64(1)) if len(data) < 256 else _MIXED[data[inside]]
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    return mix(np.add.reduceat(letters * powers[place], first))


_MIXED = mix(np.arange(256, dtype=np.uint64) + np.uint64(1))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words are one run, no words none."""
    if not len(words):
        return words
    runs = max(1, len(words) - size + 1)
    found = words[:runs].copy()
    for k in range(1, min(size, len(words))):
        found = mix(found * _FACTOR + words[k : k + runs])
    return found


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingle hashes of a text in rising order."""
    return np.unique(shingle_hashes(word_hashes(text), size))
