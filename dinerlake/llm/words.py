"""Words of a text as 64-bit hashes, and runs of neighbouring words as shingles."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the finisher of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word: A-Z lower-cased, split at blanks and the control characters 9 to 13.

    Bytes are split rather than characters because ``bytes.lower`` and
    ``bytes.split`` treat exactly these ASCII characters.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` neighbouring words, in text order; a shorter
    text is one run of all its words, and a text without words has none."""
    if not len(words):
        return words
    length = min(length, len(words))
    runs = np.zeros(len(words) - length + 1, np.uint64)
    for offset in range(length):
        runs = mix64(runs * _STEP + words[offset:offset + len(runs)])
    return runs


def shingles(text: str | None, length: int = 5) -> np.ndarray:
    """The sorted distinct hashes of the ``length``-word runs of a text."""
    return np.unique(run_hashes(word_hashes(text), length))
