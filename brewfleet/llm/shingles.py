"""Sets of word shingles of a text, and their min-max signatures."""

from __future__ import annotations

import numpy as np
import xxhash

WORDS = 5
PERMUTATIONS = 75
BANDS = 30
_STEP = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(2024)
_FACTORS = _rng.integers(0, 2**63, (PERMUTATIONS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, (PERMUTATIONS, 1), np.uint64) * np.uint64(2)
_BLOCK = 4096  # shingles permuted at a time


def shingle_set(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of five words.

    Words are what white space of ASCII separates, after lower-casing A-Z.  A text with
    fewer words is one run; a text without words has an empty set.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = (runs ^ (runs >> np.uint64(32))) * _STEP + hashes[k:k + len(runs)]
    return np.unique((runs ^ (runs >> np.uint64(31))) * _STEP)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of the min-max signature of a set that isn't empty.

    Each permutation gives two values, the smallest and the largest hash; either agrees
    between two sets with the probability of their Jaccard similarity.  Both values of
    a permutation go to different bands.
    """
    low = np.full(PERMUTATIONS, 2**64 - 1, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(shingles), _BLOCK):
        dealt = shingles[at:at + _BLOCK] * _FACTORS + _SHIFTS
        low, high = np.minimum(low, dealt.min(axis=1)), np.maximum(high, dealt.max(axis=1))
    bands = np.concatenate([low, high]).reshape(BANDS, -1)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in bands.T:
        keys = (keys ^ (keys >> np.uint64(32))) * _STEP + column
    return (keys ^ (keys >> np.uint64(31))) * _STEP


def near(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, counted on the full sets."""
    small, large = sorted((len(left), len(right)))
    if not small or 100 * small < percent * large:
        return False
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= percent * (small + large - shared)
