"""MinHash signatures of word shingles, for code that runs inside Arrow tasks."""

from __future__ import annotations

import numpy as np

from zonalake.llm.words import MIX_A, gram_hashes, mixed, word_hashes

HASHES = 128
BANDS = 32
KEPT_BITS = 4
ROWS_AT_ONCE = 1024
_random = np.random.default_rng(20240229)
FACTORS = _random.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, HASHES, np.uint32)
BAND_SEEDS = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))


def shingle_set(text: bytes, n: int) -> np.ndarray:
    """Sorted hashes of the distinct `n`-word shingles; a shorter text is one
    shingle, and one without words has none. A to Z count as a to z."""
    words = word_hashes(text.lower().split())
    if 0 < len(words) < n:
        return gram_hashes(words, len(words))
    return np.unique(gram_hashes(words, n))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that is not empty."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    found = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(values), ROWS_AT_ONCE):
        np.minimum(found, (values[i:i + ROWS_AT_ONCE] * FACTORS + SHIFTS).min(axis=0), out=found)
    return found


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of minima."""
    keys = BAND_SEEDS.copy()
    for column in least.reshape(BANDS, -1).T:
        keys = mixed(keys * MIX_A + column)
    return keys


def low_bits(least: np.ndarray) -> np.ndarray:
    """The lowest `KEPT_BITS` bits of each minimum. One pair of 64-bit numbers
    holds the last bit of all minima, the next pair the bit before it, and so on.
    Minima are spread first, since the last bit of a product follows that of its factor."""
    spread = mixed(least.astype(np.uint64) + (np.arange(HASHES, dtype=np.uint64) << np.uint64(32)))
    planes = spread >> np.arange(KEPT_BITS, dtype=np.uint64)[:, None] & np.uint64(1)
    return np.packbits(planes.astype(np.uint8), axis=1).view(np.uint64).ravel()


def likeness(one: np.ndarray, other: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two shingle sets."""
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return shared, len(one) + len(other) - shared
