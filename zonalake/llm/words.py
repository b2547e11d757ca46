"""Words of a text and their hashes, for code that runs inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

MIX_A = np.uint64(0x9E3779B97F4A7C15)
MIX_B = np.uint64(0xC2B2AE3D27D4EB4F)


def texts_as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text, empty for null. Few are unpacked at a time."""
    for i in range(0, len(texts), 256):
        yield from (t or b"" for t in texts.slice(i, 256).cast(pa.large_binary()).to_pylist())


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word. `bytes.split()` cuts at the ASCII white
    space 0x20 and 0x09 to 0x0D only, which is the word boundary used here."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * MIX_A
    values = (values ^ (values >> np.uint64(29))) * MIX_B
    return values ^ (values >> np.uint64(32))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of `n` words, in order; empty when there are fewer."""
    if len(hashes) < n:
        return hashes[:0]
    last = len(hashes) - n + 1
    grams = hashes[:last].copy()
    for i in range(1, n):
        grams = grams * MIX_A + hashes[i:last + i]
        grams ^= grams >> np.uint64(31)
    return mixed(grams)
