"""Vectorised word and shingle hashing (numpy), used inside Arrow batches."""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd 64-bit multipliers, one for each place in a shingle (taken from well-known integer mixers).
PLACES = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                   0xA0761D6478BD642F], dtype=np.uint64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * PLACES[1]
    values = (values ^ (values >> np.uint64(27))) * PLACES[2]
    return values ^ (values >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, by start; a shorter sequence gives one hash of the whole of it."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    places = len(hashes) - size + 1
    total = np.full(places, size, np.uint64)
    for i in range(size):
        total += (hashes[i:i + places] ^ np.uint64(i // len(PLACES))) * PLACES[i % len(PLACES)]
    return mixed(total)
