"""Convert texts to sets of hashed word shingles and compute their MinHash signatures."""

from __future__ import annotations

import numpy as np
import xxhash

# The SplitMix64 increment and mixing multipliers, all of which are odd.
_STEP, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_SHINGLE_BATCH_SIZE = 1_024


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_A
    values = (values ^ values >> 27) * _MIX_B
    return values ^ values >> 31


def hash_words(text: bytes) -> np.ndarray:
    """Lowercase ASCII letters, split on ASCII whitespace and return the 64-bit hash of each word."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def build_shingle_set(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all shingles of ``shingle_size`` consecutive words.

    A shorter input produces a single shingle, and an empty input produces none.
    """
    shingle_size = min(shingle_size, len(word_hashes))
    n_windows = len(word_hashes) - shingle_size + 1
    hashes = word_hashes[:n_windows]
    for offset in range(1, shingle_size):
        hashes = hashes * _STEP + word_hashes[offset : offset + n_windows]
    hashes = np.sort(_mix_hashes(hashes))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def make_minhash_multipliers(n_permutations: int) -> np.ndarray:
    """Return a column vector of odd multipliers, each of which defines a permutation of the 64-bit integers."""
    return (_mix_hashes(np.arange(1, n_permutations + 1, dtype=np.uint64) * _STEP) | 1)[
        :, None
    ]


def signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a non-empty shingle set. Each value also encodes its permutation index."""
    batch_starts = range(0, len(shingles), _SHINGLE_BATCH_SIZE)
    minima = np.min(
        [
            (multipliers * shingles[i : i + _SHINGLE_BATCH_SIZE]).min(axis=1)
            for i in batch_starts
        ],
        axis=0,
    )
    return (
        minima * np.uint64(len(minima)) + np.arange(len(minima), dtype=np.uint64)
    ).view(np.int64)
