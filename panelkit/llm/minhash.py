"""MinHash signatures of word-shingle sets, cut into bands."""

from __future__ import annotations

import numpy as np

from panelkit.llm.text import mix


def constants(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fixed seeds and odd factors of ``n`` hash functions, the same in every task."""
    seeds = mix(np.arange(1, n + 1, dtype=np.uint64))
    return seeds, mix(seeds) | np.uint64(1)


def distinct_sets(offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's values once each, in order: new offsets and values."""
    sets = [np.unique(values[a:b]) for a, b in zip(offsets, offsets[1:])]
    return np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64), \
        np.concatenate([np.empty(0, np.uint64), *sets])


def bands(offsets: np.ndarray, values: np.ndarray, n_bands: int, rows: int) -> np.ndarray:
    """Band keys of each row's set, one column per band; rows must not be empty.

    Two sets share a given key with the probability of their Jaccard
    similarity to the power of ``rows``. Keys of different bands never match.
    """
    seeds, factors = constants(n_bands * rows)
    out = np.empty((len(offsets) - 1, n_bands), np.uint64)
    for band in range(n_bands):
        key = np.full(len(offsets) - 1, band, np.uint64)
        for k in range(band * rows, (band + 1) * rows):
            hashed = (values ^ seeds[k]) * factors[k]
            key = mix(key + np.minimum.reduceat(hashed ^ (hashed >> np.uint64(31)), offsets[:-1]))
        out[:, band] = key
    return out
