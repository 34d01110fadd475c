"""Improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with a probability equal to their weighted Jaccard
similarity. Each element's random variables are derived from its hash, so no lookup table is needed.
"""

from __future__ import annotations

import numpy as np

from backspool.llm.arrays import hash_rows, mix64

# Process elements in chunks of this size to bound memory use and fit in the CPU cache.
_STRIDE = 192
_UNIFORM_BITS = 21


def weighted_samples(
    elements: np.ndarray, weights: np.ndarray, n_samples: int, seed: int
) -> np.ndarray:
    """Return ``n_samples`` hashes, each of a sampled element and its quantised log weight. Weights must be positive."""
    salts = hash_rows([np.full(2 * n_samples, seed), np.arange(2 * n_samples)]).reshape(
        2, n_samples, 1
    )
    sample_idx = np.arange(n_samples)
    min_log_a = np.full(n_samples, np.inf, np.float32)
    sampled_elements = np.zeros(n_samples, np.uint64)
    sampled_t = np.zeros(n_samples, np.int64)
    for start in range(0, len(elements), _STRIDE):
        chunk = elements[start : start + _STRIDE]
        first_hash = mix64(chunk ^ salts[0])
        second_hash = mix64(chunk ^ salts[1])
        # r and c are Gamma(2, 1), beta is uniform, and t is the quantised log weight.
        r = -np.log(_uniform(first_hash, 0) * _uniform(first_hash, 1))
        c = -np.log(_uniform(second_hash, 0) * _uniform(second_hash, 1))
        beta = _uniform(first_hash, 2)
        t = np.floor(
            np.log(weights[start : start + _STRIDE], dtype=np.float32) / r + beta
        )
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=1)
        improved = log_a[sample_idx, min_idx] < min_log_a
        selected = sample_idx[improved], min_idx[improved]
        min_log_a[improved], sampled_elements[improved], sampled_t[improved] = (
            log_a[selected],
            chunk[min_idx[improved]],
            t[selected],
        )
    return hash_rows([sampled_elements, sampled_t])


def band_keys(samples: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one signed hash per LSH band of consecutive samples."""
    return hash_rows([np.arange(n_bands), *samples.reshape(n_bands, -1).T]).view(
        np.int64
    )


def _uniform(bits: np.ndarray, field: int) -> np.ndarray:
    """Convert one of the three bit fields of each random 64-bit word to a float strictly between 0 and 1."""
    values = (bits >> np.uint64(field * _UNIFORM_BITS)).astype(np.int32) & (
        2**_UNIFORM_BITS - 1
    )
    return (values.astype(np.float32) + np.float32(0.5)) * np.float32(
        2.0**-_UNIFORM_BITS
    )
