"""Improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with probability equal to their weighted Jaccard similarity.
Each element's random values are derived from its hash, so they are deterministic across tasks.
"""

import numpy as np

from nearstay.llm.words import chained, mix64

_ELEMENT_BATCH_SIZE = 256
_UNIFORM_BITS = 21


def weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw independent samples from a set with positive weights, each a hash of an element and its level."""
    sample_indices = np.arange(num_samples)
    seeds = mix64(sample_indices.astype(np.uint64))[:, None]
    min_log_rank = np.full(num_samples, np.inf)
    samples = np.zeros(num_samples, np.uint64)
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        bits = mix64(elements[batch] ^ seeds)
        step, shift = _gamma(bits), _uniform(bits, 2)
        level = np.floor(np.log(weights[batch]).astype(np.float32) / step + shift)
        log_rank = np.log(_gamma(mix64(bits))) - step * (level - shift + 1)
        argmin = log_rank.argmin(axis=1)
        candidates = chained(
            elements[batch][argmin],
            level[sample_indices, argmin].astype(np.int64).view(np.uint64),
        )
        samples = np.where(
            log_rank[sample_indices, argmin] < min_log_rank, candidates, samples
        )
        min_log_rank = np.minimum(min_log_rank, log_rank[sample_indices, argmin])
    return samples


def band_keys(samples: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive samples to a signed key, seeded so that keys differ across bands."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for column in samples.reshape(num_bands, -1).T:
        keys = chained(keys, column)
    return keys.view(np.int64)


def _uniform(bits: np.ndarray, field_index: int) -> np.ndarray:
    """Convert one of the three bit fields in each random 64-bit value to a uniform sample strictly between 0 and 1."""
    values = (bits >> np.uint64(field_index * _UNIFORM_BITS)).astype(np.int32) & (
        2**_UNIFORM_BITS - 1
    )
    return (values.astype(np.float32) + 0.5) / 2**_UNIFORM_BITS


def _gamma(bits: np.ndarray) -> np.ndarray:
    """Convert random bits to samples from the Gamma(2, 1) distribution."""
    return -np.log(_uniform(bits, 0) * _uniform(bits, 1))
