"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

A count c is quantized to level 1 + floor(log2 c), and its key is inserted once for each level up to
that one. A lookup probes successive levels until the first miss. Levels are never underestimated, and
are overestimated by d with probability p**d, where p is the false-positive rate. All bits of an
insertion fall in the same 64-bit word, so each probe needs one memory access.
"""

from math import ceil

import numpy as np

from nearstay.llm.words import mix64

_BITS_PER_PROBE = 5
_MAX_LEVEL = 63


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: float
) -> np.ndarray:
    """Build a filter sized for the given keys and positive counts, as an array of 64-bit words."""
    levels = np.frexp(counts)[1]
    words = np.zeros(ceil(levels.sum() * bits_per_entry / 64), np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_probe_positions(keys, level, np.uint64(len(words))))
    return words


def read_levels(
    keys: np.ndarray, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Look up each key's level, or 0 if absent. Key i uses the filter of `sizes[i]` words at `starts[i]`."""
    levels = np.zeros(len(keys), np.uint8)
    candidates = np.flatnonzero(sizes)
    for level in range(1, _MAX_LEVEL + 1):
        word_indices, masks = _probe_positions(
            keys[candidates], level, sizes[candidates].view(np.uint64)
        )
        candidates = candidates[
            words[starts[candidates] + word_indices] & masks == masks
        ]
        if not len(candidates):
            break
        levels[candidates] = level
    return levels


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the geometric midpoint of each level's count range."""
    lower_bounds = 2.0 ** np.arange(-1, _MAX_LEVEL)
    return np.sqrt(lower_bounds * (2 * lower_bounds - 1))[levels]


def _probe_positions(
    keys: np.ndarray, level: int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each key at the given level."""
    hashes = mix64(keys ^ mix64(np.array([level], np.uint64)))
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * sizes >> np.uint64(32)).view(np.int64), masks
