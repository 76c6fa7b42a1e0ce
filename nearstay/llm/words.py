"""Split a block of texts into words and compute their 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from nearstay.llm.arrays import from_binary

# Hashing is vectorized for words of up to this many bytes. Longer words are hashed individually.
_SHORT_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def chained(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(earlier) + later


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to a bucket in [0, num_buckets). The mapping is monotonic, so it preserves sort order."""
    bucket_ids = (hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
    return bucket_ids.astype(np.min_scalar_type(num_buckets))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset as a uint64, including the offset one past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span."""
    sizes = ends - starts
    windows = uint64_windows(data)
    masks = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
    hashes = mix64(sizes.astype(np.uint64))
    pending = np.arange(len(starts))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (windows[starts[pending] + offset] & masks[np.minimum(remaining, 8)])
        )
        pending = pending[remaining > 8]
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]]) for i in pending),
        np.uint64,
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """Byte spans and hashes of the words in a block, with each text's offsets into those arrays."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, inside: np.ndarray | None = None) -> Words:
    """Split on ASCII whitespace, or where the `inside` byte mask is false. Hashes are ASCII case-insensitive."""
    data, text_offsets = from_binary(pc.ascii_lower(texts))
    if inside is None:
        inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = inside[1:] & inside[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(inside & ~continues_word[:-1])
    ends = np.flatnonzero(inside & ~continues_word[1:]) + 1
    return Words(
        starts,
        ends,
        span_hashes(data, starts, ends),
        np.searchsorted(starts, text_offsets),
    )
