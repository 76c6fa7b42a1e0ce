"""NumPy views of Arrow columns, for processing size-bounded blocks of rows within a task.

Numeric lists are passed through Spark as binary values. Within a task, such a column is a flat array
plus `offsets`: row i is values[offsets[i]:offsets[i + 1]].
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text per block. Rows are never split across blocks.
BLOCK_BYTES = 2**20


def split_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks that exceed `block_bytes` of `text` by at most their last row."""
    # Workers are reused, and both memory pools retain their peak allocation from earlier tasks.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    for batch in batches:
        byte_offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        block_offsets = run_offsets(byte_offsets // block_bytes)
        for start, end in zip(block_offsets[:-1], block_offsets[1:]):
            yield batch.slice(start, end - start)


def map_blocks(texts: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply `func` block by block to compute one value per text. `texts` must not be empty."""
    return pa.concat_arrays(
        [
            func(block["text"])
            for block in split_batches([pa.record_batch({"text": texts})])
        ]
    )


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group rows by an integer column into (key, batch iterator) pairs. Input must be sorted by that column."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch[column].to_numpy()))
    )
    return groupby(runs, lambda run: run[column][0].as_py())


def sum_counts_by_key(
    batches: Iterable[pa.RecordBatch], dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Incrementally aggregate packed `keys` and `counts` into sorted distinct keys and their totals.

    Batches are buffered until their keys outnumber the merged ones, so small batches cause no extra sorting.
    """
    keys = [np.empty(0, np.uint64)]
    counts = [np.empty(0, dtype)]

    def merge_buffers() -> None:
        keys[:], counts[:] = [np.concatenate(keys)], [np.concatenate(counts)]
        order = np.argsort(keys[0])
        offsets = run_offsets(keys[0][order])
        keys[0], counts[0] = keys[0][order[offsets[:-1]]], row_sums(
            counts[0][order], offsets
        )

    for batch in batches:
        keys.append(from_binary(batch["keys"], np.uint64)[0])
        counts.append(from_binary(batch["counts"], dtype)[0])
        if sum(map(len, keys)) > 2 * len(keys[0]):
            merge_buffers()
    if len(keys) > 1:
        merge_buffers()
    return keys[0], counts[0]


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a string or binary column, which must not contain nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = sizes_to_offsets(pc.binary_length(column).to_numpy())
    if offsets[-1] == 0:
        return np.empty(0, dtype), offsets
    _, offsets_buffer, data_buffer = column.buffers()
    is_large = column.type in (pa.large_binary(), pa.large_string())
    start_byte = int(
        np.frombuffer(
            offsets_buffer, np.int64 if is_large else np.int32, column.offset + 1
        )[-1]
    )
    offsets //= np.dtype(dtype).itemsize
    return np.frombuffer(data_buffer, dtype, offsets[-1], start_byte), offsets


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and row offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def pack_by_partition(
    partition_ids: np.ndarray, **columns: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Pack entries into one row per partition. Return the distinct partition ids and a binary column per array."""
    order = np.argsort(partition_ids, kind="stable")
    offsets = run_offsets(partition_ids[order])
    packed = {
        name: to_binary(values[order], offsets) for name, values in columns.items()
    }
    return partition_ids[order[offsets[:-1]]].astype(np.int64), packed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to 0."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(
        values, offsets[nonempty_rows], dtype=sums.dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent ranges into sorted (start, end) rows."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return np.column_stack([starts[is_gap[:-1]], ends[is_gap[1:]]])
