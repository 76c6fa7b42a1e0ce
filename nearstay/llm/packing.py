"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each partition keeps a fixed number of context windows (bins) open. A chunk goes to the window with the
tightest fit. If it fits none, the fullest window is emitted to make room for a new one. Only the windows
still open at the end are shuffled, so that those from several partitions can be repacked together.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import batched, count
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.llm.corpus import stored, select_texts
from nearstay.llm.tokenizing import ID_TYPE, Encoder

# Number of partitions whose open windows are repacked together. Bounds a merge at this multiple of `open_windows`.
MERGED_PARTITIONS = 4

_PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long"
_SCHEMA = f"{_PIECE}, sequence_id long, offset long, open boolean"
_NAMES = [column.split()[0] for column in _SCHEMA.split(", ")]
_ROWS_PER_BATCH = 1024

# Number of low bits in a sequence ID that hold the window index. The high bits hold the packer ID.
_WINDOW_BITS = 32


class Chunk(NamedTuple):
    """A contiguous span of token IDs from one document."""

    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048, open_windows: int = 128
) -> DataFrame:
    """Return one row per packed chunk: `doc_id`, `start`, `length`, `ids`, `doc_tokens`, `sequence_id` and `offset`.

    A document is split only if it exceeds `capacity`, into full sequences and one remainder.
    `start` is the chunk's token offset in the document, and `offset` its offset in the sequence. Sequence
    IDs are unique but not consecutive. Every row is packed, including duplicates and rows with a null ID.
    A null or empty text encodes to just the end token. Ties between windows go to the oldest.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("Packing needs at least one window with room for one token.")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack_best_fit(
            _chunk_documents(batches, encoder, capacity), capacity, open_windows
        )
        return _placed(windows, packer=2 * TaskContext.get().partitionId())

    def repack_open_windows(key: tuple[pa.Scalar, ...], chunks: pa.Table) -> pa.Table:
        windows = pack_best_fit(
            _sort_longest_first(chunks), capacity, open_windows * MERGED_PARTITIONS
        )
        return pa.Table.from_batches(_placed(windows, packer=2 * key[0].as_py() + 1))

    # Sort so that packing is deterministic across task retries.
    chunks_df = stored(
        select_texts(docs)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, _SCHEMA)
    )
    repacked_df = (
        chunks_df.filter("open")
        .withColumn(
            "merge",
            F.expr(
                f"shiftright(sequence_id, {_WINDOW_BITS}) DIV {2 * MERGED_PARTITIONS}"
            ),
        )
        .groupBy("merge")
        .applyInArrow(repack_open_windows, _SCHEMA)
    )
    return chunks_df.filter("NOT open").union(repacked_df).drop("open")


def build_padded_sequences(
    chunks_df: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per sequence: `sequence_id`, `n_tokens`, `piece_offsets` and `ids`.

    The token IDs are padded to `capacity`, unless the token count is a power of two.
    """
    pad_hex = pad_id.to_bytes(ID_TYPE.itemsize, "little").hex()
    concat_expr = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    padded_length_expr = f"if(bit_count(n_tokens) = 1, n_tokens, {capacity})"
    return (
        chunks_df.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.expr("sort_array(collect_list(struct(offset, ids))) AS pieces"),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.offset AS piece_offsets",
            f"rpad({concat_expr}, int({ID_TYPE.itemsize} * {padded_length_expr}), X'{pad_hex}') AS ids",
        )
    )


def pack_best_fit(
    chunks: Iterable[Chunk], capacity: int, open_windows: int
) -> Iterator[tuple[list[Chunk], bool]]:
    """Pack chunks by best fit, yielding each window's contents and whether it was still open at the end of the input."""
    windows: list[tuple[int, int, list[Chunk]]] = []
    window_ids = count()
    for chunk in chunks:
        best_idx = bisect_left(windows, (chunk.length,))
        free_space, window_id, contents = (
            windows.pop(best_idx)
            if best_idx < len(windows)
            else (capacity, next(window_ids), [])
        )
        contents.append(chunk)
        if free_space == chunk.length:
            yield contents, False
            continue
        if len(windows) == open_windows:
            yield windows.pop(0)[2], False
        insort(windows, (free_space - chunk.length, window_id, contents))
    for _, _, contents in windows:
        yield contents, True


def _chunk_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, capacity: int
) -> Iterator[Chunk]:
    for block, token_ids, offsets in encoder.encode(batches):
        for doc_id, doc_start, doc_end in zip(
            block["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
        ):
            for start in range(doc_start, doc_end, capacity):
                chunk_tokens = token_ids[start : min(start + capacity, doc_end)]
                yield Chunk(
                    doc_id,
                    start - doc_start,
                    len(chunk_tokens),
                    chunk_tokens.tobytes(),
                    doc_end - doc_start,
                )


def _placed(
    windows: Iterable[tuple[list[Chunk], bool]], packer: int
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for sequence_id, (contents, is_open) in enumerate(
            windows, packer << _WINDOW_BITS
        ):
            offset = 0
            for chunk in contents:
                yield *chunk, sequence_id, offset, is_open
                offset += chunk.length

    for batch_rows in batched(iter_rows(), _ROWS_PER_BATCH):
        doc_ids, *other_columns = zip(*batch_rows)
        yield pa.record_batch(
            [pa.array(doc_ids, pa.int64()), *map(pa.array, other_columns)], names=_NAMES
        )


def _sort_longest_first(chunks: pa.Table) -> Iterator[Chunk]:
    sorted_chunks = chunks.sort_by(
        [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
    )
    return map(Chunk, *(sorted_chunks[name].to_pylist() for name in Chunk._fields))
