"""Find and count document keys, such as shingles, that occur more than once in the corpus.

A corpus has about as many keys as words, and most are unique. To avoid a row-per-key shuffle, each
block of documents sends one packed row to each hash bucket and receives only the shared keys back.

Counts are pre-aggregated per block, so a block sends each key to its hash bucket once. Duplicate
entries within the block are already known to be shared. They pass through an arbitrary bucket with a
count of 0, and their totals are filled in once the results are regrouped by block.

The bucket of a hot key still receives rows from every block. Each bucket therefore streams its rows in
two passes, one to count and one to emit results, holding at most twice its distinct keys plus one batch.
"""

from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nearstay.llm.arrays import (
    group_sorted_batches,
    pack_by_partition,
    from_binary,
    run_offsets,
    sum_counts_by_key,
)
from nearstay.llm.words import hash_to_bucket

BUCKET_ENTRIES = 2**20

_COLUMNS = {
    "keys": np.uint64,
    "doc_ids": np.int64,
    "details": np.int64,
    "counts": np.int64,
}
_PACKED = ", ".join(f"{name} binary" for name in _COLUMNS)
_PASSING_TOGETHER = 2**12
_COUNTING, _REPLYING = 0, 1


class Entries(NamedTuple):
    """Key occurrences, each with a uniform 64-bit hash, a document id and an arbitrary integer payload."""

    keys: np.ndarray
    doc_ids: np.ndarray
    details: np.ndarray


def summarize_shared_entries(
    rows: DataFrame,
    extract_entries: Callable[[Iterator[pa.RecordBatch]], Iterator[Entries]],
    summarize: Callable[[Entries, np.ndarray], pa.Table],
    schema: str,
    expected_entries: float,
) -> DataFrame:
    """Apply `summarize` to every block that has shared entries.

    `extract_entries` yields a partition's entries, one bounded-size block at a time. `summarize`
    receives a block's entries whose key occurs at least twice in the corpus, sorted by document and
    key, along with their corpus-wide counts. `expected_entries` only sets the number of buckets.
    """
    num_buckets = ceil(expected_entries / BUCKET_ENTRIES) or 1

    def partition_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _partition_entries(entries, num_buckets)
            for entries in extract_entries(batches)
            if len(entries.keys)
        )

    def summarize_block(results: pa.Table) -> pa.Table:
        keys, doc_ids, details, counts = _unpack_columns(results)
        order = np.lexsort((keys, doc_ids))
        return summarize(
            Entries(keys[order], doc_ids[order], details[order]),
            _propagate_totals(keys, counts)[order],
        )

    # Sort so that block boundaries are deterministic across task retries.
    bucketed_df = rows.sortWithinPartitions("doc_id").mapInArrow(
        partition_blocks, f"bucket long, block long, {_PACKED}"
    )
    results_df = _replicate_for_two_passes(bucketed_df, num_buckets).mapInArrow(
        _count_buckets, f"block long, {_PACKED}"
    )
    return results_df.groupBy("block").applyInArrow(summarize_block, schema)


def _partition_entries(entries: Entries, num_buckets: int) -> pa.RecordBatch:
    """Pack a block's entries into one row per bucket, using its first document id as the block id."""
    block_id = int(entries.doc_ids[0])
    order = np.argsort(entries.keys)
    key_offsets = run_offsets(entries.keys[order])
    counts = np.zeros(len(order), np.int64)
    counts[np.minimum.reduceat(order, key_offsets[:-1])] = np.diff(key_offsets)
    bucket_ids = hash_to_bucket(entries.keys, num_buckets)
    duplicates = np.flatnonzero(counts == 0)
    bucket_ids[duplicates] = (
        block_id % num_buckets + np.arange(len(duplicates)) // _PASSING_TOGETHER
    ) % num_buckets
    used_buckets, packed = pack_by_partition(
        bucket_ids, **entries._asdict(), counts=counts
    )
    return pa.record_batch(
        {"bucket": used_buckets, "block": np.full(len(used_buckets), block_id)} | packed
    )


def _replicate_for_two_passes(bucketed_df: DataFrame, num_buckets: int) -> DataFrame:
    """Replicate each bucket's rows after the shuffle: keys and counts for pass one, full rows for pass two.

    Each task sorts a single bucket. Hash partitioning would put several buckets in one task's memory.
    """
    payload_exprs = (
        f"if(sweep = {_REPLYING}, {name}, null) AS {name}"
        for name in ("doc_ids", "details")
    )
    return (
        bucketed_df.repartitionById(num_buckets, bucketed_df["bucket"].cast("int"))
        .selectExpr("*", f"explode(array({_COUNTING}, {_REPLYING})) AS sweep")
        .selectExpr("bucket", "sweep", "block", "keys", "counts", *payload_exprs)
        .sortWithinPartitions("bucket", "sweep")
    )


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, bucket_batches in group_sorted_batches(batches, "bucket"):
        passes = (
            pass_batches
            for _, pass_batches in group_sorted_batches(bucket_batches, "sweep")
        )
        keys, totals = sum_counts_by_key(next(passes), np.int64)
        keys = pa.array(keys[totals > 1])
        totals = pa.array(totals[totals > 1])
        for batch in next(passes):
            yield _build_block_results(batch, keys, totals)


def _build_block_results(
    batch: pa.RecordBatch, shared_keys: pa.Array, shared_totals: pa.Array
) -> pa.RecordBatch:
    """Return each block's shared entries with their total counts, plus its pass-through entries."""
    keys, doc_ids, details, counts = _unpack_columns(batch)
    totals = shared_totals.take(pc.index_in(keys, shared_keys)).fill_null(
        1
    ).to_numpy() * (counts > 0)
    shared_indices = np.flatnonzero(totals != 1)
    source_rows = (
        np.searchsorted(
            from_binary(batch["counts"], np.int64)[1], shared_indices, "right"
        )
        - 1
    )
    columns = (values[shared_indices] for values in (keys, doc_ids, details, totals))
    block_ids, packed = pack_by_partition(
        batch["block"].to_numpy()[source_rows], **dict(zip(_COLUMNS, columns))
    )
    return pa.record_batch({"block": block_ids} | packed)


def _unpack_columns(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [from_binary(rows[name], dtype)[0] for name, dtype in _COLUMNS.items()]


def _propagate_totals(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Copy each key's total count from the entry that holds it to all entries with that key."""
    order = np.argsort(keys)
    key_offsets = run_offsets(keys[order])
    totals = np.empty_like(counts)
    totals[order] = np.repeat(
        np.maximum.reduceat(counts[order], key_offsets[:-1]), np.diff(key_offsets)
    )
    return totals
