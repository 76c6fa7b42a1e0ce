"""Exact substring deduplication across the corpus, using run-length indexes.

A window is a substring of `min_bytes` bytes, and its anchor (minimizer) is the shorter substring within
it that has the smallest hash. Identical windows have identical anchors regardless of position. A passage
is a run of consecutive windows that share one anchor.

1. Exact duplicate documents are handled separately, and passages with a unique anchor are skipped.
2. The remaining passages are partitioned by anchor into shards of bounded size. To limit skew, passages
   with a hot anchor are first deduplicated and split again using longer anchors.
3. Within a shard, each anchor's later passages are matched against a run-length index of its earlier ones.
   A window is a duplicate if and only if its matching statistic is at least `min_bytes`.

Hashes only determine which passages are compared, so collisions cause no false positives or negatives.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.llm.arrays import (
    BLOCK_BYTES,
    split_batches,
    sizes_to_offsets,
    from_binary,
    merge_ranges,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
    to_binary,
)
from nearstay.llm.corpus import (
    DistinctTexts,
    deduplicate_texts,
    select_texts_by_id,
    materialize_with_size,
    stored,
)
from nearstay.llm.run_index import PassageIndex
from nearstay.llm.sharing import Entries, summarize_shared_entries
from nearstay.llm.words import chained, uint64_windows, mix64
from nearstay.operators.joins import skew_join, union_all
from nearstay.session import repartition_by_key

SHARD_PASSAGES = 2**13
HOT_PASSAGES = 2**12

# Long texts are processed in fragments of at most this many windows.
FRAGMENT_WINDOWS = 2**17

_PASSAGES = "anchor long, doc_id long, start long, text binary"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_POSITION_MASK = np.uint64(2**24 - 1)


class _Passages(NamedTuple):
    """A block's passages, with their document offsets (`starts`), block offsets (`offsets`) and window counts."""

    anchors: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray
    windows: np.ndarray


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove duplicate substrings, returning `doc_id`, UTF-8 size `n_bytes`, removed `spans` and `kept` bytes.

    A byte is removed if it lies in a substring of `min_bytes` bytes that also starts earlier, either in a
    document with a smaller id or in the same document (overlaps count). Spans are maximal (start, end)
    ranges and may split a multi-byte character. Null text is treated as empty, and text shorter than
    `min_bytes` is unchanged. Rows with a null id are dropped, and duplicate ids keep the maximum text.
    """
    if not 2 <= min_bytes <= BLOCK_BYTES:
        raise ValueError(f"min_bytes must be from 2 to {BLOCK_BYTES}.")
    texts_df = select_texts_by_id(docs)
    distinct = deduplicate_texts(texts_df)
    duplicate_docs = distinct.copies.rows.selectExpr(
        "doc_id", f"array(0L, {2**62}L) AS edges"
    )
    repeated_ranges = materialize_with_size(
        _find_repeated_windows(distinct, min_bytes).union(duplicate_docs),
        row_size="8L * size(edges) + 48",
    )
    return texts_df.join(repeated_ranges.hinted(), "doc_id", "left").mapInArrow(
        partial(_remove_spans, min_bytes=min_bytes),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _find_repeated_windows(distinct: DistinctTexts, min_bytes: int) -> DataFrame:
    """Return each document's `edges`: the sorted start and end offsets of its runs of repeated windows."""
    anchor_sizes = [ceil(min_bytes * fraction) for fraction in (0.4, 0.8, 0.95, 1, 1)]
    extract_anchors = partial(
        _anchor_entries, min_bytes=min_bytes, anchor_bytes=anchor_sizes[0]
    )
    expected_entries = 2 * distinct.size_bytes / (min_bytes - anchor_sizes[0] + 2)
    candidates = summarize_shared_entries(
        distinct.originals,
        extract_anchors,
        _candidate_edges,
        "doc_id long, edges array<long>",
        expected_entries,
    )
    candidates = materialize_with_size(candidates, row_size="8L * size(edges) + 48")

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _passage_rows(
            _extract_fragments(batches, min_bytes), min_bytes, anchor_sizes[0]
        )

    def search_shard(passages: pa.Table) -> pa.Table:
        return _find_first_occurrences(passages, min_bytes)

    passages = distinct.originals.join(candidates.hinted(), "doc_id").mapInArrow(
        extract_passages, _PASSAGES
    )
    passages = _split_hot_anchors(stored(passages), min_bytes, anchor_sizes[1:])
    sharded_df = passages.withColumn(
        "shard", F.pmod("anchor", F.lit(ceil(passages.count() / SHARD_PASSAGES) or 1))
    )
    first_occurrences = (
        repartition_by_key(sharded_df, "shard")
        .groupBy("shard")
        .applyInArrow(search_shard, "doc_id long, edge long")
    )
    # First occurrences are a subset of the candidates, so the remaining ranges' edges are those with an odd count.
    edges = (
        candidates.rows.selectExpr("doc_id", "explode(edges) AS edge")
        .union(first_occurrences)
        .repartition("doc_id")
    )
    repeat_edges = edges.groupBy("doc_id", "edge").count().filter("count % 2 = 1")
    return repeat_edges.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(edge)) AS edges")
    )


def _split_hot_anchors(
    passages: DataFrame, min_bytes: int, anchor_sizes: list[int]
) -> DataFrame:
    """Reduce skew by re-splitting passages with hot anchors, preserving the first occurrence of every window.

    Once an anchor spans a whole window, its passages are identical, so the last pass deduplicates them to one.
    """
    cold_dfs = []
    for anchor_bytes in anchor_sizes:
        hot_anchors = materialize_with_size(
            passages.groupBy("anchor")
            .count()
            .filter(f"count > {HOT_PASSAGES}")
            .select("anchor")
        )
        if hot_anchors.size_bytes == 0:
            break
        cold_dfs.append(skew_join(passages, hot_anchors, ["anchor"], "left_anti"))
        hot_df = skew_join(passages, hot_anchors, ["anchor"], "left_semi")
        deduplicated_df = (
            hot_df.groupBy("text")
            .agg(F.expr("min(struct(doc_id, start)) AS first"))
            .select("first.*", "text")
        )
        split_fn = partial(
            _passage_rows, min_bytes=min_bytes, anchor_bytes=anchor_bytes
        )
        passages = stored(deduplicated_df.mapInArrow(split_fn, _PASSAGES))
    return union_all([*cold_dfs, passages])


def _find_first_occurrences(passages: pa.Table, min_bytes: int) -> pa.Table:
    """Return the start and end offsets of runs of windows that appear in no earlier passage of the shard.

    Each anchor's passages are sorted in corpus order. The group size doubles at each level, and each group's
    later half is matched against its earlier half, so every passage is compared with each earlier one once.
    Passages found to be fully duplicated contribute no new windows and are skipped at subsequent levels.
    """
    passages = passages.sort_by(
        [(name, "ascending") for name in ("anchor", "doc_id", "start")]
    )
    data, offsets = from_binary(passages["text"])
    sizes = np.diff(offsets)
    anchor_offsets = run_offsets(passages["anchor"].to_numpy())
    rank = (
        np.arange(len(sizes)) - anchor_offsets[offsets_to_row_indices(anchor_offsets)]
    )
    is_new = np.zeros(len(data), bool)
    is_new[concat_ranges(offsets[:-1], sizes - min_bytes + 1)] = True
    has_new_windows = np.ones(len(sizes), bool)
    for level in range(int(rank.max()).bit_length()):
        group = np.cumsum(rank % 2 ** (level + 1) == 0)
        is_later = (rank >> level & 1).astype(bool)
        earlier = np.flatnonzero(has_new_windows & ~is_later)
        later = np.flatnonzero(has_new_windows & is_later)
        earlier = earlier[np.isin(group[earlier], group[later])]
        if len(later):
            index = PassageIndex(
                data[concat_ranges(offsets[earlier], sizes[earlier])],
                sizes_to_offsets(sizes[earlier]),
                group[earlier],
            )
            query_indices = concat_ranges(offsets[later], sizes[later])
            query_offsets = sizes_to_offsets(sizes[later])
            is_new[query_indices] &= (
                index.matching_statistics(
                    data[query_indices], query_offsets, group[later]
                )
                < min_bytes
            )
            has_new_windows[later] = row_sums(is_new[query_indices], query_offsets) > 0
    edges = np.flatnonzero(np.diff(is_new, prepend=False))
    row_indices = np.searchsorted(offsets, edges, "right") - 1
    starts = passages["start"].to_numpy()[row_indices]
    return pa.table(
        {
            "doc_id": passages["doc_id"].take(row_indices),
            "edge": starts + edges - offsets[row_indices],
        }
    )


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield bounded-size fragments covering the window ranges in `edges`, or all windows if that column is absent."""
    for block in split_batches(batches):
        texts = block["text"].cast(pa.binary()).to_pylist()
        full_ranges = ([0, len(text) - min_bytes + 1] for text in texts)
        edges_per_doc = (
            block["edges"].to_pylist() if "edges" in block.column_names else full_ranges
        )
        fragments = [
            {
                "doc_id": doc_id,
                "start": start,
                "text": text[
                    start : min(start + FRAGMENT_WINDOWS, end) + min_bytes - 1
                ],
            }
            for doc_id, text, edges in zip(
                block["doc_id"].to_pylist(), texts, edges_per_doc
            )
            for first, end in zip(edges[::2], edges[1::2])
            for start in range(first, end, FRAGMENT_WINDOWS)
        ]
        if fragments:
            yield pa.RecordBatch.from_pylist(fragments)


def _split_passages(
    fragments: pa.RecordBatch, min_bytes: int, anchor_bytes: int
) -> _Passages:
    """Split fragments where the anchor position changes. Ties break leftmost, so no passage has duplicate windows."""
    data, row_offsets = from_binary(fragments["text"])
    initial_width = min(anchor_bytes, 8)
    hashes = uint64_windows(data)[: len(data) - initial_width + 1] & np.uint64(
        2 ** (8 * initial_width) - 1
    )
    hashes = mix64(_widen_windows(hashes, initial_width, anchor_bytes, chained))
    sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _widen_windows(sort_keys, 1, min_bytes - anchor_bytes + 1, np.minimum)
    splits = np.sort(np.concatenate([run_offsets(minimizers), row_offsets[:-1]]))
    row_indices = np.searchsorted(row_offsets, splits[:-1], "right") - 1
    window_counts = (
        np.minimum(splits[1:], row_offsets[row_indices + 1] - min_bytes + 1)
        - splits[:-1]
    )
    offsets, row_indices, window_counts = (
        values[window_counts > 0]
        for values in (splits[:-1], row_indices, window_counts)
    )
    doc_ids, starts = (
        fragments[name].to_numpy()[row_indices] for name in ("doc_id", "start")
    )
    anchors = mix64(hashes[minimizers[offsets] & _POSITION_MASK])
    return _Passages(
        anchors,
        doc_ids,
        starts + offsets - row_offsets[row_indices],
        offsets,
        window_counts,
    )


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _anchor_entries(
    batches: Iterator[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[Entries]:
    """Yield each passage's anchor, start offset and window count. Periodic text collapses to two entries."""
    for block in split_batches(_extract_fragments(batches, min_bytes)):
        passages = _split_passages(block, min_bytes, anchor_bytes)
        repeats_previous = (np.diff(passages.anchors) == 0) & (
            np.diff(passages.offsets) == passages.windows[:-1]
        )
        is_merged = np.zeros(len(passages.anchors), bool)
        is_merged[2:] = repeats_previous[1:] & repeats_previous[:-1]
        first_indices = np.flatnonzero(~is_merged)
        packed_ranges = passages.starts[first_indices] << 32 | np.add.reduceat(
            passages.windows, first_indices
        )
        yield Entries(
            passages.anchors[first_indices],
            passages.doc_ids[first_indices],
            packed_ranges,
        )


def _candidate_edges(shared: Entries, _: np.ndarray) -> pa.Table:
    """Return each document's start and end offsets for runs of windows whose anchor is not unique."""
    starts, window_counts = np.divmod(shared.details, 2**32)
    ends = starts + window_counts
    offsets = run_offsets(shared.doc_ids)
    edges = [
        merge_ranges(starts[first:end], ends[first:end]).ravel()
        for first, end in zip(offsets[:-1], offsets[1:])
    ]
    return pa.table(
        {
            "doc_id": shared.doc_ids[offsets[:-1]],
            "edges": pa.array(edges, pa.list_(pa.int64())),
        }
    )


def _passage_rows(
    fragments: Iterator[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of passages, keeping only the first of any duplicates in a batch (e.g. from periodic text)."""
    for block in split_batches(fragments):
        data = from_binary(block["text"])[0]
        passages = _split_passages(block, min_bytes, anchor_bytes)
        sizes = passages.windows + min_bytes - 1
        order = np.lexsort((passages.starts, passages.doc_ids, passages.anchors))
        for indices in np.split(
            order, run_offsets(sizes_to_offsets(sizes[order])[:-1] // BLOCK_BYTES)[1:-1]
        ):
            text = to_binary(
                data[concat_ranges(passages.offsets[indices], sizes[indices])],
                sizes_to_offsets(sizes[indices]),
            )
            columns = [
                passages.anchors[indices].view(np.int64),
                passages.doc_ids[indices],
                passages.starts[indices],
                text,
            ]
            first_indices = np.unique(
                text.dictionary_encode().indices, return_index=True
            )[1]
            yield pa.record_batch(
                columns, names=["anchor", "doc_id", "start", "text"]
            ).take(first_indices)


def _remove_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches):
        texts = block["text"].cast(pa.binary()).to_pylist()
        all_spans = []
        cleaned_texts = []
        for text, edges in zip(texts, block["edges"].to_pylist()):
            spans = []
            if edges and len(text) >= min_bytes:
                ends = np.minimum(np.array(edges[1::2]) + min_bytes - 1, len(text))
                spans = list(
                    map(tuple, merge_ranges(np.array(edges[::2]), ends).tolist())
                )
            splits = [0, *(edge for span in spans for edge in span), len(text)]
            all_spans.append(spans)
            cleaned_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(splits[::2], splits[1::2])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(all_spans, _SPANS),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )
