"""Near-duplicate document detection using weighted MinHash over TF-IDF shingles.

1. Remove exact duplicates, and count shingle document frequencies over the distinct texts.
2. Collapse each text's unshared shingles, which cannot match, into one element with their total weight.
   Prune the text if that alone makes the threshold unreachable, and compute signatures for the rest.
3. Group texts that agree on a signature band into an LSH bucket, and verify them against its pivot.
4. If a bucket still has several clusters, verify the members outside the largest against all others,
   in tiles. This misses no candidates and avoids all-pairs comparison within a group of near-duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.llm.arrays import (
    split_batches,
    sizes_to_offsets,
    from_binary,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
    to_binary,
)
from nearstay.llm.classes import find_connected_components
from nearstay.llm.corpus import (
    deduplicate_texts,
    select_texts_by_id,
    deduplicate_by_key,
    materialize_with_size,
    stored,
    select_texts,
)
from nearstay.llm.sharing import Entries, summarize_shared_entries
from nearstay.llm.weighted_sampling import band_keys, weighted_minhash
from nearstay.llm.words import chained, mix64, split_words
from nearstay.operators.joins import SizedDataFrame, skew_join

# Target number of texts per tile. A verification task compares two tiles.
TILE_TEXTS = 512

_SETS = "doc_id long, weight double, shared double, shingles binary, weights binary, bands array<long>"
_BYTES_PER_WORD = 6

# Sentinel key for the entry that carries each text's total shingle count.
_SIZE_KEY = 0

# Tolerance for floating-point error in weight sums, so a similarity equal to the threshold still matches.
_ROUNDING = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold, shingling and MinHash LSH settings for near-duplicate detection.

    A shingle is `shingle_words` consecutive words, ignoring ASCII case; a shorter text is a single
    shingle. Its weight is its term frequency times 1 + ln(N / df) / ln(N), where df is its document
    frequency among the N distinct texts. This IDF stays between 1 and 2. An unbounded IDF would give a
    heavily duplicated page almost no weight, so one changed word would make its copies dissimilar.

    With the default bands, a pair at the threshold shares a bucket with a probability of 0.9999.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_samples: int = 5

    def least_overlap(self, weight, other_weight):
        """Return the minimum weighted overlap needed to meet the threshold. Accepts scalars, arrays or columns."""
        return (weight + other_weight) * (
            self.threshold / (1 + self.threshold) - _ROUNDING
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with its `class_id`: the smallest ID in its connected component of near or exact duplicates.

    Null, empty and blank texts form one cluster. Rows with a null ID are ignored, and rows that share
    an ID are treated as one document with the lexicographically greatest text.
    """
    return _assign_clusters(select_texts_by_id(docs), similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster (see `cluster_near_duplicates`): the one with the smallest ID, with all its columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicates_df = materialize_with_size(
        _assign_clusters(select_texts(docs), similarity)
        .filter("doc_id > class_id")
        .select("doc_id")
    ).hinted()
    return docs.join(
        duplicates_df, docs["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )


def _assign_clusters(texts_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    deduplicated = deduplicate_texts(texts_df)
    extract_shingles = partial(_shingle_entries, words=similarity.shingle_words)
    build_sets = partial(
        _build_weighted_sets, corpus_texts=deduplicated.count, similarity=similarity
    )
    sets_df = stored(
        summarize_shared_entries(
            deduplicated.originals,
            extract_shingles,
            build_sets,
            _SETS,
            deduplicated.size_bytes / _BYTES_PER_WORD,
        )
    )
    members_df = stored(_bucket_members(sets_df, similarity))
    clusters = find_connected_components(
        _verify_candidates(_pivot_candidate_groups(members_df), sets_df, similarity)
    )
    extra_edges_df = stored(
        _verify_candidates(
            _cross_cluster_candidate_groups(members_df, clusters), sets_df, similarity
        )
    )
    if not extra_edges_df.isEmpty():
        clusters = find_connected_components(
            extra_edges_df.union(clusters.rows.filter("doc_id > class_id"))
        )
    canonical_ids_df = skew_join(
        texts_df.select("doc_id"), deduplicated.copies, ["doc_id"], "left"
    ).selectExpr("doc_id AS member_id", "coalesce(original_id, doc_id) AS doc_id")
    return skew_join(canonical_ids_df, clusters, ["doc_id"], "left").selectExpr(
        "member_id AS doc_id", "coalesce(class_id, doc_id) AS class_id"
    )


def _shingle_entries(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[Entries]:
    """Yield each text's distinct shingles with their term frequencies."""
    for block in split_batches(batches):
        tokenized = split_words(block["text"])
        lengths = np.diff(tokenized.bounds)
        padded = np.insert(
            tokenized.hashes,
            np.repeat(tokenized.bounds[1:], np.maximum(words - lengths, 0)),
            0,
        )
        shingles = padded
        for shift in range(1, words):
            shingles = chained(shingles[:-1], padded[shift:])
        sizes = np.maximum(lengths - words + 1, 1)
        shingles = shingles[
            concat_ranges(sizes_to_offsets(sizes + words - 1)[:-1], sizes)
        ]
        offsets = sizes_to_offsets(sizes)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        keys = np.insert(shingles | np.uint64(1), offsets[:-1], _SIZE_KEY)
        offsets = sizes_to_offsets(sizes + 1)
        runs = run_offsets(keys)
        counts = np.diff(runs)
        entry_offsets = np.searchsorted(runs, offsets)
        counts[entry_offsets[:-1]] = sizes
        yield Entries(
            keys[runs[:-1]],
            np.repeat(block["doc_id"].to_numpy(), np.diff(entry_offsets)),
            counts,
        )


def _build_weighted_sets(
    entries: Entries,
    frequencies: np.ndarray,
    corpus_texts: int,
    similarity: SimilarityConfig,
) -> pa.Table:
    """Return the shared shingles, weights and band keys of texts with enough shared weight to meet the threshold."""
    offsets, is_shingle = run_offsets(entries.doc_ids), entries.keys != _SIZE_KEY
    weights = (
        entries.details * (2 - np.log(frequencies) / log(corpus_texts)) * is_shingle
    )
    shared = row_sums(weights, offsets)
    unshared = 2 * row_sums(
        np.where(is_shingle, -entries.details, entries.details), offsets
    )
    may_match = shared >= similarity.least_overlap(shared + unshared, shared)
    doc_ids, shared, unshared = (
        values[may_match]
        for values in (entries.doc_ids[offsets[:-1]], shared, unshared)
    )
    entry_mask = is_shingle & may_match[offsets_to_row_indices(offsets)]
    shingles, weights, offsets = (
        entries.keys[entry_mask],
        weights[entry_mask],
        sizes_to_offsets(row_sums(entry_mask, offsets)[may_match]),
    )
    bands = []
    for unshared_key, unshared_weight, start, end in zip(
        mix64(doc_ids.view(np.uint64)), unshared, offsets[:-1], offsets[1:]
    ):
        keys = np.append(shingles[start:end], unshared_key)
        key_weights = np.append(weights[start:end], unshared_weight)
        signature = weighted_minhash(
            keys[key_weights > 0],
            key_weights[key_weights > 0],
            similarity.bands * similarity.band_samples,
        )
        bands.append(band_keys(signature, similarity.bands))
    return pa.table(
        {
            "doc_id": doc_ids,
            "weight": shared + unshared,
            "shared": shared,
            "shingles": to_binary(shingles, offsets),
            "weights": to_binary(weights, offsets),
            "bands": pa.array(bands, pa.list_(pa.int64())),
        }
    )


def _bucket_members(sets_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each LSH bucket's members, excluding the pivot (the text with the lowest fraction of unshared weight).

    A member is pruned if its shared weight is too low to match even the bucket's lowest-weight text.
    """
    members_df = sets_df.selectExpr(
        "doc_id", "weight", "shared", "explode(bands) AS bucket"
    )
    buckets_df = members_df.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("weight").alias("lightest"),
        F.expr("min_by(doc_id, struct(weight / shared, weight, doc_id)) AS pivot_id"),
    )
    return (
        skew_join(
            members_df, materialize_with_size(buckets_df.filter("size > 1")), ["bucket"]
        )
        .filter(
            F.col("shared")
            >= similarity.least_overlap(F.col("weight"), F.col("lightest"))
        )
        .filter("doc_id != pivot_id")
        .select("bucket", "doc_id", "pivot_id", "size")
    )


def _pivot_candidate_groups(members_df: DataFrame) -> DataFrame:
    """Build candidate groups of one pivot and one tile of its members, deduplicating pairs across buckets."""
    tile_expr = f"pmod(xxhash64(doc_id), ceil(max(size) / {TILE_TEXTS})) AS tile"
    pairs_df = members_df.groupBy("doc_id", "pivot_id").agg(F.expr(tile_expr))
    candidates_df = pairs_df.selectExpr(
        "xxhash64(pivot_id, tile) AS meeting", "posexplode(array(pivot_id, doc_id))"
    ).distinct()
    return candidates_df.selectExpr(
        "meeting",
        "col AS doc_id",
        "col AS class_id",
        "pos = 0 AS is_host",
        "pos = 1 AS is_guest",
    )


def _cross_cluster_candidate_groups(
    members_df: DataFrame, clusters: SizedDataFrame
) -> DataFrame:
    """Build a candidate group for each pair of tiles in a bucket, unless both belong to its largest cluster."""
    members_df = skew_join(members_df, clusters, ["doc_id"], "left").selectExpr(
        "bucket", "doc_id", "coalesce(class_id, doc_id) AS class_id"
    )
    bucket_stats_df = (
        members_df.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max_by(class_id, struct(count, class_id)) AS largest"),
            F.expr(f"ceil(max(count) / {TILE_TEXTS}) AS inner_tiles"),
            F.expr(f"ceil((sum(count) - max(count)) / {TILE_TEXTS}) AS outer_tiles"),
        )
    )
    inner_tile_expr, outer_tile_expr = (
        f"pmod(xxhash64(doc_id), {side}_tiles)" for side in ("inner", "outer")
    )
    return (
        skew_join(
            members_df,
            materialize_with_size(bucket_stats_df.filter("outer_tiles > 0")),
            ["bucket"],
        )
        .selectExpr(
            *members_df.columns,
            f"if(class_id = largest, outer_tiles + {inner_tile_expr}, {outer_tile_expr}) AS tile",
            "explode(sequence(0L, outer_tiles + if(class_id = largest, 0, inner_tiles) - 1)) AS other_tile",
        )
        .selectExpr(
            "xxhash64(bucket, least(tile, other_tile), greatest(tile, other_tile)) AS meeting",
            "doc_id",
            "class_id",
            "tile <= other_tile AS is_host",
            "tile >= other_tile AS is_guest",
        )
    )


def _verify_candidates(
    candidates_df: DataFrame, sets_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges to connect the clusters of all matching query-candidate pairs in each group (`meeting`)."""

    def verify_group(group: pa.Table) -> pa.Table:
        edges = np.array(
            list(_find_similar_pairs(group.sort_by("doc_id"), similarity)), np.int64
        ).reshape(-1, 2)
        return pa.table({"node": edges[:, 0], "other": edges[:, 1]})

    candidate_sets_df = candidates_df.join(
        sets_df.drop("bands").hint("merge"), "doc_id"
    )
    return candidate_sets_df.groupBy("meeting").applyInArrow(
        verify_group, "node long, other long"
    )


def _find_similar_pairs(
    group: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Compare each query (`is_host`) with candidates (`is_guest`) in other clusters by exact weighted Jaccard similarity."""
    shingles, offsets = from_binary(group["shingles"], np.uint64)
    weights = from_binary(group["weights"], np.float64)[0]
    sizes = np.diff(offsets)
    vocabulary, shingles = np.unique(shingles, return_inverse=True)
    total_weights, shared, is_candidate = (
        group[name].to_numpy() for name in ("weight", "shared", "is_guest")
    )
    cluster_ids = group["class_id"].to_numpy().copy()
    query_weights = np.zeros(len(vocabulary))
    for query in np.flatnonzero(group["is_host"]):
        min_overlap = similarity.least_overlap(total_weights, total_weights[query])
        candidates = np.flatnonzero(
            is_candidate
            & (cluster_ids != cluster_ids[query])
            & (np.minimum(shared, shared[query]) >= min_overlap)
        )
        query_entries = slice(offsets[query], offsets[query + 1])
        candidate_entries = concat_ranges(offsets[candidates], sizes[candidates])
        query_weights[shingles[query_entries]] = weights[query_entries]
        overlaps = row_sums(
            np.minimum(
                query_weights[shingles[candidate_entries]], weights[candidate_entries]
            ),
            sizes_to_offsets(sizes[candidates]),
        )
        query_weights[shingles[query_entries]] = 0
        for matched_cluster in np.unique(
            cluster_ids[candidates[overlaps >= min_overlap[candidates]]]
        ):
            yield matched_cluster, cluster_ids[query]
            cluster_ids[cluster_ids == matched_cluster] = cluster_ids[query]
