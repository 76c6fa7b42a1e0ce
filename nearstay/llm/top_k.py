"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation.

Rows are hash-partitioned into shards and queries into blocks, both of bounded size. Each (shard, block)
tile is processed in one task, which builds posting lists for the shard, accumulates each query's weighted
postings into a dense score array and selects the top scores with a partial sort. Only those candidates
are shuffled for the final merge. Nothing is broadcast, so there can be as many queries as rows.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.llm.arrays import sizes_to_offsets, offsets_to_row_indices, run_offsets
from nearstay.llm.corpus import deduplicate_by_key
from nearstay.session import repartition_by_key

# Target number of weights per row shard or query block, regardless of vector length.
TILE_WEIGHTS = 2**20

_TILE = ("shard", "block")
_LONG = np.iinfo(np.int64)


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each dense `embedding` to a sparse row of `vec_id`, `terms` and `weights` = floor(scale * x).

    Terms are the indices of the nonzero quantized components. Null vectors and vectors with a null,
    NaN or infinite component are dropped.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    return (
        embeddings.filter(is_finite)
        .selectExpr(
            "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS dense"
        )
        .selectExpr(
            "vec_id",
            "array_compact(transform(dense, (x, at) -> if(x != 0, at, null))) AS terms",
            "array_remove(dense, 0L) AS weights",
        )
    )


def top_k(
    queries: DataFrame, rows: DataFrame, k: int = 10, skip_own: bool = True
) -> DataFrame:
    """Return the top `k` rows by inner product for each query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and equal-length integer arrays of distinct `terms` and their `weights`.
    Every row is a candidate, including rows that share no terms and score 0. `skip_own` excludes the
    row with the query's id. Ties go to the smaller id, and scores are clamped to the int64 range.
    Rows containing nulls are dropped, and rows are deduplicated by id, keeping the greatest.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = _clean_vectors(queries)
    rows = _clean_vectors(rows)
    partition_counts = {"shard": _parts(rows), "block": _parts(queries)}

    def group_by_tile(df: DataFrame, partition_col: str, replication_col: str):
        replicated_df = df.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {partition_counts[partition_col]}) AS {partition_col}",
            f"explode(sequence(0L, {partition_counts[replication_col] - 1})) AS {replication_col}",
        )
        return repartition_by_key(replicated_df, *_TILE).groupBy(*_TILE)

    return (
        group_by_tile(queries, "block", "shard")
        .cogroup(group_by_tile(rows, "shard", "block"))
        .applyInArrow(
            partial(_search_tile, k=k, skip_own=skip_own),
            "query_id long, vec_id long, score long",
        )
        .withColumn(
            "rank",
            F.expr(
                "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
            ),
        )
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    array_casts = (
        f"CAST({name} AS ARRAY<BIGINT>) AS {name}" for name in ("terms", "weights")
    )
    typed_df = vectors.selectExpr("CAST(vec_id AS BIGINT) AS vec_id", *array_casts)
    is_valid = "size(terms) = size(weights) AND forall(concat(terms, weights), x -> x IS NOT NULL)"
    return deduplicate_by_key(typed_df.filter(is_valid), "vec_id", "terms", "weights")


def _parts(vectors: DataFrame) -> int:
    return ceil(
        (vectors.selectExpr("sum(size(terms) + 1)").first()[0] or 1) / TILE_WEIGHTS
    )


def _entries(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vectors in CSR form: flattened terms, flattened weights and row offsets."""
    terms, weights = (vectors[name].combine_chunks() for name in ("terms", "weights"))
    return (
        terms.flatten().to_numpy(),
        weights.flatten().to_numpy(),
        sizes_to_offsets(terms.value_lengths().to_numpy()),
    )


def _build_postings(
    terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Build an inverted index that maps each term to its row indices and weights."""
    order = np.argsort(terms, kind="stable")
    terms, rows, weights = (
        terms[order],
        offsets_to_row_indices(offsets)[order],
        weights[order],
    )
    splits = run_offsets(terms)
    return {
        int(terms[start]): (rows[start:end], weights[start:end])
        for start, end in zip(splits[:-1], splits[1:])
    }


def _top_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` highest scores, unsorted. Ties go to the lower index."""
    if len(scores) <= count:
        return np.arange(len(scores))
    threshold = np.partition(scores, -count)[-count]
    above_threshold = np.flatnonzero(scores > threshold)
    return np.concatenate(
        [
            above_threshold,
            np.flatnonzero(scores == threshold)[: count - len(above_threshold)],
        ]
    )


def _search_tile(
    queries: pa.Table, shard: pa.Table, *, k: int, skip_own: bool
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    terms, weights, offsets = _entries(shard)
    query_terms, query_weights, query_offsets = _entries(queries)
    max_abs_weights = [
        float(np.abs(values.astype(float)).max(initial=0))
        for values in (weights, query_weights)
    ]
    may_overflow = (
        max_abs_weights[0] * max_abs_weights[1] * np.diff(query_offsets).max(initial=0)
        >= _LONG.max / 2
    )
    weights = weights.astype(object) if may_overflow else weights
    postings = _build_postings(terms, weights, offsets)
    hits = [np.empty((3, 0), np.int64)]
    for query_id, start, end in zip(
        queries["vec_id"].to_pylist(), query_offsets[:-1], query_offsets[1:]
    ):
        scores = np.zeros(len(ids), weights.dtype)
        for term, weight in zip(
            query_terms[start:end].tolist(), query_weights[start:end].tolist()
        ):
            if term in postings:
                np.add.at(scores, postings[term][0], weight * postings[term][1])
        if may_overflow:
            scores = np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)
        top_rows = _top_indices(scores, k + skip_own)
        if skip_own:
            top_rows = top_rows[ids[top_rows] != query_id]
        hits.append(
            np.stack(
                [np.full(len(top_rows), query_id), ids[top_rows], scores[top_rows]]
            )
        )
    return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])
