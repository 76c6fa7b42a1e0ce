"""Tests for term-at-a-time top-k search, using brute-force inner products as the reference."""

import random
from math import floor, inf, isfinite, nan

from nearstay.llm.top_k import quantize_embeddings, top_k
from nearstay.session import create_local_df

DENSE_SCHEMA = "vec_id long, embedding array<double>, score string"
SPARSE_SCHEMA = "vec_id long, terms array<long>, weights array<long>"


def test_matches_brute_force_with_ties_and_edge_case_vectors(spark, tiny_shards):
    rng = random.Random(0)
    vectors = {
        vec_id: [rng.choice([0, 0, 0.5, -0.25, -1e-4]) for _ in range(4)]
        for vec_id in range(70)
    }
    vectors |= dict.fromkeys(range(70, 100), [0.5, 0.5, 0.0, 0.0])
    vectors |= {
        102: None,
        105: [0.1, None],
        108: [nan],
        111: [-inf],
        114: [],
        117: [0.9],
        120: [0.1] * 9,
    }
    quantized = {
        vec_id: [floor(1024 * x) for x in vector]
        for vec_id, vector in vectors.items()
        if vector is not None and all(x is not None and isfinite(x) for x in vector)
    }
    expected = []
    for query_id in (vec_id for vec_id in quantized if vec_id % 3 == 0):
        neg_scores = [
            (
                -sum(a * b for a, b in zip(quantized[query_id], quantized[other_id])),
                other_id,
            )
            for other_id in quantized
        ]
        top_hits = [
            (other_id, -neg_score)
            for neg_score, other_id in sorted(neg_scores)
            if other_id != query_id
        ][:10]
        expected += [(query_id, rank, *hit) for rank, hit in enumerate(top_hits, 1)]
    rows = [
        (*row, "clashing") for row in [*vectors.items(), (3, vectors[3]), (None, [9.0])]
    ]
    vectors_df = quantize_embeddings(create_local_df(spark, rows, DENSE_SCHEMA))
    assert (
        sorted(
            map(tuple, top_k(vectors_df.filter("vec_id % 3 = 0"), vectors_df).collect())
        )
        == expected
    )


def test_sparse_search_handles_fewer_than_k_rows_and_score_overflow(spark):
    vectors_df = create_local_df(
        spark,
        [(1, [10**12], [2**62]), (2, [7], [-3]), (3, [5], [1]), (4, [7], None)],
        SPARSE_SCHEMA,
    )
    queries_df = create_local_df(spark, [(1, [7, 10**12], [2, 4])], SPARSE_SCHEMA)
    hits = (
        top_k(queries_df, vectors_df, skip_own=False)
        .orderBy("rank")
        .select("vec_id", "score")
        .collect()
    )
    assert list(map(tuple, hits)) == [(1, 2**63 - 1), (3, 0), (2, -6)]


def test_empty_input_or_self_match_returns_no_hits(spark):
    single_row_df = create_local_df(spark, [(1, [1], [1])], SPARSE_SCHEMA)
    empty_df = create_local_df(spark, [], SPARSE_SCHEMA)
    assert [
        top_k(*inputs).count()
        for inputs in (
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        )
    ] == [0, 0, 0]
