"""Tests for weighted MinHash clustering, checked against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations
from math import log

import numpy as np
import pytest

from nearstay.llm.classes import find_connected_components
from nearstay.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from nearstay.llm.weighted_sampling import weighted_minhash
from nearstay.llm.words import mix64
from nearstay.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    replace_words,
    deduplicate_by_id,
    generate_text,
)


def shingles(text):
    words = text.encode().lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force_clusters(texts):
    doc_shingles = {doc_id: shingles(text) for doc_id, text in texts.items()}
    distinct_texts = set(texts.values())
    doc_freq = Counter(shingle for text in distinct_texts for shingle in shingles(text))

    def sum_weights(counts):
        return sum(
            n
            * (
                1
                + log(len(distinct_texts) / doc_freq[shingle])
                / log(len(distinct_texts))
            )
            for shingle, n in counts.items()
        )

    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if not doc_shingles[a].keys().isdisjoint(doc_shingles[b]) and sum_weights(
            doc_shingles[a] & doc_shingles[b]
        ) >= 0.8 * sum_weights(doc_shingles[a] | doc_shingles[b]):
            min_id, max_id = sorted([clusters[a], clusters[b]])
            clusters = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


def make_near_duplicate_rows():
    page = generate_text(0, 300)
    revisions = [generate_text(1, 200)]
    for seed in range(25):
        revisions.append(replace_words(revisions[-1], seed, 2))
    texts = (
        [page] * 20
        + [page.upper().replace("É", "é").replace("Ñ", "ñ"), page.replace(" ", "\n  ")]
        + revisions
    )
    texts += [replace_words(page, seed, 1 + seed % 9) for seed in range(45)]
    texts += [
        f"{generate_text(2, 60)} {generate_text(seed, 10 + seed % 30)}"
        for seed in range(100, 125)
    ]
    texts += [generate_text(seed, 80) for seed in range(200, 215)] + [
        generate_text(3, 12) * 8,
        generate_text(3, 12) * 9,
        generate_text(3, 12) * 20,
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts)) + EDGE_CASE_ROWS


def test_minhash_collision_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    elements = mix64(np.arange(700, dtype=np.uint64))
    weights_a = rng.uniform(0.2, 6, 700)
    for sigma in (0.1, 0.5, 2):
        weights_b = weights_a * rng.lognormal(0, sigma, 700)
        collisions = weighted_minhash(elements, weights_a, 4000) == weighted_minhash(
            elements[::-1], weights_b[::-1], 4000
        )
        similarity = (
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
        assert collisions.mean() == pytest.approx(similarity, abs=0.025)


def test_clusters_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    expected = brute_force_clusters(deduplicate_by_id(rows))
    assert sorted(
        map(tuple, cluster_near_duplicates(make_corpus(spark, rows)).collect())
    ) == list(expected.items())
    assert expected[9001] == expected[9002] == expected[9003] != expected[9004]
    assert 40 < len(set(expected.values())) < 100


def test_deduplication_matches_brute_force_with_small_tiles_and_buckets(
    spark, tiny_shards
):
    rows = make_near_duplicate_rows()
    docs = make_corpus(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    texts = deduplicate_by_id(rows)
    expected = [
        (doc_id, texts[doc_id])
        for doc_id in sorted(set(brute_force_clusters(texts).values()))
    ]
    assert (
        sorted((row.doc_id, row.text or "") for row in deduplicated_df.collect())
        == expected
    )


def test_chain_and_star_components_are_merged_across_partitions(spark, tiny_shards):
    edges = [(node + 1, node) for node in range(100)] + [
        (node, 1000) for node in range(900, 960)
    ]
    components = dict(
        find_connected_components(
            create_local_df(spark, edges, "node long, other long")
        ).rows.collect()
    )
    assert components == dict.fromkeys(range(101), 0) | dict.fromkeys(
        [*range(900, 960), 1000], 900
    )


@pytest.mark.parametrize("rows", [[], [(4, "alone"), (6, "alone")]])
def test_fewer_than_two_distinct_texts(spark, rows):
    assert dict(cluster_near_duplicates(make_corpus(spark, rows)).collect()) == {
        doc_id: 4 for doc_id, _ in rows
    }
