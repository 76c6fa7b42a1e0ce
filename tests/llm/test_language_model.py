"""Tests for the Bloom filter language model, checked against exact counts."""

from collections import Counter
from math import log10, sqrt

import numpy as np
import pytest

from nearstay.llm import language_model
from nearstay.llm.count_filter import build_filter, read_levels
from nearstay.llm.language_model import LanguageModel, Smoothing
from nearstay.llm.words import mix64
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text

TRAINING_ROWS = [
    (seed, f"The cat sat {generate_text(seed, 60)} on THE mat") for seed in range(60)
] + EDGE_CASE_ROWS
SCORING_ROWS = TRAINING_ROWS[50:] + [
    (100, "the cat sat on the mat"),
    (101, "mat the on sat cat the"),
    (102, "É unseen"),
]


def ngrams(text, order):
    """Return the n-grams ending at each token. None marks both the start and the end of the text."""
    tokens = [None, *(text or "").encode().lower().split(), None]
    return [
        [(n, *tokens[max(i - n + 1, 0) : i + 1]) for n in range(1, order + 1)]
        for i in range(1, len(tokens))
    ]


def reference_score(text, smoothing):
    counts = Counter(
        key
        for _, train_text in TRAINING_ROWS
        for keys in ngrams(train_text, smoothing.order)
        for key in keys
    )
    smoothed_total = sum(count + 1 for key, count in counts.items() if key[0] == 1) + 1

    def get_quantized_count(key):
        lower_bound = 2 ** counts[key].bit_length() / 2
        return sqrt(lower_bound * (2 * lower_bound - 1))

    token_ngrams = ngrams(text, smoothing.order)
    score = 0
    for contexts, keys in zip(
        [[(1, None)] * smoothing.order, *token_ngrams], token_ngrams
    ):
        probability = (get_quantized_count(keys[0]) + 1) / smoothed_total
        for context_count, key in zip(map(get_quantized_count, contexts), keys[1:]):
            weight = (
                smoothing.trust
                * context_count
                / (context_count + smoothing.prior_count)
            )
            probability = (1 - weight) * probability + (
                weight and weight * get_quantized_count(key) / context_count
            )
        score += log10(probability)
    unigram_counts = [counts[keys[0]] for keys in token_ngrams]
    return (
        len(token_ngrams),
        sum(map(bool, unigram_counts)),
        sum(log10((count + 1) / smoothed_total) for count in unigram_counts),
        score,
    )


def sort_scores(scores):
    return sorted(map(tuple, scores), key=lambda row: (row[0] or 0, row[1]))


def test_filter_never_underestimates_and_rarely_overestimates():
    keys = mix64(np.arange(40_000, dtype=np.uint64))
    counts = 1 + 10**6 // np.arange(1, 20_001) ** 2
    filter_words = build_filter(keys[:20_000], counts, 12)
    expected = np.array([int(count).bit_length() for count in counts] + [0] * 20_000)
    errors = (
        read_levels(
            keys,
            filter_words,
            np.zeros(40_000, int),
            np.full(40_000, len(filter_words)),
        )
        - expected
    )
    assert (
        errors.min() == 0 and (errors > 0).mean() < 0.02 and (errors > 1).mean() < 0.001
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_large_filter_scores_match_quantized_reference(spark, order):
    smoothing = Smoothing(order=order)
    model = LanguageModel.fit(
        make_corpus(spark, TRAINING_ROWS), smoothing, bits_per_entry=4000
    )
    expected = sort_scores(
        (doc_id, *reference_score(text, smoothing)) for doc_id, text in SCORING_ROWS
    )
    assert sort_scores(model.score(make_corpus(spark, SCORING_ROWS)).collect()) == list(
        map(pytest.approx, expected)
    )


def test_sharded_scores_match_broadcast_scores(spark, tiny_shards, monkeypatch):
    model = LanguageModel.fit(make_corpus(spark, TRAINING_ROWS))
    assert model.totals.shards > 5
    broadcast_scores = sort_scores(
        model.score(make_corpus(spark, SCORING_ROWS)).collect()
    )
    monkeypatch.setattr(language_model, "BROADCAST_MODEL_BYTES", 0)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 10_000)
    assert (
        sort_scores(model.score(make_corpus(spark, SCORING_ROWS)).collect())
        == broadcast_scores
    )
    assert sort_scores(
        model.score(make_corpus(spark, SCORING_ROWS[-1:])).collect()
    ) == [row for row in broadcast_scores if row[0] == 102]
    scores = {row[0]: row[-2:] for row in broadcast_scores}
    assert (
        scores[100][0] == pytest.approx(scores[101][0])
        and scores[100][1] > scores[101][1] + 3
    )


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_sharded_counts_and_lookups_are_independent_of_batch_size(
    spark, tiny_shards, configure, monkeypatch, batch_rows
):
    expected = sort_scores(
        LanguageModel.fit(make_corpus(spark, TRAINING_ROWS))
        .score(make_corpus(spark, SCORING_ROWS))
        .collect()
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    monkeypatch.setattr(language_model, "BROADCAST_MODEL_BYTES", 0)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 10_000)
    scores_df = LanguageModel.fit(make_corpus(spark, TRAINING_ROWS)).score(
        make_corpus(spark, SCORING_ROWS)
    )
    assert sort_scores(scores_df.collect()) == expected
    assert "ReusedExchange" in scores_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_empty_input(spark, monkeypatch, is_broadcast):
    if not is_broadcast:
        monkeypatch.setattr(language_model, "BROADCAST_MODEL_BYTES", -1)
    model = LanguageModel.fit(make_corpus(spark, []))
    assert model.score(make_corpus(spark, [])).collect() == []
    assert tuple(model.score(make_corpus(spark, [(1, "two words")])).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
    )
