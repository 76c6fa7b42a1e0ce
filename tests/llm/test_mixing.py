"""Tests for soft-membership mixing: classification of held-out texts, and sampling rates against their targets."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from nearstay.llm.domains import DomainClassifier
from nearstay.llm.mixing import Mixture
from nearstay.session import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text

SYLLABLES = {
    "code": ["if", "do", "fn", "xs"],
    "news": ["ka", "lo", "mi", "ne"],
    "talk": ["ya", "uh", "so", "ok"],
}
SINGLE_DOMAIN_DOCS = [
    (seed, "code" if seed < 40 else "talk" if seed < 120 else "news")
    for seed in range(400)
]
ROWS = [
    (seed, generate_text(seed, 20 + seed % 50, SYLLABLES[domain]))
    for seed, domain in SINGLE_DOMAIN_DOCS
]
ROWS += [
    (
        seed,
        f"{generate_text(seed, 9, SYLLABLES['code'])} {generate_text(seed, 9, SYLLABLES['news'])}",
    )
    for seed in range(400, 500)
]
ROWS += EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def classifier(spark):
    train_rows = [
        (generate_text(-seed, 90, SYLLABLES[domain]), domain)
        for domain in SYLLABLES
        for seed in range(1000, 1040)
    ]
    train_rows += [(None, "code"), ("no label", None)]
    return DomainClassifier.fit(
        create_local_df(spark, train_rows, "text string, topic string"), "topic"
    )


@pytest.fixture(scope="module")
def with_rare_label(spark):
    rows = [
        (seed, generate_text(seed, 100, SYLLABLES[domain]), domain)
        for seed, domain in SINGLE_DOMAIN_DOCS
    ]
    rows.append((400, generate_text(400, 30, ["zu", "qi"]), "rare"))
    return create_local_df(
        spark, rows, "doc_id long, text string, lang string"
    ).coalesce(1)


def as_arrays(rows):
    return (
        np.array([row[name] for row in rows])
        for name in ("n_tokens", "posterior", "rate", "copies")
    )


def test_expected_tokens_match_targets(spark, classifier):
    docs = make_corpus(spark, ROWS)
    mixture = Mixture.fit(
        docs, classifier, {"code": 2, "news": 2, "talk": 1}, budget=15_000
    )
    rows = mixture.rates(docs).collect()
    token_counts, posteriors, rates, copies = as_arrays(rows)
    assert set(SINGLE_DOMAIN_DOCS) <= {
        (row.doc_id, row.domain) for row in rows
    } and len(rows) == len(ROWS)
    assert (posteriors.max(axis=1) < 0.9).sum() > 50
    assert token_counts * rates @ posteriors == pytest.approx(
        [6000, 6000, 3000], rel=1e-3
    )
    assert token_counts * copies @ posteriors == pytest.approx(
        [6000, 6000, 3000], rel=0.15
    )
    assert (
        0 <= rates.min() and 2 < rates.max() <= 4 and np.abs(copies - rates).max() < 1
    )
    null_text_row = next(row for row in rows if row.doc_id == 9001)
    assert (null_text_row.n_tokens, null_text_row.domain, null_text_row.posterior) == (
        0,
        "code",
        pytest.approx([1 / 3] * 3),
    )
    sampled_df = mixture.sample(docs.repartition(2, "doc_id"))
    assert sampled_df.columns == docs.columns
    expected_counts = Counter(row.doc_id for row in rows for _ in range(row.copies))
    assert Counter(row.doc_id for row in sampled_df.collect()) == expected_counts


def test_infeasible_targets_yield_least_squares_optimum(spark, classifier):
    docs = make_corpus(spark, ROWS, partitions=1)
    mixture = Mixture.fit(
        docs,
        classifier,
        {"code": 3, "news": 1},
        budget=8000,
        max_rate=1.0,
        tolerance=1e-4,
    )
    token_counts, posteriors, rates, _ = as_arrays(mixture.rates(docs).collect())
    gradient = posteriors @ (
        (token_counts * rates @ posteriors - [6000, 2000, 0])
        / (token_counts @ posteriors)
    )
    assert (
        token_counts
        @ np.abs(np.clip(rates - gradient, 0, 1) - rates)
        / token_counts.sum()
        < 1e-3
    )
    assert rates.max() == 1 and mixture.expected["code"] == pytest.approx(
        mixture.supply["code"], rel=0.02
    )


def test_exhausted_domain_is_capped_at_max_rate_and_shortfall_is_redistributed(
    with_rare_label,
):
    mixture = Mixture.fit(
        with_rare_label, DomainClassifier.fit(with_rare_label, "lang")
    )
    token_counts, posteriors, rates, _ = as_arrays(
        mixture.rates(with_rare_label).orderBy("doc_id").collect()
    )
    assert token_counts @ rates / token_counts.sum() == pytest.approx(1, rel=1e-3)
    assert rates[-1] == pytest.approx(4, rel=1e-3)
    other_posteriors = posteriors[
        :, [domain != "rare" for domain in mixture.classifier.domains]
    ]
    tokens_per_weight = (
        token_counts
        * rates
        @ other_posteriors
        / np.sqrt(token_counts @ other_posteriors)
    )
    assert tokens_per_weight == pytest.approx(tokens_per_weight.mean(), rel=1e-3)


@pytest.mark.parametrize(
    ("languages", "least_kept"), [(["code", "news", "talk"], 0.75), (["news"], 0.93)]
)
def test_rare_label_does_not_shrink_sample_without_replacement(
    spark, with_rare_label, languages, least_kept
):
    docs = with_rare_label.filter(with_rare_label.lang.isin("rare", *languages))
    mixed_rows = corpus_pipeline.mix_languages(spark, docs, "").collect()
    assert len(mixed_rows) / docs.count() > least_kept and len(set(mixed_rows)) == len(
        mixed_rows
    )
    assert {row.lang for row in set(docs.collect()) - set(mixed_rows)} == {"news"}


def test_empty_input_and_invalid_weights(spark, classifier):
    docs = make_corpus(spark, [])
    assert (
        Mixture.fit(docs, DomainClassifier.fit(docs, "score")).sample(docs).count() == 0
    )
    null_text_df = make_corpus(spark, [(1, None)])
    assert Mixture.fit(null_text_df, classifier).rates(null_text_df).count() == 1
    with pytest.raises(ValueError, match="Weights"):
        Mixture.fit(docs, classifier, {"poems": 1})
