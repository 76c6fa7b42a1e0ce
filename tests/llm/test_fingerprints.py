"""Tests for I-Match fingerprints, checked against reference term sets."""

import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from math import ceil, log

import pytest

from nearstay.llm.fingerprints import Lexicon, fingerprint_similarity
from nearstay.session import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, replace_words, generate_text

PAGE = generate_text(0, 300)
VARIANTS = [
    (500, PAGE),
    (501, ", ".join(reversed(PAGE.upper().split())) + " ka typo"),
    (502, replace_words(PAGE, 1, 6)),
    (503, replace_words(PAGE, 2, 90)),
]
ROWS = (
    [(seed, generate_text(seed, 100)) for seed in range(1, 200)]
    + VARIANTS
    + EDGE_CASE_ROWS
)


def terms(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_hashes_match_iff_selected_terms_match(spark, request, is_broadcast):
    if not is_broadcast:
        request.getfixturevalue("tiny_shards")
    lexicon = Lexicon.fit(make_corpus(spark, ROWS))
    primary_masks = dict(lexicon.terms.rows.collect())
    distinct_texts = {text or "" for _, text in ROWS}
    doc_freq = Counter(term for text in distinct_texts for term in terms(text))
    assert set(primary_masks) == {
        term
        for term, freq in doc_freq.items()
        if freq > 1 and 2 <= log(len(distinct_texts) / freq) <= 8
    }
    secondary_masks = dict(lexicon.secondary.rows.select("term", "subsets").collect())
    assert set(secondary_masks) == {
        term for term, freq in doc_freq.items() if log(len(distinct_texts) / freq) < 2
    }
    assert sum(mask >> 3 & 1 for mask in primary_masks.values()) / len(
        primary_masks
    ) == pytest.approx(0.88**3, abs=0.04)
    result_df = lexicon.fingerprints(make_corpus(spark, ROWS))
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
    texts = {
        (doc_id, sha256((text or "").encode()).hexdigest()): text
        for doc_id, text in ROWS
    }
    rows = result_df.collect()
    assert Counter((row.doc_id, row.text_sha256) for row in rows) == Counter(
        texts.keys()
    )
    pairs = set()
    all_masks = primary_masks | secondary_masks
    for row in rows:
        doc_terms = terms(texts[row.doc_id, row.text_sha256])
        selected_terms = doc_terms & primary_masks.keys()
        secondary_terms = sorted(
            doc_terms & secondary_masks.keys(), key=lambda term: (doc_freq[term], term)
        )
        selected_terms.update(
            secondary_terms[
                : max(
                    5,
                    ceil((len(selected_terms) + len(secondary_terms)) / 2),
                    len(selected_terms),
                )
                - len(selected_terms)
            ]
        )
        assert row.n_terms == len(selected_terms)
        for i, digest in enumerate(row.fingerprint.split(":")):
            subset_terms = (
                {term for term in selected_terms if all_masks[term] >> i & 1}
                if selected_terms or i
                else {row.text_sha256}
            )
            pairs.add((frozenset(subset_terms), digest))
    assert (
        len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs})
        and dict(pairs)[frozenset()] == ""
    )


def test_similarity_decreases_with_more_edits(spark):
    docs = make_corpus(spark, ROWS)
    fingerprints = dict(
        Lexicon.fit(docs).fingerprints(docs).select("doc_id", "fingerprint").collect()
    )
    pairs = [(500, 501), (500, 502), (500, 503), (500, 1), (9001, 9002), (9002, 9004)]
    pairs_df = create_local_df(
        spark,
        [(fingerprints[a], fingerprints[b]) for a, b in pairs],
        "one string, other string",
    )
    reordered, few_edits, many_edits, unrelated, empty, short = (
        row[0]
        for row in pairs_df.selectExpr(fingerprint_similarity("one", "other")).collect()
    )
    assert 1 == reordered == empty > few_edits > many_edits > unrelated == short == 0


@pytest.mark.parametrize("words", [60, 1500])
def test_half_overlapping_texts_are_similar_at_any_length(spark, words):
    halves = [generate_text(seed, words // 2) for seed in range(1000, 1041)]
    docs = make_corpus(
        spark,
        [(i, f"{left} {right}") for i, (left, right) in enumerate(pairwise(halves))],
    )
    lexicon = Lexicon.fit(docs.union(make_corpus(spark, ROWS)))
    fingerprints = [
        row.fingerprint
        for row in lexicon.fingerprints(docs).orderBy("doc_id").collect()
    ]
    pairs_df = create_local_df(
        spark, pairwise(fingerprints), "one string, other string"
    )
    assert (
        pairs_df.where(f"{fingerprint_similarity('one', 'other')} > 0").count()
        >= 0.85 * pairs_df.count()
    )


def test_frequent_exact_duplicates_do_not_change_fingerprints(spark):
    docs = make_corpus(spark, ROWS)
    docs_with_duplicates = make_corpus(
        spark, ROWS + [(1000 + i, PAGE) for i in range(len(ROWS) // 2)]
    )
    expected, actual = (
        Counter(Lexicon.fit(train_df).fingerprints(docs).collect())
        for train_df in (docs, docs_with_duplicates)
    )
    assert actual == expected


def test_frequent_near_duplicates_remain_similar(spark):
    # Each synthetic near-duplicate has one word replaced and up to nine words appended.
    duplicate_rows = [
        (1000 + i, f"{replace_words(PAGE, i, 1)} {generate_text(1000 + i, i % 10)}")
        for i in range(len(ROWS) // 2)
    ]
    docs = make_corpus(spark, ROWS + duplicate_rows)
    fingerprints = dict(
        Lexicon.fit(docs).fingerprints(docs).select("doc_id", "fingerprint").collect()
    )
    pairs_df = create_local_df(
        spark,
        [(doc_id, fingerprints[500], fingerprints[doc_id]) for doc_id in fingerprints],
        "id long, one string, other string",
    )
    similarities = dict(
        pairs_df.selectExpr("id", fingerprint_similarity("one", "other")).collect()
    )
    duplicate_scores = [similarities[doc_id] for doc_id, _ in duplicate_rows]
    unrelated_scores = [similarities[doc_id] for doc_id in range(1, 200)]
    assert sum(duplicate_scores) / len(duplicate_scores) > 0.5
    assert min(duplicate_scores) > max(unrelated_scores)


def test_empty_input(spark):
    assert (
        Lexicon.fit(make_corpus(spark, [])).fingerprints(make_corpus(spark, [])).count()
        == 0
    )
