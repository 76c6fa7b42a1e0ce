"""Tests for repeated substring removal and its run-length index, checked against brute force."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearstay.llm.arrays import sizes_to_offsets
from nearstay.llm.repeats import remove_repeats
from nearstay.llm.run_index import PassageIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    replace_words,
    deduplicate_by_id,
    generate_text,
)


def brute_force_repeats(texts, min_bytes):
    seen, expected = set(), {}
    for doc_id, text in texts.items():
        data, spans = text.encode(), []
        for start in range(len(data) - min_bytes + 1):
            window = data[start : start + min_bytes]
            if window in seen:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + min_bytes))
            seen.add(window)
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        expected[doc_id] = (
            len(data),
            spans,
            b"".join(data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])),
        )
    return expected


def run_repeat_removal(spark, rows, min_bytes):
    result = remove_repeats(make_corpus(spark, rows), min_bytes).collect()
    assert len(result) == len({row.doc_id for row in result})
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    }


def make_repetitive_rows():
    rng = random.Random(1)
    page = generate_text(1, 200)
    line = generate_text(2, 14)
    passage = generate_text(3, 50)
    texts = [
        page,
        page,
        page[:99],
        page[:99],
        page[:100],
        "ab" * 400,
        "é" * 51,
        passage * 3,
    ]
    texts += [replace_words(page, seed, 6) for seed in range(8)]
    texts += [
        f"{generate_text(seed, 25)} {rng.choice([line, passage])} {generate_text(-seed, 25)}"
        for seed in range(10, 60)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts)) + EDGE_CASE_ROWS


def flat(groups):
    passages = [passage for group in groups for passage in group]
    group_ids = [group_id for group_id, group in enumerate(groups) for _ in group]
    return (
        np.frombuffer(b"".join(passages), np.uint8),
        sizes_to_offsets(list(map(len, passages))),
        np.array(group_ids),
    )


passages = st.lists(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=5,
)


@given(st.lists(st.tuples(passages, passages), min_size=1, max_size=3))
@settings(max_examples=300, deadline=None, database=None)
def test_matching_statistics_return_longest_matches_within_group(groups):
    indexed_texts, patterns = zip(*groups)
    expected = [
        max(
            length
            for length in range(len(pattern) - start + 1)
            if any(pattern[start : start + length] in text for text in texts)
        )
        for texts, group_patterns in groups
        for pattern in group_patterns
        for start in range(len(pattern))
    ]
    assert (
        PassageIndex(*flat(indexed_texts)).matching_statistics(*flat(patterns)).tolist()
        == expected
    )


def test_duplicates_add_no_runs_to_index():
    page = generate_text(0, 100).encode()
    assert len(PassageIndex(*flat([[page] * 50]))) == len(PassageIndex(*flat([[page]])))


def test_repeats_require_min_length_and_may_overlap_source(spark):
    rows = [
        (2, "..abcde..abcd"),
        (1, "abcde"),
        (3, "zzzzzzz"),
        (4, "cde"),
        (5, "ab"),
        (6, "12345-12345"),
    ]
    assert run_repeat_removal(spark, rows, 5) == {
        1: (5, [], b"abcde"),
        2: (13, [(2, 13)], b".."),
        3: (7, [(1, 7)], b"z"),
        4: (3, [], b"cde"),
        5: (2, [], b"ab"),
        6: (11, [(6, 11)], b"12345-"),
    }


def test_removal_matches_brute_force(spark):
    rows = make_repetitive_rows()
    assert run_repeat_removal(spark, rows, 100) == brute_force_repeats(
        deduplicate_by_id(rows), 100
    )


def test_removal_matches_brute_force_with_shards_fragments_and_hot_anchors(
    spark, tiny_shards
):
    rows = make_repetitive_rows()
    assert run_repeat_removal(spark, rows, 60) == brute_force_repeats(
        deduplicate_by_id(rows), 60
    )


def test_text_longer_than_block_is_fully_searched(spark):
    long_text = generate_text(5, 250_000)
    rows = [(1, long_text + long_text[1000:1300]), (2, long_text[-200:])]
    assert run_repeat_removal(spark, rows, 100) == brute_force_repeats(
        deduplicate_by_id(rows), 100
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(spark, rows):
    assert run_repeat_removal(spark, rows, 100) == {
        doc_id: (0, [], b"") for doc_id, _ in rows
    }
