"""Tests for the positive-unlabelled quality classifier, evaluated on texts whose labels were held out."""

import numpy as np
import pytest

from nearstay.llm import quality
from nearstay.llm.quality import (
    QualityModel,
    describe,
    drop_low_quality,
    quality_scores,
)
from nearstay.session import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text

# Transformations that turn clean text into low-quality examples.
CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " #~ "),
    lambda text: " ".join(word for word in text.split()[:8] for _ in range(10)),
)
HIGH_QUALITY_ROWS = [
    (seed, generate_text(seed, 40 + seed % 100)) for seed in range(700)
]
LOW_QUALITY_ROWS = [
    (seed, CORRUPTIONS[seed % 3](generate_text(seed, 40 + seed % 100)))
    for seed in range(700, 1000)
]


def ids(spark, doc_ids):
    return create_local_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_prior_and_held_out_labels_are_learned_without_negatives(spark):
    features_df = describe(
        make_corpus(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS + EDGE_CASE_ROWS),
        ids(spark, [*range(250), 0, None, 5000]),
    )
    model = QualityModel.fit(features_df)
    assert model.prior == pytest.approx(0.7, abs=0.04)
    rows = features_df.selectExpr("doc_id", model.score()).collect()
    scores = dict(rows)
    assert len(rows) == 1000 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert (
        np.mean(
            [(scores[doc_id] >= 0.7) == (doc_id < 700) for doc_id in range(250, 1000)]
        )
        > 0.98
    )
    assert [scores[doc_id] for doc_id in (9001, 9002, 9003)] == [0, 0, 0]


def test_drops_low_quality_rows_and_preserves_columns(spark):
    docs = make_corpus(
        spark,
        HIGH_QUALITY_ROWS
        + LOW_QUALITY_ROWS
        + [HIGH_QUALITY_ROWS[1], (None, generate_text(2000, 80)), (1001, None)],
    )
    filtered_df = drop_low_quality(docs, ids(spark, range(250)))
    assert filtered_df.columns == docs.columns
    retained_ids = [row.doc_id for row in filtered_df.collect()]
    assert (
        len(retained_ids) > 690
        and retained_ids.count(1) == 2
        and set(retained_ids) - set(range(700)) == {None}
    )


@pytest.mark.parametrize(
    ("level", "expected"), [(-1.0, 0.0), (0.25, -0.25), (5.0, -1.0)]
)
def test_newton_step_clips_negative_risk_to_zero(level, expected):
    unclipped_risk = quality._Quadratic(0.0, np.zeros(1), np.eye(1))
    clipped_risk = quality._Quadratic(level, np.ones(1), np.zeros((1, 1)))
    assert quality._newton_step(unclipped_risk, clipped_risk)[0] == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_accepts_all_non_empty_text_without_trusted_documents(spark, rows):
    scores_df = quality_scores(make_corpus(spark, rows), ids(spark, []))
    assert dict(scores_df.collect()) == {
        doc_id: float(bool(text)) for doc_id, text in rows
    }
