"""Tests for the named corpus queries and the pipeline on sample data, checked against SQL, brute force and labels."""

import re
from collections import Counter
from hashlib import sha256
from math import log10
from zlib import crc32

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from nearstay.llm import queries, queries_sql
from nearstay.llm.corpus import read, stored
from nearstay.sources.tables import table_path
from tests.helpers import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.llm.test_near_duplicates import shingles
from tests.llm.test_repeats import brute_force_repeats


@pytest.fixture(scope="module")
def docs(data_dir):
    return (
        pd.read_parquet(table_path(data_dir, "documents"))
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def labels(data_dir):
    return pd.read_parquet(table_path(data_dir, "labels")).set_index("doc_id").quality


@pytest.fixture(scope="module")
def token_ids(docs, tokenizer_file):
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        list(docs.text), add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(docs.index, encodings)}


@pytest.fixture
def run(spark, data_dir):
    return (
        lambda query: query(spark, data_dir).toPandas().set_index("doc_id").sort_index()
    )


def checksum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


def test_quality_is_predicted_for_held_out_documents(run, docs, labels):
    scores = run(queries.quality_scores)
    assert list(scores.held_out) == [
        crc32(b"%d" % doc_id) % 4 == 2 for doc_id in docs.index
    ]
    assert list(scores.predicted) == list(scores.score >= 0.7)
    eval_set = scores[scores.held_out].join(labels, how="inner")
    assert (eval_set.predicted == eval_set.quality).groupby(
        eval_set.quality
    ).mean().min() > 0.9


def test_language_model_beats_exact_unigram_baseline_on_held_out_documents(run, docs):
    tokens = {
        doc_id: [*text.encode().lower().split(), None]
        for doc_id, text in docs.text.items()
    }
    counts = Counter(
        token
        for doc_id in tokens
        if crc32(b"%d" % doc_id) % 7 != 2
        for token in tokens[doc_id]
    )
    scores = run(queries.language_model_scores)
    smoothed_total = counts.total() + len(counts) + 1
    assert (
        set(scores.train_tokens)
        == {counts.total()}
        == {scores.n_tokens[~scores.held_out].sum()}
    )
    assert list(scores.n_known) == [
        sum(token in counts for token in doc_tokens) for doc_tokens in tokens.values()
    ]
    expected = [
        sum(log10((counts[token] + 1) / smoothed_total) for token in doc_tokens)
        for doc_tokens in tokens.values()
    ]
    np.testing.assert_allclose(scores.base_score, expected, rtol=1e-12)
    assert (
        scores.score[scores.held_out].sum() > scores.base_score[scores.held_out].sum()
    )


def test_mixing_flattens_language_distribution(run, docs):
    rates = run(queries.mixing_rates)
    assert (rates.domain == docs.lang).mean() > 0.98
    target_weights = np.sqrt(rates.n_tokens.groupby(docs.lang).sum())
    weighted_tokens = (rates.n_tokens * rates.rate).groupby(docs.lang).sum()
    np.testing.assert_allclose(
        weighted_tokens / rates.n_tokens.sum(),
        target_weights / target_weights.sum(),
        atol=0.005,
    )


def test_clusters_duplicates_but_not_unrelated_documents(run, docs):
    clusters = run(queries.near_duplicates).class_id
    assert (
        clusters.groupby(docs.text).nunique() == 1
    ).all() and clusters.nunique() < docs.text.nunique()
    for doc_id, cluster_id in clusters[clusters != clusters.index].items():
        doc_shingles = shingles(docs.text[doc_id])
        canonical_shingles = shingles(docs.text[cluster_id])
        assert (
            cluster_id < doc_id
            and (doc_shingles & canonical_shingles).total()
            > 0.6 * (doc_shingles | canonical_shingles).total()
        )


def test_nearest_embeddings_match_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(table_path(data_dir, "embeddings")).create_view(
        "embeddings"
    )
    result_df = queries.nearest_embeddings(spark, data_dir)
    expected = connection.sql(queries_sql.NEAREST_EMBEDDINGS)
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())


def test_secret_spans_are_counted_listed_and_hashed(run, docs):
    findings = run(queries.secret_spans)
    assert list(findings.n_hex) == [
        len(re.findall("[0-9a-f]{24,}", text)) for text in docs.text
    ]
    assert (
        findings.spans.str.contains("tagged").equals(findings.n_assign > 0)
        and findings.n_assign.any()
    )
    for row in findings.itertuples():
        pattern_spans = [
            span for span in row.spans.split(",") if not span.startswith("tagged")
        ]
        assert row.base_sha256 == sha256(",".join(pattern_spans).encode()).hexdigest()


def test_packing_preserves_tokens_with_little_padding(run, token_ids):
    chunks = run(queries.packed_pieces)
    assert dict(chunks.length.groupby("doc_id").sum()) == {
        doc_id: len(ids) + 1 for doc_id, ids in token_ids.items()
    }
    for chunk in chunks.itertuples():
        assert chunk.ids_crc32 == checksum(
            [*token_ids[chunk.Index], 1][chunk.start :][: chunk.length]
        )
    assert chunks.length.sum() > 0.98 * 2048 * chunks.sequence_id.nunique()


def test_token_files_round_trip(run, token_ids):
    contents = run(queries.token_file_contents)
    assert list(contents.ids_crc32) == [
        checksum([*ids, 0]) for ids in token_ids.values()
    ]
    assert list(contents.start + contents.n_tokens) == list(
        np.cumsum([len(ids) + 1 for ids in token_ids.values()])
    )


def test_repeat_removal_matches_brute_force(spark, data_dir, docs):
    expected = brute_force_repeats(docs.text.to_dict(), 100).items()
    rows = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained) in expected
    ]
    assert_rows(queries.repeat_removal(spark, data_dir), rows)


def test_each_pipeline_stage_takes_effect_with_edge_case_rows_present(
    spark, data_dir, labels
):
    documents_df = read(spark, data_dir, "documents")
    null_id_df = documents_df.where("doc_id < 9").withColumn("doc_id", F.lit(None))
    edge_case_df = make_corpus(spark, EDGE_CASE_ROWS).withColumn(
        "tags", F.create_map(F.lit("kind"), F.lit("odd"))
    )
    df = (
        documents_df.union(documents_df.where("doc_id < 9"))
        .union(null_id_df)
        .unionByName(edge_case_df, allowMissingColumns=True)
    )
    columns, stage_outputs = df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = stored(stage(spark, df, data_dir))
        stage_outputs.append(
            df.where("doc_id BETWEEN 0 AND 999")
            .toPandas()
            .set_index("doc_id")
            .sort_index()
        )
    filtered, deduplicated, redacted, mixed, packed = stage_outputs
    assert (labels.index.isin(filtered.index) == labels).mean() > 0.98
    assert (
        deduplicated.text.is_unique
        and 0.98 * filtered.text.nunique() < len(deduplicated) < filtered.text.nunique()
    )
    has_secret = deduplicated.text.str.contains('token = "', case=False)
    assert has_secret.any() and has_secret.equals(redacted.text != deduplicated.text)
    assert (
        redacted.n_chars.equals(redacted.text.str.len())
        and not redacted.text.str.contains("[0-9a-f]{24}").any()
    )
    assert (
        mixed.index.is_unique
        and (mixed.lang == "en").mean() < (redacted.lang == "en").mean() - 0.1
    )
    assert set(packed.index) == set(mixed.index)


def test_pipeline_returns_no_rows_for_empty_input(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        read(spark, data_dir, name).limit(0).write.parquet(table_path(tmp_path, name))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
