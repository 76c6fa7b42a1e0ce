"""Tests for the secret detection patterns and the CRF tagger. All credentials here are fake."""

import random
from itertools import product
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pytest

from nearstay.llm.crf import Crf
from nearstay.llm.secret_scan import SecretScanner
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text

CLEAN_ROWS = [(seed, generate_text(seed, 60)) for seed in range(200)]
HEX = "0123456789abcdef01234567"


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(make_corpus(spark, CLEAN_ROWS + EDGE_CASE_ROWS))


def found(scanner, text, tagged):
    spans = scanner.spans(pa.array([text]))[0]
    return [
        (kind, text[start:end])
        for kind, start, end in spans
        if (kind == "tagged") == tagged
    ]


def path_scores(crf, features):
    emissions = np.insert(crf.weights[:, features].sum(axis=1), 0, 0, axis=0)
    paths = np.array(list(product(range(3), repeat=features.shape[1])))
    padded = np.pad(paths, ((0, 0), (1, 1)))
    transition_scores = crf.transitions[padded[:, :-1], padded[:, 1:]].sum(axis=1)
    return (
        paths,
        emissions[paths, np.arange(paths.shape[1])].sum(axis=1) + transition_scores,
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 7, 8, 14])
    crf = Crf._of(rng.normal(-0.5, 2, 2 * 30 + 9))
    features = rng.integers(30, size=(3, 14))
    expected_tags, expected_marginals = [], []
    for sequence in np.split(features, offsets[1:-1], axis=1):
        paths, scores = path_scores(crf, sequence)
        expected_tags += paths[scores.argmax()].tolist()
        expected_marginals.append(
            np.tensordot(np.exp(scores) / np.exp(scores).sum(), np.eye(3)[paths], 1)
        )
    assert crf.decode(features, offsets).tolist() == expected_tags
    assert crf._marginals(features, offsets)[0] == pytest.approx(
        np.vstack(expected_marginals), abs=1e-5
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('😀 "Api_Key" : "abc.def"', [("assign", 'Api_Key" : "abc.def')]),
        ("passwd=short token=\tabcdefgh ſecret=abcdefgh", []),
        ("token=token = abcdefgh", []),
        ("xAKIA" + "Z" * 16 + " AKIA" + "Z" * 15, [("access", "AKIA" + "Z" * 16)]),
        (f"é{HEX}F {HEX[1:]}", [("hex", HEX)]),
        (f"secret:{HEX}", [("assign", f"secret:{HEX}"), ("hex", HEX)]),
    ],
)
def test_patterns(scanner, text, expected):
    assert found(scanner, text, tagged=False) == expected


def test_tagger_detects_unseen_secrets_missed_by_patterns(scanner):
    rng, hits = random.Random(99), []

    def generate_key(length):
        return "".join(rng.choices(ascii_letters + digits, k=length))

    for seed in range(40):
        for template, secret in [
            ("Authorization: Bearer {}", generate_key(26)),
            ("é “{}”", f"ghp_{generate_key(36)}"),
            ("pwd = '{}'", generate_key(14)),
            (
                "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY-----",
                f"{generate_key(64)}\n{generate_key(30)}+{generate_key(33)}",
            ),
        ]:
            text = f"{generate_text(seed + 500, 30)} {template.format(secret)} {generate_text(seed + 600, 30)}"
            hits.append(found(scanner, text, tagged=True) == [("tagged", secret)])
    assert np.mean(hits) > 0.9


def test_clean_text_and_pii_are_not_flagged(scanner):
    non_secret_text = "Reset your password now. Call +1 (555) 555-0100, ann.42@mail.example.com or 10.20.30.40 by 2031-05-06."
    texts = [
        f"{generate_text(seed, 200)} {non_secret_text} {generate_text(-seed, 50)}"
        for seed in range(1000, 1200)
    ]
    assert not any(scanner.spans(pa.array(texts)))


def test_scan_and_redact_handle_edge_case_rows_and_end_of_long_text(spark, scanner):
    long_text = generate_text(1, 250_000)
    docs = make_corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, f"{long_text} token = {HEX} ."),
            (2, f"{HEX} and also {HEX}"),
        ],
    )
    scan_rows = scanner.scan(docs).collect()
    assert len(scan_rows) == len(EDGE_CASE_ROWS) + 2 and {
        row.doc_id for row in scan_rows if row.spans
    } == {1, 2}
    assert tuple(dict(scan_rows)[1][0]) == (
        "assign",
        len(long_text) + 1,
        len(long_text) + 33,
    )
    redacted_df = scanner.redact(docs, mask="#")
    assert redacted_df.columns == docs.columns
    expected = [*EDGE_CASE_ROWS, (1, f"{long_text} # ."), (2, "# and also #")]
    assert sorted(
        map(tuple, redacted_df.select("doc_id", "text").collect()), key=str
    ) == sorted(expected, key=str)


def test_input_without_tokens(spark):
    scanner = SecretScanner.fit(make_corpus(spark, []), examples=100)
    assert scanner.scan(make_corpus(spark, [])).count() == 0
    assert dict(scanner.scan(make_corpus(spark, [(1, None), (2, "…")])).collect()) == {
        1: [],
        2: [],
    }
