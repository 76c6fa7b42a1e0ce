"""Detect secrets in text using three regex patterns and a trained sequence tagger.

The tagger is a conditional random field (CRF) over ASCII alphanumeric tokens. Its features are token
shape, neighboring words and separators, and file type. It detects secrets with no fixed format: keys
after a header or in a URL, multi-part keys, and multi-line key blocks.
Scanning takes a single pass over the full texts and requires no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.llm.arrays import sizes_to_offsets, map_blocks, from_binary, run_offsets
from nearstay.llm.corpus import (
    collect_hash_sample,
    limit_arrow_batch_size,
    select_texts,
)
from nearstay.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf
from nearstay.llm.secret_examples import generate_example
from nearstay.llm.words import Words, split_words

# Secret kind -> (regex, minimum length of its last capture group, cheap prefilter that every match passes).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        "(?i)passw|secret|token|api_?key",
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20, "AKIA"),
    "hex": ("([0-9a-f]{24,})", 24, "[0-9a-f]{24}"),
}
KINDS = (*PATTERNS, "tagged")

# Character classes for the token shape and separator bitmasks, one class per bit.
_TOKEN_CHAR_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    ascii_lowercase[6:] + ascii_uppercase[6:],
)
_SEPARATOR_CHAR_CLASSES = (" \t", "\n\r", "=", ":", "\"'`", "-_", "+/", ".", "@")

# File type indicators: assignments, braces and key blocks.
_FILE_MARKER_PATTERNS = ("[=:]", "[{}]", "-----BEGIN")

_LENGTH_BINS = (2, 3, 5, 8, 12, 16, 20, 24, 32, 48)
_TRANSITION_BINS = (1, 2, 3, 5, 9)
_VOCAB_SIZE = 1023
_SNIPPET_CHARS = 100
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector backed by a vocabulary of word hashes and a CRF, both of fixed size."""

    known_words: np.ndarray
    crf: Crf

    @classmethod
    def fit(
        cls, docs: DataFrame, examples: int = 3000, seed: int = 0
    ) -> "SecretScanner":
        """Train on `examples` labelled snippets, collecting at most that many to the driver.

        Each snippet is 100 characters of a random document with a synthetic secret or a hard negative
        injected. Regex matches in a snippet are also labelled as secrets. If there are no documents,
        only the synthetic content is used.
        """
        start = f"int(pmod(draw, greatest(length(text) - {_SNIPPET_CHARS}, 1))) + 1"
        hash_expr = f"xxhash64({seed}L, doc_id, text)"
        snippet_expr = f"substr(text, {start}, {_SNIPPET_CHARS})"
        snippets = collect_hash_sample(
            select_texts(docs), examples, hash_expr, snippet_expr
        ) or [""]
        rng = Random(seed)
        samples = [
            generate_example(snippets[i % len(snippets)], rng) for i in range(examples)
        ]
        texts = pa.array(map("".join, samples), pa.string())
        tokens = _tokenize(texts)
        words, counts = np.unique(tokens.hashes, return_counts=True)
        known_words = words[
            np.argsort(-counts, kind="stable")[: min(_VOCAB_SIZE, (counts >= 5).sum())]
        ]
        features, num_features = _features(texts, tokens, known_words)
        return cls(
            known_words,
            Crf.fit(
                features,
                _ground_truth_tags(samples, tokens),
                tokens.bounds,
                num_features,
            ),
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id` and detected secret `spans` for each row.

        Each span has a `kind`, a `start` and an exclusive `end`, in code points. Spans are sorted by start,
        then in `KINDS` order, and overlap only if their kinds differ. Assignment spans include the variable
        name. Null or empty texts have no spans. Rows with null or duplicate ids are scanned normally.
        """

        @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
        def find_spans(texts: pa.Array) -> pa.Array:
            return map_blocks(
                texts, lambda block: pa.array(self.spans(block), _SPANS_TYPE)
            )

        return select_texts(docs).select("doc_id", find_spans("text").alias("spans"))

    def redact(self, docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
        """Mask each contiguous range of `text` that `scan` detects, preserving all rows, columns and nulls."""

        def redact_block(block: pa.Array) -> pa.Array:
            row_spans = self.spans(block)
            redacted = [
                _mask_spans(block[row].as_py(), spans, mask)
                for row, spans in enumerate(row_spans)
                if spans
            ]
            return pc.replace_with_mask(
                block, pa.array(map(bool, row_spans)), pa.array(redacted, block.type)
            )

        @F.arrow_udf("string")
        def redact_texts(texts: pa.Array) -> pa.Array:
            return pc.if_else(
                texts.is_null(), texts, map_blocks(texts.fill_null(""), redact_block)
            )

        return limit_arrow_batch_size(docs).withColumn(
            "text", redact_texts(F.col("text").cast("string"))
        )

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return the secret spans for each text in a block. Runs on executors."""
        row_spans = [[] for _ in range(len(texts))]
        for kind, (_, _, prefilter) in PATTERNS.items():
            for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter)):
                row_spans[row] += [
                    (kind, *match.span())
                    for match in _find_matches(kind, texts[row].as_py())
                ]
        for row, spans in self._tagged(texts):
            row_spans[row] += [("tagged", start, end) for start, end in spans]
        return [sorted(spans, key=lambda span: span[1]) for spans in row_spans]

    def _tagged(self, texts: pa.Array) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the index of each row the CRF tags, with its span start and end offsets in code points."""
        (data, offsets), tokens = from_binary(texts), _tokenize(texts)
        tags = self.crf.decode(
            _features(texts, tokens, self.known_words)[0], tokens.bounds
        )
        is_span_end = (tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE)
        spans = np.column_stack(
            [tokens.starts[tags == BEGIN], tokens.ends[is_span_end]]
        )
        rows = np.searchsorted(offsets, spans[:, 0], "right") - 1
        group_offsets = run_offsets(rows)
        for row, start, end in zip(
            rows[group_offsets[:-1]], group_offsets[:-1], group_offsets[1:]
        ):
            char_offsets = sizes_to_offsets(
                data[offsets[row] : offsets[row + 1]] & 0xC0 != 0x80
            )
            yield row, char_offsets[spans[start:end] - offsets[row]].tolist()


def _find_matches(kind: str, text: str) -> Iterator[re.Match]:
    pattern, min_length, _ = PATTERNS[kind]
    return (
        match
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    )


def _mask_spans(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    segments, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*segments, text[cursor:]])


def _ground_truth_tags(
    samples: list[tuple[str, str, str]], tokens: Words
) -> np.ndarray:
    """Return the BIO tag for each token in the concatenated training samples."""
    byte_masks = []
    for prefix, secret, suffix in samples:
        text = prefix + secret + suffix
        char_mask = np.repeat(
            [False, True, False], [len(prefix), len(secret), len(suffix)]
        )
        for match in (
            match for kind in PATTERNS for match in _find_matches(kind, text)
        ):
            char_mask[slice(*match.span(match.lastindex))] = True
        byte_masks.append(
            np.repeat(char_mask, [len(char.encode()) for char in text] or 0)
        )
    is_secret = np.concatenate(byte_masks)[tokens.starts]
    return np.where(
        is_secret,
        np.where(_shift_values(is_secret, tokens.bounds, 1), INSIDE, BEGIN),
        OUTSIDE,
    )


def _bit_table(char_classes: tuple[str, ...]) -> np.ndarray:
    """Build a lookup table that maps each byte to a bitmask of its character classes."""
    table = np.zeros(256, np.uint16)
    for bit, characters in enumerate(char_classes):
        table[list(characters.encode())] |= 1 << bit
    return table


def _tokenize(texts: pa.Array) -> Words:
    return split_words(
        texts, inside=(_bit_table(_TOKEN_CHAR_CLASSES) > 0)[from_binary(texts)[0]]
    )


def _shift_values(values: np.ndarray, offsets: np.ndarray, lag: int) -> np.ndarray:
    """Return the previous (`lag=1`) or next (`lag=-1`) token's value, or 0 at text boundaries."""
    shifted = np.roll(values, lag)
    non_empty = np.diff(offsets) > 0
    shifted[offsets[:-1][non_empty] if lag > 0 else offsets[1:][non_empty] - 1] = 0
    return shifted


def _features(
    texts: pa.Array, tokens: Words, known_words: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return a (templates, tokens) matrix of feature indices and the total number of features."""
    data = from_binary(texts)[0]
    offsets = tokens.bounds
    class_bits = np.append(
        _bit_table(_TOKEN_CHAR_CLASSES + _SEPARATOR_CHAR_CLASSES)[data], np.uint16(0)
    )
    boundaries = np.column_stack([tokens.starts, tokens.ends]).ravel()
    token_bits, sep_bits = (
        np.bitwise_or.reduceat(class_bits, boundaries).reshape(-1, 2).T
    )
    cum_transitions = np.cumsum(
        np.diff(class_bits & 7, prepend=np.uint16(0)) != 0, dtype=np.int32
    )
    transition_bin = _bin_counts(
        cum_transitions[tokens.ends - 1] - cum_transitions[tokens.starts],
        _TRANSITION_BINS,
    )
    length_bin = _bin_counts(tokens.ends - tokens.starts, _LENGTH_BINS)
    num_length_bins = len(_LENGTH_BINS) + 1
    shape = token_bits * num_length_bins + length_bin
    num_shapes = num_length_bins << len(_TOKEN_CHAR_CLASSES)
    prev_sep = _shift_values((sep_bits >> len(_TOKEN_CHAR_CLASSES)) + 1, offsets, 1)
    num_seps = 2 ** len(_SEPARATOR_CHAR_CLASSES) + 1
    word_id = (
        pc.index_in(tokens.hashes, pa.array(known_words)).fill_null(-1).to_numpy() + 1
    )
    prev_word_id = _shift_values(word_id, offsets, 1)
    num_words = _VOCAB_SIZE + 1
    file_type = sum(
        np.array(pc.match_substring_regex(texts, pattern)) << bit
        for bit, pattern in enumerate(_FILE_MARKER_PATTERNS)
    )
    templates = [
        (shape, num_shapes),
        (_shift_values(shape, offsets, 1), num_shapes),
        (_shift_values(shape, offsets, -1), num_shapes),
        (
            transition_bin * num_length_bins + length_bin,
            (len(_TRANSITION_BINS) + 1) * num_length_bins,
        ),
        (prev_sep, num_seps),
        (_shift_values(prev_sep, offsets, -1), num_seps),
        (word_id, num_words),
        (prev_word_id, num_words),
        (_shift_values(prev_word_id, offsets, 1), num_words),
        (_shift_values(word_id, offsets, -1), num_words),
        (np.repeat(file_type, np.diff(offsets)), 2 ** len(_FILE_MARKER_PATTERNS)),
    ]
    values, sizes = zip(*templates)
    feature_offsets = sizes_to_offsets(sizes)
    return np.array(values, np.int32) + feature_offsets[:-1, None].astype(
        np.int32
    ), int(feature_offsets[-1])


def _bin_counts(counts: np.ndarray, edges: tuple[int, ...]) -> np.ndarray:
    """Return the bin index for each count: the number of edges less than or equal to it."""
    return (
        np.searchsorted(edges, np.arange(edges[-1] + 1), "right")
        .astype(np.uint16)
        .take(counts, mode="clip")
    )
