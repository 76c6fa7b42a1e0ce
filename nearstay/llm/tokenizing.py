"""Tokenize text with a `tokenizers` vocabulary file, caching the encoding of each distinct word per task.

Byte-level BPE pre-tokenizes text with a regex and encodes the parts independently. Splitting at
boundaries guaranteed by that regex leaves the token ids unchanged, and parts repeat far more often
than full texts. All other tokenizer types receive unsplit texts.
"""

import json
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from nearstay.llm.arrays import (
    split_batches,
    sizes_to_offsets,
    from_binary,
    run_offsets,
    to_binary,
)

# Binary columns always store token ids as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Per-task encoding cache limit, in bytes of text. Frequent parts tend to appear early, so they get cached.
REMEMBERED_BYTES = 2**22

ENCODED_BLOCK_BYTES = 2**22

# The tokenizer is fastest on strings of about this size.
_CALL_BYTES = 2**10

_ID_LISTS = pa.list_(pa.uint32())


class Encoder:
    """Encodes texts as token ids terminated by `end_id`. The vocabulary file is broadcast to executors."""

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        description = json.loads(Path(tokenizer_file).read_bytes()) | {
            "padding": None,
            "truncation": None,
        }
        self._description = spark.sparkContext.broadcast(json.dumps(description))
        vocabulary = Tokenizer.from_str(self._description.value).get_vocab()
        self.end_id = end_id
        self.greatest_id = max(end_id, *vocabulary.values())
        self._splits_at = self._token_bytes = None
        if _is_plain_byte_level(description):
            added_tokens = [token["content"] for token in description["added_tokens"]]
            self._splits_at = _safe_split_table(added_tokens)
            self._token_bytes = np.zeros(self.greatest_id + 1, np.int32)
            for token, token_id in vocabulary.items():
                self._token_bytes[token_id] = len(
                    token.encode() if token in added_tokens else token
                )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode `text` and yield each block of rows with its token ids and row offsets. Runs on executors."""
        tokenizer = None
        cached_parts = pa.array([], pa.string())
        cached_ids = pa.array([], _ID_LISTS)
        for block in split_batches(batches, ENCODED_BLOCK_BYTES):
            tokenizer = tokenizer or self._tokenizer()
            parts, part_offsets = self._parts(block["text"])
            # Dictionary encoding uses first-seen order, so cached parts keep their indices.
            indexed = pa.concat_arrays([cached_parts, parts]).dictionary_encode()
            cached_ids = pa.concat_arrays(
                [
                    cached_ids,
                    self._part_ids(tokenizer, indexed.dictionary[len(cached_parts) :]),
                ]
            )
            encoded = cached_ids.take(indexed.indices[len(cached_parts) :])
            offsets = encoded.offsets.to_numpy()[part_offsets]
            yield block, np.insert(
                encoded.values.to_numpy(), offsets[1:], self.end_id
            ), offsets + np.arange(len(offsets))
            cache_size = np.searchsorted(
                from_binary(indexed.dictionary)[1][1:], REMEMBERED_BYTES
            )
            cached_parts = indexed.dictionary[:cache_size]
            cached_ids = cached_ids[:cache_size]

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._description.value)
        if self._splits_at is not None:
            # Disable the model's own cache: it only sees new parts and would outlive the task in a reused worker.
            tokenizer.model._resize_cache(0)
        return tokenizer

    def _parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at every safe boundary and return the parts with each text's offsets into them."""
        data, text_offsets = from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at is not None:
            is_boundary[1:-1] = self._splits_at.ravel()[
                data[:-1].astype(np.uint16) << 8 | data[1:]
            ]
        is_boundary[text_offsets] = True
        splits = np.flatnonzero(is_boundary)
        return to_binary(data, splits).view(pa.string()), np.searchsorted(
            splits, text_offsets
        )

    def _part_ids(self, tokenizer: Tokenizer, parts: pa.Array) -> pa.Array:
        """Return the token ids of each part as if it were encoded independently.

        Parts separated by a safe boundary are encoded as one string, then split again using token byte
        lengths. Each batch has a single input, since a larger batch would use all cores for this task.
        """
        if self._splits_at is None or len(parts) == 0:
            id_lists = (
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in parts.to_pylist()
            )
            return pa.array(id_lists, _ID_LISTS)
        data, offsets = from_binary(parts)
        call_offsets, inner_offsets = (
            offsets[run_offsets(offsets[:-1] // _CALL_BYTES)],
            offsets[1:-1],
        )
        splits = np.union1d(
            call_offsets,
            inner_offsets[
                ~self._splits_at[data[inner_offsets - 1], data[inner_offsets]]
            ],
        )
        strings, call_offsets = (
            to_binary(data, splits).view(pa.string()).to_pylist(),
            np.searchsorted(splits, call_offsets).tolist(),
        )
        encoded = (
            tokenizer.encode_batch_fast(
                [strings[start:end]], is_pretokenized=True, add_special_tokens=False
            )[0].ids
            for start, end in zip(call_offsets, call_offsets[1:])
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        return pa.ListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets), ids
        )


def _is_plain_byte_level(description: dict) -> bool:
    """Check whether the tokenizer is a lossless byte-level BPE that splits only on the default regex."""
    pre_tokenizer = description["pre_tokenizer"] or {}
    model = description["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or description["normalizer"])
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in description["added_tokens"]
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
    )


def _safe_split_table(added_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that the byte-level regex always splits.

    These are a visible character followed by whitespace, and a letter followed by punctuation.
    """
    # U+3000 is the highest whitespace code point, and U+180E is whitespace in older Unicode versions.
    whitespace = [
        char for char in map(chr, range(0x3001)) if char.isspace() or char == "\u180e"
    ]
    visible_end_bytes = sorted(
        set(range(0x21, 0xC0)) - {char.encode()[-1] for char in whitespace}
    )
    letters = [byte for byte in range(0x80) if chr(byte).isalpha()]
    punctuation = [byte for byte in range(0x21, 0x7F) if not chr(byte).isalnum()]
    can_split = np.zeros((256, 256), bool)
    can_split[np.ix_(visible_end_bytes, list(b" \t\n\r"))] = True
    can_split[np.ix_(letters, punctuation)] = True
    for token_bytes in (list(token.encode()) for token in added_tokens):
        can_split[token_bytes[:-1], token_bytes[1:]] = False
    return can_split
