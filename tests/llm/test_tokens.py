"""Tests for tokenization, sequence packing and token files, using full-text tokenization as the reference."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from nearstay.llm import tokenizing
from nearstay.llm.packing import (
    Chunk,
    pack_best_fit,
    pack_documents,
    build_padded_sequences,
)
from nearstay.llm.token_files import read_token_files, write_token_files
from nearstay.llm.tokenizing import Encoder
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text

ROWS = [
    (3 * seed, generate_text(seed, seed * 7 % 90)) for seed in range(300)
] + EDGE_CASE_ROWS
SPACES = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u180e",
    "\u2028",
    "\u3000",
]
FRAGMENTS = [
    *SPACES,
    "a",
    "The",
    "é",
    "à",
    "日本",
    "😀",
    "12",
    ".",
    "!!",
    "'",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
    "\0",
]


@pytest.fixture(scope="module")
def encoder(spark, tokenizer_file):
    return Encoder(spark, tokenizer_file, end_id=1)


@pytest.fixture(scope="module")
def whole(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def encode_to_lists(encoder, texts):
    results = encoder.encode([pa.record_batch({"text": pa.array(texts, pa.string())})])
    return [
        part.tolist()
        for _, ids, offsets in results
        for part in np.split(ids, offsets[1:-1])
    ]


def unpack_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=40,
        max_size=60,
    )
)
@settings(max_examples=15, deadline=None, database=None)
def test_segmented_encoding_matches_full_text_encoding(encoder, whole, texts):
    assert encode_to_lists(encoder, texts) == list(map(whole, texts))


def test_full_segment_cache_does_not_change_token_ids(encoder, whole, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 500)
    monkeypatch.setattr(tokenizing, "ENCODED_BLOCK_BYTES", 300)
    texts = [text or "" for _, text in ROWS]
    assert encode_to_lists(encoder, texts) == list(map(whole, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark, tokenizer_file):
    other_path = os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")
    texts = ["It's  A Test.", "", "It's  A Test."]
    tokenizer = Tokenizer.from_file(other_path)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert encode_to_lists(Encoder(spark, other_path, end_id=7), texts) == expected


def test_best_fit_selects_tightest_window_and_emits_fullest():
    chunks = [Chunk(0, 0, length, b"", length) for length in (5, 7, 2, 6, 10, 4, 3)]
    packed = [
        ([chunk.length for chunk in window], is_open)
        for window, is_open in pack_best_fit(chunks, 10, 2)
    ]
    assert packed == [([7, 2], False), ([10], False), ([6, 4], False), ([5, 3], True)]


def test_packing_places_every_token_once_without_gaps(
    spark, encoder, whole, tiny_shards
):
    chunks_df = pack_documents(
        make_corpus(spark, ROWS, partitions=5), encoder, capacity=128, open_windows=16
    )
    sequences = defaultdict(list)
    chunk_counts = Counter()
    for chunk in sorted(chunks_df.collect(), key=lambda chunk: chunk.offset):
        assert chunk.offset == len(
            sequences[chunk.sequence_id]
        ) and chunk.length == len(unpack_ids(chunk.ids))
        sequences[chunk.sequence_id] += unpack_ids(chunk.ids)
        chunk_counts[
            chunk.doc_id, chunk.doc_tokens, chunk.start, *unpack_ids(chunk.ids)
        ] += 1
    documents = [(doc_id, whole(text)) for doc_id, text in ROWS]
    expected = (
        (doc_id, len(ids), i, *ids[i : i + 128])
        for doc_id, ids in documents
        for i in range(0, len(ids), 128)
    )
    assert chunk_counts == Counter(expected)
    assert max(map(len, sequences.values())) == 128
    assert sum(map(len, sequences.values())) > 0.97 * 128 * len(sequences)
    for row in build_padded_sequences(chunks_df, capacity=128, pad_id=9).collect():
        ids = sequences.pop(row.sequence_id)
        assert unpack_ids(row.ids) == (
            ids if len(ids).bit_count() == 1 else ids + [9] * (128 - len(ids))
        )
    assert not sequences


def test_partial_sequences_are_merged_across_partitions(spark, encoder):
    chunks_df = pack_documents(
        make_corpus(spark, [(i, f"word {i}") for i in range(20)], partitions=4), encoder
    )
    assert chunks_df.select("sequence_id").distinct().count() == 1
    assert pack_documents(make_corpus(spark, []), encoder).count() == 0


def test_token_files_contain_all_ids_in_order(spark, encoder, whole, tmp_path):
    output_dir = str(tmp_path / "token files")
    write_token_files(make_corpus(spark, ROWS), output_dir, encoder, shards=5)
    Path(output_dir, "shards", "000002-of-a-lost-task.bin").write_bytes(b"left over")
    expected, all_ids = [], []
    for doc_id, text in sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0], row[1])
    ):
        expected.append((doc_id, len(all_ids), len(whole(text)), whole(text)))
        all_ids += whole(text)
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [(*row[:3], unpack_ids(row.ids)) for row in rows] == expected
    shards = spark.read.parquet(f"{output_dir}/manifest").orderBy("shard").collect()
    assert len(shards) == 5
    assert (
        np.concatenate(
            [
                np.memmap(f"{output_dir}/shards/{row.name}.bin", "<u2", "r")
                for row in shards
            ]
        ).tolist()
        == all_ids
    )
    with pytest.raises(FileExistsError):
        write_token_files(make_corpus(spark, ROWS), output_dir, encoder)


def test_task_retries_do_not_change_token_files_or_packing(
    spark, encoder, tokenizer_file, tmp_path
):
    class FailOnceEncoder(Encoder):
        def encode(self, batches):
            for encoded_block in super().encode(batches):
                yield encoded_block
                if TaskContext.get().attemptNumber() == 0:
                    raise InterruptedError

    if not spark.sparkContext.master.endswith(",2]"):
        pytest.skip("This session retries no task.")
    docs_df, results = make_corpus(spark, ROWS), []
    for name, case_encoder in {
        "steady": encoder,
        "dying": FailOnceEncoder(spark, tokenizer_file, end_id=1),
    }.items():
        write_token_files(docs_df, str(tmp_path / name), case_encoder, shards=3)
        outputs = read_token_files(spark, str(tmp_path / name)), pack_documents(
            docs_df, case_encoder
        )
        results.append([sorted(output.collect(), key=str) for output in outputs])
    assert results[0] == results[1]
    assert len(list(tmp_path.glob("dying/shards/*.bin"))) == 6


def test_large_ids_use_32_bits_and_truncated_file_is_rejected(
    spark, tokenizer_file, tmp_path
):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        make_corpus(spark, [(1, None)]),
        output_dir,
        Encoder(spark, tokenizer_file, end_id=70_000),
    )
    assert unpack_ids(read_token_files(spark, output_dir).first().ids) == [70_000]
    next(Path(output_dir, "shards").glob("*.bin")).write_bytes(b"")
    with pytest.raises(Exception, match="don't match the manifest"):
        read_token_files(spark, output_dir).collect()


def test_token_files_round_trip_empty_table(spark, encoder, tmp_path):
    write_token_files(make_corpus(spark, []), str(tmp_path / "tokens"), encoder)
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == 0
