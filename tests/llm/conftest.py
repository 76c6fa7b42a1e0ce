"""Fixtures for the corpus operator tests."""

import os
import pickle

import pytest
from pyspark import SparkContext

from nearstay.llm import (
    classes,
    language_model,
    near_duplicates,
    packing,
    repeats,
    sharing,
    top_k,
)


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(autouse=True)
def plain_broadcasts(monkeypatch):
    """Reject broadcasts that need this package to unpickle. Test executors have it, which would hide the dependency."""
    original_broadcast = SparkContext.broadcast

    def validate_and_broadcast(sc, value):
        assert b"nearstay" not in pickle.dumps(value)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", validate_and_broadcast)


@pytest.fixture
def tiny_shards(too_big_to_broadcast, configure, monkeypatch):
    """Lower size limits so that small inputs span many buckets, shards and tiles and cannot be broadcast."""
    configure("spark.sql.shuffle.partitions", "3")
    monkeypatch.setattr(sharing, "BUCKET_ENTRIES", 500)
    monkeypatch.setattr(classes, "PART_LINKS", 40)
    monkeypatch.setattr(near_duplicates, "TILE_TEXTS", 6)
    monkeypatch.setattr(repeats, "SHARD_PASSAGES", 200)
    monkeypatch.setattr(repeats, "HOT_PASSAGES", 12)
    monkeypatch.setattr(repeats, "FRAGMENT_WINDOWS", 150)
    monkeypatch.setattr(language_model, "SHARD_NGRAMS", 2000)
    monkeypatch.setattr(packing, "MERGED_PARTITIONS", 2)
    monkeypatch.setattr(top_k, "TILE_WEIGHTS", 40)
