"""Tests for the size of the Arrow batches passed to Python workers."""

from collections import Counter

import numpy as np
import pyarrow as pa

from nearstay.llm.arrays import sum_counts_by_key
from nearstay.llm.corpus import select_texts

TEXT_BYTES = 2**16


def max_batch_size(spark):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"size": [batch.num_rows * TEXT_BYTES]})
            for batch in batches
        )

    docs = spark.range(0, 256, 1, 1).selectExpr(
        "id AS doc_id", f"repeat('a', {TEXT_BYTES}) AS text"
    )
    return max(
        row.size
        for row in select_texts(docs).mapInArrow(get_batch_sizes, "size long").collect()
    )


def test_large_partition_is_split_into_small_batches(spark):
    assert max_batch_size(spark.newSession()) <= 2**21 + TEXT_BYTES


def test_respects_session_batch_size_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    assert max_batch_size(session) == 256 * TEXT_BYTES


def test_counts_are_summed_over_many_small_batches():
    keys = np.random.default_rng(0).integers(0, 500, (41, 30), np.uint64)
    counts = np.ones(30, np.int64).tobytes()
    batches = (
        pa.record_batch({"keys": [row.tobytes()], "counts": [counts]}) for row in keys
    )
    assert list(zip(*sum_counts_by_key(batches, np.int64))) == sorted(
        Counter(keys.ravel()).items()
    )
