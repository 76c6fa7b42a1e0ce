"""Tests for shared keys and their total counts, using a Counter as the reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from nearstay.llm.sharing import (
    BUCKET_ENTRIES,
    Entries,
    _replicate_for_two_passes,
    summarize_shared_entries,
)
from nearstay.llm.words import mix64

KEY_CASES = {
    "a key everywhere": [
        [0, 0, 1 + doc_id // 2, 100 + doc_id, *[200] * (doc_id == 7) * 3]
        for doc_id in range(41)
    ],
    "nothing shared": [[doc_id] for doc_id in range(9)],
}


@pytest.mark.parametrize("case", KEY_CASES)
@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_totals_are_independent_of_arrow_batch_size(spark, configure, case, batch_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    keys_by_doc = KEY_CASES[case]

    def generate_entries(batches):
        for doc_id in (
            doc_id for batch in batches for doc_id in batch["doc_id"].to_pylist()
        ):
            keys = np.array(keys_by_doc[doc_id])
            yield Entries(mix64(keys.view(np.uint64)), np.full(len(keys), doc_id), keys)

    def to_arrow_table(entries, totals):
        return pa.table(
            {"doc_id": entries.doc_ids, "key": entries.details, "total": totals}
        )

    docs_df = spark.range(0, len(keys_by_doc), 1, 3).toDF("doc_id")
    result_df = summarize_shared_entries(
        docs_df,
        generate_entries,
        to_arrow_table,
        "doc_id long, key long, total long",
        3 * BUCKET_ENTRIES,
    )
    totals = Counter(key for keys in keys_by_doc for key in keys)
    expected = [
        (doc_id, key, totals[key])
        for doc_id, keys in enumerate(keys_by_doc)
        for key in keys
        if totals[key] > 1
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_each_bucket_gets_its_own_partition(spark):
    binary_columns = (
        f"X'00' AS {name}" for name in ("keys", "doc_ids", "details", "counts")
    )
    blocks_df = spark.range(200).selectExpr(
        "id % 20 AS bucket", "id DIV 20 AS block", *binary_columns
    )
    assignments = set(
        _replicate_for_two_passes(blocks_df, 20)
        .selectExpr("bucket", "spark_partition_id() AS task")
        .collect()
    )
    assert len(assignments) == len({row.task for row in assignments}) == 20
