"""Test join, ordering, sampling and skyline operators against reference results."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearstay.operators import joins, skyline
from nearstay.operators.joins import measured, skew_join
from nearstay.operators.ordering import (
    exact_quantiles,
    with_running_max,
    with_running_totals,
)
from nearstay.operators.sampling import sample_rows, with_fold, with_split
from nearstay.operators.versions import classify_changes, latest_per_key
from nearstay.session import create_local_df
from tests.helpers import assert_rows


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, too_big_to_broadcast, how):
    left_df = spark.range(900).selectExpr(
        "id AS a", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN id END AS key"
    )
    right_df = spark.range(200).selectExpr(
        "id AS b", "if(id % 2 = 0, 0, nullif(id, 7)) AS key"
    )
    expected_df = left_df.join(right_df, "key", how)
    assert_rows(
        skew_join(left_df, measured(right_df), ["key"], how).select(
            expected_df.columns
        ),
        expected_df.collect(),
    )


def test_skew_join_distributes_hot_key_across_partitions(spark, too_big_to_broadcast):
    left_df = spark.range(2000).selectExpr("id AS a", "if(id < 1990, 0, id) AS key")
    right_df = spark.range(100).selectExpr("id AS b", "if(id < 90, 0, id) AS key")
    joined_df = skew_join(left_df, measured(right_df), ["key"])
    partition_counts = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_counts) < sum(partition_counts) / 4


def test_string_length_counts_toward_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert measured(
        spark.range(2).selectExpr("repeat('x', 10) AS text")
    ).fits_broadcast()
    assert not measured(
        spark.range(2).selectExpr("repeat('x', 600) AS text")
    ).fits_broadcast()


def test_running_aggregates_carry_across_range_partitions(spark, too_big_to_broadcast):
    df = spark.range(500).selectExpr(
        "id", "if(id % 10 = 0, id % 4, 9) AS part", "id % 7 AS amount"
    )
    df = df.withColumn("mark", F.expr("if(id % 170 = 3, id, null)"))
    preceding_window = "OVER (PARTITION BY part ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_totals_df = df.selectExpr(
        "*",
        f"nvl(sum(amount) {preceding_window}, 0)",
        "sum(amount) OVER (PARTITION BY part)",
    )
    assert_rows(
        with_running_totals(df, ["part"], ["id"], ["amount"]),
        expected_totals_df.collect(),
    )
    assert_rows(
        with_running_max(df, ["part"], ["id"], "mark"),
        df.selectExpr("*", f"max(mark) {preceding_window}").collect(),
    )


@pytest.mark.parametrize("few_values", [True, False])
def test_quantiles_are_exact(spark, too_big_to_broadcast, few_values):
    rng = np.random.default_rng(0)
    records = [(0, 5.0, 1), (1, 1.0, 1), (1, 2.0, 1), (2, -3.0, 4)]
    records += [
        (3, float(rng.integers(300)), int(rng.integers(1, 5))) for _ in range(400)
    ]
    probabilities = {"least": 0, "low": 0.25, "middle": 0.5, "most": 1}
    expected = []
    for partition_key in range(4):
        values = [
            value
            for key, value, weight in records
            if key == partition_key
            for _ in range(weight)
        ]
        expected.append(
            (
                partition_key,
                len(values),
                *np.quantile(values, list(probabilities.values())),
            )
        )
    df = create_local_df(spark, records, "part int, price double, homes long")
    quantiles_df = exact_quantiles(
        df,
        ["part"],
        "price",
        probabilities,
        "sum(homes)",
        few_values=few_values,
        weight="homes",
    )
    assert_rows(quantiles_df, expected)


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    versions = [(1, 1, "old"), (1, 3, None), (1, 3, None), (2, 2, "only")]
    df = create_local_df(spark, versions, "id int, at int, note string")
    assert_rows(latest_per_key(df, ["id"], "at"), [(1, 3, None), (2, 2, "only")])


def test_classify_changes_uses_null_safe_equality(spark):
    stored_df = create_local_df(
        spark, [(1, None), (2, None), (3, "a"), (4, "a")], "id int, note string"
    )
    incoming_df = create_local_df(
        spark, [(1, None), (2, "a"), (3, "A"), (5, None)], "id int, note string"
    )
    expected = [(1, "unchanged"), (2, "updated"), (3, "updated"), (5, "inserted")]
    assert_rows(
        classify_changes(stored_df, incoming_df, "id").select("id", "change_type"),
        expected,
    )


def test_sample_depends_only_on_key_and_seed(spark):
    def sample_ids(df, seed=0):
        return {row.id for row in sample_rows(df, "id", seed=seed).collect()}

    sample = sample_ids(spark.range(20_000))
    assert abs(len(sample) - 2000) <= 1.5 * math.sqrt(20_000)
    assert sample_ids(spark.range(10_000).repartition(13)) == {
        key for key in sample if key < 10_000
    }
    assert len(sample & sample_ids(spark.range(20_000), seed=1)) < 300


def test_splits_and_folds_keep_keys_together_and_are_independent(spark):
    rows = (
        with_fold(with_split(spark.range(30_000).selectExpr("id % 10000 AS id")), 5)
        .distinct()
        .collect()
    )
    assert len(rows) == 10_000
    sizes = Counter((row["split"], row.fold) for row in rows)
    assert sorted(sizes) == [
        (split, fold) for split in ("test", "train") for fold in range(1, 6)
    ]
    assert all(
        abs(size - {"train": 1600, "test": 400}[split]) < 120
        for (split, _), size in sizes.items()
    )


@pytest.mark.parametrize("block_rows", [50_000, 300])
@pytest.mark.parametrize("shape", ["independent", "conflicting"])
def test_skyline_returns_non_dominated_rows(spark, monkeypatch, block_rows, shape):
    monkeypatch.setattr(skyline, "BLOCK_ROWS", block_rows)
    values = np.random.default_rng(1).integers(0, 40, (2000, 3))
    if shape == "conflicting":
        values[:, 2] = values[:, 0] + values[:, 1] - values[:, 2] % 2
    groups = np.arange(2000) % 7 // 5
    costs = values * (1, 1, -1)
    dominates = (costs[:, None] <= costs).all(axis=2) & (costs[:, None] < costs).any(
        axis=2
    )
    is_dominated = (dominates & (groups[:, None] == groups)).any(axis=0)

    records = np.column_stack([np.arange(2000), groups, values])
    df = create_local_df(
        spark,
        records.tolist(),
        "id long, size long, price long, noise long, stars long",
    )
    assert_rows(
        skyline.skyline(df, "size", ["price", "noise"], ["stars"]),
        records[~is_dominated].tolist(),
    )


def test_skyline_join_prunes_blocks_that_cannot_dominate(spark, monkeypatch):
    monkeypatch.setattr(skyline, "BLOCK_ROWS", 100)
    tradeoff_df = spark.range(1000).selectExpr(
        "id % 2 AS size", "id AS price", "id AS stars"
    )
    assert (
        skyline._join_candidate_blocks(
            tradeoff_df, "size", ["price"], ["stars"]
        ).count()
        == 1000
    )
