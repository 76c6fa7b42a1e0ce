"""Inspection of saved tree models: decision rules and per-feature contributions (SHAP values)."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from nearstay import schemas
from nearstay.models.price_model import HAS_ALL_FEATURES, PriceModel
from nearstay.models.scaling import DIVISORS, SCALED_COLUMNS
from nearstay.schemas import FEATURES
from nearstay.session import create_local_df

RULES_SCHEMA = """node_id int, feature string, threshold double, unscaled_threshold double,
    train_rows long, mean_price double"""


@dataclass(frozen=True)
class Node:
    """A tree node. Rows go left if the scaled feature at index `slot` is at most `threshold`."""

    rows: float
    mean: float
    slot: int | None
    threshold: float | None


# Nodes keyed by id: the root is 1, and the children of n are 2n and 2n + 1. Entries are in preorder
# (depth first, left before right), which is also the order in which Spark numbers the leaves.
Tree = dict[int, Node]


def read_trees(spark: SparkSession, model_path: str) -> list[Tree]:
    """Read the trees of a saved decision tree, random forest or boosted model."""
    nodes_df = spark.read.parquet(f"{model_path}/stages/*/data")
    columns = (
        ["treeID", "nodeData.*"]
        if "treeID" in nodes_df.columns
        else ["0 AS treeID", "*"]
    )
    records = defaultdict(dict)
    for record in nodes_df.selectExpr(*columns).collect():
        records[record.treeID][record.id] = record
    return [dict(_walk(records[tree_id], 0, 1)) for tree_id in sorted(records)]


def _walk(records: dict, record_id: int, node_id: int) -> Iterator[tuple[int, Node]]:
    record = records[record_id]
    if record.leftChild < 0:
        yield node_id, Node(record.impurityStats[0], record.prediction, None, None)
        return
    feature_index = record.split.featureIndex
    threshold = record.split.leftCategoriesOrThreshold[0]
    yield node_id, Node(
        record.impurityStats[0], record.prediction, feature_index, threshold
    )
    yield from _walk(records, record.leftChild, 2 * node_id)
    yield from _walk(records, record.rightChild, 2 * node_id + 1)


def leaf_paths(tree: Tree) -> list[list[int]]:
    """Return the node ids on each root-to-leaf path, in leaf order."""
    leaf_ids = (node_id for node_id, node in tree.items() if node.slot is None)
    return [
        [leaf_id >> shift for shift in reversed(range(leaf_id.bit_length()))]
        for leaf_id in leaf_ids
    ]


def build_rules_table(
    spark: SparkSession, tree: Tree, divisors: dict[str, float] = DIVISORS
) -> DataFrame:
    """Return one row per node, with its scaled and unscaled split thresholds."""
    rules = []
    for node_id, node in tree.items():
        feature = None if node.slot is None else FEATURES[node.slot]
        unscaled_threshold = (
            None if node.slot is None else node.threshold * divisors[feature]
        )
        rules.append(
            (
                node_id,
                feature,
                node.threshold,
                unscaled_threshold,
                int(node.rows),
                node.mean,
            )
        )
    return create_local_df(spark, rules, RULES_SCHEMA)


def explain_prices(homes: DataFrame, model_path: str, *keep_cols: str) -> DataFrame:
    """Decompose each prediction of a saved tree or forest into a `baseline` and per-feature effects.

    The effects are exact Shapley values, with absent features marginalized using each branch's training
    row count (Lundberg, Erion and Lee, 2018). The baseline and the effects sum to the prediction.
    """
    trees = read_trees(homes.sparkSession, model_path)
    baseline = sum(tree[1].mean for tree in trees) / len(trees)
    leaf_tables = [
        _leaf_effects(tree, path)
        for tree in trees
        for path in leaf_paths(tree)
        if len(path) > 1
    ]
    effect_cols = [f"{name}_effect" for name in FEATURES]

    def explain_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            inputs = np.ascontiguousarray(pdf[list(SCALED_COLUMNS)].to_numpy().T)
            effects = np.zeros_like(inputs)
            for intervals, table in leaf_tables:
                bitmask = sum(
                    (
                        (low < inputs[feature_index]) & (inputs[feature_index] <= high)
                    ).astype(np.uint8)
                    << bit
                    for bit, (feature_index, (low, high)) in enumerate(
                        intervals.items()
                    )
                )
                for feature_index, effect_by_mask in zip(intervals, table):
                    effects[feature_index] += effect_by_mask[bitmask]
            yield pdf[[*keep_cols, "prediction"]].assign(
                baseline=baseline, **dict(zip(effect_cols, effects / len(trees)))
            )

    scored_df = PriceModel.load(model_path).pipeline.transform(
        homes.where(HAS_ALL_FEATURES)
    )
    return scored_df.select(*keep_cols, "prediction", *SCALED_COLUMNS).mapInPandas(
        explain_batches, explanation_schema(homes, *keep_cols)
    )


def explanation_schema(homes: DataFrame, *keep_cols: str):
    """Return the output schema of `explain_prices`."""
    added_cols = ["prediction", "baseline", *(f"{name}_effect" for name in FEATURES)]
    return schemas.schema(
        *(homes.schema[name] for name in keep_cols),
        **dict.fromkeys(added_cols, schemas.DOUBLE),
    )


def _leaf_effects(
    tree: Tree, path: list[int]
) -> tuple[dict[int, tuple[float, float]], np.ndarray]:
    """Return the interval of each feature on a leaf's path, and a lookup table of effects by bitmask.

    The bitmask has one bit per interval, set if the home's feature value falls inside it. The leaf's
    contribution depends only on this bitmask, so the effects can be precomputed.
    """
    intervals, cover_by_feature = {}, {}
    for parent, child in pairwise(path):
        node = tree[parent]
        low, high = intervals.get(node.slot, (-math.inf, math.inf))
        intervals[node.slot] = (
            (node.threshold, high) if child % 2 else (low, node.threshold)
        )
        cover_by_feature[node.slot] = (
            cover_by_feature.get(node.slot, 1.0) * tree[child].rows / node.rows
        )
    num_features = len(intervals)
    in_interval = (np.arange(2**num_features)[:, None] >> np.arange(num_features)) & 1
    cover_fractions = np.array(list(cover_by_feature.values()))
    # The Shapley-weighted sum over all subsets equals the integral of a low-degree polynomial over [0, 1].
    points, weights = np.polynomial.legendre.leggauss(num_features)
    path_factors = cover_fractions + (points[:, None, None] + 1) / 2 * (
        in_interval - cover_fractions
    )
    integrals = np.tensordot(
        weights / 2, path_factors.prod(axis=2, keepdims=True) / path_factors, axes=1
    )
    return (
        intervals,
        (tree[path[-1]].mean * (in_interval - cover_fractions) * integrals).T.copy(),
    )
