"""Skyline (Pareto front) queries: the rows not dominated by any other row in their group.

Distinct rows are hashed into blocks of bounded size, and dominated rows are dropped within each block.
This repeats as long as each pass removes more than half the rows. If more than one block remains, each
group is range-partitioned by the criteria. Each range is compared with the ranges whose bounds could
dominate any of its rows, one pair per task, so even a very large result never has to fit in one task.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.operators.joins import measured, skew_join
from nearstay.operators.ordering import with_running_totals
from nearstay.session import repartition_by_key
from nearstay.sources.workspace import materialize

BLOCK_ROWS = 50_000
_RIVALS_AT_ONCE = 128


def skyline(
    rows: DataFrame, group_col: str, minimize: Sequence[str], maximize: Sequence[str]
) -> DataFrame:
    """Keep a row unless another in its group is at least as good on all criteria and strictly better on one.

    `minimize` and `maximize` name the columns where lower and higher values are better. None may be null.
    """
    columns = [group_col, *minimize, *maximize]

    def drop_dominated(block: pa.Table) -> pa.Table:
        costs = [block[name].to_numpy() for name in (*minimize, *maximize)]
        ranks = np.array(
            [np.unique(cost, return_inverse=True)[1] for cost in costs], np.int32
        )
        ranks[len(minimize) :] *= -1
        return block.take(_non_dominated_indices(ranks.T))

    def prune_blocks(blocks: DataFrame, *keys: str) -> DataFrame:
        return (
            repartition_by_key(blocks, group_col, *keys)
            .groupBy(group_col, *keys)
            .applyInArrow(drop_dominated, blocks.schema)
        )

    rows = materialize(rows)
    candidates = rows.select(columns).distinct()
    previous_count = math.inf
    count = rows.count()
    while count > BLOCK_ROWS and count < previous_count / 2:
        candidates = materialize(
            prune_blocks(_dealt(candidates, count), "block").drop("block")
        )
        previous_count, count = count, candidates.count()
    if count <= BLOCK_ROWS:
        pareto_front = prune_blocks(candidates)
    else:
        local_fronts = prune_blocks(
            _join_candidate_blocks(candidates, group_col, minimize, maximize),
            "home",
            "rival",
        ).filter("block = home")
        pareto_front = (
            local_fronts.groupBy(*columns, "rivals")
            .count()
            .filter("count = rivals")
            .select(columns)
        )
    return skew_join(rows, measured(pareto_front), columns, "semi").select(rows.columns)


def _join_candidate_blocks(
    rows: DataFrame, group_col: str, minimize: Sequence[str], maximize: Sequence[str]
) -> DataFrame:
    """Pair each `home` block with every `rival` block that could dominate it, and return the rows of both.

    Each block is also paired with itself. `rivals` is the number of pairs for the `home` block.
    """
    criteria = [*minimize, *maximize]
    numbered = with_running_totals(
        rows.selectExpr("*", "1L AS places"), [group_col], criteria, ["places"]
    )
    ranged = materialize(
        numbered.selectExpr(*rows.columns, f"places_before DIV {BLOCK_ROWS} AS block")
    )
    bound_exprs = (
        F.expr(f"{agg}({name}) AS {agg}_{name}")
        for name in criteria
        for agg in ("min", "max")
    )
    bounds = materialize(ranged.groupBy(group_col, "block").agg(*bound_exprs))
    may_dominate = [f"b.min_{name} <= a.max_{name}" for name in minimize]
    may_dominate += [f"b.max_{name} >= a.min_{name}" for name in maximize]
    block_pairs = (
        bounds.alias("a")
        .join(bounds.alias("b"), group_col)
        .filter(" AND ".join(may_dominate))
        .selectExpr(group_col, "a.block AS home", "b.block AS rival")
        .selectExpr("*", f"count(*) OVER (PARTITION BY {group_col}, home) AS rivals")
        .selectExpr("*", "explode(array_distinct(array(home, rival))) AS block")
    )
    return skew_join(ranged, measured(block_pairs), [group_col, "block"])


def _dealt(rows: DataFrame, count: int) -> DataFrame:
    """Hash each row into a `block`. The row count seeds the hash, so each pass groups the rows differently."""
    block = f"pmod(xxhash64({count}L, {', '.join(rows.columns)}), {math.ceil(count / BLOCK_ROWS)})"
    return rows.selectExpr("*", f"{block} AS block")


def _non_dominated_indices(costs: np.ndarray) -> np.ndarray:
    """Return the indices of the non-dominated rows of `costs`. Rows must be distinct, and lower is better."""
    # A row can only be dominated by one with a smaller sum, and the smallest sums dominate the most rows.
    remaining = np.argsort(costs.sum(axis=1))
    skyline_indices = []
    while len(remaining):
        batch = remaining[:_RIVALS_AT_ONCE]
        dominates = batch[:, None] != remaining
        for criterion in costs.T:
            dominates &= criterion[batch, None] <= criterion[remaining]
        non_dominated = ~dominates.any(axis=0)
        skyline_indices.append(batch[non_dominated[: len(batch)]])
        remaining = remaining[len(batch) :][non_dominated[len(batch) :]]
    return np.concatenate(skyline_indices)
