"""Running totals and exact quantiles over groups that may be too large for one task.

A window over a whole group would sort that group in a single task, so the rows are range-partitioned
instead. Windows run within each partition, and a table with one row per group and partition supplies
the aggregate of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.functions.numbers import double
from nearstay.sources.workspace import is_single_partition, materialize

# Maximum number of distinct values for a group's histogram to be held in one aggregation buffer.
HISTOGRAM_VALUES = 200_000


def _window_spec(group_cols: Sequence[str], order: Sequence[str] = ()) -> str:
    """Build an OVER clause for the whole group, or for its preceding rows if `order` is given."""
    partition = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    if not order:
        return f"OVER ({partition})"
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"OVER ({partition} ORDER BY {', '.join(order)} {frame})"


def _add_range_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    agg_func: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `range_id` and, per group, each column's aggregate over the preceding ranges and over all ranges."""
    # Range boundaries are sampled, so materialize the rows to give every consumer the same partitioning.
    ranged = materialize(
        rows.repartitionByRange(*group_cols, *order).withColumn(
            "range_id", F.spark_partition_id()
        )
    )
    totals = [
        f"{agg_func}({name}) {_window_spec(group_cols)} AS {name}_total"
        for name in value_cols
    ]
    if is_single_partition(ranged):
        return ranged.selectExpr(
            "*", *(f"null AS {name}_carried" for name in value_cols), *totals
        )
    range_keys = [*group_cols, "range_id"]
    offsets = [
        f"{agg_func}({name}) {_window_spec(group_cols, ['range_id'])} AS {name}_carried"
        for name in value_cols
    ]
    range_aggs = ranged.groupBy(range_keys).agg(
        *(F.expr(f"{agg_func}({name}) AS {name}") for name in value_cols)
    )
    return ranged.join(
        range_aggs.selectExpr(*range_keys, *offsets, *totals), range_keys
    )


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """For each value column, add its sum over the group's preceding rows and over the whole group.

    The new columns end in `_before` and `_total`. Group columns must not be null.
    """
    window = _window_spec([*group_cols, "range_id"], order)
    return _add_range_aggregates(rows, group_cols, order, "sum", value_cols).selectExpr(
        *rows.columns,
        *(
            f"nvl({name}_carried, 0) + nvl(sum({name}) {window}, 0) AS {name}_before"
            for name in value_cols
        ),
        *(f"{name}_total" for name in value_cols),
    )


def with_running_max(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Add `<value_col>_before`, the maximum non-null value among the group's preceding rows."""
    window = _window_spec([*group_cols, "range_id"], order)
    return _add_range_aggregates(
        rows, group_cols, order, "max", [value_col]
    ).selectExpr(
        *rows.columns,
        f"greatest({value_col}_carried, max({value_col}) {window}) AS {value_col}_before",
    )


def is_low_cardinality(rows: DataFrame, value_col: str) -> bool:
    """Return whether the column has few enough distinct values for an in-memory histogram, e.g. prices in cents."""
    return (
        rows.select(F.approx_count_distinct(value_col)).first()[0] <= HISTOGRAM_VALUES
    )


def exact_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: dict[str, float],
    *extra_aggs: str,
    few_values: bool,
    weight: str = "1L",
) -> DataFrame:
    """Compute the named quantiles of a column, linearly interpolated, and any extra aggregates per group.

    With `few_values` (see `is_low_cardinality`), each group's histogram is merged in one aggregation.
    Otherwise values are ranked within range partitions, so no task holds a whole group.
    """
    aggregates = [F.expr(aggregate) for aggregate in extra_aggs]
    if not few_values:
        ranked = _quantiles_by_rank(rows, group_cols, value_col, probabilities, weight)
        return (
            rows.groupBy(*group_cols).agg(*aggregates).join(ranked, list(group_cols))
            if extra_aggs
            else ranked
        )
    probabilities_sql = f"array({', '.join(map(double, probabilities.values()))})"
    quantiles = (
        F.expr(f"percentile({value_col}, {probabilities_sql}, {weight})[{i}] AS {name}")
        for i, name in enumerate(probabilities)
    )
    return rows.groupBy(*group_cols).agg(*aggregates, *quantiles)


def _quantiles_by_rank(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: dict[str, float],
    weight: str,
) -> DataFrame:
    def value_at_rank_sql(rank: str) -> str:
        return f"max(if(copies_before <= {rank}, {value_col}, null))"

    def quantile_sql(probability: float) -> str:
        position = f"({double(probability)} * (copies_total - 1))"
        low = value_at_rank_sql(f"floor({position})")
        high = value_at_rank_sql(f"ceil({position})")
        return f"{low} + ({high} - {low}) * max({position} - floor({position}))"

    histogram = rows.groupBy(*group_cols, value_col).agg(
        F.expr(f"sum({weight}) AS copies")
    )
    return (
        with_running_totals(histogram, group_cols, [value_col], ["copies"])
        .groupBy(*group_cols)
        .agg(
            *(
                F.expr(f"{quantile_sql(probability)} AS {name}")
                for name, probability in probabilities.items()
            )
        )
    )
