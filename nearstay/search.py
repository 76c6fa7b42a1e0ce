"""Range searches over homes by nearby crime, business rating and review rating.

All bounds are exclusive, and a null or NaN bound never matches.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.functions.numbers import double
from nearstay.operators.joins import measured, skew_join, union_all
from nearstay.operators.ordering import exact_quantiles, is_low_cardinality
from nearstay.operators.skyline import skyline
from nearstay.sources.workspace import materialize

# Maps each search range to the feature column that it filters.
RANGE_COLUMNS = {
    "crime": "num_crimes_in_neighborhood",
    "business_rating": "avg_business_rating",
    "review_rating": "review_scores_rating",
}

# Bin each feature into at most a few dozen buckets. Any non-decreasing bucketing gives the same
# matches; this one keeps joins small.
_BUCKET_EXPRS = {
    "crime": "floor(log2(least(greatest({}, 1), 1e9)))",
    "business_rating": "floor(2 * least(greatest({}, 1), 5))",
    "review_rating": "floor(least(greatest({}, 60), 100) / 5)",
}
_BUCKET_COLUMNS = [f"{name}_step" for name in RANGE_COLUMNS]


class Search(NamedTuple):
    """The lower and upper bound of each range."""

    crime: tuple[float, float] = (2000, 2600)
    business_rating: tuple[float, float] = (4, 5)
    review_rating: tuple[float, float] = (90, 100)


def filter_open_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep the rows with `low < value < high`."""
    return df.filter((F.col(column) > low) & (F.col(column) < high) & F.lit(low < high))


def recommend(homes: DataFrame, criteria: Search) -> DataFrame:
    """Return the homes within all three search ranges, unranked."""
    for name, (low, high) in criteria._asdict().items():
        homes = filter_open_range(homes, RANGE_COLUMNS[name], low, high)
    return homes


class SavedSearches:
    """A reusable index of saved searches, matched to homes with a bucketed range join.

    Each search is exploded into every bucket that its ranges overlap, and each home falls in one
    bucket. A home is therefore compared only with the searches in its bucket, avoiding a cross join.
    """

    def __init__(self, searches: DataFrame):
        bound_columns = [
            f"{prefix}_{name}" for name in RANGE_COLUMNS for prefix in ("min", "max")
        ]
        self._labels = [name for name in searches.columns if name not in bound_columns]
        bucketed = searches.filter(
            " AND ".join(
                f"min_{n} < max_{n} AND NOT isnan(max_{n})" for n in RANGE_COLUMNS
            )
        )
        for name, bucket_expr in _BUCKET_EXPRS.items():
            bucket_range = f"sequence({bucket_expr.format(f'min_{name}')}, {bucket_expr.format(f'max_{name}')})"
            bucketed = bucketed.selectExpr(
                "*", f"explode({bucket_range}) AS {name}_step"
            )
        self._boxes = measured(bucketed)

    def hits(self, homes: DataFrame) -> DataFrame:
        """Return one row per matching (search, home) pair, with the search's identifying columns first."""
        buckets = (
            f"{_BUCKET_EXPRS[name].format(column)} AS {name}_step"
            for name, column in RANGE_COLUMNS.items()
        )
        predicates = (
            f"min_{name} < {column} AND {column} < max_{name}"
            for name, column in RANGE_COLUMNS.items()
        )
        return (
            skew_join(homes.selectExpr("*", *buckets), self._boxes, _BUCKET_COLUMNS)
            .filter(" AND ".join(predicates))
            .selectExpr(*self._labels, *homes.columns)
        )


def summarize_searches(homes: DataFrame, searches: DataFrame) -> DataFrame:
    """Return each search's hit counts, price statistics and counts of rows that fail exactly one range."""
    homes = materialize(homes.select("line_id", "id", "price", *RANGE_COLUMNS.values()))
    # Rows that fail only one range are the extra matches found when that range is unbounded.
    variants = [searches.selectExpr("*", "'none' AS lifted")]
    for name in RANGE_COLUMNS:
        overrides = {f"min_{name}": -math.inf, f"max_{name}": math.inf, "lifted": name}
        variants.append(
            searches.withColumns(
                {column: F.lit(value) for column, value in overrides.items()}
            )
        )
    variant_hits = SavedSearches(union_all(variants)).hits(homes)
    hits = variant_hits.filter("lifted = 'none'")

    counts = variant_hits.groupBy("search_id").agg(
        F.expr("count_if(lifted = 'none') AS hits"),
        *(
            F.expr(f"count_if(lifted = '{name}') AS without_{name}")
            for name in RANGE_COLUMNS
        ),
    )
    distinct_homes = hits.groupBy("search_id").agg(
        F.count_distinct("id").alias("homes")
    )
    price_stats = exact_quantiles(
        hits,
        ["search_id"],
        "price",
        {"min_price": 0, "median_price": 0.5, "max_price": 1},
        few_values=is_low_cardinality(homes, "price"),
    )
    summary = searches.select("search_id")
    for metrics in (counts, distinct_homes, price_stats):
        summary = summary.join(metrics, "search_id", "left")
    return summary.selectExpr(
        "search_id",
        "nvl(hits, 0) AS hits",
        "nvl(homes, 0) AS homes",
        "min_price",
        "median_price",
        "max_price",
        *(
            f"nvl(without_{name} - hits, 0) AS fail_only_{name}"
            for name in RANGE_COLUMNS
        ),
    )


def find_best_values(
    scored: DataFrame, searches: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each search's `top_n` homes priced furthest below `prediction`, breaking ties by lowest id."""
    underpriced = scored.selectExpr("*", "prediction - price AS saving").filter(
        f"saving > {double(0)}"
    )
    # Spark applies the per-search limit within each task, before the shuffle.
    rank_expr = "row_number() OVER (PARTITION BY search_id ORDER BY saving DESC, id)"
    return (
        SavedSearches(searches)
        .hits(underpriced)
        .selectExpr(
            "search_id",
            f"{rank_expr} AS value_rank",
            "id",
            "price",
            "prediction",
            "saving",
        )
        .filter(f"value_rank <= {top_n}")
    )


def find_best_tradeoffs(homes: DataFrame) -> DataFrame:
    """Return the Pareto-optimal homes on price and the three search criteria, per bedroom count."""
    minimize = ["price", RANGE_COLUMNS["crime"]]
    maximize = [RANGE_COLUMNS["business_rating"], RANGE_COLUMNS["review_rating"]]
    return skyline(
        homes.select("id", "bedrooms", *minimize, *maximize),
        "bedrooms",
        minimize,
        maximize,
    )
