"""Reports on feature distributions, correlations and drift."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.functions.numbers import double, is_finite
from nearstay.models.least_squares import product_sums, symmetric
from nearstay.operators.joins import measured, skew_join
from nearstay.operators.ordering import with_running_totals
from nearstay.schemas import FEATURES
from nearstay.session import run_concurrently, create_local_df
from nearstay.sources.workspace import materialize

PROFILED_COLUMNS = (*FEATURES, "price")


def unpivot_features(
    df: DataFrame, features: Sequence[str], *passthrough_exprs: str
) -> DataFrame:
    """Unpivot the features into `feature` and `value` columns, preceded by `passthrough_exprs`."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in features)
    return df.selectExpr(
        *passthrough_exprs, f"stack({len(features)}, {stack_args}) AS (feature, value)"
    )


def value_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's distinct finite values, with their counts in `copies`."""
    values_df = unpivot_features(df, features).filter(is_finite("value"))
    return values_df.groupBy("feature", "value").agg(F.count("*").alias("copies"))


def _fill_missing_features(
    stats_df: DataFrame, features: Sequence[str], count_cols: list[str]
) -> DataFrame:
    """Add a row with zero counts for each feature missing from `stats_df`."""
    feature_names_df = create_local_df(
        stats_df.sparkSession, [(name,) for name in features], "feature string"
    )
    return feature_names_df.join(stats_df, "feature", "left").fillna(0, count_cols)


def profile(df: DataFrame, features: Sequence[str] = PROFILED_COLUMNS) -> DataFrame:
    """Compute the range, mean and exact distinct count of each feature."""
    stats_df = (
        value_counts(df, features)
        .groupBy("feature")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("sum(value * copies) / sum(copies) AS mean_value"),
            F.expr("count(*) AS distinct_values"),
        )
    )
    return _fill_missing_features(stats_df, features, ["row_count", "distinct_values"])


def approximate_quantiles(
    df: DataFrame,
    features: Sequence[str] = PROFILED_COLUMNS,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate quantiles in a single pass using sketches, with relative rank error at most `1 / accuracy`."""
    probabilities = ", ".join(double(percentile / 100) for percentile in percentiles)
    percentile_keys = ", ".join(map(str, percentiles))
    map_entries = ", ".join(
        f"'{name}', map_from_arrays(array({percentile_keys}), percentile_approx(double({name}), array({probabilities}), {accuracy}))"
        for name in features
    )
    return (
        df.selectExpr(f"map({map_entries}) AS sketches")
        .selectExpr("explode(sketches) AS (feature, quantiles)")
        .selectExpr("feature", "explode(quantiles) AS (percentile, approx_value)")
    )


def compute_correlations(
    df: DataFrame, key: str = "line_id", features: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute Pearson and Spearman correlations for each feature pair, or null if either feature is constant."""
    features = sorted(features)
    df = materialize(df.select(key, *features))
    counts_df = with_running_totals(
        value_counts(df, features), ["feature"], ["value"], ["copies"]
    )

    def sum_value_products() -> list[float]:
        # Clamp the mean to [min, max] so that a constant column is centered to exactly 0.
        mean_expr = (
            "least(greatest(sum(value * copies) / sum(copies), min(value)), max(value))"
        )
        means = dict(counts_df.groupBy("feature").agg(F.expr(mean_expr)).collect())
        centered_exprs = [
            f"({name} - {double(means.get(name, 0))})" for name in features
        ]
        return df.selectExpr(product_sums(centered_exprs)).first()[0]

    def sum_rank_products() -> list[float]:
        ranks_df = counts_df.selectExpr(
            "feature",
            "value",
            "copies_before + (copies - copies_total) / 2 AS centered",
        )
        ranked_df = (
            skew_join(
                unpivot_features(df, features, key),
                measured(ranks_df),
                ["feature", "value"],
            )
            .groupBy(key)
            .agg(
                *(
                    F.expr(f"max(if(feature = '{name}', centered, null)) AS {name}")
                    for name in features
                )
            )
        )
        return ranked_df.selectExpr(product_sums(features)).first()[0]

    def compute_coefficient(gram_matrix, i: int, j: int) -> float | None:
        denominator = gram_matrix[i, i] ** 0.5 * gram_matrix[j, j] ** 0.5
        return float(gram_matrix[i, j] / denominator) if denominator > 0 else None

    pearson_gram, spearman_gram = map(
        symmetric,
        run_concurrently(df.sparkSession, [sum_value_products, sum_rank_products]),
    )
    correlations = [
        (
            features[i],
            features[j],
            compute_coefficient(pearson_gram, i, j),
            compute_coefficient(spearman_gram, i, j),
        )
        for i, j in combinations(range(len(features)), 2)
    ]
    return create_local_df(
        df.sparkSession,
        correlations,
        "feature_a string, feature_b string, pearson double, spearman double",
    )


def compute_drift(
    training_df: DataFrame, requests_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Measure per-feature drift between the training data and the price requests.

    `max_cdf_gap` is the exact two-sample Kolmogorov-Smirnov statistic.
    """
    combined_df = unpivot_features(
        training_df, features, "1L AS trained", "0L AS asked"
    ).union(unpivot_features(requests_df, features, "0L", "1L"))
    counts_df = (
        combined_df.filter(is_finite("value"))
        .groupBy("feature", "value")
        .agg(F.sum("trained").alias("trained"), F.sum("asked").alias("asked"))
    )
    out_of_range_expr = (
        "trained_total > 0 AND trained = 0 AND trained_before IN (0, trained_total)"
    )
    cdf_gap_expr = "try_divide(trained_before + trained, trained_total) - try_divide(asked_before + asked, asked_total)"
    stats_df = (
        with_running_totals(counts_df, ["feature"], ["value"], ["trained", "asked"])
        .groupBy("feature")
        .agg(
            F.expr("sum(trained) AS training_rows"),
            F.expr("sum(asked) AS request_rows"),
            F.expr("try_divide(sum(value * trained), sum(trained)) AS training_mean"),
            F.expr("try_divide(sum(value * asked), sum(asked)) AS request_mean"),
            F.expr(f"sum(if({out_of_range_expr}, asked, 0)) AS outside_range"),
            F.expr(f"max(abs({cdf_gap_expr})) AS max_cdf_gap"),
        )
    )
    return _fill_missing_features(
        stats_df, features, ["training_rows", "request_rows", "outside_range"]
    )
