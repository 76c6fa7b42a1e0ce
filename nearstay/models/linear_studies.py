"""Linear model experiments. Each scans its input once, regardless of how many models it fits."""

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.functions.geo import is_valid_point
from nearstay.models.least_squares import (
    FEATURES_AND_PRICE,
    Moments,
    compute_scaled_sums,
)
from nearstay.schemas import FEATURES
from nearstay.session import create_local_df
from nearstay.sources.workspace import materialize

_HOME_FEATURES = (
    "bathrooms",
    "bedrooms",
    "beds",
    "review_scores_rating",
    "review_scores_location",
)
FEATURE_SETS = {
    "home_only": _HOME_FEATURES,
    "with_businesses": (
        *_HOME_FEATURES,
        "num_businesses_in_neighborhood",
        "avg_business_rating",
    ),
    "with_crimes": (*_HOME_FEATURES, "num_crimes_in_neighborhood"),
    "all_features": FEATURES,
}

AREAS_PER_DEGREE = 8


def run_ablation(df: DataFrame) -> DataFrame:
    """Compute each feature set's training MSE and its relative gain over the `home_only` baseline."""
    moments = Moments.of(df)
    row_count, errors = moments.count, {}
    for name, features in FEATURE_SETS.items():
        subset = moments.only(
            [FEATURES_AND_PRICE.index(column) for column in (*features, "price")]
        )
        errors[name] = subset.squared_error(subset.fit()[0])
    baseline_error = errors["home_only"]
    results = [
        (
            name,
            row_count,
            error / row_count,
            1 - error / baseline_error if baseline_error else None,
        )
        for name, error in errors.items()
        if row_count
    ]
    return create_local_df(
        df.sparkSession,
        results,
        "feature_set string, row_count long, mse double, gain double",
    )


def cross_validate_by_area(df: DataFrame) -> DataFrame:
    """Run leave-one-area-out cross-validation and return the MSE and bias of each area.

    Training moments are summed from the other latitude bands and the other areas in the same band.
    Subtracting the held-out area from a grand total would leak its values through rounding error.
    """
    area_cols = [
        F.expr(
            f"if({is_valid_point()}, int(floor({AREAS_PER_DEGREE} * {coord_col})), null) AS {name}"
        )
        for name, coord_col in (("area_row", "latitude"), ("area_col", "longitude"))
    ]
    # With a leading column of ones, the first row of the Gram matrix holds the count and column sums.
    columns = ["1", *FEATURES_AND_PRICE]
    size = len(columns)
    areas_df = materialize(
        compute_scaled_sums(
            df.select("*", *area_cols), columns, by=["area_row", "area_col"]
        )
    )
    band_sums = f"array({', '.join(f'sum(sums[{i}])' for i in range(size * (size + 1) // 2))}) AS sums"
    bands = areas_df.groupBy("area_row", "exponents").agg(
        F.sum("row_count").alias("row_count"), F.expr(band_sums)
    )
    # Memory use is bounded: there are at most 1,441 latitude bands, with 2,881 areas each.
    bands = bands.select("area_row", "row_count", "sums", "exponents").collect()

    def cross_validate_band(band_pdf: pd.DataFrame) -> pd.DataFrame:
        row = band_pdf["area_row"][0]
        empty_moments = Moments.merged([], size)
        held_out = {
            col: Moments.merged(groups.itertuples(), size)
            for col, groups in band_pdf.groupby("area_col")
        }
        other_bands = Moments.merged(
            (group for group in bands if group.area_row != row), size
        )
        prefixes = accumulate(held_out.values(), initial=other_bands)
        suffixes = list(accumulate(reversed(held_out.values()), initial=empty_moments))[
            -2::-1
        ]
        errors = [
            (row, col, *_held_out_errors(held_out[col], a + b))
            for col, a, b in zip(held_out, prefixes, suffixes)
        ]
        return pd.DataFrame(
            errors, columns=["area_row", "area_col", "row_count", "mse", "bias"]
        )

    return (
        areas_df.where("area_row IS NOT NULL")
        .groupBy("area_row")
        .applyInPandas(
            cross_validate_band,
            "area_row int, area_col int, row_count long, mse double, bias double",
        )
    )


def _held_out_errors(
    test: Moments, train: Moments
) -> tuple[int, float | None, float | None]:
    data_indices = range(1, len(test.sums))
    weights, is_unique = train.only(data_indices).fit()
    if not is_unique:
        return test.count, None, None
    means = np.ldexp(test.sums[0] / test.count, test.exponents)
    return (
        test.count,
        test.only(data_indices).squared_error(weights) / test.count,
        means[-1] - means[1:-1] @ weights,
    )
