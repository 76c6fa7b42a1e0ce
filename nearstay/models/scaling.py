"""Feature scaling, saved as a stage of every model so that training and inference scale identically."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from nearstay.functions.numbers import double, finite
from nearstay.schemas import FEATURES

# Each feature is divided by a fixed maximum. Values are not centered or clipped.
DIVISORS = {
    "bathrooms": 12.5,
    "bedrooms": 13.0,
    "beds": 16.0,
    "review_scores_rating": 100.0,
    "review_scores_location": 10.0,
    "num_businesses_in_neighborhood": 3045.0,
    "num_crimes_in_neighborhood": 28133.0,
    "avg_business_rating": 4.5,
}
SCALED_COLUMNS = tuple(f"scaled_{name}" for name in FEATURES)


def build_scaler(divisors: Mapping[str, float] = DIVISORS) -> SQLTransformer:
    """Build a stage that adds the `SCALED_COLUMNS`. NaN and infinite values become null."""
    scaled_exprs = (
        f"{finite(f'double({name})')} / {double(divisors[name])} AS {column}"
        for name, column in zip(FEATURES, SCALED_COLUMNS)
    )
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(scaled_exprs)} FROM __THIS__"
    )


def build_assembler(extra_inputs: Sequence[str] = ()) -> VectorAssembler:
    """Build a stage that assembles the scaled features, then any extra inputs, into the `features` vector."""
    return VectorAssembler(
        inputCols=[*SCALED_COLUMNS, *extra_inputs],
        outputCol="features",
        handleInvalid="keep",
    )


def assemble_features(
    df: DataFrame, divisors: Mapping[str, float] = DIVISORS
) -> DataFrame:
    """Add the scaled features, as columns and as the model's input vector."""
    return build_assembler().transform(build_scaler(divisors).transform(df))


def scale_features(df: DataFrame, scaler: SQLTransformer, *keep_cols: str) -> DataFrame:
    """Return `keep_cols` and the eight scaled features, aliased to their original names."""
    alias_exprs = (
        f"{column} AS {name}" for name, column in zip(FEATURES, SCALED_COLUMNS)
    )
    return scaler.transform(df).selectExpr(*keep_cols, *alias_exprs)


def compute_max_abs_divisors(df: DataFrame) -> dict[str, float]:
    """Return each feature's maximum absolute value, or 1 if that is 0 or the input is empty."""
    maxima = df.selectExpr(*(f"max(abs(double({name})))" for name in FEATURES)).first()
    return {name: maximum or 1.0 for name, maximum in zip(FEATURES, maxima)}
