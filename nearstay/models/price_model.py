"""Trained price models. Each is a Spark ML pipeline that includes its own scaling stage."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from nearstay.functions.numbers import double, is_finite, weighted_sum
from nearstay.models.least_squares import Moments
from nearstay.models.scaling import (
    DIVISORS,
    SCALED_COLUMNS,
    build_assembler,
    build_scaler,
)
from nearstay.schemas import FEATURES

# Trees in a forest differ only through per-node feature subsampling. Bootstrapping is disabled because
# a bootstrap sample may be empty, and a tree trained on an empty sample predicts a price of 0.
_FOREST_SETTINGS = {
    "maxDepth": 4,
    "numTrees": 30,
    "featureSubsetStrategy": "onethird",
    "bootstrap": False,
}

# Estimator class and default hyperparameters for each kind of tree model.
TREE_MODELS = {
    "tree": (DecisionTreeRegressor, {"maxDepth": 5}),
    "forest": (RandomForestRegressor, _FOREST_SETTINGS),
    "boosted": (
        GBTRegressor,
        {"maxDepth": 5, "maxIter": 10, "lossType": "squared", "stepSize": 0.1},
    ),
}
_SHARED_SETTINGS = {
    "labelCol": "price",
    "impurity": "variance",
    "maxBins": 32,
    "seed": 11,
}

# Ordered by increasing complexity. `mean` is a baseline that predicts the mean price.
KINDS = ("mean", "linear", *TREE_MODELS)

HAS_ALL_FEATURES = (
    f"({' AND '.join(is_finite(f'double({name})') for name in FEATURES)})"
)


class NoTrainingRows(ValueError):
    """Raised when the training set is empty."""


@dataclass(frozen=True)
class PriceModel:
    """A fitted model that predicts the nightly price from the eight unscaled features."""

    pipeline: PipelineModel
    model_id = None

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        kind: str = "tree",
        divisors: Mapping[str, float] = DIVISORS,
        extra_inputs: Sequence[str] = (),
        **params,
    ) -> "PriceModel":
        """Fit one of the `KINDS`. Extra inputs and estimator params apply only to tree models.

        The linear model is the exact least-squares fit, with no intercept or regularization.
        """
        if kind not in KINDS:
            raise ValueError(
                f"Unknown kind of model {kind!r}; choose from {', '.join(KINDS)}."
            )
        scaler = build_scaler(divisors)
        if kind in TREE_MODELS:
            estimator_cls, defaults = TREE_MODELS[kind]
            stages = [
                scaler,
                build_assembler(extra_inputs),
                estimator_cls(**_SHARED_SETTINGS | defaults | params),
            ]
            return cls(
                Pipeline(stages=stages).fit(
                    partition_deterministically(rows, rows.count(), extra_inputs)
                )
            )
        if kind == "linear":
            moments = Moments.of(scaler.transform(rows), [*SCALED_COLUMNS, "price"])
            row_count = moments.count
            formula = weighted_sum(SCALED_COLUMNS, moments.fit()[0])
        else:
            row_count, mean_price = rows.selectExpr(
                "count(*)", "nvl(avg(price), 0)"
            ).first()
            formula = double(mean_price)
        if not row_count:
            raise NoTrainingRows
        predictor = SQLTransformer(
            statement=f"SELECT *, {formula} AS prediction FROM __THIS__"
        )
        return cls(PipelineModel([scaler, predictor]))

    @classmethod
    def load(cls, path: str) -> "PriceModel":
        """Load a model written by `save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model, including its scaling stage, to a new directory."""
        self.pipeline.save(path)

    def predict(self, homes: DataFrame) -> DataFrame:
        """Add `prediction`, which is null for a home with a missing or infinite feature."""
        return self.pipeline.transform(homes).selectExpr(
            *homes.columns, f"if({HAS_ALL_FEATURES}, prediction, null) AS prediction"
        )


def partition_deterministically(
    rows: DataFrame, row_count: int, extra_inputs: Sequence[str] = ()
) -> DataFrame:
    """Repartition and sort the training rows by `line_id`, falling back to `id`.

    Spark ML samples per partition. The partition count depends only on `row_count`, so the same rows
    produce the same model regardless of input file splits or cluster size.
    """
    if not row_count:
        raise NoTrainingRows
    num_partitions = max(
        min(math.ceil(row_count / 25_000), 64), math.ceil(row_count / 1_000_000)
    )
    partition_key = "line_id" if "line_id" in rows.columns else "id"
    columns = [partition_key, *FEATURES, *extra_inputs, "price"]
    return (
        rows.selectExpr(*columns)
        .repartition(num_partitions, partition_key)
        .sortWithinPartitions(*columns)
    )
