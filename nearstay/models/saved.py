"""Externally trained linear models, loaded from a table of weights."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstay import schemas
from nearstay.functions.numbers import is_finite, weighted_sum
from nearstay.models.price_model import HAS_ALL_FEATURES, PriceModel
from nearstay.schemas import FEATURES

IS_VALID_MODEL = f"""(
    num_features = {len(FEATURES)} AND size(weights) = {len(FEATURES)}
    AND forall(weights, weight -> {is_finite("weight")}) AND {is_finite("intercept")}
) IS TRUE"""


@dataclass(frozen=True)
class LinearWeights:
    """An intercept and one weight per unscaled feature. Predictions are null if `weights` is None."""

    weights: Sequence[float] | None = None
    intercept: float = 0.0
    model_id: int | None = None

    def predict(self, homes: DataFrame) -> DataFrame:
        """Add `prediction`, which is null for a home with a missing or infinite feature."""
        formula = (
            "double(null)"
            if self.weights is None
            else weighted_sum(FEATURES, self.weights, self.intercept)
        )
        return homes.selectExpr(
            "*", f"if({HAS_ALL_FEATURES}, {formula}, null) AS prediction"
        )


Model = PriceModel | LinearWeights


def get_latest_valid_model(models_df: DataFrame) -> LinearWeights:
    """The model with the greatest id among those of the right width and with finite numbers."""
    latest = models_df.filter(IS_VALID_MODEL).orderBy(F.desc("model_id")).first()
    return (
        LinearWeights(latest.weights, latest.intercept, latest.model_id)
        if latest
        else LinearWeights()
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a trained model from its directory, or the latest valid one from a `.parquet` weights table."""
    if path.rstrip("/").endswith(".parquet"):
        return get_latest_valid_model(
            spark.read.schema(schemas.SAVED_MODELS).parquet(path)
        )
    return PriceModel.load(path)
