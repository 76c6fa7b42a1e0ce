"""Price prediction intervals with a target coverage probability."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from nearstay.functions.numbers import double, weighted_sum
from nearstay.models.least_squares import Moments
from nearstay.models.price_model import NoTrainingRows
from nearstay.schemas import FEATURES

# asinh is a log-like transform that also handles zero and negative values. Spark's built-in
# version squares its argument, so it overflows to infinity for very large inputs.
_ASINH = "signum({0}) * (ln(abs({0} / 2D) + hypot({0} / 2D, .5D)) + ln(2D))"
_INPUTS = ("1", *FEATURES, *map(_ASINH.format, FEATURES))
_LOG_PRICE = _ASINH.format("price")


@dataclass(frozen=True)
class PriceRanges:
    """A log-price regression model with residual quantiles for prediction intervals.

    Price errors are multiplicative rather than additive, so intervals widen as the price increases.
    The model has so few weights that training residuals are a good estimate of out-of-sample error.
    """

    log_prediction: str
    low_error: float
    high_error: float

    @classmethod
    def fit(cls, rows: DataFrame, coverage: float = 0.9) -> "PriceRanges":
        """Fit the model and its residual quantiles in three passes over the data."""
        min_log_price, max_log_price = rows.selectExpr(
            f"min({_LOG_PRICE})", f"max({_LOG_PRICE})"
        ).first()
        if min_log_price is None:
            raise NoTrainingRows
        linear_expr = weighted_sum(
            _INPUTS, Moments.of(rows, [*_INPUTS, _LOG_PRICE]).fit()[0]
        )
        log_prediction = f"least(greatest({linear_expr}, {double(min_log_price)}), {double(max_log_price)})"
        quantiles = f"array({double((1 - coverage) / 2)}, {double((1 + coverage) / 2)})"
        low, high = rows.selectExpr(
            f"percentile_approx({_LOG_PRICE} - {log_prediction}, {quantiles})"
        ).first()[0]
        return cls(log_prediction, min(low, 0), max(high, 0))

    def predict(self, homes: DataFrame) -> DataFrame:
        """Add `prediction`, `low_price` and `high_price`."""
        return homes.selectExpr(
            "*", f"{self.log_prediction} AS log_prediction"
        ).selectExpr(
            *homes.columns,
            "sinh(log_prediction) AS prediction",
            f"sinh(log_prediction + {double(self.low_error)}) AS low_price",
            f"sinh(log_prediction + {double(self.high_error)}) AS high_price",
        )
