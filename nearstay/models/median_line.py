"""Median regression: a linear model that minimizes MAE and is robust to price outliers.

Newton's method minimizes the smooth approximation `sqrt(residual^2 + smoothing^2)` as the smoothing
parameter decreases. Each iteration runs two aggregations. It also yields a lower bound on the optimal
MAE by linear programming duality, so the fit converges only when the duality gap is within tolerance.
"""

import math

import numpy as np
from pyspark.sql import DataFrame

from nearstay.functions.numbers import double, weighted_sum
from nearstay.models.least_squares import Moments, product_sums, solve, symmetric
from nearstay.schemas import FEATURES
from nearstay.session import create_local_df

# The fit has stalled if the duality gap shrinks by less than 1% over this many iterations.
PATIENCE = 30

_INPUTS = ("1", *FEATURES)
_STEP_SIZES = (1, 0.7, 0.5, 0.3, 0.1, 0.03, 0.01, 1e-3, 1e-4, 1e-5, 1e-6, 0)
_SCHEMA = "term string, weight double, row_count long, mae double"


def fit_median_regression(rows: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Fit an intercept and weights with an `mae` of at most `(1 + tolerance) * optimum + tolerance`.

    Raises `ArithmeticError` if rounding errors prevent the fit from verifying that bound.
    """
    rows = rows.select(*FEATURES, "price").persist()
    try:
        moments = Moments.of(rows, [*_INPUTS, "price"])
        if not moments.count:
            return create_local_df(rows.sparkSession, [], _SCHEMA)
        *scales, price_scale = np.ldexp(1.0, moments.exponents)
        exprs = (
            f"{name} / {double(scale)} AS {name}"
            for name, scale in zip(rows.columns, [*scales[1:], price_scale])
        )
        initial_weights = moments.fit()[0] * np.divide(scales, price_scale)
        weights, mae = _minimize_mae(
            rows.selectExpr(*exprs), initial_weights, tolerance, tolerance / price_scale
        )
    finally:
        rows.unpersist()
    row_count, weights, mae = (
        moments.count,
        weights * np.divide(price_scale, scales),
        float(mae * price_scale),
    )
    terms = [
        (term, float(weight), row_count, mae)
        for term, weight in zip(("intercept", *FEATURES), weights)
    ]
    return create_local_df(rows.sparkSession, terms, _SCHEMA)


def _minimize_mae(
    rows: DataFrame, weights: np.ndarray, tolerance: float, abs_tol: float
) -> tuple[np.ndarray, float]:
    mae = rows.selectExpr(
        f"avg(abs(price - {weighted_sum(_INPUTS, weights)}))"
    ).first()[0]
    smoothing = mae / 4
    lower_bound = 0.0
    gaps = [math.inf] * PATIENCE
    while not mae <= (1 + tolerance) * lower_bound + abs_tol:
        gaps.append(min(gaps[-1], mae - lower_bound))
        if not gaps[-1] < 0.99 * gaps[-1 - PATIENCE]:
            raise ArithmeticError(
                f"The fit stalled at an error of {mae}; the best is at least {lower_bound}."
            )
        state = rows.selectExpr(
            "*",
            f"price - {weighted_sum(_INPUTS, weights)} AS residual",
            f"sqrt(residual * residual + {double(smoothing**2)}) AS loss",
            "residual / loss AS slope",
            f"{double(smoothing**2)} / (loss * loss * loss) AS curvature",
        )
        gradient, hessian = state.selectExpr(
            f"array({', '.join(f'sum(slope * {name})' for name in _INPUTS)})",
            product_sums(_INPUTS, "curvature"),
        ).first()
        direction = solve(symmetric(hessian), np.array(gradient))[0]
        losses, errors, dual_bound = _line_search(state, direction, smoothing)

        best_index = int(np.argmin(losses))
        weights = weights + _STEP_SIZES[best_index] * direction
        mae = errors[best_index]
        lower_bound = max(lower_bound, dual_bound)
        if losses[-1] - losses[best_index] < 0.01 * min(smoothing, mae - lower_bound):
            smoothing /= 4
        smoothing = min(smoothing, mae / 4)
    return weights, mae


def _line_search(
    state: DataFrame, direction: np.ndarray, smoothing: float
) -> tuple[list, list, float]:
    """Return the smoothed loss and MAE for each step size, and a lower bound on the optimal MAE.

    The linearized loss derivatives after a full Newton step (`aim`) are orthogonal to all inputs.
    Scaled to [-1, 1], their mean product with the residuals is a lower bound on the MAE of any weights.
    """
    residual_exprs = [
        f"(residual - {double(step_size)} * shift)" for step_size in _STEP_SIZES
    ]
    return (
        state.selectExpr(
            "*",
            f"{weighted_sum(_INPUTS, direction)} AS shift",
            "slope - curvature * shift AS aim",
        )
        .selectExpr(
            f"array({', '.join(f'avg(sqrt({r} * {r} + {double(smoothing**2)}))' for r in residual_exprs)})",
            f"array({', '.join(f'avg(abs({r}))' for r in residual_exprs)})",
            "avg(residual * aim) / greatest(max(abs(aim)), 1)",
        )
        .first()
    )
