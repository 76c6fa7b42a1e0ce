"""Least-squares regression from an aggregated Gram matrix.

One aggregation reduces any number of rows to a 9 by 9 matrix. Gram matrices are additive, so the
same sums support a single fit, fits on feature or row subsets, and incremental fits on a stream.
Unlike `LinearRegression`, this also stays exact when features are constant or collinear.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.functions.numbers import double
from nearstay.schemas import FEATURES

FEATURES_AND_PRICE = (*FEATURES, "price")

# Singular values below this fraction of the largest one are treated as rounding noise.
_RANK_TOLERANCE = 1e-12


def product_sums(columns: Sequence[str], weight_col: str | None = None) -> str:
    """Build a SQL aggregate that sums the products of each column pair, as an array for `symmetric`."""
    factor = f"{weight_col} * " if weight_col else ""
    sum_exprs = (
        f"nvl(sum({factor}double({a}) * double({b})), 0)"
        for i, a in enumerate(columns)
        for b in columns[i:]
    )
    return f"array({', '.join(sum_exprs)})"


def symmetric(sums: Sequence[float]) -> np.ndarray:
    """Expand the packed upper triangle from `product_sums` into a symmetric matrix."""
    size = math.isqrt(2 * len(sums))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = sums
    return matrix + np.triu(matrix, 1).T


def compute_scaled_sums(
    df: DataFrame, columns: Sequence[str] = FEATURES_AND_PRICE, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to the `by` columns, `row_count`, `sums` and `exponents`, as input for `Moments.merged`.

    Values that would overflow when squared are first divided by a power of two, which is exact. Rows are
    also grouped by their scaling exponents, so rows that need no scaling are aggregated together.
    """
    scale_exprs = (
        f"""CASE WHEN abs({value_expr}) < {double(2.0**200)} THEN 1D WHEN abs({value_expr}) < {double(2.0**600)}
        THEN {double(2.0**-400)} ELSE {double(2.0**-800)} END AS unit_{i}"""
        for i, value_expr in enumerate(f"double({column})" for column in columns)
    )
    scale_cols = [f"unit_{i}" for i in range(len(columns))]
    scaled_values = {
        f"scaled_{i}": f"double({column}) * unit_{i}"
        for i, column in enumerate(columns)
    }
    exponents_expr = (
        f"transform(array({', '.join(scale_cols)}), unit -> -int(round(log2(unit))))"
    )
    return (
        df.selectExpr("*", *scale_exprs)
        .selectExpr(
            *by,
            *scale_cols,
            *(f"{sql} AS {name}" for name, sql in scaled_values.items()),
        )
        .groupBy(*by, *scale_cols)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"{product_sums(list(scaled_values))} AS sums"),
        )
        .selectExpr(*by, "row_count", "sums", f"{exponents_expr} AS exponents")
    )


def solve(matrix: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, bool]:
    """Solve a positive semidefinite system, returning a solution and whether it is unique."""
    scale = np.sqrt(np.diag(matrix))
    scale[scale == 0] = 1
    scaled_solution, _, rank, _ = np.linalg.lstsq(
        matrix / np.outer(scale, scale), target / scale, _RANK_TOLERANCE
    )
    return scaled_solution / scale, bool(rank == len(target))


@dataclass(frozen=True)
class Moments:
    """A row count and Gram matrix, with each input column divided by 2 to the power of its exponent."""

    count: int
    sums: np.ndarray
    exponents: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str] = FEATURES_AND_PRICE
    ) -> "Moments":
        """Compute the moments of a DataFrame. The last of `columns` is the label."""
        return cls.merged(compute_scaled_sums(df, columns).collect(), len(columns))

    @classmethod
    def merged(
        cls, groups: Iterable[Sequence], num_columns: int = len(FEATURES_AND_PRICE)
    ) -> "Moments":
        """Merge partial aggregates from `compute_scaled_sums` over `num_columns` columns."""
        parts = (
            cls(int(count), symmetric(sums), np.array(exponents))
            for *_, count, sums, exponents in groups
        )
        return sum(
            parts,
            cls(0, np.zeros((num_columns, num_columns)), np.zeros(num_columns, int)),
        )

    def __add__(self, other: "Moments") -> "Moments":
        exponents = np.maximum(self.exponents, other.exponents)
        shifts = [part.exponents - exponents for part in (self, other)]
        sums = (
            np.ldexp(part.sums, shift[:, None] + shift)
            for part, shift in zip((self, other), shifts)
        )
        return Moments(self.count + other.count, sum(sums), exponents)

    def only(self, indices: Sequence[int]) -> "Moments":
        """Return the moments of the columns at the given indices."""
        return Moments(
            self.count,
            self.sums[np.ix_(indices, indices)],
            self.exponents[list(indices)],
        )

    def fit(self) -> tuple[np.ndarray, bool]:
        """Regress the last column on the others, returning the weights and whether they are unique."""
        weights, is_unique = solve(self.sums[:-1, :-1], self.sums[:-1, -1])
        return np.ldexp(weights, self.exponents[-1] - self.exponents[:-1]), is_unique

    def squared_error(self, weights: np.ndarray) -> float:
        """Return the residual sum of squares for the given weights, or infinity on overflow."""
        with np.errstate(over="ignore", invalid="ignore"):
            residual_coefs = np.ldexp(
                np.append(-weights, 1), self.exponents - self.exponents[-1]
            )
            error = residual_coefs @ self.sums @ residual_coefs
            if not np.isfinite(error):
                return math.inf
            return (
                float(np.ldexp(error, 2 * self.exponents[-1]))
                if error > 1e-14 * self.sums[-1, -1]
                else 0.0
            )
