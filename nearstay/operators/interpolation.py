"""Impute missing values so that each is the mean of its neighbors, both observed and imputed.

This defines a linear system with one unknown per point that has missing values:

    neighbors * estimate - sum(copies * estimate of each nearby unknown) = known_sum

Both terms on the left include the point's own rows, which cancel out. The unknowns split into connected
components, each solvable if any of its points has an observed neighbor. Small components are solved
directly in a single task. Large ones are partitioned into bounded-size blocks and solved together
using the conjugate gradient method with a block Jacobi preconditioner.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay import schemas
from nearstay.functions.geo import EARTH_RADIUS_KM, is_valid_point
from nearstay.functions.numbers import double
from nearstay.operators import grid
from nearstay.operators.components import connected_components
from nearstay.operators.joins import measured, skew_join
from nearstay.operators.ordering import with_running_totals
from nearstay.operators.site_index import SiteIndex
from nearstay.session import repartition_by_key
from nearstay.sources.workspace import (
    IterationCheckpoint,
    prepare_for_aggregation,
    materialize,
)

BLOCK_UNKNOWNS = 1500

# The solver has converged when no correction exceeds this fraction of the largest absolute estimate.
TOLERANCE = 1e-11

# The solver has stalled if the residual reaches no new minimum for this many iterations, plus two per block.
PATIENCE = 50


def impute_from_neighbors(
    rows: DataFrame, key: str, value_column: str, km: float
) -> DataFrame:
    """Add `estimate`: the imputed value for rows that lack one but are connected to an observed row, else null."""
    rows = materialize(rows)
    unknowns = connected_components(
        _build_linear_system(rows, key, value_column, km), key, km
    )
    solvable = measured(
        unknowns.groupBy("component")
        .agg(
            F.expr(f"count(*) > {BLOCK_UNKNOWNS} AS is_large"),
            F.expr("count(known_sum) AS anchors"),
        )
        .filter("anchors > 0")
    )
    system = skew_join(unknowns, solvable, ["component"]).selectExpr(
        *grid.POINT_COLUMNS,
        "component",
        "is_large",
        "copies",
        "neighbors",
        "nvl(known_sum, 0) AS residual",
    )
    small_components = system.filter("NOT is_large").withColumnRenamed(
        "component", "block"
    )
    estimates = _solve_blocks(small_components, km).selectExpr(
        *grid.POINT_COLUMNS, "correction AS estimate"
    )
    if not solvable.rows.filter("is_large").isEmpty():
        estimates = estimates.union(
            _solve_conjugate_gradient(
                _partition_into_blocks(system.filter("is_large"), km), km
            )
        )
    # Clamp estimates to the observed range, since floating-point error could push a mean outside it.
    min_value, max_value = (
        prepare_for_aggregation(rows)
        .select(F.min(value_column), F.max(value_column))
        .first()
    )
    estimates = estimates.withColumn(
        "estimate", F.least(F.greatest("estimate", F.lit(min_value)), F.lit(max_value))
    )
    return skew_join(rows, measured(estimates), grid.POINT_COLUMNS, "left").selectExpr(
        *rows.columns, f"if({value_column} IS NULL, estimate, null) AS estimate"
    )


def _build_linear_system(
    rows: DataFrame, key: str, value_column: str, km: float
) -> DataFrame:
    """For each point with missing values, count the nearby rows and sum their observed values."""
    points = (
        rows.filter(f"{value_column} IS NULL AND {is_valid_point()}")
        .groupBy(*grid.POINT_COLUMNS)
        .agg(F.min(key).alias(key), F.count("*").alias("copies"))
    )
    values = rows.selectExpr(
        *grid.POINT_COLUMNS, "1L AS neighbors", f"{value_column} AS known_sum"
    )
    return SiteIndex.of_points(
        values, {"neighbors": "sum", "known_sum": "sum"}, km
    ).totals(repartition_by_key(points, key))


def _partition_into_blocks(system: DataFrame, km: float) -> DataFrame:
    """Partition the unknowns into equal-size blocks, roughly preserving spatial locality."""
    gridded = grid.with_grid_cell(
        grid.with_cartesian_coords(system), 16 * grid.cell_side(km), prefix=""
    )
    sort_columns = ["component", *grid.CELL_COLUMNS, *grid.POINT_COLUMNS]
    numbered = with_running_totals(
        gridded.selectExpr("*", "1L AS unknowns"), [], sort_columns, ["unknowns"]
    )
    return numbered.selectExpr(
        *grid.POINT_COLUMNS,
        "copies",
        "neighbors",
        "residual",
        f"unknowns_before DIV {BLOCK_UNKNOWNS} AS block",
    )


def _solve_blocks(system: DataFrame, km: float) -> DataFrame:
    """Add `correction`: the update that zeroes each block's residual with all other blocks held fixed."""

    def solve(block: pa.Table) -> pa.Table:
        adjacency = _adjacency_matrix(
            *(block[name].to_numpy() for name in grid.POINT_COLUMNS), km
        )
        matrix = (
            np.diag(block["neighbors"].to_numpy())
            - adjacency * block["copies"].to_numpy()
        )
        return block.append_column(
            "correction", [np.linalg.solve(matrix, block["residual"].to_numpy())]
        )

    output_schema = schemas.schema(*system.schema, correction=schemas.DOUBLE)
    return (
        repartition_by_key(system, "block")
        .groupBy("block")
        .applyInArrow(solve, output_schema)
    )


def _adjacency_matrix(
    latitudes: np.ndarray, longitudes: np.ndarray, km: float
) -> np.ndarray:
    """Return a boolean matrix of point pairs within `km`. As in `grid.is_near`, only boundary cases use haversine."""
    lat = np.radians(latitudes)
    lon = np.radians(longitudes)
    unit_vectors = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    cosine_margin = unit_vectors @ unit_vectors.T - math.cos(
        min(km / EARTH_RADIUS_KM, math.pi)
    )
    adjacency, (i, j) = cosine_margin > 0, np.nonzero(np.abs(cosine_margin) < 1e-13)
    hav_lat, hav_lon = (
        np.sin(np.radians(degrees[i] - degrees[j]) / 2) ** 2
        for degrees in (latitudes, longitudes)
    )
    half_chord = np.sqrt(hav_lat + np.cos(lat[i]) * np.cos(lat[j]) * hav_lon)
    adjacency[i, j] = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(half_chord, 1)) <= km
    return adjacency


def _solve_conjugate_gradient(system: DataFrame, km: float) -> DataFrame:
    """Solve all blocks together. The system is symmetric when points are weighted by `copies`.

    The spatial index is built once. Raises `ArithmeticError` if rounding errors prevent convergence.
    """
    checkpoint = IterationCheckpoint()
    state = checkpoint.advance(
        system.selectExpr("*", "0D AS estimate", "0D AS direction")
    )
    index = SiteIndex(_weighted_directions(state), {"pull": "sum"}, km)
    max_stalled_steps = PATIENCE + 2 * state.select(F.max("block")).first()[0]
    norm_history = []
    while True:
        state = checkpoint.advance(_solve_blocks(state, km))
        residual_norm_sq, max_correction, max_estimate = state.selectExpr(
            "sum(copies * residual * correction)",
            "max(abs(correction))",
            "max(abs(estimate))",
        ).first()
        if not max_correction > TOLERANCE * max_estimate:
            return state.selectExpr(
                *grid.POINT_COLUMNS, "estimate + correction AS estimate"
            )
        beta = residual_norm_sq / norm_history[-1] if norm_history else 0.0
        norm_history.append(residual_norm_sq)
        if (
            not 0 < residual_norm_sq < math.inf
            or len(norm_history) - 1 - np.argmin(norm_history) > max_stalled_steps
        ):
            raise ArithmeticError(
                f"The estimates stalled while still moving by up to {max_correction}."
            )
        state = state.withColumn(
            "direction", F.expr(f"correction + {double(beta)} * direction")
        )
        state = checkpoint.advance(
            _apply_system_matrix(state.drop("correction"), index)
        )
        step_size = double(
            residual_norm_sq
            / state.selectExpr("sum(copies * direction * effect)").first()[0]
        )
        state = state.withColumns(
            {
                "estimate": F.expr(f"estimate + {step_size} * direction"),
                "residual": F.expr(f"residual - {step_size} * effect"),
            }
        ).drop("effect")


def _weighted_directions(state: DataFrame) -> DataFrame:
    return state.selectExpr(*grid.POINT_COLUMNS, "copies * direction AS pull")


def _apply_system_matrix(state: DataFrame, index: SiteIndex) -> DataFrame:
    """Add `effect`: the product of the system matrix and the `direction` vector."""
    totals = index.refilled(_weighted_directions(state)).totals(
        state.select(*grid.POINT_COLUMNS)
    )
    return state.join(totals, list(grid.POINT_COLUMNS)).selectExpr(
        *state.columns, "neighbors * direction - pull AS effect"
    )
