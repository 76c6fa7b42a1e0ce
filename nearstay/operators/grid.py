"""A 3D Cartesian grid that turns proximity searches into equi-joins.

Points are converted to Earth-centered x, y and z coordinates in kilometers. Chord distance increases
with great-circle distance, so a radius search on the surface is a sphere search in 3D. The cubic cells
are the same size everywhere, so the poles and the antimeridian need no special handling, and comparing
a pair takes three multiplications instead of trigonometry.

Query points are called *probes*. The points being searched are called *sites*, and their coordinate
columns are prefixed with `site_`.
"""

import math

from pyspark.sql import DataFrame

from nearstay.functions.geo import (
    EARTH_RADIUS_KM,
    chord_km,
    haversine_km,
    is_valid_point,
)
from nearstay.functions.numbers import double

AXES = ("x", "y", "z")
CELL_COLUMNS = ("cell_x", "cell_y", "cell_z")
POINT_COLUMNS = ("latitude", "longitude")

# Tolerances well above the floating-point error of a length (km) and of a product of two lengths (square km).
MARGIN = double(1e-8)
_PRODUCT_MARGIN = double(1e-6)

# Chord and great-circle distances from a probe to a site.
CHORD_DISTANCE_KM = (
    "sqrt(pow(x - site_x, 2D) + pow(y - site_y, 2D) + pow(z - site_z, 2D))"
)
DISTANCE_KM = haversine_km("latitude", "longitude", "site_latitude", "site_longitude")


def cell_side(km: float) -> float:
    """Return the cell side length for a search radius: slightly above its chord length, and at least a meter."""
    if not km >= 0:
        raise ValueError(f"A radius must be at least 0 km, not {km}.")
    diameter = 2 * EARTH_RADIUS_KM
    return 1.0001 * max(diameter * math.sin(min(km / diameter, math.pi / 2)), 0.001)


def clique_side(km: float) -> float:
    """Return a cell side length small enough that any two points in a cell are at most `km` apart."""
    if not km >= 0.001:
        raise ValueError(f"The distance must be at least a meter, not {km} km.")
    return 0.999 * cell_side(km) / math.sqrt(3)


def is_near(km: str) -> str:
    """Return a SQL predicate that checks whether a probe and a site are at most `km` apart.

    Uses the dot product, falling back to the haversine formula for pairs right at the boundary.
    """
    dot_product = "x * site_x + y * site_y + z * site_z"
    threshold = f"{double(EARTH_RADIUS_KM**2)} * cos(least({km} / {double(EARTH_RADIUS_KM)}, pi()))"
    return f"""({dot_product} >= {threshold} - {_PRODUCT_MARGIN}
        AND ({dot_product} > {threshold} + {_PRODUCT_MARGIN} OR {DISTANCE_KM} <= {km}))"""


def to_cartesian(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, str]:
    """Return SQL expressions for a point's x, y and z coordinates."""
    unit_vector = {
        "x": f"cos(radians({latitude})) * cos(radians({longitude}))",
        "y": f"cos(radians({latitude})) * sin(radians({longitude}))",
        "z": f"sin(radians({latitude}))",
    }
    return {a: f"{double(EARTH_RADIUS_KM)} * {sql}" for a, sql in unit_vector.items()}


def with_cartesian_coords(points: DataFrame, prefix: str = "") -> DataFrame:
    """Filter to valid points and add x, y and z. `prefix` is applied to all five coordinate columns."""
    aliases = {name: f"{name} AS {prefix}{name}" for name in POINT_COLUMNS if prefix}
    # coalesce marks the coordinates as non-nullable, so Spark omits null checks in downstream joins.
    return points.filter(is_valid_point()).selectExpr(
        *(aliases.get(name, name) for name in points.columns),
        *(f"coalesce({sql}, 0D) AS {prefix}{a}" for a, sql in to_cartesian().items()),
    )


def with_grid_cell(df: DataFrame, cell_size: float, prefix: str = "site_") -> DataFrame:
    """Add or replace the grid cell columns based on each row's Cartesian coordinates."""
    return df.selectExpr(
        *(name for name in df.columns if name not in CELL_COLUMNS),
        *(f"floor({prefix}{a} * {double(1 / cell_size)}) AS cell_{a}" for a in AXES),
    )


def sort_by_cell(sites: DataFrame, cell_size: float) -> DataFrame:
    """Assign sites to cells and sort each partition by cell, so a hash join reads a cell's rows contiguously."""
    return with_grid_cell(sites, cell_size).sortWithinPartitions(*CELL_COLUMNS)


def explode_neighbor_cells(probes: DataFrame, cell_size: float, km: str) -> DataFrame:
    """Explode each probe into the cells in the 3x3x3 block around its x, y and z that could contain a match.

    A candidate cell intersects both the search sphere and the Earth's surface. About a dozen qualify.
    """
    pos = {a: f"{a} * {double(1 / cell_size)}" for a in AXES}
    neighbor_cell_exprs = (
        f"explode(array(floor({pos[a]}) - 1L, floor({pos[a]}), floor({pos[a]}) + 1L)) AS cell_{a}"
        for a in AXES
    )
    # Distances are in units of cell size. Every point in a cell is within 0.87 of its center.
    probe_dist_sq = " + ".join(
        f"pow(greatest(abs(cell_{a} + .5D - {pos[a]}) - .5D, 0D), 2D)" for a in AXES
    )
    origin_dist_sq = " + ".join(f"pow(cell_{a} + .5D, 2D)" for a in AXES)
    return probes.selectExpr("*", *neighbor_cell_exprs).filter(
        f"""abs(sqrt({origin_dist_sq}) - {double(EARTH_RADIUS_KM / cell_size)}) < .87D
        AND sqrt({probe_dist_sq}) <= ({chord_km(km)} + {MARGIN}) / {double(cell_size)}"""
    )


def bounding_sphere() -> list[str]:
    """Return aggregate expressions for the center and radius (`spread`) of a sphere enclosing a group's sites."""
    diagonal_sq = " + ".join(f"pow(max(site_{a}) - min(site_{a}), 2D)" for a in AXES)
    center = [
        f"coalesce((min(site_{a}) + max(site_{a})) * .5D, 0D) AS site_{a}" for a in AXES
    ]
    return [*center, f"coalesce(sqrt({diagonal_sq}) * .5D, 0D) + {MARGIN} AS spread"]
