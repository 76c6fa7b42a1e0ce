"""Radius searches that return individual matches. See `site_index` to aggregate without enumerating them."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.functions.geo import (
    EARTH_RADIUS_KM,
    NEIGHBORHOOD_KM,
    haversine_km,
    is_valid_point,
)
from nearstay.functions.numbers import double
from nearstay.operators import grid
from nearstay.operators.joins import measured, skew_join
from nearstay.session import force_repartition


def within_radius(
    points: DataFrame, latitude: float, longitude: float, km: float = NEIGHBORHOOD_KM
) -> DataFrame:
    """Return the rows at most `km` from the given location, with `distance_km` added.

    A bounding-box filter in degrees is applied first, since a Parquet scan can use it to skip row groups.
    """
    if not (abs(latitude) <= 90 and abs(longitude) <= 180):
        raise ValueError(f"({latitude}, {longitude}) is not a place on Earth.")
    angle = km / EARTH_RADIUS_KM + 1e-9
    lat_delta = math.degrees(angle)
    bbox = F.col("latitude").between(latitude - lat_delta, latitude + lat_delta)
    if abs(latitude) + lat_delta < 90:
        lon_delta = math.degrees(
            math.asin(min(math.sin(angle) / math.cos(math.radians(latitude)), 1))
        )
        if abs(longitude) + lon_delta < 180:
            bbox &= F.col("longitude").between(
                longitude - lon_delta, longitude + lon_delta
            )
    distance = haversine_km(
        double(latitude), double(longitude), "latitude", "longitude"
    )
    return (
        points.filter(bbox & F.expr(is_valid_point()))
        .withColumn("distance_km", F.expr(distance))
        .filter(f"distance_km <= {double(km)}")
    )


def radius_join(
    probes: DataFrame, sites: DataFrame, km: float = NEIGHBORHOOD_KM
) -> DataFrame:
    """Return one row for each probe-site pair at most `km` apart.

    Both sides must have `latitude` and `longitude` and no other column name in common. The result has
    the columns of both, with the site's coordinates as `site_latitude` and `site_longitude`, plus the
    great-circle distance as `distance_km` and the chord distance as `gap_km`.
    """
    side = grid.cell_side(km)
    site_cells = measured(
        grid.sort_by_cell(grid.with_cartesian_coords(sites, "site_"), side)
    )
    if site_cells.fits_broadcast():
        # Repartition to avoid skew: probes in dense areas cost far more and are often stored together.
        probes = force_repartition(probes, *probes.columns)
    probe_cells = grid.explode_neighbor_cells(
        grid.with_cartesian_coords(probes), side, double(km)
    )
    return (
        skew_join(probe_cells, site_cells, grid.CELL_COLUMNS)
        .filter(grid.is_near(double(km)))
        .selectExpr(
            *probes.columns,
            *(
                f"site_{name}" if name in grid.POINT_COLUMNS else name
                for name in sites.columns
            ),
            f"{grid.DISTANCE_KM} AS distance_km",
            f"{grid.CHORD_DISTANCE_KM} AS gap_km",
        )
    )


class GridPrefilter:
    """Cheap prefilter for an exact radius search, based on the grid cells within `km` of the given points."""

    def __init__(self, points: DataFrame, km: float):
        self._side = grid.cell_side(km)
        neighbor_cells = grid.explode_neighbor_cells(
            grid.with_cartesian_coords(points), self._side, double(km)
        )
        self._cells = measured(neighbor_cells.select(*grid.CELL_COLUMNS).distinct())

    def rows_in(self, rows: DataFrame) -> DataFrame:
        """Return all rows within `km` of any of the points, plus some false positives slightly further away."""
        row_cells = grid.with_grid_cell(
            grid.with_cartesian_coords(rows), self._side, prefix=""
        )
        return skew_join(row_cells, self._cells, grid.CELL_COLUMNS, "semi").selectExpr(
            *rows.columns
        )


def per_place(
    rows: DataFrame,
    query: Callable[[DataFrame], DataFrame],
    extra_keys: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Run `query` on the distinct locations of the rows and join the results back.

    `query` receives deduplicated probes, each a valid point plus the `extra_keys` columns, and returns
    those columns with its result columns. Each location is evaluated once, however many rows share it.
    Only the final join distributes those rows across tasks.
    """
    keys = [*grid.POINT_COLUMNS, *extra_keys]
    results = measured(
        query(
            force_repartition(
                rows.selectExpr(*keys).filter(is_valid_point()).distinct(), *keys
            )
        )
    )
    result_cols = [name for name in results.rows.columns if name not in keys]
    return skew_join(rows, results, keys, how).selectExpr(*rows.columns, *result_cols)
