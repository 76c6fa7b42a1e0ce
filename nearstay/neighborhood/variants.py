"""Alternative neighborhood features and diagnostics for the standard ones."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.functions.geo import NEIGHBORHOOD_KM, arc_km, is_valid_point
from nearstay.functions.numbers import double
from nearstay.neighborhood.features import Neighborhoods, business_totals, crime_totals
from nearstay.operators import grid
from nearstay.operators.grid import POINT_COLUMNS
from nearstay.operators.joins import union_all
from nearstay.operators.nearest import INITIAL_RADIUS_KM, nearest
from nearstay.operators.radius import per_place, radius_join
from nearstay.operators.site_index import SiteIndex, aggregate_by_point
from nearstay.sources.staged import StagedTables
from nearstay.sources.workspace import materialize


def compute_features_by_radius(
    tables: StagedTables, radii_m: Sequence[int] = (500, 1000, 2000, 4000)
) -> DataFrame:
    """Compute every listing's business and crime features at each radius, using a single index."""
    neighborhoods = Neighborhoods(
        businesses=tables.businesses, crimes=tables.crimes, km=max(radii_m) / 1000
    )
    return neighborhoods.describe_at(
        tables.listings.select("id", *POINT_COLUMNS), radii_m
    ).drop(*POINT_COLUMNS)


def build_isolation_report(
    tables: StagedTables, km: float = NEIGHBORHOOD_KM
) -> DataFrame:
    """Report listings with no business or no crime within `km`, with the distance to the nearest of each."""
    totals_by_kind = {
        True: business_totals(tables.businesses),
        False: crime_totals(tables.crimes),
    }
    sites = union_all(
        df.select(*POINT_COLUMNS, F.lit(kind).alias("is_business"))
        for kind, df in totals_by_kind.items()
    )
    index = SiteIndex(sites, {}, INITIAL_RADIUS_KM, by=["is_business"])

    def find_nearest_distances(probes: DataFrame) -> DataFrame:
        probes_by_kind = materialize(
            probes.selectExpr("*", "explode(array(true, false)) AS is_business")
        )
        return (
            nearest(index, probes_by_kind)
            .groupBy(probes.columns)
            .agg(
                F.expr(
                    "min(distance_km) FILTER (WHERE is_business) AS nearest_business_km"
                ),
                F.expr(
                    "min(distance_km) FILTER (WHERE NOT is_business) AS nearest_crime_km"
                ),
            )
        )

    has_business, has_crime = (
        f"nearest_{kind}_km <= {double(km)}" for kind in ("business", "crime")
    )
    return (
        per_place(tables.listings.select("id", *POINT_COLUMNS), find_nearest_distances)
        .filter(f"({has_business} AND {has_crime}) IS NOT TRUE")
        .selectExpr(
            "id",
            f"""CASE
                WHEN NOT {is_valid_point()} THEN 'invalid_point'
                WHEN {has_business} THEN 'no_crime'
                WHEN {has_crime} THEN 'no_business'
                ELSE 'neither'
            END AS reason""",
            "nearest_business_km",
            "nearest_crime_km",
        )
    )


def compute_weighted_features(
    tables: StagedTables, km: float = NEIGHBORHOOD_KM
) -> DataFrame:
    """Compute distance-weighted features, with weights decaying linearly from 1 at the listing to 0 at `km`.

    Only open businesses are included, and their star ratings are also weighted by review count.
    The weights need individual distances, so every nearby site is scanned, but no pairs are materialized.
    """
    review_weight = (
        "if(stars IS NOT NULL AND review_count > 0, double(review_count), 0)"
    )
    open_businesses = aggregate_by_point(
        tables.businesses.filter("is_open = 1"),
        "count(*) AS businesses",
        f"sum({review_weight}) AS reviews",
        f"sum({review_weight} * stars) AS stars",
    )
    sites = union_all([open_businesses, crime_totals(tables.crimes)])
    total_columns = ["crimes", "businesses", "reviews", "stars"]

    def compute_weighted_sums(probes: DataFrame) -> DataFrame:
        return (
            radius_join(probes, sites, km)
            .selectExpr(
                "*", f"greatest(1 - {arc_km('gap_km')} / {double(km)}, 0) AS closeness"
            )
            .groupBy(probes.columns)
            .agg(
                *(
                    F.expr(f"sum(closeness * {name}) AS {name}")
                    for name in total_columns
                )
            )
        )

    return per_place(
        tables.listings.select("id", *POINT_COLUMNS), compute_weighted_sums
    ).selectExpr(
        "id",
        "nvl(crimes, 0) AS crime_exposure",
        "nvl(businesses, 0) AS business_access",
        "try_divide(stars, reviews) AS weighted_stars",
    )


def compute_approximate_counts(
    tables: StagedTables, km: float = NEIGHBORHOOD_KM, error_km: float = 0.2
) -> DataFrame:
    """Approximate business and crime counts, bounded by the exact counts at `km` -/+ `error_km`.

    Points in each grid cell are snapped to their bounding-box center, moving less than `error_km`.
    Each listing then scans a bounded number of cells, regardless of data density.
    """
    points = union_all(
        [business_totals(tables.businesses), crime_totals(tables.crimes)]
    )
    cell_size = 0.99 * 2 * error_km / math.sqrt(3)
    snapped_points = (
        grid.with_grid_cell(grid.with_cartesian_coords(points, "site_"), cell_size)
        .groupBy(*grid.CELL_COLUMNS)
        .agg(
            *map(
                F.expr,
                [
                    *grid.bounding_sphere(),
                    "sum(businesses) AS businesses",
                    "sum(crimes) AS crimes",
                ],
            )
        )
        .selectExpr(
            "degrees(atan2(site_z, hypot(site_x, site_y))) AS latitude",
            "degrees(atan2(site_y, site_x)) AS longitude",
            "businesses",
            "crimes",
        )
    )
    index = SiteIndex(snapped_points, {"businesses": "sum", "crimes": "sum"}, km)
    return index.attach(tables.listings.select("id", *POINT_COLUMNS)).selectExpr(
        "id",
        "nvl(businesses, 0) AS approx_businesses",
        "nvl(crimes, 0) AS approx_crimes",
    )
