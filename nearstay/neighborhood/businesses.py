"""Businesses near each listing: radius joins, nearest neighbors and per-category statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.cleaning.businesses import DEFAULT_SCOPE, Scope
from nearstay.functions.geo import NEIGHBORHOOD_KM, arc_km, is_valid_point
from nearstay.operators import grid
from nearstay.operators.grid import POINT_COLUMNS
from nearstay.operators.nearest import INITIAL_RADIUS_KM, nearest, nearest_within
from nearstay.operators.radius import per_place, radius_join
from nearstay.operators.site_index import SiteIndex, combine
from nearstay.sources.workspace import materialize


def find_business_pairs(
    listings: DataFrame, businesses: DataFrame, radius_km: float = NEIGHBORHOOD_KM
) -> DataFrame:
    """Return every listing-business pair within `radius_km`, with its distance."""
    pairs_df = radius_join(
        listings.select("id", *POINT_COLUMNS),
        businesses.select("business_id", *POINT_COLUMNS),
        radius_km,
    )
    return pairs_df.select("id", "business_id", "distance_km")


def find_nearest_businesses(
    listings: DataFrame, businesses: DataFrame, k: int = 5
) -> DataFrame:
    """Return each listing's k nearest businesses at any distance, breaking ties by lowest `business_id`."""
    # Only the k lowest ids at each location can make the top k. Spark applies this limit before the shuffle.
    row_number_expr = (
        "row_number() OVER (PARTITION BY latitude, longitude ORDER BY business_id)"
    )
    candidates_df = (
        businesses.filter(is_valid_point())
        .selectExpr(
            *POINT_COLUMNS, "business_id", f"{row_number_expr} AS place_in_line"
        )
        .filter(f"place_in_line <= {k}")
        .drop("place_in_line")
    )
    index = SiteIndex(candidates_df, {}, INITIAL_RADIUS_KM)
    return per_place(
        listings.select("id", *POINT_COLUMNS),
        lambda probes: nearest(index, materialize(probes), k, ["business_id"]),
        how="inner",
    ).select("id", "distance_rank", "business_id", "distance_km")


def compute_business_mix(
    listings: DataFrame,
    businesses: DataFrame,
    radius_km: float = NEIGHBORHOOD_KM,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Compute the count, mean stars and minimum distance of nearby businesses per listing and category."""
    points_df = businesses.withColumn(
        "category", F.explode(scope.wanted_categories())
    ).selectExpr(
        *POINT_COLUMNS,
        "category",
        "1L AS business_count",
        "bigint(stars IS NOT NULL) AS rated",
        "stars",
    )
    aggs = dict.fromkeys(["business_count", "rated", "stars"], "sum")
    index = SiteIndex.of_points(points_df, aggs, radius_km, by=["category"])

    def aggregate_by_category(probes: DataFrame) -> DataFrame:
        group_cols = [*probes.columns, "category"]
        if len(index.levels) == 1:
            # Without clusters in the index, counting scans every site, so the same pass can find the nearest.
            pairs = [
                df.selectExpr("*", f"{grid.CHORD_DISTANCE_KM} AS gap")
                for df in index.matches(probes)
            ]
            return combine(pairs, group_cols, aggs | {"gap": "min"}).selectExpr(
                "*", f"{arc_km('gap')} AS distance_km"
            )
        totals_df = materialize(index.totals(probes))
        return totals_df.join(
            nearest_within(index, totals_df.select(group_cols)), group_cols
        )

    return per_place(
        listings.select("id", *POINT_COLUMNS), aggregate_by_category, how="inner"
    ).selectExpr(
        "id",
        "category",
        "business_count",
        "try_divide(stars, rated) AS mean_stars",
        "distance_km AS nearest_km",
    )
