"""Crime sites (distinct crime locations), hotspot detection and density-based clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.functions.geo import NEIGHBORHOOD_KM
from nearstay.operators import grid
from nearstay.operators.components import connected_components
from nearstay.operators.grid import POINT_COLUMNS
from nearstay.operators.radius import radius_join
from nearstay.operators.site_index import SiteIndex, aggregate_by_point
from nearstay.session import repartition_by_key
from nearstay.sources.workspace import materialize


def aggregate_crime_sites(crimes: DataFrame) -> DataFrame:
    """Count crimes per distinct valid point, using the lowest `object_id` as the `site_id`."""
    return aggregate_by_point(
        crimes, "min(object_id) AS site_id", "count(*) AS crime_count"
    )


def find_site_pairs(
    listings: DataFrame, crimes: DataFrame, radius_km: float = NEIGHBORHOOD_KM
) -> DataFrame:
    """Return every pair of listing and crime site within `radius_km`."""
    pairs_df = radius_join(
        listings.select("id", *POINT_COLUMNS), aggregate_crime_sites(crimes), radius_km
    )
    return pairs_df.select("id", "site_id", "crime_count", "distance_km")


def _with_nearby_crimes(crimes: DataFrame, radius_km: float) -> DataFrame:
    """Return each site with `nearby_crimes`, the count of crimes within `radius_km`, including its own."""
    sites = materialize(aggregate_crime_sites(crimes))
    index = SiteIndex(
        sites.selectExpr(*POINT_COLUMNS, "crime_count AS nearby_crimes"),
        {"nearby_crimes": "sum"},
        radius_km,
    )
    return materialize(index.totals(repartition_by_key(sites, "site_id")))


def find_hotspots(crimes: DataFrame, radius_km: float = NEIGHBORHOOD_KM) -> DataFrame:
    """Return the sites with the highest `nearby_crimes` within `radius_km`, breaking ties by lowest id."""
    sites = _with_nearby_crimes(crimes, radius_km)
    # Sites in a grid cell are all within the radius of each other, so only the top-ranked one can be a
    # local maximum. This bounds the number of candidates near any site.
    rank_expr = f"rank() OVER (PARTITION BY {', '.join(grid.CELL_COLUMNS)} ORDER BY nearby_crimes DESC, site_id)"
    candidates_df = (
        grid.with_grid_cell(
            grid.with_cartesian_coords(sites), grid.clique_side(radius_km), prefix=""
        )
        .selectExpr(*sites.columns, f"{rank_expr} AS standing")
        .filter("standing = 1")
        .drop("standing")
    )
    neighbors_df = sites.selectExpr(
        *POINT_COLUMNS, "nearby_crimes AS rival_crimes", "site_id AS rival_id"
    )
    neighbor_ranks_higher = "rival_crimes > nearby_crimes OR rival_crimes = nearby_crimes AND rival_id < site_id"
    return (
        radius_join(candidates_df, neighbors_df, radius_km)
        .groupBy("site_id", *POINT_COLUMNS, "crime_count", "nearby_crimes")
        .agg(F.expr(f"any({neighbor_ranks_higher}) AS beaten"))
        .filter("NOT beaten")
        .drop("beaten")
    )


def cluster_crime_sites(
    crimes: DataFrame, radius_km: float = 0.25, min_crimes: int = 50
) -> DataFrame:
    """Run DBSCAN on the sites, weighted by crime count, and return each site's role and `cluster_id`.

    A core site has at least `min_crimes` within `radius_km`. Connected core sites form a cluster,
    identified by its lowest core `site_id`. A border site joins the adjacent cluster with the lowest id.
    """
    sites = _with_nearby_crimes(crimes, radius_km)
    is_core = F.col("nearby_crimes") >= min_crimes
    core_df = materialize(
        connected_components(sites.filter(is_core), "site_id", radius_km)
    )
    non_core_df = sites.filter(~is_core)
    # Non-core sites have fewer than `min_crimes` neighbors each, so this join is cheap.
    border_df = (
        radius_join(
            non_core_df.select("site_id", *POINT_COLUMNS),
            core_df.select("component", *POINT_COLUMNS),
            radius_km,
        )
        .groupBy("site_id")
        .agg(F.min("component").alias("component"))
    )
    border_and_noise_df = non_core_df.join(border_df, "site_id", "left").selectExpr(
        "site_id",
        "crime_count",
        "if(component IS NULL, 'noise', 'border')",
        "component",
    )
    return core_df.selectExpr(
        "site_id", "crime_count", "'core' AS site_role", "component AS cluster_id"
    ).union(border_and_noise_df)
