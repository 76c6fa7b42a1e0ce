"""Exact k-nearest-neighbor search from probes to sites, at any distance.

Probes traverse a `SiteIndex` top-down. The clusters joined to a probe give an upper bound on the
distance to its k-th site, and only clusters that overlap that bound are expanded. Most probes find
k sites within the index radius. The rest are searched again starting from Earth-sized cells, so
even a probe on another continent scans only the near edge of a city.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.functions.geo import EARTH_RADIUS_KM, chord_km
from nearstay.functions.numbers import double
from nearstay.operators import grid
from nearstay.operators.joins import SizedDataFrame, measured, union_all
from nearstay.operators.site_index import SUBDIVISION, IndexLevel, SiteIndex
from nearstay.session import repartition_by_key
from nearstay.sources.workspace import materialize

# Index radius suited to cities. It affects the performance of `nearest`, not its result.
INITIAL_RADIUS_KM = 1.6


def nearest_within(
    index: SiteIndex, probes: DataFrame, k: int = 1, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return the k nearest sites within the index radius for each distinct probe.

    Sites are ordered by distance and then by the `tie_breakers` columns. The result has the probe's
    columns, the `tie_breakers` columns, `distance_km` and `distance_rank`.
    """
    km = double(index.km)
    frontier = index.enter(probes, km).selectExpr(
        "*", f"{chord_km(km)} + {grid.MARGIN} AS bound"
    )
    candidates = _descend(
        index, index.levels, frontier, probes.columns, k, tie_breakers
    )
    return _rank_top_k(candidates, probes.columns, k, tie_breakers).filter(
        f"distance_km <= {km}"
    )


def nearest(
    index: SiteIndex, probes: DataFrame, k: int = 1, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Like `nearest_within`, but with no distance limit."""
    keys = probes.columns
    near_matches = materialize(nearest_within(index, probes, k, tie_breakers))
    unresolved = materialize(
        probes.join(near_matches.filter(f"distance_rank = {k}"), keys, "anti")
    )
    if unresolved.isEmpty():
        return near_matches
    levels = [*_build_upper_levels(index), *index.levels]
    unresolved = grid.with_cartesian_coords(repartition_by_key(unresolved, *keys))
    infinity = double(math.inf)
    frontier = grid.explode_neighbor_cells(unresolved, levels[0].side, infinity)
    candidates = _descend(
        index,
        levels,
        frontier.selectExpr("*", f"{infinity} AS bound"),
        keys,
        k,
        tie_breakers,
    )
    far_matches = _rank_top_k(candidates, keys, k, tie_breakers).filter(
        f"distance_km > {double(index.km)}"
    )
    return near_matches.unionByName(far_matches)


def _build_upper_levels(index: SiteIndex) -> list[IndexLevel]:
    """Build progressively coarser cluster levels above the index and return them coarsest first."""
    all_sites = SizedDataFrame(
        index.sites, sum(level.sites.size_bytes for level in index.levels)
    )
    levels, side = [], index.levels[0].side
    while side < EARTH_RADIUS_KM:
        side *= SUBDIVISION
        clusters = index.clusters(index.sites, side)
        # The size of the sites is an upper bound on the size of their clusters.
        sized = (
            SizedDataFrame(clusters, all_sites.size_bytes)
            if all_sites.fits_broadcast()
            else measured(clusters)
        )
        levels.insert(0, IndexLevel(side, None, sized))
    return levels


def _descend(
    index: SiteIndex,
    levels: Sequence[IndexLevel],
    frontier: DataFrame,
    probe_cols: list[str],
    k: int,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Traverse the levels and return each probe's top-k candidate sites with their distances."""
    # At least k sites lie within the far edge of any k clusters, or of one with k members.
    probe_window = f"""OVER (PARTITION BY {", ".join(probe_cols)} ORDER BY gap + spread
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    tightened_bound = f"""least(bound, nth_value(gap + spread, {k}) {probe_window},
        min(if(members >= {k}, gap + spread, null)) {probe_window})"""
    candidates = []
    for level in levels:
        if level.sites:
            matched = index.meet(frontier, level.sites).filter(
                f"{grid.CHORD_DISTANCE_KM} <= bound"
            )
            candidates.append(
                matched.selectExpr(
                    *probe_cols, *tie_breakers, f"{grid.DISTANCE_KM} AS distance_km"
                )
            )
        if level.clusters:
            candidate_clusters = (
                index.meet(frontier, level.clusters)
                .withColumn("gap", F.expr(grid.CHORD_DISTANCE_KM))
                .filter("gap - spread <= bound")
                .withColumn("bound", F.expr(tightened_bound))
                .filter("gap - spread <= bound")
            )
            frontier = index.open(candidate_clusters, [*probe_cols, "bound"], level)
            if level.sites or not level.clusters.fits_broadcast():
                frontier = materialize(frontier)
    return union_all(candidates)


def _rank_top_k(
    candidates: DataFrame, probe_cols: list[str], k: int, tie_breakers: Sequence[str]
) -> DataFrame:
    order = ", ".join(["distance_km", *tie_breakers])
    rank = f"row_number() OVER (PARTITION BY {', '.join(probe_cols)} ORDER BY {order})"
    return candidates.selectExpr("*", f"{rank} AS distance_rank").filter(
        f"distance_rank <= {k}"
    )
