"""Connected components of points linked by a distance threshold.

All points in a cell whose diagonal is within the threshold form a clique, so each cell is contracted
to one node. This bounds the nodes and edges in a map tile by its area, regardless of point count.
Each tile computes its components locally. Only cross-tile edges carry over to the next pass, which
uses larger tiles, so a component spanning a continent takes three or four passes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.operators import grid
from nearstay.operators.joins import measured, skew_join, union_all
from nearstay.operators.site_index import SiteIndex
from nearstay.session import repartition_by_key
from nearstay.sources.workspace import materialize

# Initial tile side length, in nodes, and its growth factor per pass.
TILE_NODES = 128
TILE_GROWTH = 16

_TILE = ("tile_x", "tile_y", "tile_z")


def connected_components(points: DataFrame, key: str, km: float) -> DataFrame:
    """Return rows with valid coordinates, adding `component`: the smallest key reachable via edges of at most `km`."""
    cell_size = grid.clique_side(km)
    gridded = materialize(
        grid.with_grid_cell(
            grid.with_cartesian_coords(points), cell_size, prefix=""
        ).drop(*grid.AXES)
    )
    nodes = measured(gridded.groupBy(*grid.CELL_COLUMNS).agg(F.min(key).alias("node")))
    node_points = skew_join(gridded, nodes, grid.CELL_COLUMNS)
    roots = measured(_find_roots(_build_edges(node_points, km)))
    return skew_join(node_points, roots, ["node"], "left").selectExpr(
        *points.columns, "coalesce(root, node) AS component"
    )


def _build_edges(node_points: DataFrame, km: float) -> DataFrame:
    """Build edges between nodes with a pair of points within `km`, assigned to the tile of the larger node ID."""
    tile_exprs = (
        f"{cell} DIV {TILE_NODES} AS {name}"
        for cell, name in zip(grid.CELL_COLUMNS, _TILE)
    )
    sites = node_points.selectExpr(*grid.POINT_COLUMNS, *tile_exprs, "node").distinct()
    index = SiteIndex(
        sites.selectExpr(*grid.POINT_COLUMNS, "node AS other"), {}, km, by=["other"]
    )
    return union_all(
        matches.filter("node > other").select(*_TILE, "node", "other").distinct()
        for matches in index.matches(repartition_by_key(sites, *grid.POINT_COLUMNS))
    )


def _find_roots(links: DataFrame) -> DataFrame:
    """Map each node in `links` to `root`, the smallest node ID in its connected component."""
    schema = links.withColumnRenamed("other", "root").schema
    local_roots = materialize(
        repartition_by_key(links, *_TILE)
        .groupBy(*_TILE)
        .applyInArrow(_merge_tile, schema)
    )
    roots = local_roots.groupBy("node").agg(F.min("root").alias("root"))
    # A node appears only in a few adjacent tiles. If they assign it different roots, those roots
    # must be merged. DIV truncates toward zero, so even tiles of opposite sign eventually merge.
    cross_tile_edges = materialize(
        local_roots.selectExpr("*", "min(root) OVER (PARTITION BY node) AS smallest")
        .filter("root > smallest")
        .selectExpr(
            *(f"{name} DIV {TILE_GROWTH} AS {name}" for name in _TILE),
            "root AS node",
            "smallest AS other",
        )
    )
    if cross_tile_edges.isEmpty():
        return roots
    merged_roots = measured(
        _find_roots(cross_tile_edges).selectExpr("node AS root", "root AS merged_root")
    )
    return skew_join(roots, merged_roots, ["root"], "left").selectExpr(
        "node", "coalesce(merged_root, root) AS root"
    )


def _merge_tile(tile: tuple, links: pa.Table) -> pa.Table:
    """Run union-find on one tile's edges, mapping each node to the smallest node ID in its local component."""
    nodes, edges = np.unique(
        np.column_stack([links["node"], links["other"]]), return_inverse=True
    )
    edges = edges.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    tile_columns = {
        name: pa.repeat(value, len(nodes)) for name, value in zip(_TILE, tile)
    }
    return pa.table(tile_columns | {"node": nodes, "root": nodes[parent]})
