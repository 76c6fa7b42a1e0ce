"""Hierarchical spatial index for exact aggregates within a radius, without comparing every pair.

Rows at the same point are first aggregated into a site, and sites are assigned to `grid` cells. Dense
cells are subdivided recursively, and each subcell is summarized as a *cluster*: the bounding sphere
of its sites, with their aggregates. A probe uses the aggregates of clusters fully inside its radius,
prunes those outside it, and expands only those that cross the boundary. In dense areas, its cost
therefore grows roughly as the square root of the number of nearby sites, times the square root of
the number of groups. With no dense cells, the search is a single equi-join.

A small index is broadcast. A larger one is partitioned by `zones`, so probes traverse it within one task.
"""

from collections.abc import Iterator, Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from nearstay.functions.geo import NEIGHBORHOOD_KM, chord_km, is_valid_point
from nearstay.functions.numbers import double
from nearstay.operators import grid, zones
from nearstay.operators.joins import (
    SizedDataFrame,
    measured,
    row_bytes,
    skew_join,
    union_all,
)
from nearstay.operators.radius import per_place
from nearstay.sources.workspace import prepare_for_aggregation, materialize

# Each level costs a few stages, so one is added only when cells with more than CROWDED_SITES, across all
# groups, would cost probes more than WORTHWHILE_PAIRS comparisons. The level then includes every group
# with more than LEAF_SITES in a cell, and splits the cell into SUBDIVISION parts along each axis.
CROWDED_SITES = 256
WORTHWHILE_PAIRS = 2**25
LEAF_SITES = 128
SUBDIVISION = 8

# With many small groups, a full subdivision would leave one site per subcell. Such cells are only halved,
# and every group with more than this many sites in the cell is included.
HALVED_LEAF_SITES = 4

# Each level materializes and shuffles its sites again. Above LARGE_LEVEL_BYTES, that is only worthwhile for cells
# with more than PACKED_SITES. Other cells are not split, so one hotspot doesn't add overhead everywhere.
LARGE_LEVEL_BYTES = 2**26
PACKED_SITES = 2**12

# Processing plain zones separately takes an extra pass over the index, which is only worthwhile above this row count.
FEW_ROWS = 2**15

# Subdivision stops at millimeter-sized cells. Their sites are compared individually, regardless of count.
SMALLEST_SIDE_KM = 1e-6


@dataclass(frozen=True)
class IndexLevel:
    """One grid resolution of the index: the sites of sparse cells and the clusters of dense cells."""

    side: float
    sites: SizedDataFrame | None
    clusters: SizedDataFrame | None
    parts: int = SUBDIVISION
    crowded: SizedDataFrame | None = None


class SiteIndex:
    """Spatial index of sites, built once and reused for searches with a radius of up to `km`.

    `merges` maps each value column to an aggregate function that can be reapplied to its partial
    results, such as sum, min or max. Aggregates are grouped by the `by` columns, which must not be
    null. Any `by` column that the probes also have is used as an additional join key.
    """

    def __init__(
        self,
        sites: DataFrame,
        merges: dict[str, str],
        km: float,
        by: Sequence[str] = (),
    ):
        self.merges = merges
        self.km = km
        self.by = list(by)
        self.sites = materialize(
            grid.sort_by_cell(
                grid.with_cartesian_coords(sites, "site_"), grid.cell_side(km)
            )
        )
        self.levels = list(self._build_levels())

    @classmethod
    def of_points(
        cls,
        points: DataFrame,
        merges: dict[str, str],
        km: float = NEIGHBORHOOD_KM,
        by: Sequence[str] = (),
    ) -> "SiteIndex":
        """Build an index from rows that may share a point, aggregating them before the shuffle."""
        return cls(
            aggregate_by_point(points, *_merge_exprs(merges), by=by), merges, km, by
        )

    def refilled(self, sites: DataFrame) -> "SiteIndex":
        """Copy the index with new values for the same materialized sites. Reuses cells and sizes, so no job runs."""
        index = copy(self)
        index.sites = sites = grid.with_grid_cell(
            grid.with_cartesian_coords(sites, "site_"), self.levels[0].side
        )
        index.levels = []
        for level in self.levels:
            sparse, clusters = sites, None
            if level.crowded:
                sparse, sites = self._parted(
                    sites, level.crowded, level.side / level.parts
                )
                clusters = replace(
                    level.clusters, rows=self.clusters(sites, level.side, level.parts)
                )
            index.levels.append(
                replace(
                    level, sites=replace(level.sites, rows=sparse), clusters=clusters
                )
            )
        return index

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add the aggregates of nearby sites to each row, or nulls if no site is within the radius."""
        return per_place(rows, self.totals)

    def attach_at(self, rows: DataFrame, radii_km: Sequence[float]) -> DataFrame:
        """Like `attach`, but with the per-radius aggregates of `totals_at`.

        These are far wider than a point, so in the plain zones of a large index the rows are shuffled to the
        task that computes their aggregates. Only the aggregates of the other zones are shuffled and materialized.
        """
        compute_totals = partial(self.totals_at, radii_km=radii_km)
        if self._fits_broadcast():
            return per_place(rows, compute_totals)
        # Alias the input columns to avoid name collisions with the search's own columns.
        aliases = [
            name if name in grid.POINT_COLUMNS else f"carried_{i}"
            for i, name in enumerate(rows.columns)
        ]
        materialized = materialize(rows.toDF(*aliases))
        if materialized.count() <= FEW_ROWS:
            enriched = per_place(materialized, compute_totals)
        else:
            plain = self._zoned(materialized, zones.PlainZonePartitioner)
            plain_results = plain.per_place(
                partial(self._plain_totals_at, plain, radii_km=radii_km)
            )
            enriched = plain_results.unionByName(
                per_place(plain.left_out(), compute_totals)
            )
        return enriched.toDF(*rows.columns, *enriched.columns[len(aliases) :])

    def totals(self, probes: DataFrame, km: str | None = None) -> DataFrame:
        """Return one row of aggregates per distinct probe and `by` value with a site within the radius.

        `km` is a SQL expression for a per-probe radius, which must not exceed the index radius.
        """
        groups = list(dict.fromkeys([*probes.columns, *self.by]))
        parts = self.matches(probes, km)
        if self._fits_broadcast():
            return combine(parts, groups, self.merges)
        # Shuffle the partial aggregates once, by probe, so that grouping by probe needs no further shuffle.
        aggregates = [F.expr(aggregate) for aggregate in _merge_exprs(self.merges)]
        partial_aggs = union_all(
            part.groupBy(zones.TASK, *groups).agg(*aggregates) for part in parts
        )
        return (
            partial_aggs.repartition(*probes.columns).groupBy(*groups).agg(*aggregates)
        )

    def totals_at(self, probes: DataFrame, radii_km: Sequence[float]) -> DataFrame:
        """Like `totals`, but for several radii in one search. Columns for `radii_km[n]` have the suffix `_n`."""
        crosses_boundary = " OR ".join(
            f"abs({_radius_margin_sql(double(km))}) <= spread"
            for km in sorted(radii_km)
        )
        return self._totals_by_radius(
            self.matches(probes, double(max(radii_km)), crosses_boundary),
            probes,
            radii_km,
        )

    def matches(
        self, probes: DataFrame, km: str | None = None, look_closer: str = "false"
    ) -> list[DataFrame]:
        """Join probes to sites or whole clusters, together covering each site within the radius exactly once.

        `look_closer` is a SQL predicate that forces a cluster to be expanded even if it is fully inside the radius.
        """
        km = km or double(self.km)
        margin = _radius_margin_sql(km)
        kept = probes.columns
        join_level = self.meet
        join_lower_level = self._meet_unfused
        if self._fits_broadcast():
            frontier = self.enter(probes, km)
        else:
            partitioner = self._zoned(materialize(probes), zones.ZonePartitioner)
            frontier = grid.explode_neighbor_cells(
                partitioner.probes, self.levels[0].side, km
            )
            kept = [*kept, *zones.PIECE]
            join_level = partial(self._meet_in_zones, partitioner)
            if self._clusters_fit_pieces():
                join_lower_level = join_level
        results = []
        for level in self.levels:
            results.append(join_level(frontier, level.sites).filter(grid.is_near(km)))
            if level.clusters:
                joined = join_level(frontier, level.clusters)
                is_full_match = f"{margin} > spread AND NOT ({look_closer})"
                results.append(joined.filter(is_full_match))
                frontier = self.open(
                    joined.filter(f"{margin} >= -spread AND NOT ({is_full_match})"),
                    kept,
                    level,
                )
                join_level = join_lower_level
        return results

    def enter(self, probes: DataFrame, km: str) -> DataFrame:
        """Build the initial frontier by exploding each probe into the top-level cells within its radius."""
        if not all(level.sites.fits_broadcast() for level in self.levels):
            # A salted join scans its input an extra time to find the hot cells.
            probes = materialize(probes)
        return grid.explode_neighbor_cells(
            grid.with_cartesian_coords(probes), self.levels[0].side, km
        )

    def meet(self, frontier: DataFrame, entries: SizedDataFrame) -> DataFrame:
        """Join the frontier's probes to the sites or clusters in the same cell."""
        return skew_join(frontier, entries, self._keys(frontier))

    def open(
        self, matched: DataFrame, kept: Sequence[str], level: IndexLevel
    ) -> DataFrame:
        """Expand matched clusters by assigning each probe to its cluster's cell at the next level down."""
        columns = dict.fromkeys([*kept, *grid.AXES, *self.by, *grid.CELL_COLUMNS])
        return grid.with_grid_cell(matched, level.side / level.parts).selectExpr(
            *columns
        )

    def clusters(
        self, sites: DataFrame, side: float, parts: int = SUBDIVISION
    ) -> DataFrame:
        """Aggregate sites into one cluster per subcell and group, keyed by the parent cell of size `side`."""
        grouped = grid.with_grid_cell(sites, side / parts).groupBy(
            *grid.CELL_COLUMNS, *self.by
        )
        spheres = grouped.agg(
            *map(
                F.expr,
                [
                    *grid.bounding_sphere(),
                    "count(*) AS members",
                    *_merge_exprs(self.merges),
                ],
            )
        )
        return grid.sort_by_cell(spheres, side)

    def _keys(self, frontier: DataFrame) -> list[str]:
        return [
            *grid.CELL_COLUMNS,
            *(name for name in self.by if name in frontier.columns),
        ]

    def _zoned(
        self, probes: DataFrame, kind: type[zones.ZonePartitioner]
    ) -> zones.ZonePartitioner:
        top = self.levels[0]
        entries = [table.rows for table in self._entries()]
        return kind(probes, entries, top.side, top.side / top.parts, self.by)

    def _plain_totals_at(
        self,
        plain: zones.PlainZonePartitioner,
        probes: DataFrame,
        radii_km: Sequence[float],
    ) -> DataFrame:
        """Like `totals_at`, but for probes in plain zones, which can only match top-level sites."""
        top, km = self.levels[0], double(max(radii_km))
        joined = self._meet_in_zones(
            plain,
            grid.explode_neighbor_cells(
                grid.with_cartesian_coords(probes), top.side, km
            ),
            top.sites,
        )
        return self._totals_by_radius(
            [joined.filter(grid.is_near(km))], probes, radii_km
        )

    def _totals_by_radius(
        self, matches: Sequence[DataFrame], probes: DataFrame, radii_km: Sequence[float]
    ) -> DataFrame:
        """Aggregate each probe's matches within each radius. Matched clusters must not cross any radius boundary."""
        radii = [double(km) for km in sorted(radii_km)]
        outputs = {
            f"{name}_{i}": (name, double(km))
            for i, km in enumerate(radii_km)
            for name in self.merges
        }
        value_exprs = [
            f"if(ring_km <= {km}, {name}, null) AS {alias}"
            for alias, (name, km) in outputs.items()
        ]
        groups = list(dict.fromkeys([*probes.columns, *self.by]))
        parts = []
        for part in matches:
            conditions = (
                (
                    f"{_radius_margin_sql(km)} > spread"
                    if "spread" in part.columns
                    else grid.is_near(km)
                )
                for km in radii
            )
            when_clauses = " ".join(
                f"WHEN {condition} THEN {km}"
                for condition, km in zip(conditions, radii)
            )
            parts.append(
                part.selectExpr("*", f"CASE {when_clauses} END AS ring_km").selectExpr(
                    *groups, *value_exprs
                )
            )
        return combine(
            parts,
            groups,
            {alias: self.merges[name] for alias, (name, _) in outputs.items()},
        )

    def _meet_unfused(self, frontier: DataFrame, entries: SizedDataFrame) -> DataFrame:
        # The coalesce moves no rows. It stops whole-stage codegen from fusing the joins of all levels
        # into one generated method, which would be too long for the JVM to compile.
        return self.meet(frontier.coalesce(2**31 - 1), entries)

    def _meet_in_zones(
        self,
        partitioner: zones.ZonePartitioner,
        frontier: DataFrame,
        entries: SizedDataFrame,
    ) -> DataFrame:
        return partitioner.join(frontier, entries.rows, self._keys(frontier))

    def _entries(self) -> list[SizedDataFrame]:
        return [
            table
            for level in self.levels
            for table in (level.sites, level.clusters)
            if table
        ]

    def _fits_broadcast(self) -> bool:
        return SizedDataFrame(
            self.sites, sum(table.size_bytes for table in self._entries())
        ).fits_broadcast()

    def _clusters_fit_pieces(self) -> bool:
        """Return whether each top-level cluster's sites fit a zone chunk. If not, lower levels are joined by cell."""
        top = self.levels[0].clusters
        if top is None:
            return True
        return (
            top.rows.filter(
                f"members * ({row_bytes(top.rows)}) > {zones.PIECE_BYTES}"
            ).count()
            == 0
        )

    def _parted(
        self, sites: DataFrame, dense_cells: SizedDataFrame, subcell_side: float
    ) -> tuple[DataFrame, DataFrame]:
        """Split sites into those in sparse cells and those in dense cells, assigning the latter to subcells."""
        sparse, dense = (
            skew_join(sites, dense_cells, [*grid.CELL_COLUMNS, *self.by], how)
            for how in ("anti", "semi")
        )
        return sparse, grid.sort_by_cell(dense, subcell_side)

    def _group_sizes(self, sites: DataFrame) -> DataFrame:
        sizes = F.expr("count(*) AS sites"), F.expr(f"sum({row_bytes(sites)}) AS bytes")
        return sites.groupBy(*grid.CELL_COLUMNS, *self.by).agg(*sizes)

    def _build_levels(self) -> Iterator[IndexLevel]:
        sites, side = self.sites, grid.cell_side(self.km)
        cell_keys = [*grid.CELL_COLUMNS, *self.by]
        leaf_sizes = {SUBDIVISION: LEAF_SITES, 2: HALVED_LEAF_SITES}
        while True:
            groups = self._group_sizes(prepare_for_aggregation(sites))
            stats = _collect_index_stats(groups, leaf_sizes)
            all_bytes = stats.all_bytes
            if all_bytes > LARGE_LEVEL_BYTES:
                groups = self._group_sizes(_filter_dense_cell_sites(sites))
                stats = _collect_index_stats(groups, leaf_sizes)
            max_pairs = max(stats[f"pairs_{parts}"] for parts in leaf_sizes)
            # Smaller cells are crossed by more search boundaries per site.
            if (
                max_pairs * grid.cell_side(self.km) / side <= WORTHWHILE_PAIRS
                or side < SMALLEST_SIDE_KM
            ):
                yield IndexLevel(side, SizedDataFrame(sites, all_bytes), None)
                return
            parts = max(
                parts
                for parts in leaf_sizes
                if stats[f"pairs_{parts}"] >= max_pairs / 2
            )
            dense_cells = measured(
                groups.filter(f"sites > {leaf_sizes[parts]}").selectExpr(*cell_keys)
            )
            sparse, dense = self._parted(sites, dense_cells, side / parts)
            sites = materialize(dense)
            clusters = measured(self.clusters(sites, side, parts))
            sparse_bytes = all_bytes - stats.all_bytes + stats[f"sparse_bytes_{parts}"]
            yield IndexLevel(
                side, SizedDataFrame(sparse, sparse_bytes), clusters, parts, dense_cells
            )
            side /= parts


def _radius_margin_sql(km: str) -> str:
    """Return SQL for how far inside a probe's radius a site or cluster center lies (negative if outside)."""
    return f"{chord_km(km)} - {grid.CHORD_DISTANCE_KM}"


def _filter_dense_cell_sites(sites: DataFrame) -> DataFrame:
    """Return the sites in cells with more than PACKED_SITES sites across all groups."""
    dense_cells = (
        sites.groupBy(*grid.CELL_COLUMNS)
        .count()
        .filter(f"count > {PACKED_SITES}")
        .select(*grid.CELL_COLUMNS)
    )
    return skew_join(sites, measured(dense_cells), grid.CELL_COLUMNS, "semi")


def _collect_index_stats(groups: DataFrame, leaf_sizes: dict[int, int]) -> Row:
    """Collect total site bytes and, per split factor, the dense-cell pairs that benefit and the bytes left unsplit."""
    cell_aggs = {"all_bytes": "sum(bytes)"}
    for parts, leaf_size in leaf_sizes.items():
        large_group_sites = f"sum(if(sites > {2 * leaf_size}, double(sites), 0))"
        cell_aggs[f"pairs_{parts}"] = (
            f"if(sum(sites) > {CROWDED_SITES}, sum(sites) * {large_group_sites}, 0)"
        )
        cell_aggs[f"sparse_bytes_{parts}"] = f"sum(if(sites <= {leaf_size}, bytes, 0))"
    cells = groups.groupBy(*grid.CELL_COLUMNS).agg(
        *(F.expr(sql).alias(name) for name, sql in cell_aggs.items())
    )
    return cells.selectExpr(
        *(f"nvl(sum({name}), 0) AS {name}" for name in cell_aggs)
    ).first()


def aggregate_by_point(
    rows: DataFrame, *aggregates: str, by: Sequence[str] = ()
) -> DataFrame:
    """Group the rows at each valid point into a site with the given aggregates."""
    return (
        rows.filter(is_valid_point())
        .groupBy(*grid.POINT_COLUMNS, *by)
        .agg(*map(F.expr, aggregates))
    )


def combine(
    parts: Sequence[DataFrame], groups: Sequence[str], merges: dict[str, str]
) -> DataFrame:
    """Aggregate `parts` by group. Each is pre-aggregated in the stage that produces it, so no pairs are stored."""
    aggregates = [F.expr(aggregate) for aggregate in _merge_exprs(merges)]
    partial_aggs = [part.groupBy(*groups).agg(*aggregates) for part in parts]
    return (
        partial_aggs[0]
        if len(partial_aggs) == 1
        else union_all(partial_aggs).groupBy(*groups).agg(*aggregates)
    )


def _merge_exprs(merges: dict[str, str]) -> list[str]:
    return [f"{agg_func}({name}) AS {name}" for name, agg_func in merges.items()]
