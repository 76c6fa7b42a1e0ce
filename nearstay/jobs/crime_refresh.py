"""Incrementally update stored per-listing crime counts from deliveries of new and corrected crimes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nearstay import schemas
from nearstay.cleaning.crimes import clean_crimes
from nearstay.functions.geo import (
    NEIGHBORHOOD_KM,
    chord_km,
    haversine_km,
    is_valid_point,
)
from nearstay.functions.numbers import double
from nearstay.neighborhood.features import Neighborhoods
from nearstay.operators.grid import AXES, MARGIN, POINT_COLUMNS, to_cartesian
from nearstay.operators.radius import per_place
from nearstay.operators.site_index import SiteIndex, combine, aggregate_by_point
from nearstay.operators.versions import classify_changes, latest_per_key
from nearstay.sources.keyed_table import KeyedTable
from nearstay.sources.workspace import materialize

COUNTS_SCHEMA = schemas.schema(
    id=schemas.LONG,
    latitude=schemas.DOUBLE,
    longitude=schemas.DOUBLE,
    crime_count=schemas.LONG,
)

_ORIGIN_COLUMNS = ("from_latitude", "from_longitude")


class CrimeStore:
    """Versioned tables of crimes, keyed by `object_id`, and of nearby crime counts per listing."""

    def __init__(self, spark: SparkSession, base_dir: str, km: float = NEIGHBORHOOD_KM):
        self.spark, self.km = spark, km
        self.crimes = KeyedTable(
            spark, f"{base_dir}/crimes", schemas.CRIMES, ["object_id"]
        )
        self.counts = KeyedTable(spark, f"{base_dir}/counts", COUNTS_SCHEMA, ["id"])

    def create(self, listings: DataFrame, crimes: DataFrame) -> None:
        """Store the crimes and compute the initial counts. Later deliveries update the counts incrementally."""
        self.crimes.create(crimes.selectExpr(*schemas.CRIMES.names).distinct())
        counts = Neighborhoods(crimes=self.crimes.read(0), km=self.km).describe(
            listings.select("id", *POINT_COLUMNS)
        )
        self.counts.create(
            counts.withColumnRenamed("num_crimes_in_neighborhood", "crime_count")
        )

    def apply(self, lines: DataFrame) -> DataFrame:
        """Merge a delivery and return each listing's count before and after, with the crimes gained and lost."""
        if self.crimes.version() > self.counts.version():
            # Recover from a run that stopped after committing the crimes but before committing the counts.
            self._merge(self.crimes.changes(self.crimes.version()))
        updates = latest_per_key(
            clean_crimes(lines).filter("object_id IS NOT NULL"),
            ["object_id"],
            "line_id",
        )
        return self._merge(updates).selectExpr(
            "id",
            "crime_count - gained + lost AS crimes_before",
            "gained",
            "lost",
            "crime_count AS crimes_after",
        )

    def _merge(self, updates: DataFrame) -> DataFrame:
        """Commit the next version of both tables, unless the updates change nothing."""
        version = self.counts.version()
        counts = self.counts.read(version)
        classified = classify_changes(self.crimes.read(version), updates, "object_id")
        changes = materialize(classified.filter("change_type != 'unchanged'"))
        if changes.isEmpty():
            return counts.selectExpr("*", "0L AS gained", "0L AS lost")
        self.crimes.commit(changes, version + 1)
        counts = materialize(
            per_place(
                counts, partial(_compute_count_deltas, _index_moves(changes, self.km))
            )
            .fillna(0, ["gained", "lost"])
            .selectExpr(
                "id",
                *POINT_COLUMNS,
                "crime_count + gained - lost AS crime_count",
                "gained",
                "lost",
            )
        )
        self.counts.commit(counts.filter("gained != lost"), version + 1)
        return counts


def _index_moves(changes: DataFrame, km: float) -> SiteIndex:
    """Build a spatial index of new and relocated crimes: departures at old locations, arrivals at new ones.

    Each arrival records its origin, which is null if no neighborhood can contain both locations.
    Each cluster stores the bounding box of its origins.
    """
    moved = changes.filter(
        "NOT (latitude <=> stored.latitude AND longitude <=> stored.longitude)"
    )
    old_point = ("stored.latitude", "stored.longitude")
    within_diameter = f"{is_valid_point(*old_point)} AND {haversine_km(*POINT_COLUMNS, *old_point)} <= {double(2 * km)} + {MARGIN}"
    origin_exprs = (
        f"if({within_diameter}, stored.{name}, null) AS from_{name}"
        for name in POINT_COLUMNS
    )
    arrivals = moved.selectExpr(
        *POINT_COLUMNS, *origin_exprs, "1L AS arrived", "0L AS departed"
    )
    moves = arrivals.union(moved.selectExpr(*old_point, "null", "null", "0L", "1L"))
    bbox = {
        f"{agg}_{axis}": (agg, sql)
        for axis, sql in to_cartesian(*_ORIGIN_COLUMNS).items()
        for agg in ("min", "max")
    }
    sites = aggregate_by_point(
        moves,
        "sum(arrived) AS arrived",
        "sum(departed) AS departed",
        by=_ORIGIN_COLUMNS,
    ).selectExpr(
        "*",
        "if(from_latitude IS NULL, 0, arrived) AS may_stay",
        *(f"{sql} AS {name}" for name, (_, sql) in bbox.items()),
    )
    aggregations = dict.fromkeys(
        ["arrived", "departed", "may_stay"], "sum"
    ) | dict.fromkeys(_ORIGIN_COLUMNS, "min")
    return SiteIndex(
        sites, aggregations | {name: agg for name, (agg, _) in bbox.items()}, km
    )


def _match_moves(index: SiteIndex, probes: DataFrame) -> list[DataFrame]:
    """Join probes to moves within the radius. `stayed` counts the moves whose origin is also within it."""
    min_dist_sq = " + ".join(
        f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0D), 2D)" for a in AXES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest(max_{a} - {a}, {a} - min_{a}), 2D)" for a in AXES
    )
    chord_radius = chord_km(double(index.km))
    all_inside = f"sqrt({max_dist_sq}) < {chord_radius} - {MARGIN}"
    all_outside = f"sqrt({min_dist_sq}) > {chord_radius} + {MARGIN}"
    origin_inside = (
        f"{haversine_km(*POINT_COLUMNS, *_ORIGIN_COLUMNS)} <= {double(index.km)}"
    )
    return [
        df.selectExpr(
            "*",
            f"if({all_inside if 'members' in df.columns else origin_inside}, may_stay, 0) AS stayed",
        )
        for df in index.matches(
            probes, look_closer=f"may_stay > 0 AND NOT ({all_inside} OR {all_outside})"
        )
    ]


def _compute_count_deltas(index: SiteIndex, probes: DataFrame) -> DataFrame:
    """Count the crimes gained and lost per probe, excluding moves within the probe's neighborhood."""
    delta_dfs = [
        df.selectExpr(
            *probes.columns, "arrived - stayed AS gained", "departed - stayed AS lost"
        )
        for df in _match_moves(index, probes)
    ]
    return combine(delta_dfs, probes.columns, {"gained": "sum", "lost": "sum"})
