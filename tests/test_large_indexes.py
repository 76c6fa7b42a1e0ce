"""Tests for materialization and shuffles in large-index searches, using a synthetic downtown and a distant town."""

import numpy as np
import pytest

from nearstay.neighborhood.crimes import compute_crime_mix
from nearstay.neighborhood.features import Neighborhoods
from nearstay.operators import joins, radius, site_index, zones
from nearstay.operators.joins import measured
from nearstay.operators.site_index import SiteIndex
from tests.helpers import (
    INVALID_POINTS,
    assert_rows,
    make_edge_case_points,
    pairwise_distances,
    make_points_df,
)

DOWNTOWN_POINTS = np.random.default_rng(1).normal((43.7, -79.4), 0.004, (300, 2))
TOWN_POINTS = np.random.default_rng(2).normal((45.2, -77.1), 0.0005, (60, 2))
POINTS = np.concatenate([DOWNTOWN_POINTS, TOWN_POINTS])
HOMES = POINTS[::6] + (0.017, 0)
DISTANCE_MATRIX = pairwise_distances(HOMES, POINTS)


@pytest.fixture
def large_levels(crowded, too_big_to_broadcast, monkeypatch):
    """Treat every index level as large, with both areas dense but only the downtown above the split threshold."""
    monkeypatch.setattr(site_index, "LARGE_LEVEL_BYTES", 0)
    monkeypatch.setattr(site_index, "PACKED_SITES", len(TOWN_POINTS))


@pytest.fixture
def stored_answers(large_levels, monkeypatch):
    """Treat any number of homes as a large input and capture the intermediate results materialized for them."""
    materialized = []

    def measured_spy(results_df):
        materialized.append(measured(results_df))
        return materialized[-1]

    monkeypatch.setattr(site_index, "FEW_ROWS", 0, raising=False)
    monkeypatch.setattr(radius, "measured", measured_spy)
    return materialized


def test_large_index_splits_only_cells_above_threshold(spark, large_levels):
    points_df = make_points_df(spark, POINTS, "site").selectExpr(
        "*", "site % 2 AS period"
    )
    index = SiteIndex.of_points(points_df, {"site": "sum"}, by=["period"])
    top_level, child_level = index.levels
    assert top_level.sites.rows.filter("site_latitude > 45").count() == len(TOWN_POINTS)
    assert child_level.sites.rows.count() > len(DOWNTOWN_POINTS) / 2
    assert top_level.sites.size_bytes == measured(top_level.sites.rows).size_bytes

    expected = {}
    for home, site in np.argwhere(DISTANCE_MATRIX <= 2).tolist():
        expected[home, site % 2] = expected.get((home, site % 2), 0) + site
    totals_df = index.totals(make_points_df(spark, HOMES, "home"))
    assert_rows(
        totals_df.select("home", "period", "site"),
        [(*key, total) for key, total in expected.items()],
    )


def test_homes_outside_split_cells_use_top_level_for_all_radii(
    spark, large_levels, monkeypatch
):
    captured_dfs = []
    original_combine = site_index.combine
    radii_m = [500, 1000, 2000, 4000]

    def combine_spy(partial_dfs, *args):
        captured_dfs.extend(partial_dfs)
        return original_combine(partial_dfs, *args)

    monkeypatch.setattr(site_index, "combine", combine_spy)
    neighborhoods = Neighborhoods(crimes=make_points_df(spark, POINTS, "site"), km=4)
    features_df = neighborhoods.describe_at(
        make_points_df(spark, HOMES, "home").filter("home >= 0"), radii_m
    )
    assert [df.filter("latitude > 45").count() > 0 for df in captured_dfs] == [
        True,
        False,
        False,
        False,
        False,
    ]
    expected = [
        (home, m, int((distances <= m / 1000).sum()))
        for home, distances in enumerate(DISTANCE_MATRIX)
        for m in radii_m
    ]
    assert_rows(
        features_df.select("home", "radius_m", "num_crimes_in_neighborhood"), expected
    )


def test_totals_outside_split_cells_are_not_materialized_or_shuffled(
    spark, stored_answers, capsys
):
    radii_m = [500, 1000, 2000, 4000]
    neighborhoods = Neighborhoods(crimes=make_points_df(spark, POINTS, "site"), km=4)
    features_df = neighborhoods.describe_at(
        make_points_df(spark, HOMES, "home").filter("home >= 0"), radii_m
    )
    expected = [
        (home, m, int((distances <= m / 1000).sum()))
        for home, distances in enumerate(DISTANCE_MATRIX)
        for m in radii_m
    ]
    assert_rows(
        features_df.select("home", "radius_m", "num_crimes_in_neighborhood"), expected
    )

    (materialized,) = stored_answers
    assert_rows(
        materialized.rows.select("latitude", "longitude"),
        HOMES[HOMES[:, 0] < 45].tolist(),
    )
    features_df.explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert not any(zones.TASK in line for line in shuffles)


@pytest.mark.parametrize("piece_bytes", [zones.PIECE_BYTES, 2**12])
def test_preserves_duplicate_rows_and_input_columns_inside_and_outside_zones(
    spark, stored_answers, monkeypatch, piece_bytes
):
    monkeypatch.setattr(zones, "PIECE_BYTES", piece_bytes)
    sites = np.concatenate([make_edge_case_points(seed=2), TOWN_POINTS])
    radii_m = [2000, 30, 4000]
    duplicate_points = [TOWN_POINTS[0]] * 80
    distant_points = [TOWN_POINTS[0] + (0.04, 0), (10, 10)]
    points = np.concatenate(
        [make_edge_case_points(seed=1), duplicate_points, distant_points]
    )
    homes_df = make_points_df(spark, points, "x").selectExpr(
        "*", "string(null) AS zone_id"
    )
    businesses_df = make_points_df(spark, sites, "site").selectExpr(
        "*", "double(nullif(site % 5, 0)) AS stars"
    )
    features_df = Neighborhoods(businesses=businesses_df, km=4).describe_at(
        homes_df.union(homes_df), radii_m
    )

    expected = [
        (-i, None, m, 0, None)
        for i in range(1, len(INVALID_POINTS) + 1)
        for m in radii_m
    ]
    for home, distances in enumerate(pairwise_distances(points, sites)):
        for m in radii_m:
            stars = np.flatnonzero(distances <= m / 1000) % 5
            expected.append(
                (
                    home,
                    None,
                    m,
                    len(stars),
                    float(stars[stars > 0].mean()) if stars.any() else None,
                )
            )
    assert_rows(features_df.drop("latitude", "longitude"), expected * 2)


def test_single_hotspot_search_uses_all_cores(spark, large_levels, monkeypatch):
    monkeypatch.setattr(joins, "LEFT_PIECE_ROWS", len(DOWNTOWN_POINTS))
    monkeypatch.setattr(zones, "FEW_PROBES", 1, raising=False)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    index = SiteIndex(make_points_df(spark, DOWNTOWN_POINTS[:8], "site"), {}, 4.0)
    (matches_df,) = index.matches(make_points_df(spark, DOWNTOWN_POINTS, "home"))
    partition_counts = (
        matches_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert len(partition_counts) == 4
    assert (
        sum(row["count"] for row in partition_counts)
        == (pairwise_distances(DOWNTOWN_POINTS, DOWNTOWN_POINTS[:8]) <= 4).sum()
    )


def test_crime_mix_does_not_reshuffle_location_totals(
    spark, too_big_to_broadcast, monkeypatch, capsys
):
    shuffle_counts = []
    original_totals = SiteIndex.totals

    def record_shuffle_count(df):
        df.explain()
        shuffle_counts.append(
            capsys.readouterr().out.count("Exchange hashpartitioning")
        )
        return df

    monkeypatch.setattr(
        SiteIndex,
        "totals",
        lambda index, probes: record_shuffle_count(original_totals(index, probes)),
    )
    monkeypatch.setattr(
        radius,
        "measured",
        lambda results_df: measured(record_shuffle_count(results_df)),
    )
    crimes_df = make_points_df(spark, TOWN_POINTS[:8], "site").selectExpr(
        "*",
        "if(site < 5, 'Theft', 'Assault') AS mci",
        "substr('bBbBaxyy', int(site) + 1, 1) AS offence",
    )
    crime_mix_df = compute_crime_mix(
        make_points_df(spark, TOWN_POINTS[:1], "id"), crimes_df
    )
    assert_rows(
        crime_mix_df, [(0, "Theft", 5, 5 / 8, "B"), (0, "Assault", 3, 3 / 8, "y")]
    )
    totals_shuffle_count, result_shuffle_count = shuffle_counts
    assert result_shuffle_count == totals_shuffle_count > 0
