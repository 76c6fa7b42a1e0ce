"""Test spatial operators against brute-force results across their execution strategies."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearstay.jobs import crime_refresh
from nearstay.neighborhood.features import Neighborhoods
from nearstay.operators import interpolation, joins, zones
from nearstay.operators.components import connected_components
from nearstay.operators.interpolation import impute_from_neighbors
from nearstay.operators.nearest import nearest
from nearstay.operators.radius import (
    GridPrefilter,
    per_place,
    radius_join,
    within_radius,
)
from nearstay.operators.site_index import SiteIndex
from nearstay.session import get_shuffle_partitions, create_local_df
from tests.helpers import (
    INVALID_POINTS,
    assert_rows,
    make_edge_case_points,
    pairwise_distances,
    make_points_df,
)

PROBES = make_edge_case_points(seed=1)
SITES = make_edge_case_points(seed=2)
DISTANCE_MATRIX = pairwise_distances(PROBES, SITES)


@pytest.fixture(
    params=["plain", "crowded", "too_big_to_broadcast", "crowded+too_big_to_broadcast"]
)
def any_way(request):
    for fixture_name in set(request.param.split("+")) - {"plain"}:
        request.getfixturevalue(fixture_name)
    return request.param


@pytest.fixture
def probes(spark):
    return make_points_df(spark, PROBES, "probe")


@pytest.fixture
def sites(spark):
    return make_points_df(spark, SITES, "site")


def find_pairs_within(radius_km):
    return [
        (int(probe), int(site), DISTANCE_MATRIX[probe, site])
        for probe, site in np.argwhere(DISTANCE_MATRIX <= radius_km)
    ]


def reference_connected_components(points, radius_km):
    adjacency = pairwise_distances(points, points) <= radius_km
    labels = np.arange(len(points))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, len(points)).min(axis=1),
            labels,
        )
    return labels


@pytest.mark.parametrize("km", [0, 0.03, 2, 700, 25_000])
def test_radius_join_finds_each_pair_once(probes, sites, km):
    pairs_df = radius_join(probes, sites, km).select("probe", "site", "distance_km")
    assert_rows(
        pairs_df, find_pairs_within(km), tolerance=1e-7 if km > 20_000 else 1e-9
    )


def test_radius_join_with_salted_cells(probes, sites, too_big_to_broadcast):
    assert_rows(
        radius_join(probes, sites).select("probe", "site", "distance_km"),
        find_pairs_within(2),
    )


def test_radius_join_boundary_is_inclusive(spark):
    probe_df = make_points_df(spark, [(43.7, -79.4)], "probe")
    site_df = make_points_df(spark, [(43.7179, -79.39)], "site")
    distance_km = radius_join(probe_df, site_df, 3).first().distance_km
    assert radius_join(probe_df, site_df, distance_km).count() == 1
    assert (
        radius_join(probe_df, site_df, float(np.nextafter(distance_km, 0))).count() == 0
    )


@pytest.mark.parametrize(
    "center", [(43.7, -79.4), (-40, 179.999), (89.999, 10), (-90, 0), (0, 0)]
)
def test_within_radius(sites, center):
    distances = pairwise_distances([center], SITES)[0]
    expected = [(int(site), distances[site]) for site in np.flatnonzero(distances <= 2)]
    assert_rows(within_radius(sites, *center).select("site", "distance_km"), expected)


def test_rejects_invalid_coordinates_and_negative_radius(probes, sites):
    with pytest.raises(ValueError, match="not a place"):
        within_radius(sites, 91, 0)
    with pytest.raises(ValueError, match="at least 0"):
        radius_join(probes, sites, -1)


def test_index_attaches_aggregates_to_probes(probes, sites, any_way):
    points_df = sites.selectExpr("*", "1L AS sites", "site AS highest")
    index = SiteIndex.of_points(points_df, {"sites": "sum", "highest": "max"})
    assert (len(index.levels) > 2) == ("crowded" in any_way)

    expected = [(-i, None, None) for i in range(1, len(INVALID_POINTS) + 1)]
    for probe, distances in enumerate(DISTANCE_MATRIX):
        neighbor_ids = np.flatnonzero(distances <= 2).tolist()
        expected.append(
            (probe, len(neighbor_ids) or None, max(neighbor_ids, default=None))
        )
    assert_rows(index.attach(probes).select("probe", "sites", "highest"), expected)


def test_index_aggregates_by_group_with_per_probe_radius(probes, sites, crowded):
    index = SiteIndex.of_points(
        sites.selectExpr("*", "site % 2 AS kind", "1L AS sites"),
        {"sites": "sum"},
        by=["kind"],
    )
    expected = {}
    for probe, site, distance_km in find_pairs_within(2):
        if distance_km <= 0.5 + probe % 3 / 2:
            expected[probe, site % 2] = expected.get((probe, site % 2), 0) + 1
    radius_expr = "(0.5D + probe % 3 / 2)"

    totals_df = index.totals(probes, radius_expr)
    assert_rows(
        totals_df.select("probe", "kind", "sites"),
        [(*key, count) for key, count in expected.items()],
    )
    same_kind_df = index.totals(
        probes.selectExpr("*", "probe % 2 AS kind"), radius_expr
    )
    expected_same_kind = [
        (probe, count) for (probe, kind), count in expected.items() if kind == probe % 2
    ]
    assert_rows(same_kind_df.select("probe", "sites"), expected_same_kind)


def test_large_index_traversal_keeps_each_probe_in_one_partition(
    probes, sites, crowded, too_big_to_broadcast
):
    match_dfs = SiteIndex(sites, {}, 2.0).matches(probes)
    partition_ids_df = joins.union_all(
        df.selectExpr("probe", "spark_partition_id() AS task").checkpoint()
        for df in match_dfs
    )
    probe_partitions = partition_ids_df.distinct().collect()
    assert len(match_dfs) > 3
    assert len(probe_partitions) == (DISTANCE_MATRIX <= 2).any(axis=1).sum()


@pytest.mark.parametrize(("piece_bytes", "clusters_fit"), [(6000, True), (1000, False)])
def test_split_zones_count_each_site_once(
    probes, sites, crowded, too_big_to_broadcast, monkeypatch, piece_bytes, clusters_fit
):
    monkeypatch.setattr(zones, "ZONE_CELLS", 2)
    monkeypatch.setattr(zones, "PIECE_BYTES", piece_bytes)
    index = SiteIndex.of_points(
        sites.selectExpr("*", "site % 2 AS kind"), {"site": "sum"}, by=["kind"]
    )
    assert index._clusters_fit_pieces() == clusters_fit
    expected = {}
    for probe, site, _ in find_pairs_within(2):
        expected[probe, site % 2] = expected.get((probe, site % 2), 0) + site
    assert_rows(
        index.totals(probes).select("probe", "kind", "site"),
        [(*key, total) for key, total in expected.items()],
    )


@pytest.mark.parametrize(
    "any_way", ["plain", "crowded+too_big_to_broadcast"], indirect=True
)
def test_each_location_is_queried_once_for_all_radii(
    probes, sites, any_way, monkeypatch
):
    location_counts = []
    original_matches = SiteIndex.matches
    radii_m = [2000, 30, 4000, 500]

    def spy_on_matches(index, locations_df, *args):
        location_counts.append(locations_df.count())
        return original_matches(index, locations_df, *args)

    monkeypatch.setattr(SiteIndex, "matches", spy_on_matches)
    features_df = Neighborhoods(crimes=sites, km=4).describe_at(probes, radii_m)
    expected = [
        (-i, radius_m, 0)
        for i in range(1, len(INVALID_POINTS) + 1)
        for radius_m in radii_m
    ]
    for radius_m in radii_m:
        expected += [
            (probe, radius_m, int(count))
            for probe, count in enumerate(
                (DISTANCE_MATRIX <= radius_m / 1000).sum(axis=1)
            )
        ]
    assert_rows(
        features_df.select("probe", "radius_m", "num_crimes_in_neighborhood"), expected
    )
    assert location_counts == [len(np.unique(PROBES, axis=0))]


def test_all_groups_of_a_probe_are_aggregated_in_one_partition(
    probes, sites, too_big_to_broadcast
):
    index = SiteIndex.of_points(
        sites.selectExpr("*", "site % 7 AS kind", "1L AS sites"),
        {"sites": "sum"},
        by=["kind"],
    )
    totals = (
        index.totals(probes).selectExpr("*", "spark_partition_id() AS task").collect()
    )
    assert sum(row.sites for row in totals) == (DISTANCE_MATRIX <= 2).sum()
    assert (
        len({(row.probe, row.task) for row in totals})
        == (DISTANCE_MATRIX <= 2).any(axis=1).sum()
    )


def make_dense_points(spark, num_points):
    """Return distinct points distributed uniformly over a square about 4 km wide."""
    return spark.range(num_points, numPartitions=4).selectExpr(
        "id",
        "43.68D + .036D * rand(1) AS latitude",
        "-79.425D + .05D * rand(99) AS longitude",
    )


def test_skewed_location_is_computed_once_and_joined_back_across_partitions(
    spark, too_big_to_broadcast
):
    def add_constant_column(locations_df):
        assert locations_df.count() == 1
        return locations_df.selectExpr("*", "7 AS finding")

    homes_df = spark.range(100_000).selectExpr(
        "id", "43.7D + id DIV 100000 AS latitude", "-79.4D AS longitude"
    )
    partition_counts = (
        per_place(homes_df, add_constant_column)
        .where("finding = 7")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_counts)
        == 100_000
        > 4 * max(row["count"] for row in partition_counts)
    )


@pytest.mark.parametrize("lists_pairs", [False, True])
def test_per_place_uses_all_shuffle_partitions_for_small_input(spark, lists_pairs):
    def add_partition_id(locations_df):
        matches_df = (
            radius_join(locations_df, make_dense_points(spark, 500).drop("id"))
            if lists_pairs
            else locations_df
        )
        partition_ids_df = matches_df.selectExpr("*", "spark_partition_id() AS task")
        return partition_ids_df.groupBy(locations_df.columns).agg(
            F.max("task").alias("task")
        )

    result_df = per_place(make_dense_points(spark, 500), add_partition_id, how="inner")
    assert result_df.select("task").distinct().count() == get_shuffle_partitions(spark)


@pytest.mark.parametrize("groups", [1, 400])
def test_match_count_scales_sublinearly_with_site_density(spark, groups):
    probes = make_dense_points(spark, 20)
    match_counts = []
    for num_sites in (25_000, 100_000):
        sites = make_dense_points(spark, num_sites).selectExpr(
            "latitude", "longitude", f"id % {groups} AS kind", "1L AS sites"
        )
        index = SiteIndex(sites, {"sites": "sum"}, 2.0, by=["kind"])
        match_counts.append(sum(df.count() for df in index.matches(probes)))
    assert match_counts[1] < 3.2 * match_counts[0]
    expected_df = radius_join(probes, sites).groupBy("id", "kind").count()
    assert_rows(
        index.totals(probes).select("id", "kind", "sites"), expected_df.collect()
    )


def test_moved_crimes_are_counted_exactly_from_clusters(spark):
    probes = make_dense_points(spark, 20)
    match_counts = []
    for num_crimes in (25_000, 100_000):
        offset_expr = "CASE id % 500 WHEN 0 THEN null WHEN 1 THEN 1D WHEN 2 THEN .02D ELSE .0002D END"
        changes_df = make_dense_points(spark, num_crimes).selectExpr(
            "*", f"struct(latitude + {offset_expr} AS latitude, longitude) AS stored"
        )
        index = crime_refresh._index_moves(changes_df, 2.0)
        match_counts.append(
            sum(df.count() for df in crime_refresh._match_moves(index, probes))
        )
    assert match_counts[1] < 3.2 * match_counts[0]
    probe_coords = probes.orderBy("id").drop("id").toPandas()
    location_dfs = changes_df.select("latitude", "longitude"), changes_df.select(
        "stored.*"
    )
    is_in_radius, was_in_radius = (
        pairwise_distances(probe_coords, df.toPandas()) <= 2 for df in location_dfs
    )
    expected = zip(
        range(20),
        (is_in_radius & ~was_in_radius).sum(axis=1).tolist(),
        (was_in_radius & ~is_in_radius).sum(axis=1).tolist(),
    )
    assert_rows(
        crime_refresh._compute_count_deltas(index, probes).select(
            "id", "gained", "lost"
        ),
        expected,
    )


def test_index_aggregates_updated_values(probes, sites, crowded):
    index = SiteIndex(
        sites.selectExpr("latitude", "longitude", "0L AS amount"),
        {"amount": "sum"},
        2.0,
    )
    totals_df = index.refilled(
        sites.selectExpr("latitude", "longitude", "site AS amount")
    ).totals(probes)
    expected = [
        (probe, int(np.flatnonzero(distances <= 2).sum()))
        for probe, distances in enumerate(DISTANCE_MATRIX)
        if min(distances) <= 2
    ]
    assert_rows(totals_df.select("probe", "amount"), expected)


def test_grid_prefilter_has_no_false_negatives(probes, sites):
    candidate_ids = {
        row.site
        for row in GridPrefilter(probes.where("latitude < 0"), 2)
        .rows_in(sites)
        .collect()
    }
    min_distances = DISTANCE_MATRIX[PROBES[:, 0] < 0].min(axis=0)
    assert (
        set(np.flatnonzero(min_distances <= 2))
        <= candidate_ids
        <= set(np.flatnonzero(min_distances <= 6))
    )


def test_nearest_finds_neighbors_at_any_distance(probes, sites, any_way):
    site_ids = np.flatnonzero(
        (SITES[:, 0] > 40) & (SITES[:, 0] < 50) | (np.arange(len(SITES)) % 12 == 0)
    )
    index = SiteIndex(sites.where(F.col("site").isin(site_ids.tolist())), {}, 1.0)
    expected = [
        (probe, rank, int(site), distances[site])
        for probe, distances in enumerate(DISTANCE_MATRIX)
        for rank, site in enumerate(
            site_ids[np.argsort(distances[site_ids], kind="stable")[:4]], 1
        )
    ]
    neighbors_df = nearest(index, probes, 4, ["site"])
    assert_rows(
        neighbors_df.select("probe", "distance_rank", "site", "distance_km"), expected
    )


def test_nearest_with_fewer_than_k_sites(probes, sites):
    neighbors_df = nearest(
        SiteIndex(sites.where("site IN (0, 1)"), {}, 1.0), probes, 5, ["site"]
    )
    assert neighbors_df.count() == 2 * len(PROBES)


def test_connected_components_match_brute_force(spark, any_way):
    across_date_line = np.column_stack(
        [np.zeros(400), (np.arange(400) * 0.004 + 179.2 + 180) % 360 - 180]
    )
    across_equator = np.column_stack([np.arange(-150, 150) * 0.004, np.full(300, 90.0)])
    points = np.random.default_rng(3).permutation(
        np.concatenate([SITES, across_date_line, across_equator])
    )
    components_df = connected_components(make_points_df(spark, points, "id"), "id", 0.5)
    assert_rows(
        components_df.select("id", "component"),
        enumerate(reference_connected_components(points, 0.5).tolist()),
    )


@pytest.mark.parametrize("block_unknowns", [1500, 100])
def test_imputed_values_solve_laplacian_system(spark, monkeypatch, block_unknowns):
    monkeypatch.setattr(interpolation, "BLOCK_UNKNOWNS", block_unknowns)
    rng = np.random.default_rng(4)
    chain = np.column_stack([10 + np.arange(250) * 0.015, np.full(250, 20.0)])
    points = np.concatenate([SITES, [(60, 60), (60, 60.01)], chain])
    values = np.where(
        rng.random(len(points)) < 0.2, rng.uniform(20, 100, len(points)), np.nan
    )
    values[len(SITES) :] = np.nan
    values[[-250, -1]] = 20, 100

    adjacency = (pairwise_distances(points, points) <= 2) & ~np.eye(
        len(points), dtype=bool
    )
    is_known = ~np.isnan(values)
    components = reference_connected_components(points, 2)
    is_imputable = ~is_known & np.isin(components, components[is_known])
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    solution = np.linalg.solve(
        laplacian[np.ix_(is_imputable, is_imputable)],
        adjacency[np.ix_(is_imputable, is_known)] @ values[is_known],
    )
    expected = dict.fromkeys(range(len(points))) | dict(
        zip(np.flatnonzero(is_imputable).tolist(), solution)
    )

    records = [
        (i, *points[i], values[i] if is_known[i] else None) for i in range(len(points))
    ]
    df = create_local_df(
        spark, records, "id long, latitude double, longitude double, rating double"
    )
    assert_rows(
        impute_from_neighbors(df, "id", "rating", 2).select("id", "estimate"),
        expected.items(),
    )
