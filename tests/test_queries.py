"""Test named queries against their reference SQL, or against their invariants when there is no SQL equivalent."""

import csv
import importlib
import math
import os

import numpy as np
import pytest

from nearstay.plans import features_sql, ingest_sql, surroundings_sql
from nearstay.plans.catalog import QUERIES
from tests.helpers import (
    assert_matches_sql,
    pairwise_distances,
    connect_duckdb,
    write_data_dir,
)


def get_query_sql(name):
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


@pytest.fixture
def run(spark, data_dir):
    return (
        lambda name, index_cols: QUERIES[name](spark, data_dir)
        .toPandas()
        .set_index(index_cols)
        .sort_index()
    )


@pytest.fixture
def ask(data_dir):
    return (
        lambda sql, index_cols: connect_duckdb(data_dir)
        .sql(sql)
        .df()
        .set_index(index_cols)
        .sort_index()
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_query_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), get_query_sql(name), data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_nulls_and_duplicates(spark, data_dir, name):
    edge_case_dir = os.path.join(os.path.dirname(data_dir), "odd")
    if not os.path.isdir(edge_case_dir):
        pytest.skip("The test data have no folder of odd rows.")
    if get_query_sql(name):
        assert_matches_sql(
            QUERIES[name](spark, edge_case_dir), get_query_sql(name), edge_case_dir
        )
    else:
        assert QUERIES[name](spark, edge_case_dir).collect()


@pytest.mark.parametrize(
    "name", ["business_mix_per_listing", "refresh_crime_counts", "isolated_listings"]
)
def test_query_matches_reference_sql_with_dense_cells(spark, data_dir, crowded, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), get_query_sql(name), data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "build_feature_table",
        "coordinate_quality",
        "feature_correlations",
        "profile_features",
        "amenity_prices",
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, tmp_path, name):
    empty_dir = write_data_dir(tmp_path)
    assert_matches_sql(QUERIES[name](spark, empty_dir), get_query_sql(name), empty_dir)


@pytest.mark.parametrize(
    "name", ["augment_listings", "listing_business_pairs", "best_value_per_search"]
)
def test_plan_uses_equi_joins_without_python_udfs(spark, tiny_data_dir, capsys, name):
    QUERIES[name](spark, tiny_data_dir).explain()
    plan = capsys.readouterr().out
    assert "HashJoin" in plan
    assert not any(
        keyword in plan
        for keyword in ("Cartesian", "NestedLoop", "Python", "SinglePartition")
    )


def test_bounding_box_filter_is_pushed_down_to_scan(spark, tiny_data_dir, capsys):
    QUERIES["points_near_home"](spark, tiny_data_dir).explain("formatted")
    assert "GreaterThanOrEqual(latitude,43.68" in capsys.readouterr().out


def test_listing_versions_are_pruned_before_shuffle(spark, tiny_data_dir, capsys):
    QUERIES["sample_listings"](spark, tiny_data_dir).explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert "amenities" not in pre_shuffle_plan


def test_formatted_businesses_round_trip_through_csv(run, ask):
    records = list(csv.reader(run("format_delimited", "business_id").line))
    businesses = ask(ingest_sql.STAGE_BUSINESSES, "business_id")
    assert {len(record) for record in records} == {10}
    assert [record[1] for record in records] == list(businesses.name.fillna(""))


def test_sample_contains_about_ten_percent_of_listings(run, ask):
    sample = run("sample_listings", "id")
    listings = ask(ingest_sql.STAGE_LISTINGS, "id")
    assert abs(len(sample) - len(listings) / 10) <= 1.5 * math.sqrt(len(listings)) + 1
    assert sample.price.equals(listings.price[sample.index])


def test_sampled_feature_table_differs_only_in_business_features(run, ask):
    sample = run("build_sampled_feature_table", "id")
    full = ask(features_sql.BUILD_FEATURE_TABLE, "id").loc[sample.index]
    count_col = "num_businesses_in_neighborhood"
    other_cols = sample.columns.drop([count_col, "avg_business_rating"])
    assert sample[other_cols].equals(full[other_cols])
    assert sample[count_col].between(1, full[count_col]).all()
    assert 0 < sample[count_col].sum() < full[count_col].sum() / 4


def test_approximate_counts_are_bounded_by_inner_and_outer_radius_counts(run, ask):
    approx_counts = run("approx_neighborhood_counts", "id")
    inner, outer = (
        ask(
            features_sql.with_neighborhood_stats(
                features_sql.LISTING_POINTS, "id", km=km
            ),
            "id",
        )
        for km in (1.8, 2.2)
    )
    for kind in ("businesses", "crimes"):
        exact_col = f"num_{kind}_in_neighborhood"
        assert (
            approx_counts[f"approx_{kind}"]
            .between(inner[exact_col], outer[exact_col])
            .all()
        )


def test_incident_estimates_are_within_relative_error_bound(run, ask):
    estimates = run("approx_incidents_nearby", "id").approx_incidents
    exact = ask(surroundings_sql.EXACT_INCIDENTS_NEARBY, "id").incidents
    assert ((estimates - exact).abs() <= 0.03 * exact).all()


def test_approximate_quantiles_are_within_rank_error_bound(run, ask):
    quantiles = run("approx_feature_quantiles", ["feature", "percentile"]).approx_value
    rows = ask(ingest_sql.VALID_FEATURE_ROWS, "line_id")
    assert len(quantiles) == 9 * 7
    rank_tolerance = 0.001 * len(rows) + 1
    for (feature, percentile), value in quantiles.items():
        assert (rows[feature] == value).any()
        min_rank = (rows[feature] < value).sum()
        max_rank = (rows[feature] <= value).sum()
        assert (
            min_rank - rank_tolerance
            <= percentile / 100 * len(rows)
            <= max_rank + rank_tolerance
        )


def test_imputed_ratings_equal_neighbor_mean(run, ask):
    listings = ask(ingest_sql.STAGE_LISTINGS, "id").join(
        run("fill_review_scores", "id")
    )
    assert (listings.origin == "own").equals(
        listings.rating == listings.review_scores_rating
    )
    assert (listings.origin == "none").equals(listings.rating.isna())

    valid_listings = listings[
        (listings.latitude.abs() <= 90) & (listings.longitude.abs() <= 180)
    ]
    points = valid_listings[["latitude", "longitude"]]
    adjacency = (pairwise_distances(points, points) <= 2) & ~np.eye(
        len(valid_listings), dtype=bool
    )
    assert (valid_listings.origin == "estimated").any()
    for neighbor_mask, origin, rating in zip(
        adjacency, valid_listings.origin, valid_listings.rating
    ):
        if origin != "own":
            assert rating == pytest.approx(
                valid_listings.rating[neighbor_mask].mean(), abs=1e-9, nan_ok=True
            )
