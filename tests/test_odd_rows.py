"""Test approximations and models that have no reference SQL on small, synthetic edge cases."""

import numpy as np
import pytest

from nearstay import schemas
from nearstay.models import median_line, segments
from nearstay.models.intervals import PriceRanges
from nearstay.models.linear_studies import run_ablation, cross_validate_by_area
from nearstay.models.median_line import fit_median_regression
from nearstay.models.price_model import KINDS, PriceModel
from nearstay.models.segments import with_segments
from nearstay.models.selection import compare_with_details
from nearstay.neighborhood.crimes import estimate_distinct_incidents
from nearstay.neighborhood.variants import compute_approximate_counts
from nearstay.reports.features import approximate_quantiles, compute_correlations
from nearstay.schemas import FEATURES
from nearstay.sources.staged import StagedTables
from tests.helpers import (
    INVALID_POINTS,
    assert_rows,
    make_edge_case_points,
    pairwise_distances,
    make_points_df,
    table,
)

HOMES = make_edge_case_points(seed=5)
SITES = make_edge_case_points(seed=6, per_place=120)
DISTANCE_MATRIX = pairwise_distances(HOMES, SITES)

EXAMPLES_SCHEMA = schemas.schema(
    *schemas.FEATURE_TABLE,
    line_id=schemas.LONG,
    split=schemas.TEXT,
    accommodates=schemas.INT,
    room_type=schemas.TEXT,
    property_type=schemas.TEXT,
    cancellation_policy=schemas.TEXT,
)


def make_examples(spark, *overrides):
    """Build a feature DataFrame with one row per dict of overrides, applied on top of shared defaults."""
    defaults = dict.fromkeys(FEATURES, 1) | {"price": 80.0, "split": "train"}
    return table(
        spark,
        EXAMPLES_SCHEMA,
        *(
            defaults | {"id": i, "line_id": i} | fields
            for i, fields in enumerate(overrides)
        ),
    )


def test_approximate_counts_stay_within_bounds_at_edge_case_coordinates(spark):
    sites_df = make_points_df(spark, SITES, "site").selectExpr(
        "*", "double(null) AS stars"
    )
    actual = compute_approximate_counts(
        StagedTables(
            make_points_df(spark, HOMES, "id"), sites_df, sites_df.union(sites_df)
        )
    ).collect()
    assert len(actual) == len(HOMES) + len(INVALID_POINTS)
    for home_id, business_count, crime_count in actual:
        lower, upper = (
            (DISTANCE_MATRIX[home_id] <= km).sum() if home_id >= 0 else 0
            for km in (1.8, 2.2)
        )
        assert lower <= business_count <= upper
        assert crime_count == 2 * business_count


def test_incidents_are_deduplicated_across_locations(spark, crowded):
    def get_event_id(site):
        return [None, 0, site // 40, 10_000 + site][site % 4]

    event_id_expr = "CASE site % 4 WHEN 1 THEN 0 WHEN 2 THEN site DIV 40 WHEN 3 THEN 10000 + site END AS event_id"
    crimes_df = make_points_df(spark, SITES, "site").selectExpr("*", event_id_expr)
    for home_id, estimate in estimate_distinct_incidents(
        make_points_df(spark, HOMES, "id"), crimes_df.union(crimes_df)
    ).collect():
        nearby_sites = (
            np.flatnonzero(DISTANCE_MATRIX[home_id] <= 2) if home_id >= 0 else []
        )
        assert estimate == len({get_event_id(site) for site in nearby_sites} - {None})


@pytest.mark.parametrize("kind", KINDS)
def test_predicts_constant_training_price_and_null_for_incomplete_features(spark, kind):
    model = PriceModel.fit(make_examples(spark, *[{}] * 40), kind)
    test_df = make_examples(
        spark,
        {},
        {"beds": None},
        {"bathrooms": float("nan")},
        {"bedrooms": float("-inf")},
    )
    assert_rows(
        model.predict(test_df).select("id", "prediction"),
        [(0, 80.0), (1, None), (2, None), (3, None)],
    )


@pytest.mark.parametrize("prices", [[80.0], [80.0, 90.0, 100.0]])
def test_forest_on_tiny_dataset_predicts_within_training_price_range(spark, prices):
    df = make_examples(spark, *({"price": price, "beds": price} for price in prices))
    for row in PriceModel.fit(df, "forest").predict(df).collect():
        assert min(prices) <= row.prediction <= max(prices)


def test_null_and_unseen_categories_do_not_drop_rows(spark):
    train = [
        {"room_type": room, "price": price}
        for room, price in (("Entire home", 200.0), (None, 50.0))
    ] * 20
    test = [
        {"split": "test", "room_type": room, "price": 999.0}
        for room in ("Entire home", None, "Treehouse")
    ]
    scored = (
        compare_with_details(make_examples(spark, *train, *test))
        .where("split = 'test'")
        .orderBy("id")
        .collect()
    )
    assert [row.base_prediction for row in scored] == pytest.approx([125] * 3)
    assert [row.detailed_prediction for row in scored[:2]] == pytest.approx([200, 50])
    assert 50 <= scored[2].detailed_prediction <= 200


def test_prediction_intervals_are_finite_and_ordered_for_extreme_features(spark):
    model = PriceRanges.fit(
        make_examples(
            spark, *({"beds": i % 5, "price": 20.0 * i - 40} for i in range(30))
        )
    )
    for row in model.predict(
        make_examples(spark, {}, {"beds": 1e300}, {"beds": -1e300}, {"bathrooms": 0})
    ).collect():
        assert -np.inf < row.low_price <= row.prediction <= row.high_price < np.inf


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    actual = with_segments(make_examples(spark, *[{}, {"beds": 9}] * 5)).toPandas()
    assert sorted(actual.groupby("segment").beds.agg(list)) == [[1] * 5, [9] * 5]
    np.testing.assert_allclose(actual.squared_distance, 0, atol=1e-20)


def test_median_regression_on_constant_features_fits_median_price(spark):
    fit_df = fit_median_regression(
        make_examples(
            spark, *({"price": price} for price in (0.0, 70.0, 80.0, 90.0, 999.0))
        )
    )
    assert fit_df.first().mae == pytest.approx((80 + 10 + 0 + 10 + 919) / 5, rel=1e-3)


def test_fit_raises_on_non_convergence(spark, monkeypatch):
    df = make_examples(
        spark, *({"beds": i % 3, "price": float(i**3)} for i in range(9))
    )
    monkeypatch.setattr(median_line, "PATIENCE", 2)
    with pytest.raises(ArithmeticError, match="stalled"):
        fit_median_regression(df, tolerance=-0.5)
    monkeypatch.setattr(segments, "SETTLED_SHARE", 1.1)
    with pytest.raises(ArithmeticError, match="settle"):
        with_segments(df, starts=1)


def test_linear_fits_handle_values_that_overflow_when_squared(spark):
    rng = np.random.default_rng(0)
    homes = [
        dict(zip(FEATURES, values)) for values in rng.integers(1, 9, (40, 8)).tolist()
    ]
    homes[0]["beds"] = 1e200
    points = ({"latitude": float(i % 4), "longitude": 0.0} for i in range(40))
    df = make_examples(
        spark,
        *(
            home | point | {"price": 30.0 * home["bedrooms"]}
            for home, point in zip(homes, points)
        ),
    )
    for row in PriceModel.fit(df, "linear").predict(df).collect():
        assert row.prediction == pytest.approx(row.price)
    assert fit_median_regression(df).first().mae < 1e-3
    assert {row.mse for row in run_ablation(df).collect()} == {0}
    assert [
        area.mse for area in cross_validate_by_area(df).orderBy("area_row").collect()
    ][1:] == [0, 0, 0]
    for row in PriceRanges.fit(df).predict(df).collect():
        assert row.prediction == pytest.approx(row.price, rel=0.1)


def test_ablation_gain_is_null_for_perfect_fit(spark):
    df = make_examples(spark, *({"beds": i, "price": 0.1 * i + 7} for i in range(20)))
    assert {(row.mse, row.gain) for row in run_ablation(df).collect()} == {(0, None)}


def test_constant_features_have_quantiles_but_no_correlation(spark):
    df = make_examples(
        spark,
        *(
            {"beds": i, "price": -(i**3), "avg_business_rating": 0.1}
            for i in range(1, 8)
        ),
    )
    [pair] = (
        compute_correlations(df)
        .dropna(how="all", subset=["pearson", "spearman"])
        .collect()
    )
    assert (pair.feature_a, pair.feature_b, pair.spearman) == (
        "beds",
        "price",
        pytest.approx(-1),
    )
    medians = dict(
        approximate_quantiles(df).where("percentile = 50").drop("percentile").collect()
    )
    assert medians == dict.fromkeys(FEATURES, 1) | {
        "beds": 4,
        "price": -64,
        "avg_business_rating": 0.1,
    }
