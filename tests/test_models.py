"""Validate models against NumPy references, their mathematical definitions, and held-out data."""

import math
from itertools import combinations

import numpy as np
import pytest

from nearstay import schemas
from nearstay.models import linear_studies, trees
from nearstay.models.median_line import fit_median_regression
from nearstay.models.price_model import NoTrainingRows, PriceModel
from nearstay.models.saved import get_latest_valid_model
from nearstay.models.scaling import DIVISORS
from nearstay.operators.sampling import with_fold, with_split
from nearstay.plans import features_sql, ingest_sql, inputs, pricing_sql
from nearstay.plans.catalog import QUERIES
from nearstay.sources.workspace import materialize
from tests.helpers import assert_matches_sql, connect_duckdb, table, write_data_dir

FEATURES = list(schemas.FEATURES)


@pytest.fixture(scope="module")
def examples(spark, data_dir):
    return materialize(
        with_fold(with_split(inputs.load_feature_rows(spark, data_dir)), 5)
    )


@pytest.fixture(scope="module")
def rows(examples):
    return examples.toPandas().set_index("line_id").sort_index()


@pytest.fixture(scope="module")
def run(spark, data_dir):
    cache = {}

    def run_query(name, index_cols="line_id"):
        if name not in cache:
            cache[name] = (
                QUERIES[name](spark, data_dir)
                .toPandas()
                .set_index(index_cols)
                .sort_index()
            )
        return cache[name]

    return run_query


def fit_least_squares(train_pdf, features=FEATURES):
    return np.linalg.lstsq(train_pdf[features], train_pdf.price)[0]


def feature_table(spark, features, prices, **columns):
    records = [
        {
            "id": i,
            "price": price,
            **dict(zip(FEATURES, values)),
            **{name: columns[name][i] for name in columns},
        }
        for i, (values, price) in enumerate(zip(features.tolist(), prices))
    ]
    return table(spark, schemas.FEATURE_TABLE, *records)


def predict_from_rules(rules, row):
    node_id = 1
    while (feature := rules.feature[node_id]) is not None:
        node_id = 2 * node_id + int(
            row[feature] / DIVISORS[feature] > rules.threshold[node_id]
        )
    return rules.mean_price[node_id]


@pytest.mark.parametrize(
    ("kind", "share"),
    [("linear", 0.7), ("tree", 0.7), ("forest", 0.6), ("boosted", 0.7)],
)
def test_models_outperform_mean_baseline_on_test_split(run, rows, kind, share):
    scored = run(f"train_price_{kind}")
    assert scored.split.equals(rows.split)
    squared_errors = ((scored.price - scored.prediction) ** 2).groupby(scored.split)
    np.testing.assert_allclose(scored.split_mse, squared_errors.transform("mean"))
    assert squared_errors.mean()["test"] <= share * scored.price[
        scored.split == "test"
    ].var(ddof=0)


def test_train_test_split_is_grouped_by_listing_id(run, rows):
    split = run("split_train_test")
    assert split.split.equals(rows.split)
    assert (split.groupby("id").split.nunique() == 1).all()
    assert (split.split == "train").mean() == pytest.approx(0.8, abs=0.03)


def test_linear_model_matches_least_squares_fit_on_train_split(run, rows):
    expected = rows[FEATURES] @ fit_least_squares(rows[rows.split == "train"])
    np.testing.assert_allclose(
        run("train_price_linear").prediction, expected, rtol=1e-9
    )


def test_linear_model_handles_constant_and_collinear_features(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(1, 9, (40, 8))
    prices = rng.uniform(50, 200, 40)
    features[:, 0], features[:, 2], features[:, 5] = 1, features[:, 1], 0
    train_df = feature_table(spark, features, prices)
    predicted = (
        PriceModel.fit(train_df, "linear")
        .predict(train_df)
        .orderBy("id")
        .toPandas()
        .prediction
    )
    np.testing.assert_allclose(
        predicted, features @ np.linalg.lstsq(features, prices)[0], rtol=1e-9
    )


def test_tree_rules_reproduce_tree_predictions(run, rows):
    rules = run("price_tree_rules", "node_id")
    scored = run("train_price_tree")
    np.testing.assert_allclose(
        rows.apply(lambda row: predict_from_rules(rules, row), axis=1),
        scored.prediction,
    )
    leaves = scored[scored.split == "train"].groupby("prediction").price
    np.testing.assert_allclose(leaves.mean(), leaves.mean().index)
    assert sorted(leaves.size()) == sorted(rules.train_rows[rules.feature.isna()])
    assert rules.index.max() < 64


def test_request_quotes_match_tree_rules(run, data_dir):
    rules = run("price_tree_rules", "node_id")
    quotes = run("quote_with_trained_tree", "request_id")
    requests = (
        connect_duckdb(data_dir)
        .sql(features_sql.ENRICHED_REQUESTS)
        .df()
        .set_index("request_id")
        .sort_index()
    )
    is_complete = np.isfinite(requests[FEATURES]).all(axis=1)
    assert (
        list(quotes.priced) == list(is_complete) == list(quotes.predicted_price.notna())
    )
    expected = requests[is_complete].apply(
        lambda row: predict_from_rules(rules, row), axis=1
    )
    np.testing.assert_allclose(quotes.predicted_price[is_complete], expected)


def test_quotes_from_raw_files_match_least_squares_fit_on_feature_table(run, data_dir):
    connection = connect_duckdb(data_dir)
    train_pdf = (
        connection.sql(features_sql.BUILD_FEATURE_TABLE)
        .df()
        .dropna()
        .query("price < 1000")
    )
    imputed_sql = features_sql.with_imputed_scores(
        "FROM price_requests", ingest_sql.LATEST_LISTING_LINES
    )
    sources = (ingest_sql.CLEAN_BUSINESS_FILES, ingest_sql.CLEAN_CRIME_FILES)
    requests = (
        connection.sql(
            features_sql.with_neighborhood_stats(imputed_sql, "request_id", *sources)
        )
        .order("request_id")
        .df()
    )
    expected = requests[FEATURES].replace(
        [np.inf, -np.inf], np.nan
    ) @ fit_least_squares(train_pdf)

    quotes = run("raw_files_to_quotes", "request_id")
    assert set(quotes.training_rows) == {len(train_pdf)}
    np.testing.assert_allclose(quotes.predicted_price, expected, rtol=1e-8)


def test_model_is_independent_of_partitioning(run, examples):
    repartitioned_df = examples.where("split = 'train'").repartition(5)
    predicted = (
        PriceModel.fit(repartitioned_df, "forest")
        .predict(examples)
        .orderBy("line_id")
        .toPandas()
        .prediction
    )
    np.testing.assert_allclose(predicted, run("train_price_forest").prediction)


def test_model_comparison_matches_individual_models(run, rows):
    comparison = run("compare_price_models", "model")
    for kind in ("linear", "tree", "forest", "boosted"):
        mse_by_split = run(f"train_price_{kind}").groupby("split").split_mse.first()
        assert list(comparison.loc[kind, ["test_mse", "train_mse"]]) == pytest.approx(
            list(mse_by_split)
        )
    assert comparison.train_mse["mean"] == pytest.approx(
        rows.price[rows.split == "train"].var(ddof=0)
    )
    assert list(comparison.index[comparison.is_best]) == [comparison.test_mse.idxmin()]


def test_cross_validation_matches_refitting_per_depth(run, rows, examples):
    cv_results = run("tune_tree_depth", ["max_depth", "fold"])
    train_df = examples.where("split = 'train'")
    model = PriceModel.fit(train_df.where("fold != 2"), "tree", maxDepth=4)
    validation_df = model.predict(train_df.where("fold = 2"))
    mse, count = validation_df.selectExpr(
        "avg(pow(price - prediction, 2))", "count(*)"
    ).first()
    assert list(cv_results.loc[(4, 2), ["fold_mse", "fold_rows"]]) == pytest.approx(
        [mse, count]
    )

    chosen = cv_results[cv_results.chosen]
    assert (len(cv_results), len(chosen), cv_results.test_mse.count()) == (45, 5, 5)
    assert chosen.fold_mse.mean() == pytest.approx(cv_results.cv_mse.min())
    assert chosen.test_mse.max() <= 0.7 * rows.price[rows.split == "test"].var(ddof=0)


def test_listing_details_reduce_mae_on_test_split(run):
    scored = run("train_with_listing_details", "id")
    assert np.isfinite(scored[["base_prediction", "detailed_prediction"]]).all(
        axis=None
    )
    test = scored[scored.split == "test"]
    assert (test.price - test.detailed_prediction).abs().mean() < (
        test.price - test.base_prediction
    ).abs().mean()


def test_prediction_intervals_have_90_percent_coverage_on_test_split(run, rows):
    intervals = run("price_intervals")
    assert intervals.index.equals(rows.index[rows.split == "test"])
    assert intervals.prediction.between(intervals.low_price, intervals.high_price).all()
    coverage = intervals.price.between(intervals.low_price, intervals.high_price).mean()
    assert abs(coverage - 0.9) <= 0.02 + 1.5 / math.sqrt(len(intervals))
    assert (intervals.high_price - intervals.low_price).mean() <= 0.7 * np.ptp(
        intervals.price.quantile([0.05, 0.95])
    )


def test_segments_have_low_within_cluster_variance(run, rows):
    segments = run("segment_homes")
    points = rows[FEATURES] / list(DIVISORS.values())
    centroids = points.groupby(segments.segment).mean().to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 8
    np.testing.assert_allclose(
        segments.squared_distance,
        squared_distances[np.arange(len(rows)), segments.segment],
    )
    assert (squared_distances.argmin(axis=1) == segments.segment).mean() >= 0.98
    assert segments.squared_distance.sum() <= 0.42 * points.var(ddof=0).sum() * len(
        rows
    )


def test_baseline_and_feature_effects_sum_to_forest_prediction(run):
    explained = run("explain_forest_prices")
    np.testing.assert_allclose(
        explained.prediction, run("train_price_forest").prediction
    )
    np.testing.assert_allclose(
        explained.baseline + explained.filter(like="_effect").sum(axis=1),
        explained.prediction,
    )


def test_feature_effects_match_shapley_values(spark, examples, rows, tmp_path):
    path = str(tmp_path / "model")
    PriceModel.fit(examples, "forest", numTrees=3).save(path)
    forest = trees.read_trees(spark, path)

    def expected_price(tree, row, subset, node_id=1):
        node = tree[node_id]
        if node.slot is None:
            return node.mean
        name = FEATURES[node.slot]
        if name in subset:
            return expected_price(
                tree,
                row,
                subset,
                2 * node_id + int(row[name] / DIVISORS[name] > node.threshold),
            )
        children = (2 * node_id, 2 * node_id + 1)
        return sum(
            tree[child].rows / node.rows * expected_price(tree, row, subset, child)
            for child in children
        )

    def compute_shapley_value(row, name):
        contributions = (
            (
                expected_price(tree, row, (*subset, name))
                - expected_price(tree, row, subset)
            )
            / math.comb(7, size)
            for size in range(8)
            for subset in combinations(set(FEATURES) - {name}, size)
            for tree in forest
        )
        return sum(contributions) / 8 / len(forest)

    for actual in trees.explain_prices(examples, path, "line_id").take(3):
        row = rows.loc[actual.line_id].to_dict()
        expected = [compute_shapley_value(row, name) for name in FEATURES]
        assert [actual[f"{name}_effect"] for name in FEATURES] == pytest.approx(
            expected, abs=1e-9
        )


def test_ablation_mse_matches_least_squares(run, rows):
    actual = run("neighborhood_ablation", "feature_set")
    for name, features in linear_studies.FEATURE_SETS.items():
        residuals = rows.price - rows[list(features)] @ fit_least_squares(
            rows, list(features)
        )
        assert actual.mse[name] == pytest.approx((residuals**2).mean(), rel=1e-9)
    np.testing.assert_allclose(actual.gain, 1 - actual.mse / actual.mse["home_only"])


def test_area_validation_matches_leave_one_area_out_fit(run, rows):
    actual = run("validate_on_unseen_areas", ["area_row", "area_col"])
    valid = rows[(rows.latitude.abs() <= 90) & (rows.longitude.abs() <= 180)]
    areas = valid.groupby(
        [
            np.floor(8 * valid.latitude).astype(int),
            np.floor(8 * valid.longitude).astype(int),
        ]
    )
    assert len(actual) == len(areas)
    for area, holdout in areas:
        residuals = holdout.price - holdout[FEATURES] @ fit_least_squares(
            rows.drop(holdout.index)
        )
        assert list(actual.loc[area]) == pytest.approx(
            [len(holdout), (residuals**2).mean(), residuals.mean()], rel=1e-8
        )


def test_area_metrics_are_null_with_too_few_training_rows(spark):
    rng = np.random.default_rng(1)
    features_df = feature_table(
        spark,
        rng.integers(1, 99, (30, 8)),
        rng.uniform(50, 200, 30),
        latitude=[1.0] * 23 + [2.0] * 6 + [437.0],
        longitude=[0.0] * 30,
    )
    actual = (
        linear_studies.cross_validate_by_area(features_df).orderBy("area_row").collect()
    )
    assert [area.row_count for area in actual] == [23, 6]
    assert [(area.mse is None, area.bias is None) for area in actual] == [
        (True, True),
        (False, False),
    ]


@pytest.mark.parametrize("count", [5, 14])
def test_median_regression_matches_brute_force_optimum(spark, count):
    rng = np.random.default_rng(2)
    features = rng.integers(1, 30, (count, 8))
    prices = rng.uniform(50, 200, count)
    prices[0] = -1e5
    design = np.column_stack([np.ones(count), features])
    best_mae = min(
        np.abs(
            prices
            - design @ np.linalg.lstsq(design[list(subset)], prices[list(subset)])[0]
        ).mean()
        for subset in combinations(range(count), min(count, 9))
    )
    actual = fit_median_regression(feature_table(spark, features, prices)).toPandas()
    assert actual.mae[0] == pytest.approx(
        np.abs(prices - design @ actual.weight).mean(), abs=1e-6
    )
    assert actual.mae[0] <= 1.001 * best_mae + 0.001


def test_median_regression_matches_irls_reference(run, rows):
    design = np.column_stack([np.ones(len(rows)), rows[FEATURES]])
    prices = rows.price.to_numpy()
    residuals = np.ones(len(rows))
    for _ in range(200):
        sqrt_weights = np.maximum(np.abs(residuals), 1e-6) ** -0.5
        residuals = (
            prices
            - design
            @ np.linalg.lstsq(design * sqrt_weights[:, None], prices * sqrt_weights)[0]
        )
    assert (
        run("train_median_price_line", "term").mae["intercept"]
        <= 1.001 * np.abs(residuals).mean()
    )


def test_valid_model_requires_expected_feature_count_and_finite_coefficients(spark):
    valid_model = {"num_features": 8, "weights": [1.0] * 8, "intercept": 0.0}
    invalid_overrides = [
        {"num_features": None},
        {"num_features": 4},
        {"weights": None},
        {"weights": [1.0] * 9},
        {"weights": [None] + [1.0] * 7},
        {"weights": [math.nan] + [1.0] * 7},
        {"intercept": -math.inf},
        {"intercept": None},
    ]
    records = (
        valid_model | override | {"model_id": i}
        for i, override in enumerate([{}, {}, *invalid_overrides])
    )
    models_df = table(spark, schemas.SAVED_MODELS, *records)
    assert get_latest_valid_model(models_df).model_id == 1
    assert get_latest_valid_model(models_df.where("model_id > 1")).weights is None


def test_saved_models_can_be_scored_without_broadcast(
    spark, tiny_data_dir, too_big_to_broadcast
):
    errors_df = QUERIES["saved_model_errors"](spark, tiny_data_dir)
    assert_matches_sql(errors_df, pricing_sql.SAVED_MODEL_ERRORS, tiny_data_dir)


def test_saved_model_mse_by_split(run, rows):
    expected = (run("score_saved_model").residual ** 2).groupby(rows.split).mean()
    np.testing.assert_allclose(run("mean_squared_error", "split").split_mse, expected)


def test_empty_input_trains_no_models(spark, tmp_path):
    empty_dir = write_data_dir(tmp_path)
    for name, query in QUERIES.items():
        if query.__module__.endswith("training"):
            assert query(spark, empty_dir).isEmpty(), name
    with pytest.raises(NoTrainingRows):
        PriceModel.fit(inputs.load_feature_rows(spark, empty_dir), "mean")
