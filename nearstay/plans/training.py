"""Queries that prepare training data and fit, compare and explain models.

Queries return an empty DataFrame when there is no training data.
"""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from nearstay.cleaning.feature_rows import filter_valid_rows
from nearstay.jobs import training
from nearstay.models import linear_studies, selection, trees
from nearstay.models.intervals import PriceRanges
from nearstay.models.median_line import fit_median_regression
from nearstay.models.price_model import NoTrainingRows
from nearstay.models.scaling import assemble_features
from nearstay.models.segments import with_segments
from nearstay.neighborhood.features import augment_listings, with_price_amount
from nearstay.operators.sampling import with_split
from nearstay.plans import inputs
from nearstay.schemas import FEATURES
from nearstay.session import create_local_df
from nearstay.sources.tables import table_path
from nearstay.sources.workspace import materialize, create_scratch_folder


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.read_examples(spark, table_path(data_dir, "feature_lines"))


def _new_model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark)}/model"


def _train_and_evaluate(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    try:
        return training.train_and_evaluate(
            spark, table_path(data_dir, "feature_lines"), _new_model_path(spark), kind
        )
    except NoTrainingRows:
        return create_local_df(
            spark,
            [],
            "line_id long, split string, price double, prediction double, split_mse double",
        )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign feature rows to a deterministic 80/20 train/test split, grouped by home."""
    return _load_examples(spark, data_dir).select("line_id", "id", "split")


def scale_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's price and feature vector elements, with features scaled by fixed maxima."""
    examples_df = assemble_features(inputs.load_feature_rows(spark, data_dir))
    feature_exprs = (f"slots[{i}] AS {name}" for i, name in enumerate(FEATURES))
    return examples_df.withColumn(
        "slots", vector_to_array(examples_df.features)
    ).selectExpr("line_id", "price", *feature_exprs)


def train_price_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regression tree of depth 5 and return its predictions and errors."""
    return _train_and_evaluate(spark, data_dir, "tree")


def train_price_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a least-squares linear model and return its predictions and errors."""
    return _train_and_evaluate(spark, data_dir, "linear")


def train_price_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest of 30 trees and return its predictions and errors."""
    return _train_and_evaluate(spark, data_dir, "forest")


def train_price_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a gradient-boosted model of ten trees and return its predictions and errors."""
    return _train_and_evaluate(spark, data_dir, "boosted")


def compare_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all four model types and a mean baseline on the same split."""
    return selection.compare_models(
        _load_examples(spark, data_dir), _new_model_path(spark)
    )


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate tree depths 2 to 10 with five-fold cross-validation."""
    return selection.tune_depth(_load_examples(spark, data_dir), _new_model_path(spark))


def train_with_listing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether guest count, room type, property type and cancellation policy improve the boosted model."""
    listings_df = filter_valid_rows(
        with_price_amount(augment_listings(inputs.tables(spark, data_dir)))
    )
    return selection.compare_with_details(with_split(listings_df))


def price_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the price tree and return it as a table of human-readable decision rules."""
    model_path = _new_model_path(spark)
    try:
        training.train(spark, table_path(data_dir, "feature_lines"), model_path, "tree")
    except NoTrainingRows:
        return trees.build_rules_table(spark, {})
    return trees.build_rules_table(spark, trees.read_trees(spark, model_path)[0])


def explain_forest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to the random forest's predicted price for each home."""
    model_path = _new_model_path(spark)
    passthrough_cols = ("line_id", "id", "price")
    try:
        examples_df = training.train(
            spark, table_path(data_dir, "feature_lines"), model_path, "forest"
        )
    except NoTrainingRows:
        return create_local_df(
            spark,
            [],
            trees.explanation_schema(
                _load_examples(spark, data_dir), *passthrough_cols
            ),
        )
    return trees.explain_prices(examples_df, model_path, *passthrough_cols)


def price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% prediction interval for the price of each test row."""
    examples_df = materialize(_load_examples(spark, data_dir))
    price_cols = ["price", "prediction", "low_price", "high_price"]
    try:
        interval_model = PriceRanges.fit(examples_df.filter("split = 'train'"))
    except NoTrainingRows:
        return create_local_df(
            spark,
            [],
            ", ".join(["line_id long", *(f"{name} double" for name in price_cols)]),
        )
    return interval_model.predict(examples_df.filter("split = 'test'")).select(
        "line_id", *price_cols
    )


def train_median_price_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear median regression, which is robust to outliers such as luxury homes and incorrect prices."""
    return fit_median_regression(inputs.load_feature_rows(spark, data_dir))


def segment_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster homes into eight segments by size, review and neighborhood features."""
    return with_segments(inputs.load_feature_rows(spark, data_dir)).select(
        "line_id", "segment", "squared_distance"
    )


def neighborhood_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much business and crime features improve a linear baseline of room and review features."""
    return linear_studies.run_ablation(inputs.load_feature_rows(spark, data_dir))


def validate_on_unseen_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's errors per geographic area with leave-one-area-out cross-validation."""
    return linear_studies.cross_validate_by_area(
        inputs.load_feature_rows(spark, data_dir)
    )
