"""Queries for price prediction and model evaluation."""

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession

from nearstay.jobs import pricing, training
from nearstay.models import evaluation, scaling
from nearstay.models.price_model import NoTrainingRows, PriceModel
from nearstay.models.saved import LinearWeights, Model
from nearstay.plans import inputs
from nearstay.sources.staged import write_staged_tables
from nearstay.sources.tables import export_results, read_table, table_path
from nearstay.sources.workspace import create_scratch_folder


def predict_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for each request using the staged tables and the latest valid saved model."""
    scratch_dir = create_scratch_folder(spark)
    write_staged_tables(inputs.tables(spark, data_dir), f"{scratch_dir}/staged")
    return pricing.price_requests(
        read_table(spark, data_dir, "price_requests"),
        f"{scratch_dir}/staged",
        table_path(data_dir, "saved_models"),
        f"{scratch_dir}/quotes",
    )


def raw_files_to_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: clean, build features, fit and save a linear model, and price all requests."""
    requests_df = read_table(spark, data_dir, "price_requests")
    return pricing.build_quotes_from_raw_files(
        spark, inputs.get_raw_files(data_dir), requests_df, create_scratch_folder(spark)
    )


def quote_with_trained_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for each request using the tree model saved by the training job."""
    scratch_dir = create_scratch_folder(spark)

    def train_and_reload() -> Model:
        try:
            training.train(
                spark,
                table_path(data_dir, "feature_lines"),
                f"{scratch_dir}/model",
                "tree",
            )
        except NoTrainingRows:
            return LinearWeights()
        return PriceModel.load(f"{scratch_dir}/model")

    pricer = pricing.Pricer.prepare(inputs.tables(spark, data_dir), train_and_reload)
    quotes_df = pricer.quote(read_table(spark, data_dir, "price_requests"))
    results_df = quotes_df.selectExpr(
        "request_id", "predicted_price IS NOT NULL AS priced", "predicted_price"
    )
    return export_results(results_df, f"{scratch_dir}/quotes")


def price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a standard home's price in each grid cell with listings to isolate the effect of location."""
    return pricing.predict_location_prices(
        inputs.tables(spark, data_dir), inputs.load_latest_model(spark, data_dir)
    )


def scale_by_observed_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a max-abs scaler on the feature rows, then apply it to the request features."""
    scaler_path = f"{create_scratch_folder(spark)}/scaling"
    scaling.build_scaler(
        scaling.compute_max_abs_divisors(inputs.load_feature_rows(spark, data_dir))
    ).save(scaler_path)
    requests_df = inputs.load_enriched_requests(spark, data_dir)
    return scaling.scale_features(
        requests_df, SQLTransformer.load(scaler_path), "request_id"
    )


def _score_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.score_table(
        inputs.load_feature_rows(spark, data_dir),
        inputs.load_latest_model(spark, data_dir),
    )


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid saved model's prediction and residual for each feature row."""
    return _score_feature_rows(spark, data_dir).select(
        "line_id", "id", "model_id", "price", "prediction", "residual"
    )


def model_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's error metrics by home size and price band."""
    return evaluation.errors_by_segment(_score_feature_rows(spark, data_dir))


def saved_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved model's validity, error metrics and rank."""
    models_df = read_table(spark, data_dir, "saved_models")
    return evaluation.rank_saved_models(
        inputs.load_feature_rows(spark, data_dir), models_df
    )
