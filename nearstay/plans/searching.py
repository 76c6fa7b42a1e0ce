"""Queries for listing search and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from nearstay import search
from nearstay.jobs import recommending
from nearstay.plans import inputs
from nearstay.sources.tables import read_table, table_path
from nearstay.sources.workspace import create_scratch_folder


def _load_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_searches")


def recommend_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings rated 90-100 with 2000-2600 nearby crimes and a mean business rating of 4-5 (all exclusive)."""
    features_path = table_path(data_dir, "feature_lines")
    output_path = f"{create_scratch_folder(spark)}/hits"
    return recommending.run_search(spark, features_path, search.Search(), output_path)


def recommend_for_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching listings for each saved search."""
    features_path = table_path(data_dir, "feature_lines")
    output_path = f"{create_scratch_folder(spark)}/hits"
    return recommending.run_saved_searches(
        _load_searches(spark, data_dir), features_path, output_path
    )


def raw_files_to_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches end to end from the raw listing, business and crime files."""
    searches_df = _load_searches(spark, data_dir)
    return recommending.search_raw_files(
        spark, inputs.get_raw_files(data_dir), searches_df, create_scratch_folder(spark)
    )


def search_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each saved search's hit count, prices and rows excluded by only one range filter."""
    return search.summarize_searches(
        inputs.load_feature_rows(spark, data_dir), _load_searches(spark, data_dir)
    )


def best_value_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten listings priced furthest below the saved model's prediction for each saved search."""
    scored_df = inputs.load_latest_model(spark, data_dir).predict(
        inputs.homes(spark, data_dir)
    )
    return search.find_best_values(scored_df, _load_searches(spark, data_dir))


def best_tradeoff_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto-optimal listings per bedroom count, based on price and the three search criteria."""
    return search.find_best_tradeoffs(inputs.homes(spark, data_dir))
