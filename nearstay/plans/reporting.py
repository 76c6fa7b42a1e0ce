"""Queries for data profiling and reporting."""

from pyspark.sql import DataFrame, SparkSession

from nearstay.plans import inputs
from nearstay.reports import coordinates, features, prices
from nearstay.sources.tables import read_table


def coordinate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, invalid and duplicate coordinates in each raw table."""
    table_names = ("listings", "businesses", "crimes", "price_requests")
    return coordinates.build_coordinate_report(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the range and cardinality of each feature and price, to help choose scaling divisors."""
    return features.profile(inputs.load_feature_rows(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each feature and price, to help choose ranges, bins and thresholds."""
    return features.approximate_quantiles(inputs.load_feature_rows(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and price."""
    return features.compute_correlations(inputs.load_feature_rows(spark, data_dir))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training data and the price requests."""
    return features.compute_drift(
        inputs.load_feature_rows(spark, data_dir),
        inputs.load_enriched_requests(spark, data_dir),
    )


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each listing's nightly price history, with one row per period of unchanged price."""
    return prices.price_periods(read_table(spark, data_dir, "listings"))


def amenity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean prices with and without each amenity to identify candidate model features."""
    return prices.prices_by_amenity(inputs.listings(spark, data_dir))


def price_by_neighborhood_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prices by decile of crime count, business count and business rating."""
    return prices.prices_by_decile(inputs.load_feature_rows(spark, data_dir))


def map_tile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listings by map tile at three zoom levels."""
    return prices.summarize_tiles(inputs.homes(spark, data_dir))
