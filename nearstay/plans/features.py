"""Queries that build the feature table and its variants."""

from pyspark.sql import DataFrame, SparkSession

from nearstay import schemas
from nearstay.jobs.feature_build import ResumableBuild, build_features
from nearstay.neighborhood import features, variants
from nearstay.plans import inputs
from nearstay.sources.workspace import create_scratch_folder


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each listing's price, room, review score and 2 km neighborhood features from raw files."""
    return build_features(
        spark, inputs.get_raw_files(data_dir), create_scratch_folder(spark)
    )


def build_sampled_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from a 10% sample of listings and businesses. Crimes are not sampled."""
    return build_features(
        spark,
        inputs.get_raw_files(data_dir),
        create_scratch_folder(spark),
        sample_fraction=0.1,
    )


def resume_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table in two runs: the first stops after staging and the second resumes."""
    output_dir = create_scratch_folder(spark)
    ResumableBuild(inputs.tables(spark, data_dir), output_dir).stage()
    return ResumableBuild(inputs.tables(spark, data_dir), output_dir).finish()


def augment_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich full listing rows with nearby business count, crime count and mean business rating."""
    return features.augment_listings(inputs.tables(spark, data_dir))


def request_neighborhood_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighborhood-derived features for each price request."""
    request_columns = [
        name for name in schemas.PRICE_REQUESTS.names if name != "request_id"
    ]
    return inputs.load_enriched_requests(spark, data_dir).drop(*request_columns)


def radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's neighborhood features at radii of 500 m, 1 km, 2 km and 4 km."""
    return variants.compute_features_by_radius(inputs.tables(spark, data_dir))


def isolated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listings dropped by the feature build and the radius needed to retain them."""
    return variants.build_isolation_report(inputs.tables(spark, data_dir))


def weighted_neighborhood_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance-weighted crime and open-business features, also weighting ratings by review count."""
    return variants.compute_weighted_features(inputs.tables(spark, data_dir))


def approx_neighborhood_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate business and crime counts, with an effective radius between 1.8 and 2.2 km."""
    return variants.compute_approximate_counts(inputs.tables(spark, data_dir))
