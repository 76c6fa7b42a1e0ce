"""Loaders for the raw and cleaned inputs in a data directory, shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from nearstay.cleaning.businesses import clean_business_table
from nearstay.cleaning.crimes import drop_incomplete_crimes
from nearstay.cleaning.feature_rows import clean_feature_rows
from nearstay.cleaning.listings import get_latest_listings, deduplicate_listings
from nearstay.models.saved import LinearWeights, get_latest_valid_model
from nearstay.neighborhood.features import Neighborhoods
from nearstay.sources.lines import RawFiles
from nearstay.sources.staged import StagedTables
from nearstay.sources.tables import read_table, table_path


def lines(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read the raw lines of the given source."""
    return read_table(spark, data_dir, source)


def get_raw_files(data_dir: str) -> RawFiles:
    """Return the paths of the raw listing, business and crime files."""
    return RawFiles(
        *(
            table_path(data_dir, f"{entity}_lines")
            for entity in ("listing", "business", "crime")
        )
    )


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest priced scrape for each listing."""
    return get_latest_listings(read_table(spark, data_dir, "listings"))


def businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the food and nightlife businesses in the target city."""
    return clean_business_table(read_table(spark, data_dir, "businesses"))


def crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crime reports, dropping incomplete records."""
    return drop_incomplete_crimes(read_table(spark, data_dir, "crimes"))


def tables(spark: SparkSession, data_dir: str) -> StagedTables:
    """Load the cleaned listing, business and crime tables."""
    return StagedTables(
        listings(spark, data_dir), businesses(spark, data_dir), crimes(spark, data_dir)
    )


def load_enriched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price requests and enrich them with neighborhood features."""
    requests_df = read_table(spark, data_dir, "price_requests")
    return Neighborhoods(*tables(spark, data_dir)).describe(requests_df)


def load_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows from the feature files."""
    return clean_feature_rows(lines(spark, data_dir, "feature_lines"))


def homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid feature row for each listing."""
    return deduplicate_listings(load_feature_rows(spark, data_dir))


def load_latest_model(spark: SparkSession, data_dir: str) -> LinearWeights:
    """Load the latest valid saved model."""
    return get_latest_valid_model(read_table(spark, data_dir, "saved_models"))
