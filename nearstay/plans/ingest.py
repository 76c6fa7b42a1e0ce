"""Queries that clean, stage and merge source data."""

from pyspark.sql import DataFrame, SparkSession

from nearstay import schemas
from nearstay.cleaning.businesses import clean_businesses
from nearstay.cleaning.crimes import clean_crimes
from nearstay.cleaning.listings import clean_listings, parse_scrape_prices
from nearstay.cleaning.quarantine import SOURCES
from nearstay.cleaning.recovery import recover_listings
from nearstay.jobs import deliveries
from nearstay.jobs.crime_refresh import CrimeStore
from nearstay.operators.sampling import sample_rows
from nearstay.plans import inputs
from nearstay.sources.staged import read_staged_table, write_staged_table
from nearstay.sources.tables import read_table, table_path
from nearstay.sources.workspace import create_scratch_folder


def clean_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the listing files into typed rows, keeping well-formed records that have a price."""
    return clean_listings(inputs.lines(spark, data_dir, "listing_lines"))


def clean_business_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the business JSON lines, keeping food and nightlife businesses in the target city."""
    return clean_businesses(inputs.lines(spark, data_dir, "business_lines"))


def clean_crime_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the crime files into typed rows, dropping incomplete records."""
    return clean_crimes(inputs.lines(spark, data_dir, "crime_lines"))


def valid_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows with 12 valid numeric fields and a price under 1000."""
    return inputs.load_feature_rows(spark, data_dir)


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines rejected during cleaning of all four sources, with the rejection reason."""
    paths = {source: table_path(data_dir, source) for source in SOURCES}
    return deliveries.quarantine(spark, paths, create_scratch_folder(spark))


def recover_broken_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover multiline listings that cleaning rejects because a quoted field contains a newline."""
    return recover_listings(inputs.lines(spark, data_dir, "listing_lines"))


def parse_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five currency columns of each scrape into numeric amounts."""
    return parse_scrape_prices(read_table(spark, data_dir, "listings"))


def sample_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the listings."""
    sampled_df = sample_rows(
        inputs.listings(spark, data_dir), "id", fraction=0.1, seed=0
    )
    return sampled_df.select("id", "latitude", "longitude", "price", "scraped_on")


def _round_trip_staging(rows: DataFrame) -> DataFrame:
    path = f"{create_scratch_folder(rows.sparkSession)}/staged"
    write_staged_table(rows, path)
    return read_staged_table(rows.sparkSession, path, rows.schema)


def stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each listing's latest priced scrape as TSV and read it back."""
    return _round_trip_staging(inputs.listings(spark, data_dir))


def stage_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the target city's food and nightlife businesses as TSV and read them back."""
    return _round_trip_staging(inputs.businesses(spark, data_dir))


def stage_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the complete crime records as TSV and read them back."""
    return _round_trip_staging(
        inputs.crimes(spark, data_dir).select(schemas.CRIMES.names)
    )


def upsert_listing_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming listings into the stored table and return all rows with their change type."""
    table = deliveries.listings_table(spark, create_scratch_folder(spark))
    table.create(inputs.listings(spark, data_dir))
    return deliveries.upsert_listings(
        table, inputs.lines(spark, data_dir, "listing_lines")
    )


def upsert_business_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming inserts, updates and deletes into the stored businesses and return the result."""
    table = deliveries.businesses_table(spark, create_scratch_folder(spark))
    table.create(inputs.businesses(spark, data_dir))
    return deliveries.merge_businesses(
        table, inputs.lines(spark, data_dir, "business_lines")
    )


def refresh_crime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's crime count before and after applying a batch of new and corrected crimes."""
    store = CrimeStore(spark, create_scratch_folder(spark))
    store.create(inputs.listings(spark, data_dir), inputs.crimes(spark, data_dir))
    return store.apply(inputs.lines(spark, data_dir, "crime_lines"))
