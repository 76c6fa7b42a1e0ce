"""Individual pipeline steps, each run in isolation on a full table.

Each query shows the effect of a single transformation, which helps when debugging a job's output.
"""

from pyspark.sql import DataFrame, SparkSession

from nearstay import schemas, search
from nearstay.cleaning import businesses, common, crimes, listings
from nearstay.cleaning.feature_rows import read_feature_rows
from nearstay.functions import delimited, geo, lists
from nearstay.functions.numbers import double
from nearstay.models import evaluation
from nearstay.neighborhood import features
from nearstay.operators.grid import POINT_COLUMNS
from nearstay.operators.radius import radius_join
from nearstay.operators.sampling import with_split
from nearstay.plans import inputs
from nearstay.plans.surroundings import DOWNTOWN
from nearstay.sources import lines, raw
from nearstay.sources.tables import export_results, read_table
from nearstay.sources.workspace import create_scratch_folder


def scan_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing line into 62 string fields plus its actual field count."""
    return raw.scan_listings(inputs.lines(spark, data_dir, "listing_lines")).drop(
        "line"
    )


def scan_crimes_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each crime line into 29 string fields plus its actual field count."""
    return raw.scan_crimes(inputs.lines(spark, data_dir, "crime_lines")).drop("line")


def scan_businesses_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each business line into typed columns and flag whether it is a valid JSON object."""
    return raw.scan_businesses(inputs.lines(spark, data_dir, "business_lines")).drop(
        "line"
    )


def scan_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feature line into 12 numeric columns, with null for unparseable values."""
    return raw.scan_features(inputs.lines(spark, data_dir, "feature_lines")).drop(
        "line"
    )


def first_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first crime line, which cleaning treats as the header."""
    return lines.first_record(inputs.lines(spark, data_dir, "crime_lines"))


def write_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid feature rows to CSV and read them back with the reader used for training."""
    path = f"{create_scratch_folder(spark)}/features"
    export_results(inputs.load_feature_rows(spark, data_dir).drop("line_id"), path)
    return read_feature_rows(spark, path, numbered=False).drop("line_id")


def format_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each business as a comma-separated record for text-based consumers."""
    line_expr = delimited.format_delimited(schemas.BUSINESSES.names)
    return inputs.businesses(spark, data_dir).selectExpr(
        "business_id", f"{line_expr} AS line"
    )


def drop_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep listing lines with no unclosed quotes and exactly 62 fields."""
    parsed_df = raw.scan_listings(inputs.lines(spark, data_dir, "listing_lines"))
    return listings.drop_malformed_records(parsed_df).select(schemas.LINES.names)


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all header rows from the crime lines."""
    parsed_df = raw.scan_crimes(inputs.lines(spark, data_dir, "crime_lines"))
    return common.drop_header_rows(parsed_df).select(schemas.LINES.names)


def project_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project well-formed, non-header listing lines to 33 typed columns, keeping unpriced listings."""
    records_df = common.drop_header_rows(scan_listings_csv(spark, data_dir))
    return listings.project_listings(listings.drop_malformed_records(records_df))


def project_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid business JSON objects to ten typed columns, keeping out-of-scope businesses."""
    return businesses.project_businesses(scan_businesses_json(spark, data_dir))


def project_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project non-header crime lines with enough fields to nine typed columns, keeping incomplete records."""
    return crimes.project_crimes(
        common.drop_header_rows(scan_crimes_csv(spark, data_dir))
    )


def one_row_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ingested listings, keeping the last valid line for each."""
    return listings.deduplicate_listings(
        listings.clean_listings(inputs.lines(spark, data_dir, "listing_lines"))
    )


def default_reviews_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews per month for each scrape, filling missing values with 0."""
    scrapes_df = read_table(spark, data_dir, "listings")
    return listings.fill_missing_reviews_per_month(scrapes_df).select(
        "id", "scraped_on", "reviews_per_month"
    )


def filter_priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep scrapes that have a price."""
    return listings.filter_priced_listings(
        read_table(spark, data_dir, "listings")
    ).select("id", "scraped_on", "price")


def filter_reviewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep listings whose review scores can be used to impute scores for a new home."""
    reviewed_df = features.filter_reviewed_listings(inputs.listings(spark, data_dir))
    return reviewed_df.select("id", "review_scores_rating", "review_scores_location")


def filter_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep businesses in the target city, regardless of category."""
    return businesses.filter_region(read_table(spark, data_dir, "businesses"))


def filter_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep food and nightlife businesses, regardless of city."""
    return businesses.filter_categories(read_table(spark, data_dir, "businesses"))


def normalize_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target city's businesses with the city code and deduplicated, sorted categories."""
    return businesses.normalize_businesses(filter_region(spark, data_dir))


def category_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each business into one row per distinct category."""
    category_expr = f"explode({lists.category_set('categories')}) AS category"
    return read_table(spark, data_dir, "businesses").selectExpr(
        "business_id", category_expr
    )


def drop_incomplete_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete crime reports with their incident IDs and timestamps."""
    return inputs.crimes(spark, data_dir)


def filter_open_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep feature rows with a rating strictly between 90 and 100."""
    return search.filter_open_range(
        inputs.load_feature_rows(spark, data_dir), "review_scores_rating", 90, 100
    )


def haversine_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the haversine distance from downtown for each listing with valid coordinates."""
    distance_expr = geo.haversine_km(*map(double, DOWNTOWN), *POINT_COLUMNS)
    return (
        inputs.listings(spark, data_dir)
        .filter(geo.is_valid_point())
        .selectExpr("id", f"{distance_expr} AS distance_km")
    )


def join_request_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price request to the listings within 2 km."""
    requests_df = read_table(spark, data_dir, "price_requests").select(
        "request_id", *POINT_COLUMNS
    )
    pairs_df = radius_join(
        requests_df, inputs.listings(spark, data_dir).select("id", *POINT_COLUMNS)
    )
    return pairs_df.select("request_id", "id", "distance_km")


def _compute_neighborhood_stats(
    homes: DataFrame, key: str, **source: DataFrame
) -> DataFrame:
    return (
        features.Neighborhoods(**source)
        .describe(homes.select(key, *POINT_COLUMNS))
        .drop(*POINT_COLUMNS)
    )


def business_stats_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean star rating of businesses within 2 km of each listing."""
    return _compute_neighborhood_stats(
        inputs.listings(spark, data_dir),
        "id",
        businesses=inputs.businesses(spark, data_dir),
    )


def crime_count_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crimes within 2 km of each listing."""
    return _compute_neighborhood_stats(
        inputs.listings(spark, data_dir), "id", crimes=inputs.crimes(spark, data_dir)
    )


def review_means_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean scores of reviewed listings within 2 km of each request."""
    requests_df = read_table(spark, data_dir, "price_requests")
    return _compute_neighborhood_stats(
        requests_df, "request_id", listings=inputs.listings(spark, data_dir)
    )


def business_stats_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean star rating of businesses within 2 km of each request."""
    requests_df = read_table(spark, data_dir, "price_requests")
    return _compute_neighborhood_stats(
        requests_df, "request_id", businesses=inputs.businesses(spark, data_dir)
    )


def crime_count_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crimes within 2 km of each request."""
    requests_df = read_table(spark, data_dir, "price_requests")
    return _compute_neighborhood_stats(
        requests_df, "request_id", crimes=inputs.crimes(spark, data_dir)
    )


def project_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 feature columns for all listings, including those with no nearby businesses or crimes."""
    return features.project_feature_table(
        features.augment_listings(inputs.tables(spark, data_dir), keep_isolated=True)
    )


def mean_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's mean squared error on the train and test splits."""
    examples_df = with_split(inputs.load_feature_rows(spark, data_dir))
    return evaluation.mean_squared_error(
        evaluation.score_table(examples_df, inputs.load_latest_model(spark, data_dir))
    )
