"""Spatial queries over the businesses, crimes and listings near each home."""

from pyspark.sql import DataFrame, SparkSession

from nearstay.neighborhood import businesses, crime_sites, crimes, listings
from nearstay.neighborhood.features import find_nearby_records
from nearstay.plans import inputs
from nearstay.sources.tables import read_table

DOWNTOWN = (43.7, -79.4)


def points_near_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings, businesses and crimes within 2 km of a fixed downtown location."""
    return find_nearby_records(inputs.tables(spark, data_dir), *DOWNTOWN)


def listing_business_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing to the businesses within 2 km."""
    return businesses.find_business_pairs(
        inputs.listings(spark, data_dir), inputs.businesses(spark, data_dir)
    )


def nearest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest businesses to each listing, with no distance limit."""
    return businesses.find_nearest_businesses(
        inputs.listings(spark, data_dir), inputs.businesses(spark, data_dir)
    )


def business_mix_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each listing's nearby businesses by food and nightlife category."""
    return businesses.compute_business_mix(
        inputs.listings(spark, data_dir), inputs.businesses(spark, data_dir)
    )


def listing_crime_site_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing to the crime sites within 2 km, including each site's crime count."""
    return crime_sites.find_site_pairs(
        inputs.listings(spark, data_dir), inputs.crimes(spark, data_dir)
    )


def crime_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites where the crime count within 2 km is a local maximum."""
    return crime_sites.find_hotspots(inputs.crimes(spark, data_dir))


def crime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster crime sites with DBSCAN, where core sites have at least 50 crimes within 250 m."""
    return crime_sites.cluster_crime_sites(inputs.crimes(spark, data_dir))


def crime_mix_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each listing's nearby crimes by major crime category."""
    return crimes.compute_crime_mix(
        inputs.listings(spark, data_dir), inputs.crimes(spark, data_dir)
    )


def crime_trend_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly crime trend near each listing from 2014 to 2018."""
    return crimes.compute_crime_trend(
        inputs.listings(spark, data_dir), inputs.crimes(spark, data_dir)
    )


def crimes_before_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time crime counts for each scrape to prevent leakage from later reports."""
    return crimes.count_crimes_as_of_scrape(
        read_table(spark, data_dir, "listings"), inputs.crimes(spark, data_dir)
    )


def approx_incidents_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct crime incidents near each listing."""
    return crimes.estimate_distinct_incidents(
        inputs.listings(spark, data_dir), inputs.crimes(spark, data_dir)
    )


def neighbor_review_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's review scores (used in training) with its neighbors' (used at inference)."""
    return listings.compute_review_gap(inputs.listings(spark, data_dir))


def fill_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each unreviewed listing's rating as the mean of its neighbors' ratings."""
    return listings.impute_ratings(inputs.listings(spark, data_dir))


def listing_market_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings into markets, the connected components of the 2 km neighbor graph."""
    return listings.assign_market_areas(inputs.listings(spark, data_dir))


def comparable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each request's price range from nearby listings with the same bedroom count, without a model."""
    return listings.compute_comparable_prices(
        read_table(spark, data_dir, "price_requests"), inputs.listings(spark, data_dir)
    )
