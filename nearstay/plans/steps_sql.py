"""DuckDB reference SQL for the queries in `steps`."""

from pyspark.sql.types import StructType

from nearstay import schemas
from nearstay.plans import ingest_sql as ingest
from nearstay.plans.common_sql import radius_join
from nearstay.plans.features_sql import (
    LISTINGS_WITH_STATS,
    ENRICHED_REQUESTS,
    LISTING_POINTS,
    select_feature_columns,
)
from nearstay.plans.surroundings_sql import DOWNTOWN


def _text_fields(schema: StructType) -> str:
    field_exprs = (f"fields[{i + 1}] AS {name}" for i, name in enumerate(schema.names))
    return ", ".join(
        ["line_id, file_name, len(fields)::INT AS field_count", *field_exprs]
    )


SCAN_LISTINGS_CSV = f"""
SELECT {_text_fields(schemas.RAW_LISTINGS)}, fields[1] IS NOT DISTINCT FROM 'id' AS is_header
FROM ({ingest.VALIDATED_LISTING_LINES})"""

SCAN_CRIMES_CSV = f"""
SELECT {_text_fields(schemas.RAW_CRIMES)}, reason IS NOT DISTINCT FROM 'header' AS is_header
FROM ({ingest.VALIDATED_CRIME_LINES})"""

SCAN_BUSINESSES_JSON = f"""
SELECT line_id, file_name, record IS NOT NULL AS is_object, {ingest.BUSINESS_COLUMNS}
FROM ({ingest.VALIDATED_BUSINESS_LINES})"""

SCAN_FEATURE_TABLE = f"""
SELECT line_id, file_name, len(fields)::INT AS field_count, list_contains(fields, '') AS has_empty_field,
    {ingest.FEATURE_COLUMNS}
FROM ({ingest.VALIDATED_FEATURE_LINES})"""

FIRST_RECORD = (
    "SELECT line_id, file_name, line FROM crime_lines ORDER BY line_id LIMIT 1"
)

WRITE_FEATURE_TABLE = (
    f"SELECT {ingest.FEATURE_COLUMNS} FROM ({ingest.VALID_FEATURE_ROWS})"
)

DROP_MALFORMED_RECORDS = f"SELECT line_id, file_name, line FROM ({ingest.VALIDATED_LISTING_LINES}) WHERE len(fields) = 62"

DROP_HEADER_ROWS = f"""
SELECT line_id, file_name, line FROM ({ingest.VALIDATED_CRIME_LINES}) WHERE reason IS DISTINCT FROM 'header'"""

PROJECT_LISTINGS = f"""
SELECT line_id, {ingest.LISTING_COLUMNS} FROM ({ingest.VALIDATED_LISTING_LINES})
WHERE len(fields) = 62 AND reason IS DISTINCT FROM 'header'"""

PROJECT_BUSINESSES = f"""
SELECT line_id, {ingest.BUSINESS_COLUMNS} FROM ({ingest.VALIDATED_BUSINESS_LINES}) WHERE record IS NOT NULL"""

PROJECT_CRIMES = f"""
SELECT line_id, {ingest.CRIME_COLUMNS} FROM ({ingest.VALIDATED_CRIME_LINES})
WHERE len(fields) >= 29 AND reason IS DISTINCT FROM 'header'"""

ONE_ROW_PER_LISTING = ingest.LATEST_LISTING_LINES

DEFAULT_REVIEWS_PER_MONTH = "SELECT id, scraped_on, coalesce(reviews_per_month, 0) AS reviews_per_month FROM listings"

FILTER_PRICED_LISTINGS = (
    "SELECT id, scraped_on, price FROM listings WHERE price NOT IN ('', 'N/A')"
)

FILTER_REVIEWED_LISTINGS = f"""
SELECT id, review_scores_rating, review_scores_location
FROM ({ingest.STAGE_LISTINGS})
WHERE review_scores_rating IS NOT NULL AND review_scores_location IS NOT NULL"""

FILTER_REGION = (
    f"SELECT {ingest.BUSINESS_COLUMNS} FROM businesses WHERE {ingest.IN_REGION}"
)

FILTER_CATEGORIES = (
    f"SELECT {ingest.BUSINESS_COLUMNS} FROM businesses WHERE {ingest.IN_CATEGORY}"
)

NORMALIZE_BUSINESSES = (
    f"SELECT {ingest.NORMALIZED_BUSINESS_COLUMNS} FROM ({FILTER_REGION})"
)

CATEGORY_SET = (
    f"SELECT business_id, unnest({ingest.CATEGORY_SET}) AS category FROM businesses"
)

DROP_INCOMPLETE_CRIMES = ingest.COMPLETE_CRIMES

FILTER_OPEN_RANGE = f"""
SELECT * FROM ({ingest.VALID_FEATURE_ROWS}) WHERE review_scores_rating > 90 AND review_scores_rating < 100"""

HAVERSINE_KM = (
    f"SELECT id, distance_km FROM {radius_join(DOWNTOWN, LISTING_POINTS, km=40_000)}"
)

JOIN_REQUEST_NEIGHBORS = f"SELECT home.request_id, id, distance_km FROM {radius_join('FROM price_requests', LISTING_POINTS)}"

BUSINESS_STATS_PER_LISTING = f"SELECT id, num_businesses_in_neighborhood, avg_business_rating FROM ({LISTINGS_WITH_STATS})"

CRIME_COUNT_PER_LISTING = (
    f"SELECT id, num_crimes_in_neighborhood FROM ({LISTINGS_WITH_STATS})"
)

REVIEW_MEANS_NEAR = f"""
SELECT request_id, reviewed_listings, review_scores_rating, review_scores_location FROM ({ENRICHED_REQUESTS})"""

BUSINESS_STATS_NEAR = f"""
SELECT request_id, num_businesses_in_neighborhood, avg_business_rating FROM ({ENRICHED_REQUESTS})"""

CRIME_COUNT_NEAR = (
    f"SELECT request_id, num_crimes_in_neighborhood FROM ({ENRICHED_REQUESTS})"
)

PROJECT_FEATURE_TABLE = select_feature_columns(LISTINGS_WITH_STATS)
