"""DuckDB reference SQL for the queries in `features`."""

from nearstay.plans.common_sql import amount, radius_join, is_valid_point
from nearstay.plans.ingest_sql import (
    CLEAN_BUSINESS_FILES,
    CLEAN_CRIME_FILES,
    FEATURE_COLUMNS,
    LATEST_LISTING_LINES,
    STAGE_BUSINESSES,
    STAGE_CRIMES,
    STAGE_LISTINGS,
)

_HAS_NEIGHBORS = "num_businesses_in_neighborhood > 0 AND num_crimes_in_neighborhood > 0"
_NEIGHBORHOOD_COLUMNS = (
    "num_businesses_in_neighborhood, num_crimes_in_neighborhood, avg_business_rating"
)

LISTING_POINTS = f"SELECT id, latitude, longitude FROM ({STAGE_LISTINGS})"


def with_neighborhood_stats(
    homes_sql: str,
    key: str,
    businesses_sql: str = STAGE_BUSINESSES,
    crimes_sql: str = STAGE_CRIMES,
    km: float = 2,
) -> str:
    """Add the business count, crime count and mean business rating within `km` of each home."""
    points_sql = f"SELECT {key}, latitude, longitude FROM counted"
    return f"""
    WITH counted AS ({homes_sql})
    SELECT counted.*,
        coalesce(business_count, 0) AS num_businesses_in_neighborhood,
        coalesce(crime_count, 0) AS num_crimes_in_neighborhood,
        mean_stars AS avg_business_rating
    FROM counted
    LEFT JOIN (
        SELECT home.{key}, count(*) AS business_count, avg(stars) AS mean_stars
        FROM {radius_join(points_sql, businesses_sql, km)} GROUP BY 1
    ) USING ({key})
    LEFT JOIN (SELECT home.{key}, count(*) AS crime_count FROM {radius_join(points_sql, crimes_sql, km)} GROUP BY 1) USING ({key})"""


def with_imputed_scores(requests_sql: str, listings_sql: str = STAGE_LISTINGS) -> str:
    """Add the count and mean review scores of nearby reviewed listings to each request."""
    return f"""
    WITH asking AS ({requests_sql})
    SELECT asking.*, coalesce(reviewed, 0) AS reviewed_listings,
        mean_rating AS review_scores_rating, mean_location AS review_scores_location
    FROM asking
    LEFT JOIN (
        SELECT home.request_id, count(*) AS reviewed,
            avg(review_scores_rating) AS mean_rating, avg(review_scores_location) AS mean_location
        FROM {radius_join("FROM asking", listings_sql)}
        WHERE review_scores_rating IS NOT NULL AND review_scores_location IS NOT NULL
        GROUP BY 1
    ) USING (request_id)"""


def select_feature_columns(augmented_sql: str) -> str:
    """Select the 12 feature table columns, parsing price as a double."""
    return f"SELECT * REPLACE ({amount('price')} AS price) FROM (SELECT {FEATURE_COLUMNS} FROM ({augmented_sql}))"


LISTINGS_WITH_STATS = with_neighborhood_stats(
    f"SELECT * EXCLUDE (scraped_on) FROM ({STAGE_LISTINGS})", "id"
)

AUGMENT_LISTINGS = f"SELECT * FROM ({LISTINGS_WITH_STATS}) WHERE {_HAS_NEIGHBORS}"

RESUME_FEATURE_BUILD = select_feature_columns(AUGMENT_LISTINGS)

BUILD_FEATURE_TABLE = select_feature_columns(f"""
SELECT * FROM ({with_neighborhood_stats(LATEST_LISTING_LINES, "id", CLEAN_BUSINESS_FILES, CLEAN_CRIME_FILES)})
WHERE {_HAS_NEIGHBORS}""")

ENRICHED_REQUESTS = with_neighborhood_stats(
    with_imputed_scores("FROM price_requests"), "request_id"
)

REQUEST_NEIGHBORHOOD_FEATURES = f"""
SELECT request_id, reviewed_listings, review_scores_rating, review_scores_location, {_NEIGHBORHOOD_COLUMNS}
FROM ({ENRICHED_REQUESTS})"""

RADIUS_SWEEP = " UNION ALL ".join(
    f"SELECT id, {radius_m} AS radius_m, {_NEIGHBORHOOD_COLUMNS} FROM ({with_neighborhood_stats(LISTING_POINTS, 'id', km=radius_m / 1000)})"
    for radius_m in (500, 1000, 2000, 4000)
)


def _nearest_distance(sites_sql: str, output_column: str) -> str:
    all_pairs_sql = radius_join(
        "SELECT id, latitude, longitude FROM isolated", sites_sql, km=40_000
    )
    return f"(SELECT home.id, min(distance_km) AS {output_column} FROM {all_pairs_sql} GROUP BY 1)"


ISOLATED_LISTINGS = f"""
WITH isolated AS (SELECT * FROM ({with_neighborhood_stats(LISTING_POINTS, "id")}) WHERE NOT ({_HAS_NEIGHBORS}))
SELECT id,
    CASE
        WHEN NOT {is_valid_point("isolated")} THEN 'invalid_point'
        WHEN num_crimes_in_neighborhood > 0 THEN 'no_business'
        WHEN num_businesses_in_neighborhood > 0 THEN 'no_crime'
        ELSE 'neither'
    END AS reason,
    nearest_business_km,
    nearest_crime_km
FROM isolated
LEFT JOIN {_nearest_distance(STAGE_BUSINESSES, "nearest_business_km")} USING (id)
LEFT JOIN {_nearest_distance(STAGE_CRIMES, "nearest_crime_km")} USING (id)"""

WEIGHTED_NEIGHBORHOOD_FEATURES = f"""
SELECT id, coalesce(exposure, 0) AS crime_exposure, coalesce(closeness, 0) AS business_access,
    weighted / nullif(weights, 0) AS weighted_stars
FROM ({LISTING_POINTS})
LEFT JOIN (
    SELECT home.id, sum(1 - distance_km / 2) AS exposure FROM {radius_join(LISTING_POINTS, STAGE_CRIMES)} GROUP BY 1
) USING (id)
LEFT JOIN (
    SELECT home.id, sum(1 - distance_km / 2) AS closeness,
        sum((1 - distance_km / 2) * review_count * stars) FILTER (review_count > 0) AS weighted,
        sum((1 - distance_km / 2) * review_count) FILTER (review_count > 0 AND stars IS NOT NULL) AS weights
    FROM {radius_join(LISTING_POINTS, STAGE_BUSINESSES)}
    WHERE is_open = 1
    GROUP BY 1
) USING (id)"""
