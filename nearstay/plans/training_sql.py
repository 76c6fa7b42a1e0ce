"""DuckDB reference SQL for the queries in `training` that do not need a fitted model."""

from nearstay.plans.ingest_sql import VALID_FEATURE_ROWS

SCALE_FEATURE_VECTORS = f"""
SELECT line_id, price,
    bathrooms / 12.5 AS bathrooms,
    bedrooms / 13 AS bedrooms,
    beds / 16 AS beds,
    review_scores_rating / 100 AS review_scores_rating,
    review_scores_location / 10 AS review_scores_location,
    num_businesses_in_neighborhood / 3045 AS num_businesses_in_neighborhood,
    num_crimes_in_neighborhood / 28133 AS num_crimes_in_neighborhood,
    avg_business_rating / 4.5 AS avg_business_rating
FROM ({VALID_FEATURE_ROWS})"""
