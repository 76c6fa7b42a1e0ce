"""DuckDB reference SQL for the results of the `streams` queries after all input is processed."""

from nearstay.plans.common_sql import radius_join
from nearstay.plans.features_sql import LISTING_POINTS
from nearstay.plans.ingest_sql import (
    CLEAN_LISTING_FILES,
    COMPLETE_CRIMES,
    LISTING_COLUMNS,
    UPSERT_BUSINESS_DELIVERY,
)
from nearstay.plans.pricing_sql import PREDICT_PRICES
from nearstay.plans.searching_sql import RECOMMEND_FOR_SEARCHES

STREAM_LISTING_UPSERTS = f"""
SELECT {LISTING_COLUMNS}, line_id, count(*) OVER (PARTITION BY id) AS versions
FROM ({CLEAN_LISTING_FILES})
QUALIFY line_id = max(line_id) OVER (PARTITION BY id)"""

STREAM_CRIME_COUNTS = f"""
SELECT id, count(DISTINCT object_id) AS crime_count, max(reported_at)::DATE AS last_reported_on
FROM ({LISTING_POINTS})
LEFT JOIN (SELECT home.id, object_id, reported_at FROM {radius_join(LISTING_POINTS, COMPLETE_CRIMES)}) USING (id)
GROUP BY id"""

STREAM_MONTHLY_CRIMES = f"""
SELECT date_trunc('month', occurred_at)::DATE AS month_start, division, mci,
    count(DISTINCT object_id) AS crime_count,
    count(DISTINCT object_id) FILTER (reported_at > occurred_at + INTERVAL 720 HOURS) AS late_reports
FROM ({COMPLETE_CRIMES})
WHERE occurred_at IS NOT NULL
GROUP BY 1, 2, 3"""

STREAM_BUSINESS_FEATURES = f"""
SELECT id, count(business_id) AS num_businesses_in_neighborhood, avg(stars) AS avg_business_rating
FROM ({LISTING_POINTS})
LEFT JOIN (SELECT home.id, business_id, stars FROM {radius_join(LISTING_POINTS, UPSERT_BUSINESS_DELIVERY)}) USING (id)
GROUP BY id"""

STREAM_PRICE_QUOTES = f"""
SELECT request_id, requested_at::DATE AS requested_on, model_id, predicted_price
FROM price_requests JOIN ({PREDICT_PRICES}) USING (request_id)"""

STREAM_SEARCH_ALERTS = f"""
SELECT search_id, id, line_id, price
FROM ({RECOMMEND_FOR_SEARCHES})
QUALIFY line_id = min(line_id) OVER (PARTITION BY search_id, id)"""
