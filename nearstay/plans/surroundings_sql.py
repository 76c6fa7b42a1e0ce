"""DuckDB reference SQL for the queries in `surroundings`."""

from nearstay.plans.common_sql import (
    TARGET_CATEGORIES,
    amount,
    radius_join,
    is_valid_point,
)
from nearstay.plans.features_sql import LISTING_POINTS
from nearstay.plans.ingest_sql import (
    COMPLETE_CRIMES,
    STAGE_BUSINESSES,
    STAGE_CRIMES,
    STAGE_LISTINGS,
)

DOWNTOWN = "SELECT 43.7::DOUBLE AS latitude, -79.4::DOUBLE AS longitude"

POINTS_NEAR_HOME = " UNION ALL ".join(
    f"SELECT '{kind}' AS kind, {id_col} AS item_id, latitude, longitude, distance_km FROM {radius_join(DOWNTOWN, source_sql)}"
    for kind, id_col, source_sql in (
        ("listing", "id", STAGE_LISTINGS),
        ("business", "business_id", STAGE_BUSINESSES),
        ("crime", "object_id", STAGE_CRIMES),
    )
)

LISTING_BUSINESS_PAIRS = f"SELECT home.id, business_id, distance_km FROM {radius_join(LISTING_POINTS, STAGE_BUSINESSES)}"

NEAREST_BUSINESSES = f"""
SELECT home.id,
    row_number() OVER (PARTITION BY home.id ORDER BY distance_km, business_id)::INT AS distance_rank,
    business_id, distance_km
FROM {radius_join(LISTING_POINTS, STAGE_BUSINESSES, km=40_000)}
QUALIFY distance_rank <= 5"""

BUSINESS_MIX_PER_LISTING = f"""
SELECT id, category, count(*) AS business_count, avg(stars) AS mean_stars, min(distance_km) AS nearest_km
FROM (
    SELECT home.id, stars, distance_km, unnest(string_split(categories, ', ')) AS category
    FROM {radius_join(LISTING_POINTS, STAGE_BUSINESSES)}
)
WHERE list_contains({TARGET_CATEGORIES}, category)
GROUP BY id, category"""

CRIME_SITES = f"""
SELECT min(object_id) AS site_id, latitude, longitude, count(*) AS crime_count
FROM ({STAGE_CRIMES}) crime
WHERE {is_valid_point("crime")}
GROUP BY latitude, longitude"""

LISTING_CRIME_SITE_PAIRS = f"SELECT home.id, site_id, crime_count, distance_km FROM {radius_join(LISTING_POINTS, CRIME_SITES)}"

CRIME_HOTSPOTS = f"""
WITH sites AS (
    SELECT home.site_id, home.latitude, home.longitude, home.crime_count, sum(pair.crime_count)::BIGINT AS nearby_crimes
    FROM {radius_join(CRIME_SITES, CRIME_SITES)} pair
    GROUP BY 1, 2, 3, 4
)
SELECT * FROM sites
WHERE site_id NOT IN (
    SELECT home.site_id FROM {radius_join("FROM sites", "FROM sites")} rival
    WHERE rival.nearby_crimes > home.nearby_crimes
        OR rival.nearby_crimes = home.nearby_crimes AND rival.site_id < home.site_id
)"""

CRIME_CLUSTERS = f"""
WITH RECURSIVE adjacent AS MATERIALIZED (
    SELECT home.site_id AS site, pair.site_id AS other, pair.crime_count
    FROM {radius_join(CRIME_SITES, CRIME_SITES, km=0.25)} pair
), cores AS (
    SELECT site FROM adjacent GROUP BY site HAVING sum(crime_count) >= 50
), reached(site, start) AS (
    SELECT site, site FROM cores
    UNION
    SELECT other, start FROM reached JOIN adjacent USING (site)
    WHERE other > start AND other IN (FROM cores)
), clusters AS (
    SELECT other AS site_id, min(start) AS cluster_id
    FROM (SELECT site, min(start) AS start FROM reached GROUP BY site) JOIN adjacent USING (site)
    GROUP BY other
)
SELECT site_id, crime_count,
    CASE WHEN site_id IN (FROM cores) THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END AS site_role,
    cluster_id
FROM ({CRIME_SITES}) LEFT JOIN clusters USING (site_id)"""

CRIME_MIX_PER_LISTING = f"""
SELECT id, mci, sum(offences)::BIGINT AS crime_count,
    sum(offences) / sum(sum(offences)) OVER (PARTITION BY id) AS crime_share,
    first(offence ORDER BY offences DESC, offence) AS top_offence
FROM (SELECT home.id, mci, offence, count(*) AS offences FROM {radius_join(LISTING_POINTS, STAGE_CRIMES)} GROUP BY 1, 2, 3)
GROUP BY id, mci"""

CRIME_TREND_PER_LISTING = f"""
SELECT id,
    {", ".join(f"count(*) FILTER (occurrence_year = {year}) AS crimes_{year}" for year in range(2014, 2019))},
    count(*) FILTER (occurrence_year NOT BETWEEN 2014 AND 2018) AS crimes_other_years,
    (2 * (crimes_2018 - crimes_2014) + crimes_2017 - crimes_2015) / 10 AS yearly_trend
FROM ({LISTING_POINTS})
LEFT JOIN (SELECT home.id, occurrence_year FROM {radius_join(LISTING_POINTS, STAGE_CRIMES)}) USING (id)
GROUP BY id"""

CRIMES_BEFORE_SCRAPE = f"""
WITH scrapes AS (SELECT DISTINCT id, scraped_on, latitude, longitude FROM listings)
SELECT id, scraped_on,
    count(*) FILTER (reported_at < scraped_on) AS crimes_known,
    count(*) FILTER (reported_at < scraped_on AND reported_at >= scraped_on - 365) AS crimes_last_365_days
FROM scrapes
LEFT JOIN (SELECT home.id, home.scraped_on, reported_at FROM {radius_join("FROM scrapes", COMPLETE_CRIMES)})
    USING (id, scraped_on)
GROUP BY id, scraped_on"""

EXACT_INCIDENTS_NEARBY = f"""
SELECT id, count(DISTINCT event_id) AS incidents
FROM ({LISTING_POINTS})
LEFT JOIN (SELECT home.id, event_id FROM {radius_join(LISTING_POINTS, COMPLETE_CRIMES)}) USING (id)
GROUP BY id"""

NEIGHBOR_REVIEW_GAP = f"""
SELECT id, coalesce(reviewed, 0) AS neighbors,
    review_scores_rating AS own_rating, neighbor_rating,
    review_scores_location AS own_location, neighbor_location,
    own_rating - neighbor_rating AS rating_gap
FROM ({STAGE_LISTINGS})
LEFT JOIN (
    SELECT home.id, count(*) AS reviewed,
        avg(review_scores_rating) AS neighbor_rating, avg(review_scores_location) AS neighbor_location
    FROM {radius_join(LISTING_POINTS, STAGE_LISTINGS)} other
    WHERE other.id != home.id AND review_scores_rating IS NOT NULL AND review_scores_location IS NOT NULL
    GROUP BY 1
) USING (id)"""

LISTING_MARKET_AREAS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT home.id, pair.id AS other FROM {radius_join(LISTING_POINTS, LISTING_POINTS)} pair
), reached(id, start) AS (
    SELECT id, id FROM ({LISTING_POINTS})
    UNION
    SELECT other, start FROM reached JOIN links USING (id) WHERE other > start
)
SELECT id, market_id, count(*) OVER (PARTITION BY market_id) AS market_size
FROM (SELECT id, min(start) AS market_id FROM reached GROUP BY id)"""

_LISTING_PRICES = f"SELECT latitude, longitude, bedrooms, {amount('price')} AS amount FROM ({STAGE_LISTINGS})"

COMPARABLE_PRICES = f"""
SELECT request_id, count(amount) AS comparables,
    quantile_cont(amount, 0.25) AS low_price,
    quantile_cont(amount, 0.5) AS median_price,
    quantile_cont(amount, 0.75) AS high_price
FROM price_requests
LEFT JOIN (
    SELECT home.request_id, amount FROM {radius_join("FROM price_requests", _LISTING_PRICES)}
    WHERE bedrooms = home.bedrooms AND amount < 1000
) USING (request_id)
GROUP BY request_id"""
