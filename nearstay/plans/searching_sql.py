"""DuckDB reference SQL for the queries in `searching`."""

from nearstay.plans.common_sql import cast_text
from nearstay.plans.features_sql import BUILD_FEATURE_TABLE
from nearstay.plans.ingest_sql import (
    FEATURE_COLUMNS,
    HAS_NULL_FEATURE,
    VALID_FEATURE_ROWS,
)
from nearstay.plans.pricing_sql import SCORE_SAVED_MODEL


def _in_range(criterion: str, column: str) -> str:
    return f"coalesce(min_{criterion} < {column} AND {column} < max_{criterion} AND NOT {cast_text(f'max_{criterion}')}, false)"


_CRIME_IN_RANGE = _in_range("crime", "num_crimes_in_neighborhood")
_STARS_IN_RANGE = _in_range("business_rating", "avg_business_rating")
_RATING_IN_RANGE = _in_range("review_rating", "review_scores_rating")
_MATCHES = f"({_CRIME_IN_RANGE} AND {_STARS_IN_RANGE} AND {_RATING_IN_RANGE})"

LATEST_FEATURE_ROWS = f"SELECT * FROM ({VALID_FEATURE_ROWS}) QUALIFY line_id = max(line_id) OVER (PARTITION BY id)"

RECOMMEND_LISTINGS = f"""
SELECT * FROM ({VALID_FEATURE_ROWS})
WHERE num_crimes_in_neighborhood > 2000 AND num_crimes_in_neighborhood < 2600
    AND avg_business_rating > 4 AND avg_business_rating < 5
    AND review_scores_rating > 90 AND review_scores_rating < 100"""

RECOMMEND_FOR_SEARCHES = f"""
SELECT search_id, line_id, id, latitude, longitude, price
FROM saved_searches, ({VALID_FEATURE_ROWS})
WHERE {_MATCHES}"""

RAW_FILES_TO_SEARCH_HITS = f"""
SELECT search_id, {FEATURE_COLUMNS}
FROM saved_searches, ({BUILD_FEATURE_TABLE})
WHERE NOT {HAS_NULL_FEATURE} AND price < 1000 AND {_MATCHES}"""

SEARCH_SUMMARIES = f"""
SELECT search_id,
    count(*) FILTER ({_MATCHES}) AS hits,
    count(DISTINCT id) FILTER ({_MATCHES}) AS homes,
    min(price) FILTER ({_MATCHES}) AS min_price,
    median(price) FILTER ({_MATCHES}) AS median_price,
    max(price) FILTER ({_MATCHES}) AS max_price,
    count(*) FILTER (NOT {_CRIME_IN_RANGE} AND {_STARS_IN_RANGE} AND {_RATING_IN_RANGE}) AS fail_only_crime,
    count(*) FILTER ({_CRIME_IN_RANGE} AND NOT {_STARS_IN_RANGE} AND {_RATING_IN_RANGE}) AS fail_only_business_rating,
    count(*) FILTER ({_CRIME_IN_RANGE} AND {_STARS_IN_RANGE} AND NOT {_RATING_IN_RANGE}) AS fail_only_review_rating
FROM saved_searches LEFT JOIN ({VALID_FEATURE_ROWS}) ON true
GROUP BY search_id"""

BEST_VALUE_PER_SEARCH = f"""
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY prediction - price DESC, id)::INT AS value_rank,
    id, price, prediction, prediction - price AS saving
FROM saved_searches, ({LATEST_FEATURE_ROWS})
JOIN (SELECT line_id, prediction FROM ({SCORE_SAVED_MODEL})) USING (line_id)
WHERE {_MATCHES} AND prediction > price
QUALIFY value_rank <= 10"""

BEST_TRADEOFF_HOMES = f"""
WITH homes AS (
    SELECT id, bedrooms, price, num_crimes_in_neighborhood, avg_business_rating, review_scores_rating
    FROM ({LATEST_FEATURE_ROWS})
)
SELECT * FROM homes home
ANTI JOIN homes rival
    ON rival.bedrooms = home.bedrooms
    AND rival.price <= home.price
    AND rival.num_crimes_in_neighborhood <= home.num_crimes_in_neighborhood
    AND rival.avg_business_rating >= home.avg_business_rating
    AND rival.review_scores_rating >= home.review_scores_rating
    AND (rival.price < home.price
        OR rival.num_crimes_in_neighborhood < home.num_crimes_in_neighborhood
        OR rival.avg_business_rating > home.avg_business_rating
        OR rival.review_scores_rating > home.review_scores_rating)"""
