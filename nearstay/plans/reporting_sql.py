"""DuckDB reference SQL for the queries in `reporting`."""

from collections.abc import Sequence

from nearstay.plans.common_sql import amount, csv_fields, cast_text
from nearstay.plans.features_sql import ENRICHED_REQUESTS
from nearstay.plans.ingest_sql import (
    PARSE_LISTING_PRICES,
    STAGE_LISTINGS,
    VALID_FEATURE_ROWS,
)
from nearstay.plans.searching_sql import LATEST_FEATURE_ROWS
from nearstay.schemas import FEATURES

_PROFILED_COLUMNS = [*FEATURES, "price"]


def _unpivot_features(
    source_sql: str, features: Sequence[str], passthrough_columns: str = ""
) -> str:
    values = ", ".join(f"{name}::DOUBLE" for name in features)
    return f"(SELECT unnest({list(features)}) AS feature, unnest([{values}]) AS value, {passthrough_columns} FROM ({source_sql}))"


def _coordinate_quality(table: str) -> str:
    return f"""(
    WITH classed AS (
        SELECT latitude, longitude,
            CASE
                WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
                WHEN {cast_text("latitude")} OR {cast_text("longitude")} THEN 'missing'
                WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
                WHEN latitude = 0 AND longitude = 0 THEN 'at_origin'
                ELSE 'plausible'
            END AS class
        FROM {table}
    ), points AS (
        SELECT latitude, longitude, count(*) AS copies FROM classed WHERE class = 'plausible' GROUP BY 1, 2
    )
    SELECT '{table}' AS source, counts.*, (SELECT count(*) FROM points) AS distinct_points,
        latitude AS top_latitude, longitude AS top_longitude, coalesce(copies, 0) AS top_count
    FROM (
        SELECT count(*) AS row_count,
            count(*) FILTER (class = 'missing') AS missing,
            count(*) FILTER (class = 'out_of_range') AS out_of_range,
            count(*) FILTER (class = 'at_origin') AS at_origin,
            count(*) FILTER (class = 'plausible') AS plausible
        FROM classed
    ) counts
    LEFT JOIN (FROM points ORDER BY copies DESC, latitude, longitude LIMIT 1) ON true)"""


COORDINATE_QUALITY = " UNION ALL ".join(
    _coordinate_quality(table)
    for table in ("listings", "businesses", "crimes", "price_requests")
)

PROFILE_FEATURES = f"""
SELECT feature, count(value) AS row_count, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, count(DISTINCT value) AS distinct_values
FROM (SELECT unnest({_PROFILED_COLUMNS}) AS feature) LEFT JOIN {_unpivot_features(VALID_FEATURE_ROWS, _PROFILED_COLUMNS)} USING (feature)
GROUP BY feature"""

FEATURE_CORRELATIONS = f"""
WITH names AS (SELECT unnest({_PROFILED_COLUMNS}) AS feature),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
        + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
    FROM {_unpivot_features(VALID_FEATURE_ROWS, _PROFILED_COLUMNS, "line_id")}
)
SELECT *
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b FROM names a JOIN names b ON a.feature < b.feature)
LEFT JOIN (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
        corr(a.value, b.value) AS pearson, corr(a.mean_rank, b.mean_rank) AS spearman
    FROM ranked a JOIN ranked b USING (line_id)
    GROUP BY 1, 2
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
) USING (feature_a, feature_b)"""

REQUEST_FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT feature, value, value AS trained, NULL AS asked FROM {_unpivot_features(VALID_FEATURE_ROWS, FEATURES)}
    UNION ALL
    SELECT feature, value, NULL, value FROM {_unpivot_features(ENRICHED_REQUESTS, FEATURES)} WHERE isfinite(value)
), compared AS (
    SELECT *,
        asked < min(trained) OVER whole OR asked > max(trained) OVER whole AS is_outside,
        count(trained) OVER so_far / nullif(count(trained) OVER whole, 0)
            - count(asked) OVER so_far / nullif(count(asked) OVER whole, 0) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, count(trained) AS training_rows, count(asked) AS request_rows,
    avg(trained) AS training_mean, avg(asked) AS request_mean,
    count(*) FILTER (is_outside) AS outside_range, max(abs(gap)) AS max_cdf_gap
FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN compared USING (feature)
GROUP BY feature"""

LISTING_PRICE_HISTORY = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_on)
        - row_number() OVER (PARTITION BY id, price ORDER BY scraped_on) AS run
    FROM ({PARSE_LISTING_PRICES})
    WHERE price IS NOT NULL
)
SELECT id, valid_from, lead(valid_from) OVER in_time AS valid_to,
    price, lag(price) OVER in_time AS previous_price, scrapes
FROM (SELECT id, price, min(scraped_on) AS valid_from, count(*) AS scrapes FROM runs GROUP BY id, price, run)
WINDOW in_time AS (PARTITION BY id ORDER BY valid_from)"""

AMENITY_PRICES = f"""
WITH priced AS (
    SELECT {amount("price")} AS amount,
        coalesce(CASE WHEN amenities LIKE '{{%}}' THEN {csv_fields("amenities[2:-2]")} END, []) AS names
    FROM ({STAGE_LISTINGS})
    WHERE amount < 1000
)
SELECT amenity,
    count(*) FILTER (list_contains(names, amenity)) AS homes,
    avg(amount) FILTER (list_contains(names, amenity)) AS mean_price_with,
    avg(amount) FILTER (NOT list_contains(names, amenity)) AS mean_price_without
FROM (SELECT DISTINCT unnest(names) AS amenity FROM priced), priced
WHERE amenity IS NOT NULL
GROUP BY amenity"""

PRICE_BY_NEIGHBORHOOD_DECILE = f"""
SELECT feature, decile, count(*) AS row_count, min(value) AS min_value, max(value) AS max_value,
    avg(price) AS mean_price, median(price) AS median_price
FROM (
    SELECT *, (1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1)
        // count(*) OVER (PARTITION BY feature))::INT AS decile
    FROM {_unpivot_features(VALID_FEATURE_ROWS, FEATURES[5:], "price")}
)
GROUP BY feature, decile"""

MAP_TILE_SUMMARY = f"""
SELECT zoom,
    least(floor(2 ** zoom * (longitude + 180) / 360), 2 ** zoom - 1)::INT AS tile_x,
    floor(2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INT AS tile_y,
    count(*) AS homes, median(price) AS median_price, avg(num_crimes_in_neighborhood) AS mean_crimes
FROM (SELECT *, unnest([8, 11, 14]) AS zoom FROM ({LATEST_FEATURE_ROWS}))
WHERE abs(latitude) <= 85 AND abs(longitude) <= 180
GROUP BY 1, 2, 3"""
