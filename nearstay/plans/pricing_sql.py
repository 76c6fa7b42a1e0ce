"""DuckDB reference SQL for the queries in `pricing`."""

from nearstay.plans.common_sql import is_valid_point
from nearstay.plans.features_sql import (
    ENRICHED_REQUESTS,
    LISTING_POINTS,
    with_imputed_scores,
    with_neighborhood_stats,
)
from nearstay.plans.ingest_sql import VALID_FEATURE_ROWS
from nearstay.schemas import FEATURES

_IS_VALID_MODEL = """coalesce(num_features = 8 AND len(weights) = 8 AND isfinite(intercept)
    AND len([weight FOR weight IN weights IF isfinite(weight)]) = 8, false)"""
_LATEST_MODEL = f"(SELECT * FROM saved_models WHERE {_IS_VALID_MODEL} ORDER BY model_id DESC LIMIT 1)"
_PREDICTION = f"""CASE WHEN {" AND ".join(f"isfinite({name})" for name in FEATURES)}
    THEN intercept + {" + ".join(f"weights[{index + 1}] * {name}" for index, name in enumerate(FEATURES))} END"""

PREDICT_PRICES = f"""
SELECT request_id, model_id, {_PREDICTION} AS predicted_price
FROM ({ENRICHED_REQUESTS}) LEFT JOIN {_LATEST_MODEL} ON true"""

_STANDARD_HOMES = f"""
SELECT *, cell_row::BIGINT * 100000 + cell_col AS request_id,
    (cell_row + 0.5) / 128 AS latitude, (cell_col + 0.5) / 128 AS longitude,
    1 AS bathrooms, 1 AS bedrooms, 1 AS beds
FROM (
    SELECT floor(128 * latitude)::INT AS cell_row, floor(128 * longitude)::INT AS cell_col, count(*) AS homes
    FROM ({LISTING_POINTS}) listing
    WHERE {is_valid_point("listing")}
    GROUP BY 1, 2
)"""

PRICE_MAP = f"""
SELECT cell_row, cell_col, homes, {_PREDICTION} AS predicted_price
FROM ({with_neighborhood_stats(with_imputed_scores(_STANDARD_HOMES), "request_id")}) LEFT JOIN {_LATEST_MODEL} ON true"""

_SCALED_BY_MAXIMUM = (
    f"""CASE WHEN isfinite({name}) THEN {name} END
        / (SELECT coalesce(nullif(max(abs(training.{name})), 0), 1) FROM training) AS {name}"""
    for name in FEATURES
)

SCALE_BY_OBSERVED_MAXIMA = f"""
WITH training AS ({VALID_FEATURE_ROWS})
SELECT request_id, {", ".join(_SCALED_BY_MAXIMUM)} FROM ({ENRICHED_REQUESTS})"""

SCORE_SAVED_MODEL = f"""
SELECT line_id, id, model_id, price, {_PREDICTION} AS prediction, price - prediction AS residual
FROM ({VALID_FEATURE_ROWS}), {_LATEST_MODEL}"""

_ERROR_METRICS = (
    "avg(residual ** 2) AS mse, avg(abs(residual)) AS mae, avg(residual) AS bias"
)

MODEL_ERROR_BY_SEGMENT = f"""
SELECT coalesce(size, 'all') AS home_size, coalesce(band, 'all') AS price_band, count(*) AS row_count, {_ERROR_METRICS}
FROM (
    SELECT residual,
        CASE WHEN bedrooms < 1 THEN 'studio' WHEN bedrooms < 2 THEN 'small'
            WHEN bedrooms < 4 THEN 'medium' ELSE 'large' END AS size,
        CASE WHEN price < 100 THEN 'budget' WHEN price < 250 THEN 'middle' ELSE 'premium' END AS band
    FROM ({SCORE_SAVED_MODEL}) JOIN (SELECT line_id, bedrooms FROM ({VALID_FEATURE_ROWS})) USING (line_id)
)
GROUP BY CUBE (size, band)
HAVING count(*) > 0"""

SAVED_MODEL_ERRORS = f"""
SELECT model_id, {_IS_VALID_MODEL} AS usable, coalesce(scored, 0) AS row_count, mse, mae, bias, mse_rank
FROM saved_models
LEFT JOIN (
    SELECT model_id, count(*) AS scored, {_ERROR_METRICS},
        row_number() OVER (ORDER BY mse, model_id DESC)::INT AS mse_rank
    FROM (SELECT model_id, price - {_PREDICTION} AS residual FROM ({VALID_FEATURE_ROWS}), saved_models WHERE {_IS_VALID_MODEL})
    GROUP BY model_id
) USING (model_id)"""
