"""DuckDB reference SQL for the queries in `ingest`."""

from nearstay import schemas
from nearstay.plans.common_sql import (
    TARGET_CATEGORIES,
    amount,
    csv_fields,
    radius_join,
    present,
    null_if_missing,
)

_TEXT = r"regexp_replace(line, '\r$', '')"
LISTING_COLUMNS = ", ".join(schemas.LISTINGS.names)
BUSINESS_COLUMNS = ", ".join(schemas.BUSINESSES.names)
CRIME_COLUMNS = ", ".join(schemas.CRIMES.names)
FEATURE_COLUMNS = ", ".join(schemas.FEATURE_TABLE.names)


def typed_fields(layout: dict) -> str:
    """Project the `fields` list into the named, typed columns defined by `layout`."""
    return ", ".join(
        f"{null_if_missing(f'fields[{index + 1}]', data_type)} AS {name}"
        for index, (name, data_type) in layout.items()
    )


def _validate_listings(table: str) -> str:
    return f"""
    SELECT *, {typed_fields(schemas.LISTING_LAYOUT)},
        CASE
            WHEN len(fields) IS DISTINCT FROM 62 THEN 'malformed'
            WHEN fields[1] = 'id' THEN 'header'
            WHEN id IS NULL THEN 'bad_id'
            WHEN price IS NULL OR price = 'N/A' THEN 'unpriced'
        END AS reason
    FROM (SELECT *, {csv_fields(_TEXT)} AS fields FROM {table})"""


def _clean_listings(table: str, metadata_columns: str) -> str:
    return f"""
    SELECT {metadata_columns}, {LISTING_COLUMNS}
    FROM (
        SELECT * REPLACE (if(fields[62] IS NULL, 0, reviews_per_month) AS reviews_per_month)
        FROM ({_validate_listings(table)})
    )
    WHERE reason IS NULL"""


VALIDATED_LISTING_LINES = _validate_listings("listing_lines")

CLEAN_LISTING_FILES = _clean_listings("listing_lines", "line_id")

LATEST_LISTING_LINES = f"""
SELECT * FROM ({CLEAN_LISTING_FILES}) QUALIFY line_id = max(line_id) OVER (PARTITION BY id)"""

RECOVER_BROKEN_LISTINGS = f"""
WITH pieces AS (
    SELECT file_name, line_id, {_TEXT} AS text, len(string_split(line, '"')) - 1 AS quotes
    FROM listing_lines
), runs AS (
    SELECT file_name, line_id, lead(line_id) OVER in_file AS last_line_id
    FROM pieces
    WHERE quotes > 0
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_id)
    QUALIFY quotes % 2 = 1 AND lead(quotes) OVER in_file % 2 = 1
), rejoined AS (
    SELECT runs.line_id, count(*)::INT AS line_count,
        string_agg(text, chr(10) ORDER BY pieces.line_id) AS line
    FROM runs
    JOIN pieces ON pieces.file_name = runs.file_name
        AND pieces.line_id BETWEEN runs.line_id AND last_line_id
    GROUP BY runs.line_id
)
{_clean_listings("rejoined", "line_id, line_count")}"""


def _json_value(name: str, data_type) -> str:
    json_types = {
        schemas.TEXT: "'VARCHAR'",
        schemas.LONG: "'BIGINT', 'UBIGINT'",
        schemas.DOUBLE: "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    value_expr = null_if_missing(f"json_extract_string(record, '$.{name}')", data_type)
    return f"CASE WHEN json_type(record, '$.{name}') IN ({json_types[data_type]}) THEN {value_expr} END AS {name}"


IN_REGION = "coalesce(city = 'Toronto' AND state = 'ON', false)"
IN_CATEGORY = f"coalesce(list_has_any(string_split(categories, ', '), {TARGET_CATEGORIES}), false)"
CATEGORY_SET = (
    "list_sort(list_distinct([c FOR c IN string_split(categories, ', ') IF c != '']))"
)
NORMALIZED_BUSINESS_COLUMNS = (
    f"* REPLACE ('TNT' AS city, array_to_string({CATEGORY_SET}, ', ') AS categories)"
)

VALIDATED_BUSINESS_LINES = f"""
SELECT *, {", ".join(_json_value(field.name, field.dataType) for field in schemas.BUSINESSES)},
    CASE
        WHEN record IS NULL THEN 'malformed'
        WHEN NOT {IN_REGION} THEN 'other_region'
        WHEN NOT {IN_CATEGORY} THEN 'other_category'
    END AS reason
FROM (
    SELECT *, CASE WHEN json_valid(line) THEN if(json_type(line) = 'OBJECT', line, NULL) END AS record
    FROM business_lines
)"""

CLEAN_BUSINESS_FILES = f"""
SELECT {NORMALIZED_BUSINESS_COLUMNS}
FROM (SELECT line_id, {BUSINESS_COLUMNS} FROM ({VALIDATED_BUSINESS_LINES}) WHERE reason IS NULL)"""

VALIDATED_CRIME_LINES = f"""
SELECT *, {typed_fields(schemas.CRIME_LAYOUT)},
    CASE
        WHEN {_TEXT} = (SELECT arg_min({_TEXT}, line_id) FROM crime_lines) THEN 'header'
        WHEN coalesce(len(fields), 0) < 29 THEN 'malformed'
        WHEN {" OR ".join(f"fields[{index + 1}] IS NULL" for index in schemas.CRIME_LAYOUT)} THEN 'incomplete'
    END AS reason
FROM (SELECT *, {csv_fields(_TEXT)} AS fields FROM crime_lines)"""

CLEAN_CRIME_FILES = f"SELECT line_id, {CRIME_COLUMNS} FROM ({VALIDATED_CRIME_LINES}) WHERE reason IS NULL"

_FEATURE_LAYOUT = {
    index: (field.name, field.dataType)
    for index, field in enumerate(schemas.FEATURE_TABLE)
}
HAS_NULL_FEATURE = (
    f"({' OR '.join(f'{name} IS NULL' for name in schemas.FEATURE_TABLE.names)})"
)

VALIDATED_FEATURE_LINES = f"""
SELECT *, {typed_fields(_FEATURE_LAYOUT)},
    CASE
        WHEN len(fields) != 12 THEN 'malformed'
        WHEN list_contains(fields, '') THEN 'incomplete'
        WHEN {HAS_NULL_FEATURE} THEN 'bad_number'
        WHEN price >= 1000 THEN 'too_expensive'
    END AS reason
FROM (SELECT *, string_split({_TEXT}, ',') AS fields FROM feature_lines)"""

VALID_FEATURE_ROWS = f"SELECT line_id, {FEATURE_COLUMNS} FROM ({VALIDATED_FEATURE_LINES}) WHERE reason IS NULL"

QUARANTINE_REJECTED_LINES = " UNION ALL ".join(
    f"SELECT '{source}' AS source, line_id, file_name, reason, line FROM ({validated_sql}) WHERE reason IS NOT NULL"
    for source, validated_sql in {
        "listing_lines": VALIDATED_LISTING_LINES,
        "business_lines": VALIDATED_BUSINESS_LINES,
        "crime_lines": VALIDATED_CRIME_LINES,
        "feature_lines": VALIDATED_FEATURE_LINES,
    }.items()
)

_PARSE_ERROR_FLAGS = (
    f"coalesce(scrape.{name} NOT IN ('', 'N/A') AND {amount(f'scrape.{name}')} IS NULL, false)::INT"
    for name in schemas.MONEY_COLUMNS
)

PARSE_LISTING_PRICES = f"""
SELECT DISTINCT id, scraped_on,
    {", ".join(f"{amount(f'scrape.{name}')} AS {name}" for name in schemas.MONEY_COLUMNS)},
    {" + ".join(_PARSE_ERROR_FLAGS)} AS unreadable
FROM listings scrape"""


def _null_normalized_columns(schema) -> str:
    return ", ".join(
        f"{present(field.name, field.dataType)} AS {field.name}" for field in schema
    )


STAGE_LISTINGS = f"""
SELECT * REPLACE (coalesce(reviews_per_month, 0) AS reviews_per_month)
FROM (SELECT {_null_normalized_columns(schemas.SCRAPES)} FROM listings WHERE price NOT IN ('', 'N/A'))
QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_on DESC) = 1"""

STAGE_BUSINESSES = f"""
SELECT {NORMALIZED_BUSINESS_COLUMNS}
FROM (SELECT {_null_normalized_columns(schemas.BUSINESSES)} FROM businesses WHERE {IN_REGION} AND {IN_CATEGORY})"""

COMPLETE_CRIMES = f"""
SELECT {", ".join(schemas.CRIME_REPORTS.names)}
FROM crimes
WHERE {" AND ".join(f"{present(field.name, field.dataType)} IS NOT NULL" for field in schemas.CRIMES)}"""

STAGE_CRIMES = f"SELECT {CRIME_COLUMNS} FROM ({COMPLETE_CRIMES})"


def _upsert_sql(
    target_sql: str, source_sql: str, source_keys_table: str, key: str
) -> str:
    return f"""
    WITH stored AS ({target_sql}), delivered AS ({source_sql})
    SELECT delivered.*,
        CASE
            WHEN stored.{key} IS NULL THEN 'inserted'
            WHEN stored IS NOT DISTINCT FROM delivered THEN 'unchanged'
            ELSE 'updated'
        END AS change_type
    FROM delivered LEFT JOIN stored ON stored.{key} = delivered.{key}
    UNION ALL
    SELECT *, 'not_delivered' FROM stored ANTI JOIN {source_keys_table} USING ({key})"""


UPSERT_LISTING_DELIVERY = _upsert_sql(
    f"SELECT {LISTING_COLUMNS} FROM ({STAGE_LISTINGS})",
    f"SELECT {LISTING_COLUMNS} FROM ({LATEST_LISTING_LINES})",
    "delivered",
    "id",
)

UPSERT_BUSINESS_DELIVERY = _upsert_sql(
    STAGE_BUSINESSES,
    f"""SELECT {_null_normalized_columns(schemas.BUSINESSES)}
    FROM ({CLEAN_BUSINESS_FILES})
    WHERE line_id IN (
        SELECT max(line_id) FROM ({VALIDATED_BUSINESS_LINES}) WHERE business_id IS NOT NULL GROUP BY business_id
    )""",
    f"({VALIDATED_BUSINESS_LINES})",
    "business_id",
)

REFRESH_CRIME_COUNTS = f"""
WITH homes AS (SELECT id, latitude, longitude FROM ({STAGE_LISTINGS})),
old_crimes AS (SELECT DISTINCT object_id, latitude, longitude FROM ({STAGE_CRIMES})),
delivered AS (
    SELECT object_id, latitude, longitude FROM ({CLEAN_CRIME_FILES})
    WHERE object_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY object_id)
),
new_crimes AS (FROM delivered UNION ALL FROM old_crimes ANTI JOIN delivered USING (object_id)),
pairs AS (
    FROM (SELECT home.id, object_id, 1 AS was_near FROM {radius_join("FROM homes", "FROM old_crimes")})
    FULL JOIN (SELECT home.id, object_id, 1 AS is_near FROM {radius_join("FROM homes", "FROM new_crimes")})
        USING (id, object_id)
)
SELECT id,
    count(was_near) AS crimes_before,
    count(is_near) FILTER (was_near IS NULL) AS gained,
    count(was_near) FILTER (is_near IS NULL) AS lost,
    count(is_near) AS crimes_after
FROM homes LEFT JOIN pairs USING (id)
GROUP BY id"""
