"""DuckDB SQL fragments shared by the `_sql` modules.

Those modules favor simplicity over performance, using pairwise comparisons where that is clearest.
They are reference implementations for testing the Spark jobs and are only suitable for small datasets.
"""

from nearstay.cleaning.businesses import FOOD_AND_NIGHTLIFE
from nearstay.schemas import DOUBLE, TEXT

TARGET_CATEGORIES = str(list(FOOD_AND_NIGHTLIFE))


def parse_double(expr: str) -> str:
    """Parse a decimal string as a double, or null if it is invalid or non-finite."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def cast_text(expr: str) -> str:
    """Check for NaN by casting to text. `isnan` is unreliable because Parquet statistics exclude NaN."""
    return f"({expr}::TEXT LIKE '%nan')"


def amount(expr: str) -> str:
    """Parse a currency string as a double."""
    return parse_double(f"regexp_replace({expr}, '[$,]', '', 'g')")


def null_if_missing(expr: str, data_type) -> str:
    """Cast a string to the given Spark type, or null if it cannot be parsed."""
    if data_type == TEXT:
        return expr
    if data_type == DOUBLE:
        return parse_double(expr)
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?\d+ *')
        THEN TRY_CAST({expr} AS {data_type.simpleString()}) END"""


def present(column: str, data_type) -> str:
    """Normalize empty strings, NaN and infinities in a column to null."""
    if data_type == TEXT:
        return f"nullif({column}, '')"
    return (
        f"CASE WHEN isfinite({column}) THEN {column} END"
        if data_type == DOUBLE
        else column
    )


def csv_fields(expr: str) -> str:
    """Split a CSV line into unquoted fields, or null if its quotes are unbalanced."""
    return f"""CASE WHEN len(string_split({expr}, '"')) % 2 = 1 THEN [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all({expr} || ',', '((?:[^,"]|"[^"]*")*),', 1)
    ] END"""


def is_valid_point(alias: str) -> str:
    """Check that a row's latitude and longitude are non-null and in range."""
    return f"coalesce(abs({alias}.latitude) <= 90 AND abs({alias}.longitude) <= 180, false)"


def haversine_distance(left: str, right: str) -> str:
    """Compute the haversine distance in km between two rows' coordinates."""
    return f"""2 * 6371 * asin(least(1, sqrt(
        sin(radians({left}.latitude - {right}.latitude) / 2) ** 2
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * sin(radians({left}.longitude - {right}.longitude) / 2) ** 2)))"""


def radius_join(homes_sql: str, sites_sql: str, km: float = 2) -> str:
    """Join homes to sites within `km`, selecting a `home` struct, the site columns and `distance_km`."""
    return f"""(
        SELECT home, site.*, {haversine_distance("home", "site")} AS distance_km
        FROM (SELECT * FROM ({homes_sql}) point WHERE {is_valid_point("point")}) home
        JOIN (SELECT * FROM ({sites_sql}) point WHERE {is_valid_point("point")}) site
            ON site.latitude BETWEEN home.latitude - {km} / 111 AND home.latitude + {km} / 111
        WHERE {haversine_distance("home", "site")} <= {km}
    )"""
