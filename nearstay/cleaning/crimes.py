"""Clean crime reports from raw CSV lines or a typed table, without deduplicating or filtering by year."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructType

from nearstay import schemas
from nearstay.cleaning.common import drop_header_rows, cast_to_schema
from nearstay.functions.numbers import is_finite
from nearstay.sources.raw import scan_crimes

_WELL_FORMED = f"(nvl(field_count, 0) >= {len(schemas.RAW_CRIMES)})"


def _is_complete(schema: StructType) -> str:
    predicates = [f"{name} IS NOT NULL" for name in schemas.CRIMES.names]
    for name in schemas.CRIMES.names:
        if isinstance(schema[name].dataType, StringType):
            predicates.append(f"{name} != ''")
        elif isinstance(schema[name].dataType, DoubleType):
            predicates.append(is_finite(name))
    return f"({' AND '.join(predicates)})"


# Rejection reasons mapped to predicates on scanned lines. The first matching rule applies.
REJECTION_RULES = {
    "header": "is_header",
    "malformed": f"NOT {_WELL_FORMED}",
    "incomplete": f"NOT {_is_complete(schemas.RAW_CRIMES)}",
}


def drop_incomplete_crimes(crimes: DataFrame) -> DataFrame:
    """Drop crimes missing any of the nine required fields. Accepts typed or raw string columns."""
    return crimes.filter(_is_complete(crimes.schema))


def project_crimes(records: DataFrame) -> DataFrame:
    """Select `line_id` and cast the nine required fields for each well-formed line."""
    return cast_to_schema(records.filter(_WELL_FORMED), schemas.CRIMES)


def clean_crimes(lines: DataFrame) -> DataFrame:
    """Return one typed row per complete line. Unparseable numbers become null, and the row is kept."""
    return project_crimes(drop_incomplete_crimes(drop_header_rows(scan_crimes(lines))))
