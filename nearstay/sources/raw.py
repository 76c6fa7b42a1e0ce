"""Parse raw lines into the fields of a declared schema.

Scans never drop rows. They keep each raw line alongside its parsed fields, so that cleaning can
filter the records and the quarantine can report why a record was rejected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearstay import schemas
from nearstay.functions.delimited import field_count, parse_csv, strip_carriage_return
from nearstay.functions.json_objects import is_one_object, object_value, parse_object
from nearstay.functions.numbers import is_plain_numeric, parse_as
from nearstay.sources.lines import first_record

_TEXT = strip_carriage_return("line")


def with_pushdown_barrier(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so filters don't recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    reparse a line for every field tested. It can't do that with a generator's output.
    """
    columns = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({columns})))")


def parse_delimited(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse quoted CSV lines into the schema's string columns; empty and missing fields are null.

    `field_count` is the actual number of fields in the line, or null if it has an unclosed quote.
    """
    trimmed = lines.selectExpr("*", f"{_TEXT} AS text")
    return with_pushdown_barrier(
        trimmed, record=parse_csv("text", schema.names)
    ).selectExpr(
        *lines.columns,
        f"{field_count('record', schema.names)} AS field_count",
        *(f"record.{name}" for name in schema.names),
    )


def scan_listings(lines: DataFrame) -> DataFrame:
    """Parse listing lines into 62 string fields and flag header rows."""
    return parse_delimited(lines, schemas.RAW_LISTINGS).withColumn(
        "is_header", F.expr("id <=> 'id'")
    )


def scan_crimes(lines: DataFrame) -> DataFrame:
    """Parse the first 29 fields of crime lines as strings. Any line equal to the first is a header."""
    header = first_record(lines).selectExpr(_TEXT).scalar()
    return parse_delimited(lines, schemas.RAW_CRIMES).withColumn(
        "is_header", F.expr(_TEXT) == header
    )


def scan_businesses(lines: DataFrame) -> DataFrame:
    """Parse JSON lines into ten typed fields. `is_object` distinguishes records from malformed lines."""
    return with_pushdown_barrier(
        lines, parsed=parse_object("line", schemas.BUSINESSES)
    ).selectExpr(
        *lines.columns,
        f"{is_one_object('parsed')} AS is_object",
        *(
            f"{object_value('parsed', field)} AS {field.name}"
            for field in schemas.BUSINESSES
        ),
    )


def scan_features(lines: DataFrame) -> DataFrame:
    """Parse unquoted CSV feature lines into 12 numeric fields; unparseable values are null."""
    tokenized = with_pushdown_barrier(
        lines, fields=f"split({_TEXT}, ',')", plain=is_plain_numeric(_TEXT)
    )
    parse_exprs = {
        field.name: parse_as(f"get(fields, {index})", field.dataType, "plain")
        for index, field in enumerate(schemas.FEATURE_TABLE)
    }
    return with_pushdown_barrier(tokenized, **parse_exprs).selectExpr(
        *lines.columns,
        "size(fields) AS field_count",
        "array_contains(fields, '') AS has_empty_field",
        *parse_exprs,
    )
