"""Cleaning steps shared across sources."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from nearstay.functions.numbers import missing_as_null, parse_as


def drop_header_rows(records: DataFrame) -> DataFrame:
    """Drop header rows at any position, since input files are often concatenated."""
    return records.filter("NOT is_header")


def cast_to_schema(records: DataFrame, schema: StructType) -> DataFrame:
    """Select `line_id` and cast the schema's fields from strings to their declared types."""
    cast_exprs = (
        f"{parse_as(field.name, field.dataType)} AS {field.name}" for field in schema
    )
    return records.selectExpr("line_id", *cast_exprs)


def nullify_missing_values(df: DataFrame) -> DataFrame:
    """Replace empty strings, NaN and infinities with null."""
    return df.selectExpr(
        *(f"{missing_as_null(field)} AS {field.name}" for field in df.schema)
    )
