"""Read and validate feature table rows for training and search."""

from pyspark.sql import DataFrame, SparkSession

from nearstay import schemas
from nearstay.functions.numbers import double
from nearstay.sources.folders import list_committed_outputs
from nearstay.sources.lines import number_lines, detect_format
from nearstay.sources.raw import scan_features

# Nightly prices at or above this threshold are excluded from training and search.
MAX_PRICE = 1000.0

_WELL_FORMED = f"(field_count = {len(schemas.FEATURE_TABLE)})"
_HAS_NULL = (
    f"({' OR '.join(f'{name} IS NULL' for name in schemas.FEATURE_TABLE.names)})"
)

# Rejection reasons mapped to predicates on scanned lines. The first matching rule applies.
REJECTIONS = {
    "malformed": f"NOT {_WELL_FORMED}",
    "incomplete": "has_empty_field",
    "bad_number": _HAS_NULL,
    "too_expensive": f"price >= {double(MAX_PRICE)}",
}


def filter_valid_rows(
    features: DataFrame, max_price: float | None = MAX_PRICE
) -> DataFrame:
    """Keep rows with all 12 values and a price below `max_price`. Pass `None` to disable the price filter."""
    complete = features.filter(f"NOT {_HAS_NULL}")
    return (
        complete
        if max_price is None
        else complete.filter(f"price < {double(max_price)}")
    )


def clean_feature_rows(
    lines: DataFrame, max_price: float | None = MAX_PRICE
) -> DataFrame:
    """Return `line_id` and the 12 numeric columns for each valid line."""
    features = (
        scan_features(lines)
        .filter(_WELL_FORMED)
        .selectExpr("line_id", *schemas.FEATURE_TABLE.names)
    )
    return filter_valid_rows(features, max_price)


def read_feature_rows(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    max_price: float | None = MAX_PRICE,
    numbered: bool = True,
) -> DataFrame:
    """Read a feature table and return `line_id` and the 12 numeric columns for each valid row.

    Accepts text, a Parquet table of raw lines, or a Parquet table with the 12 columns, in which case
    `line_id` is the listing id. Any other input, or a mismatch with `file_format`, raises an error.
    With `numbered=False`, text is read in a single scan and its `line_id` is null.
    """
    path = next(iter(list_committed_outputs(spark, path).values()), path)
    if detect_format(spark, path, file_format) == "text":
        if numbered:
            return clean_feature_rows(number_lines(spark, path), max_price)
        lines = spark.read.text(path, lineSep="\n").selectExpr(
            "bigint(null) AS line_id", "value AS line"
        )
        return clean_feature_rows(lines, max_price)
    table = spark.read.parquet(path)
    if set(schemas.LINES.names) <= set(table.columns):
        return clean_feature_rows(table.to(schemas.LINES), max_price)
    if not set(schemas.FEATURE_TABLE.names) <= set(table.columns):
        raise ValueError(f"{path} is neither a feature table nor a table of its lines.")
    return filter_valid_rows(
        table.to(schemas.FEATURE_TABLE).selectExpr("id AS line_id", "*"), max_price
    )
