"""Clean listings from raw CSV lines or the scrape history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay import schemas
from nearstay.cleaning.common import (
    nullify_missing_values,
    drop_header_rows,
    cast_to_schema,
)
from nearstay.functions.numbers import parse_integer, parse_price
from nearstay.operators.versions import latest_per_key
from nearstay.sources.raw import scan_listings

_WELL_FORMED = f"(field_count <=> {len(schemas.RAW_LISTINGS)})"


def _is_present(price_col: str) -> str:
    return f"({price_col} IS NOT NULL AND {price_col} NOT IN ('', 'N/A'))"


# Rejection reasons mapped to predicates on scanned lines. The first matching rule applies.
REJECTIONS = {
    "malformed": f"NOT {_WELL_FORMED}",
    "header": "is_header",
    "bad_id": f"{parse_integer('id')} IS NULL",
    "unpriced": f"NOT {_is_present('price')}",
}


def drop_malformed_records(records: DataFrame) -> DataFrame:
    """Keep scanned lines with balanced quotes and exactly 62 fields."""
    return records.filter(_WELL_FORMED)


def filter_priced_listings(listings: DataFrame) -> DataFrame:
    """Drop listings whose price is null, empty or `N/A`."""
    return listings.filter(_is_present("price"))


def fill_missing_reviews_per_month(listings: DataFrame) -> DataFrame:
    """Fill null `reviews_per_month` with 0, since null means the listing was never reviewed."""
    zero = F.lit(0).cast(listings.schema["reviews_per_month"].dataType)
    return listings.withColumn(
        "reviews_per_month", F.coalesce("reviews_per_month", zero)
    )


def project_listings(records: DataFrame) -> DataFrame:
    """Select `line_id` and cast the 33 listing fields. Monetary columns remain strings."""
    return cast_to_schema(records, schemas.LISTINGS)


def clean_listings(lines: DataFrame) -> DataFrame:
    """Return one typed row per well-formed line with an id and a price."""
    records = filter_priced_listings(
        drop_header_rows(drop_malformed_records(scan_listings(lines)))
    )
    return project_listings(fill_missing_reviews_per_month(records)).filter(
        "id IS NOT NULL"
    )


def deduplicate_listings(listings: DataFrame, order_col: str = "line_id") -> DataFrame:
    """Keep the latest row per listing so duplicate ids don't inflate counts."""
    return latest_per_key(listings, ["id"], order_col)


def get_latest_listings(scrapes: DataFrame) -> DataFrame:
    """Return the latest scrape with a price for each listing."""
    latest = deduplicate_listings(filter_priced_listings(scrapes), "scraped_on")
    return fill_missing_reviews_per_month(nullify_missing_values(latest))


def parse_scrape_prices(scrapes: DataFrame) -> DataFrame:
    """Parse the monetary columns and count parse failures for each distinct scrape."""
    failure_flags = (
        f"int({_is_present(name)} AND {name}_amount IS NULL)"
        for name in schemas.MONEY_COLUMNS
    )
    return (
        scrapes.selectExpr(
            "*",
            *(
                f"{parse_price(name)} AS {name}_amount"
                for name in schemas.MONEY_COLUMNS
            ),
        )
        .groupBy("id", "scraped_on")
        .agg(
            *(
                F.expr(f"max({name}_amount) AS {name}")
                for name in schemas.MONEY_COLUMNS
            ),
            F.expr(f"max({' + '.join(failure_flags)}) AS unreadable"),
        )
    )
