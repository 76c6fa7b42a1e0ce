"""Reports on listing prices by time period, amenity, neighborhood feature and map tile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.cleaning.feature_rows import MAX_PRICE
from nearstay.cleaning.listings import parse_scrape_prices
from nearstay.functions.geo import map_tile_x, map_tile_y
from nearstay.functions.lists import amenity_set
from nearstay.functions.numbers import double, magnitude
from nearstay.neighborhood.features import with_price_amount
from nearstay.operators.ordering import (
    exact_quantiles,
    is_low_cardinality,
    with_running_totals,
)
from nearstay.reports.features import unpivot_features, value_counts
from nearstay.sources.workspace import materialize

NEIGHBORHOOD_FEATURES = (
    "num_businesses_in_neighborhood",
    "num_crimes_in_neighborhood",
    "avg_business_rating",
)


def price_periods(scrapes_df: DataFrame) -> DataFrame:
    """Build each listing's nightly price history (SCD Type 2), with one row per constant-price period.

    Scrapes are deduplicated first, so a listing's window partition has at most one row per day.
    """
    window_clause = "OVER (PARTITION BY id ORDER BY scraped_on)"
    return (
        parse_scrape_prices(scrapes_df)
        .filter("price IS NOT NULL")
        .selectExpr(
            "id",
            "scraped_on",
            "price",
            f"lag(price) {window_clause} AS previous_price",
            f"row_number() {window_clause} AS position",
            "count(*) OVER (PARTITION BY id) + 1 AS end_position",
        )
        .filter("NOT price <=> previous_price")
        .selectExpr(
            "id",
            "scraped_on AS valid_from",
            f"lead(scraped_on) {window_clause} AS valid_to",
            "price",
            "previous_price",
            f"nvl(lead(position) {window_clause}, end_position) - position AS scrapes",
        )
    )


def prices_by_amenity(
    listings_df: DataFrame, max_price: float = MAX_PRICE
) -> DataFrame:
    """Compute the mean price of listings with and without each amenity."""
    # Add a null amenity to every listing to compute the overall totals in the same pass.
    amenities_expr = (
        f"concat(array(string(null)), nvl({amenity_set('amenities')}, array()))"
    )
    sums_df = materialize(
        with_price_amount(listings_df)
        .filter(f"price < {double(max_price)}")
        .selectExpr(
            f"explode({amenities_expr}) AS amenity",
            "price",
            f"{magnitude('price')} AS magnitude",
        )
        .groupBy("amenity", "magnitude")
        .agg(F.count("*").alias("homes"), F.sum("price").alias("prices"))
    )
    # Safe to collect: doubles span only about 130 magnitude buckets.
    totals = sums_df.filter("amenity IS NULL").collect()
    sum_without_exprs = (
        f"""nvl(max(if(homes < {total.homes}L, {double(total.prices)} - prices, 0))
        FILTER (WHERE magnitude = {total.magnitude}), {double(total.prices)})"""
        for total in totals
    )
    mean_without_expr = f"try_divide({' + '.join(['0D', *sum_without_exprs])}, {sum(total.homes for total in totals)}L - sum(homes))"
    return (
        sums_df.filter("amenity IS NOT NULL")
        .groupBy("amenity")
        .agg(
            F.sum("homes").alias("homes"),
            F.expr("sum(prices) / sum(homes) AS mean_price_with"),
            F.expr(f"{mean_without_expr} AS mean_price_without"),
        )
    )


def prices_by_decile(
    df: DataFrame, features: Sequence[str] = NEIGHBORHOOD_FEATURES
) -> DataFrame:
    """Compute the mean and median price per decile of each feature. Tied values fall in the same decile."""
    df = materialize(df.select("price", *features))
    decile_bounds_df = (
        with_running_totals(
            value_counts(df, features), ["feature"], ["value"], ["copies"]
        )
        .groupBy(
            "feature", F.expr("int(1 + 10 * copies_before DIV copies_total) AS decile")
        )
        .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    )
    # Safe to broadcast: there are at most ten rows per feature.
    joined_df = unpivot_features(df, features, "price").join(
        F.broadcast(decile_bounds_df), "feature"
    )
    return exact_quantiles(
        joined_df.filter("value BETWEEN min_value AND max_value"),
        ["feature", "decile"],
        "price",
        {"median_price": 0.5},
        "count(*) AS row_count",
        "min(value) AS min_value",
        "max(value) AS max_value",
        "avg(price) AS mean_price",
        few_values=is_low_cardinality(df, "price"),
    )


def summarize_tiles(
    homes_df: DataFrame, zoom_levels: Sequence[int] = (8, 11, 14)
) -> DataFrame:
    """Compute the home count, median price and mean crime count for each Web Mercator tile."""
    in_bounds_df = homes_df.filter("abs(latitude) <= 85 AND abs(longitude) <= 180")
    in_bounds_df = materialize(
        in_bounds_df.select(
            "latitude", "longitude", "price", "num_crimes_in_neighborhood"
        )
    )
    tiled_df = in_bounds_df.withColumn(
        "zoom", F.explode(F.lit(list(zoom_levels)))
    ).selectExpr(
        "*",
        f"{map_tile_x('longitude', 'zoom')} AS tile_x",
        f"{map_tile_y('latitude', 'zoom')} AS tile_y",
    )
    tile_cols = ["zoom", "tile_x", "tile_y"]
    return exact_quantiles(
        tiled_df,
        tile_cols,
        "price",
        {"median_price": 0.5},
        "count(*) AS homes",
        "avg(num_crimes_in_neighborhood) AS mean_crimes",
        few_values=is_low_cardinality(in_bounds_df, "price"),
    ).select(*tile_cols, "homes", "median_price", "mean_crimes")
