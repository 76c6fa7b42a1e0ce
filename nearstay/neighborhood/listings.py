"""Metrics derived from nearby listings: review gaps, imputed ratings, markets and comparable prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.cleaning.feature_rows import MAX_PRICE
from nearstay.functions.geo import NEIGHBORHOOD_KM, is_valid_point
from nearstay.functions.numbers import double, is_finite, magnitude
from nearstay.neighborhood.features import filter_reviewed_listings, with_price_amount
from nearstay.operators.components import connected_components
from nearstay.operators.grid import POINT_COLUMNS
from nearstay.operators.interpolation import impute_from_neighbors
from nearstay.operators.joins import measured, skew_join
from nearstay.operators.ordering import exact_quantiles, is_low_cardinality
from nearstay.operators.radius import per_place
from nearstay.operators.site_index import SiteIndex
from nearstay.sources.workspace import materialize


def compute_review_gap(listings: DataFrame, km: float = NEIGHBORHOOD_KM) -> DataFrame:
    """Compare each listing's scores with the mean scores of nearby reviewed listings, excluding itself."""
    score_names = ("rating", "location")
    scores = filter_reviewed_listings(listings).selectExpr(
        *POINT_COLUMNS,
        "1L AS reviewed",
        *(f"review_scores_{name} AS {name}" for name in score_names),
        *(
            f"{magnitude(f'review_scores_{name}')} AS {name}_magnitude"
            for name in score_names
        ),
    )
    aggregations = dict.fromkeys(["reviewed", *score_names], "sum")
    index = SiteIndex.of_points(
        scores, aggregations, km, by=[f"{name}_magnitude" for name in score_names]
    )
    homes = listings.selectExpr(
        "id",
        *POINT_COLUMNS,
        *(f"review_scores_{name} AS own_{name}" for name in score_names),
    )
    checks = (
        f"own_{name} IS NOT NULL AND {magnitude(f'own_{name}')} = {name}_magnitude"
        for name in score_names
    )
    includes_self = " AND ".join(checks)
    return (
        index.attach(homes)
        .groupBy("id", "own_rating", "own_location")
        .agg(
            F.expr(f"nvl(sum(reviewed - int({includes_self})), 0) AS neighbors"),
            *(
                F.expr(f"sum({name} - if({includes_self}, own_{name}, 0)) AS {name}")
                for name in score_names
            ),
        )
        .selectExpr(
            "id",
            "neighbors",
            "own_rating",
            "try_divide(rating, neighbors) AS neighbor_rating",
            "own_location",
            "try_divide(location, neighbors) AS neighbor_location",
            "own_rating - neighbor_rating AS rating_gap",
        )
    )


def impute_ratings(listings: DataFrame, km: float = NEIGHBORHOOD_KM) -> DataFrame:
    """Impute missing ratings from neighbors where possible, recording each rating's source in `origin`."""
    ratings = listings.selectExpr("id", *POINT_COLUMNS, "review_scores_rating AS own")
    return impute_from_neighbors(ratings, "id", "own", km).selectExpr(
        "id",
        "CASE WHEN own IS NOT NULL THEN 'own' WHEN estimate IS NOT NULL THEN 'estimated' ELSE 'none' END AS origin",
        "nvl(own, estimate) AS rating",
    )


def assign_market_areas(listings: DataFrame, km: float = NEIGHBORHOOD_KM) -> DataFrame:
    """Assign each listing to a market: its connected component, with edges between listings within `km`."""
    homes = materialize(listings.select("id", *POINT_COLUMNS))
    markets = materialize(
        connected_components(homes, "id", km).selectExpr("id", "component AS market_id")
    )
    market_sizes = measured(
        markets.groupBy("market_id").agg(F.count("*").alias("market_size"))
    )
    invalid_points = homes.filter(f"NOT {is_valid_point()}").selectExpr(
        "id", "id", "1L"
    )
    return (
        skew_join(markets, market_sizes, ["market_id"])
        .select("id", "market_id", "market_size")
        .union(invalid_points)
    )


def compute_comparable_prices(
    requests: DataFrame,
    listings: DataFrame,
    km: float = NEIGHBORHOOD_KM,
    max_price: float = MAX_PRICE,
) -> DataFrame:
    """For each request, return the price quartiles of nearby listings with the same number of bedrooms."""
    priced_listings = (
        with_price_amount(listings)
        .filter(f"price < {double(max_price)} AND {is_finite('bedrooms')}")
        .selectExpr(*POINT_COLUMNS, "bedrooms", "price", "1L AS homes")
    )
    index = SiteIndex.of_points(
        priced_listings, {"homes": "sum"}, km, by=["bedrooms", "price"]
    )
    quartiles = {"low_price": 0.25, "median_price": 0.5, "high_price": 0.75}

    def compute_price_quartiles(probes: DataFrame) -> DataFrame:
        return exact_quantiles(
            index.totals(probes),
            probes.columns,
            "price",
            quartiles,
            "sum(homes) AS comparables",
            few_values=is_low_cardinality(index.sites, "price"),
            weight="homes",
        )

    homes = requests.select("request_id", *POINT_COLUMNS, "bedrooms")
    return per_place(homes, compute_price_quartiles, ["bedrooms"]).selectExpr(
        "request_id", "nvl(comparables, 0) AS comparables", *quartiles
    )
