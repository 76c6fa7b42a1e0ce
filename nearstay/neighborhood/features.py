"""Neighborhood features used for training, pricing and search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay import schemas
from nearstay.functions.geo import NEIGHBORHOOD_KM
from nearstay.functions.numbers import parse_price
from nearstay.operators.grid import POINT_COLUMNS
from nearstay.operators.joins import union_all
from nearstay.operators.radius import within_radius
from nearstay.operators.site_index import SiteIndex, aggregate_by_point
from nearstay.sources.staged import StagedTables

# Feature name -> (SQL over the neighborhood totals, required column that only the feature's source provides).
_FEATURES = {
    "reviewed_listings": ("nvl(reviewed, 0)", "reviewed"),
    "review_scores_rating": ("rating_sum / reviewed", "reviewed"),
    "review_scores_location": ("location_sum / reviewed", "reviewed"),
    "num_businesses_in_neighborhood": ("nvl(businesses, 0)", "businesses"),
    "num_crimes_in_neighborhood": ("nvl(crimes, 0)", "crimes"),
    "avg_business_rating": ("try_divide(star_sum, rated)", "businesses"),
}


def filter_reviewed_listings(listings: DataFrame) -> DataFrame:
    """Keep the listings that have both an overall and a location score."""
    return listings.filter(
        "review_scores_rating IS NOT NULL AND review_scores_location IS NOT NULL"
    )


def review_totals(listings: DataFrame) -> DataFrame:
    """Count reviewed listings and sum their overall and location scores per point."""
    score_sums = [
        "sum(review_scores_rating) AS rating_sum",
        "sum(review_scores_location) AS location_sum",
    ]
    return aggregate_by_point(
        filter_reviewed_listings(listings), "count(*) AS reviewed", *score_sums
    )


def business_totals(businesses: DataFrame) -> DataFrame:
    """Return the business count, rated business count and sum of star ratings per point."""
    return aggregate_by_point(
        businesses,
        "count(*) AS businesses",
        "count(stars) AS rated",
        "sum(stars) AS star_sum",
    )


def crime_totals(crimes: DataFrame) -> DataFrame:
    """Count crimes per point."""
    return aggregate_by_point(crimes, "count(*) AS crimes")


class Neighborhoods:
    """Computes neighborhood counts and means for any location from the sources provided.

    The sources share one index, so a single join derives all features.
    """

    def __init__(
        self,
        listings: DataFrame | None = None,
        businesses: DataFrame | None = None,
        crimes: DataFrame | None = None,
        km: float = NEIGHBORHOOD_KM,
    ):
        sources = [
            (listings, review_totals),
            (businesses, business_totals),
            (crimes, crime_totals),
        ]
        sites = union_all(aggregate(df) for df, aggregate in sources if df is not None)
        total_columns = [name for name in sites.columns if name not in POINT_COLUMNS]
        self._index = SiteIndex(sites, dict.fromkeys(total_columns, "sum"), km)
        self._features = [
            f"{sql} AS {name}"
            for name, (sql, required) in _FEATURES.items()
            if required in total_columns
        ]

    def describe(self, homes: DataFrame) -> DataFrame:
        """Add the feature columns to each home. With no neighbors, counts are 0 and means are null."""
        return self._index.attach(homes).selectExpr(*homes.columns, *self._features)

    def describe_at(self, homes: DataFrame, radii_m: Sequence[int]) -> DataFrame:
        """Like `describe`, but return one row per home and `radius_m`. Radii must not exceed the index radius."""
        if max(radii_m) > 1000 * self._index.km:
            raise ValueError(f"These neighborhoods reach only {self._index.km} km.")
        totals = self._index.attach_at(homes, [meters / 1000 for meters in radii_m])
        total_columns = self._index.merges
        radius_structs = (
            F.struct(
                F.lit(meters).alias("radius_m"),
                *(F.col(f"{name}_{i}").alias(name) for name in total_columns),
            )
            for i, meters in enumerate(radii_m)
        )
        by_radius = totals.select(*homes.columns, F.inline(F.array(*radius_structs)))
        return by_radius.selectExpr(*homes.columns, "radius_m", *self._features)


def augment_listings(
    tables: StagedTables, km: float = NEIGHBORHOOD_KM, keep_isolated: bool = False
) -> DataFrame:
    """Return the 33 listing columns plus business count, crime count and mean business rating.

    Listings with no nearby business or no nearby crime are dropped unless `keep_isolated` is set.
    """
    neighborhoods = Neighborhoods(
        businesses=tables.businesses, crimes=tables.crimes, km=km
    )
    augmented = neighborhoods.describe(
        tables.listings.selectExpr(*schemas.LISTINGS.names)
    )
    if keep_isolated:
        return augmented
    return augmented.filter(
        "num_businesses_in_neighborhood > 0 AND num_crimes_in_neighborhood > 0"
    )


def with_price_amount(listings: DataFrame) -> DataFrame:
    """Parse the `price` string into a number, or null if it can't be parsed."""
    return listings.withColumn("price", F.expr(parse_price("price")))


def project_feature_table(augmented: DataFrame) -> DataFrame:
    """Select the 12 columns used for training and search."""
    return with_price_amount(augmented).selectExpr(*schemas.FEATURE_TABLE.names)


def feature_table(tables: StagedTables, km: float = NEIGHBORHOOD_KM) -> DataFrame:
    """Build one feature row per listing with at least one business and one crime nearby."""
    return project_feature_table(augment_listings(tables, km))


def find_nearby_records(
    tables: StagedTables, latitude: float, longitude: float, km: float = NEIGHBORHOOD_KM
) -> DataFrame:
    """Return the source records for one home's features: all listings, businesses and crimes within `km`."""
    id_columns = {"listing": "id", "business": "business_id", "crime": "object_id"}
    points = union_all(
        df.selectExpr(f"'{kind}' AS kind", f"{id_column} AS item_id", *POINT_COLUMNS)
        for df, (kind, id_column) in zip(tables, id_columns.items())
    )
    return within_radius(points, latitude, longitude, km)
