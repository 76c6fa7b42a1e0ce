"""Clean one city's food and nightlife businesses from JSON lines or a typed table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearstay import schemas
from nearstay.cleaning.common import nullify_missing_values
from nearstay.functions.lists import category_set
from nearstay.operators.versions import latest_per_key
from nearstay.sources.raw import scan_businesses

# The business categories that count as food and nightlife.
FOOD_AND_NIGHTLIFE = (
    "American (New)",
    "American (Traditional)",
    "Bakeries",
    "Bars",
    "Breakfast & Brunch",
    "Burgers",
    "Cafes",
    "Chinese",
    "Coffee & Tea",
    "Desserts",
    "Fast Food",
    "Food",
    "Grocery",
    "Ice Cream & Frozen Yogurt",
    "Italian",
    "Mexican",
    "Nightlife",
    "Pizza",
    "Restaurants",
    "Sandwiches",
    "Specialty Food",
)


@dataclass(frozen=True)
class Scope:
    """Business filter criteria and the code that replaces the city name. Strings must match exactly."""

    city: str = "Toronto"
    state: str = "ON"
    city_code: str = "TNT"
    categories: Sequence[str] = FOOD_AND_NIGHTLIFE

    def in_region(self) -> Column:
        """Return whether a business matches the city and state. Never null."""
        return F.col("city").eqNullSafe(self.city) & F.col("state").eqNullSafe(
            self.state
        )

    def wanted_categories(self) -> Column:
        """Return a business's distinct in-scope categories."""
        return F.array_intersect(
            F.split("categories", ", "), F.lit(list(self.categories))
        )

    def in_category(self) -> Column:
        """Return whether a business has at least one in-scope category. Never null."""
        return (F.array_size(self.wanted_categories()) > 0).eqNullSafe(True)


DEFAULT_SCOPE = Scope()


def build_rejection_rules(scope: Scope = DEFAULT_SCOPE) -> dict[str, Column]:
    """Map rejection reasons to predicates on scanned lines. The first matching rule applies."""
    return {
        "malformed": ~F.col("is_object"),
        "other_region": ~scope.in_region(),
        "other_category": ~scope.in_category(),
    }


def project_businesses(records: DataFrame) -> DataFrame:
    """Select `line_id` and the ten business columns from scanned lines that are JSON objects."""
    return records.filter("is_object").selectExpr("line_id", *schemas.BUSINESSES.names)


def filter_region(businesses: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Keep businesses in the scope's city and state."""
    return businesses.filter(scope.in_region())


def filter_categories(businesses: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Keep businesses with an exact match on at least one of the scope's categories."""
    return businesses.filter(scope.in_category())


def normalize_businesses(
    businesses: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Replace the city with its code, and deduplicate and sort the categories."""
    categories = F.expr(f"array_join({category_set('categories')}, ', ')")
    return businesses.withColumns(
        {"city": F.lit(scope.city_code), "categories": categories}
    )


def _apply_scope(businesses: DataFrame, scope: Scope) -> DataFrame:
    return normalize_businesses(
        filter_categories(filter_region(businesses, scope), scope), scope
    )


def clean_businesses(lines: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return one row per JSON line describing an in-scope business, including closed businesses."""
    return _apply_scope(project_businesses(scan_businesses(lines)), scope)


def clean_business_table(
    businesses: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the normalized in-scope businesses from an already parsed table."""
    return nullify_missing_values(_apply_scope(businesses, scope))


def get_business_changes(lines: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return the latest record per business in a batch or stream, flagged `deleted` if out of scope."""
    versions = (
        project_businesses(scan_businesses(lines))
        .filter("business_id IS NOT NULL")
        .withColumn("deleted", ~(scope.in_region() & scope.in_category()))
    )
    latest = latest_per_key(versions, ["business_id"], "line_id")
    return nullify_missing_values(normalize_businesses(latest, scope)).drop("line_id")
