"""Data quality report for the coordinates that every spatial join depends on."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.functions.geo import is_valid_point
from nearstay.operators.grid import POINT_COLUMNS
from nearstay.operators.joins import union_all
from nearstay.session import create_local_df

# Order matters: each row is assigned the first matching class.
_QUALITY_CLASSES = {
    "missing": "latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)",
    "out_of_range": f"NOT {is_valid_point()}",
    "at_origin": "latitude = 0 AND longitude = 0",
    "plausible": "true",
}


def build_coordinate_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each table's row counts by quality class and its most frequent point (often a geocoder default)."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in _QUALITY_CLASSES.items()
    )
    points_df = union_all(
        df.select(F.lit(name).alias("source"), *POINT_COLUMNS)
        for name, df in tables.items()
    )
    point_counts_df = (
        points_df.groupBy("source", *POINT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .selectExpr("*", f"CASE {when_clauses} END AS class")
    )
    all_sources_df = create_local_df(
        points_df.sparkSession,
        [(name, 0) for name in tables],
        "source string, copies long",
    )
    top_point_expr = "min(struct(-copies AS fewest, latitude, longitude)) FILTER (WHERE class = 'plausible')"
    return (
        union_all([point_counts_df, all_sources_df])
        .groupBy("source")
        .agg(
            F.expr("sum(copies) AS row_count"),
            *(
                F.expr(f"sum(if(class = '{name}', copies, 0)) AS {name}")
                for name in _QUALITY_CLASSES
            ),
            F.expr("count_if(class = 'plausible') AS distinct_points"),
            F.expr(f"({top_point_expr}).latitude AS top_latitude"),
            F.expr(f"({top_point_expr}).longitude AS top_longitude"),
            F.expr(f"nvl(-({top_point_expr}).fewest, 0) AS top_count"),
        )
    )
