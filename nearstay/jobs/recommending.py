"""Run searches and export the hits as headerless CSV."""

from pyspark.sql import DataFrame, SparkSession

from nearstay import schemas
from nearstay.cleaning.feature_rows import read_feature_rows, filter_valid_rows
from nearstay.functions.geo import NEIGHBORHOOD_KM
from nearstay.jobs.feature_build import build_features
from nearstay.search import SavedSearches, Search, recommend
from nearstay.sources.lines import RawFiles
from nearstay.sources.tables import export_results
from nearstay.sources.workspace import materialize


def export_hits(
    spark: SparkSession,
    features_path: str,
    criteria: Search,
    output: str,
    file_format: str | None = None,
) -> None:
    """Write the hits of one search as a 12-field feature file, using a single scan and no shuffle."""
    homes = read_feature_rows(spark, features_path, file_format, numbered=False)
    export_results(recommend(homes, criteria).drop("line_id"), output)


def run_search(
    spark: SparkSession, features_path: str, criteria: Search, output: str
) -> DataFrame:
    """Write the same output as `export_hits` and return the hits with their line numbers."""
    hits = materialize(recommend(read_feature_rows(spark, features_path), criteria))
    export_results(hits.selectExpr(*schemas.FEATURE_TABLE.names), output)
    return hits


def run_saved_searches(
    searches: DataFrame, features_path: str, output: str
) -> DataFrame:
    """Run a table of saved searches, then write and return the columns needed to plot the hits on a map."""
    hits = SavedSearches(searches).hits(
        read_feature_rows(searches.sparkSession, features_path)
    )
    return export_results(
        hits.select("search_id", "line_id", "id", "latitude", "longitude", "price"),
        output,
    )


def search_raw_files(
    spark: SparkSession,
    raw: RawFiles,
    searches: DataFrame,
    output: str,
    km: float = NEIGHBORHOOD_KM,
) -> DataFrame:
    """Build and search the feature table, writing `staged`, `features` and `hits` under `output`."""
    homes = filter_valid_rows(build_features(spark, raw, output, km))
    return export_results(SavedSearches(searches).hits(homes), f"{output}/hits")
