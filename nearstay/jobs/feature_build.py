"""Build the feature table and the staged tables used by the pricing jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nearstay import schemas
from nearstay.cleaning.businesses import DEFAULT_SCOPE, Scope, clean_businesses
from nearstay.cleaning.crimes import clean_crimes
from nearstay.cleaning.listings import clean_listings, deduplicate_listings
from nearstay.functions.geo import NEIGHBORHOOD_KM
from nearstay.neighborhood.features import feature_table
from nearstay.operators.sampling import sample_rows
from nearstay.session import run_concurrently
from nearstay.sources import staged
from nearstay.sources.folders import commit_output
from nearstay.sources.lines import RawFiles, read_lines
from nearstay.sources.staged import StagedTables
from nearstay.sources.tables import export_results


def build_features(
    spark: SparkSession,
    raw: RawFiles,
    output: str,
    km: float = NEIGHBORHOOD_KM,
    sample_fraction: float = 1.0,
    seed: int = 0,
    scope: Scope = DEFAULT_SCOPE,
    export_tsv: bool = True,
) -> DataFrame:
    """Clean the raw files into `output/staged`, then write the features to `output/features` (CSV) and return them.

    If `sample_fraction` is below 1, listings and businesses are sampled after cleaning; crimes are
    never sampled. Features are built from the staged Parquet tables, so pricing later reads the same
    data. If `export_tsv` is set, the staged tables are also exported as TSV.
    """
    listing_lines, business_lines, crime_lines = run_concurrently(
        spark, (partial(read_lines, spark, path) for path in raw)
    )
    listings = deduplicate_listings(clean_listings(listing_lines))
    businesses = clean_businesses(business_lines, scope)
    if sample_fraction < 1:
        listings = sample_rows(listings, "id", sample_fraction, seed)
        businesses = sample_rows(businesses, "line_id", sample_fraction, seed)
    staged.write_staged_tables(
        StagedTables(listings, businesses, clean_crimes(crime_lines)),
        f"{output}/staged",
        km,
    )
    tables = staged.read_staged_tables(spark, f"{output}/staged")
    export_tasks = [
        lambda: export_results(feature_table(tables, km), f"{output}/features")
    ]
    if export_tsv:
        export_tasks.append(
            partial(staged.export_staged_tables, tables, f"{output}/staged")
        )
    return run_concurrently(spark, export_tasks)[0]


class ResumableBuild:
    """A feature build that can be interrupted at any point and resumed from the same output directory.

    Each of the four outputs is committed only once it is complete. A restart reuses committed
    outputs and rewrites the rest, so no rows are lost or duplicated.
    """

    def __init__(self, tables: StagedTables, output: str, km: float = NEIGHBORHOOD_KM):
        self.spark = tables.listings.sparkSession
        self.tables = tables
        self.output = output
        self.km = km

    def stage(self) -> StagedTables:
        """Write any tables that are not yet staged, then read all three back."""
        staging_tasks = (
            partial(self._stage, name, rows)
            for name, rows in self.tables._asdict().items()
        )
        return StagedTables(*run_concurrently(self.spark, staging_tasks))

    def finish(self) -> DataFrame:
        """Run any remaining steps and return the feature table."""
        committed_path = commit_output(
            self.spark,
            f"{self.output}/features",
            lambda path: feature_table(self.stage(), self.km).write.parquet(path),
        )
        return self.spark.read.schema(schemas.FEATURE_TABLE).parquet(committed_path)

    def _stage(self, name: str, rows: DataFrame) -> DataFrame:
        schema = staged.STAGED_SCHEMAS[name]
        committed_path = commit_output(
            self.spark,
            f"{self.output}/{name}",
            rows.selectExpr(*schema.names).write.parquet,
        )
        return self.spark.read.schema(schema).parquet(committed_path)
