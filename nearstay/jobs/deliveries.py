"""Ingest a delivery: quarantine rejected lines and merge the rest into stored tables.

Merges are idempotent: an interrupted merge can be rerun, and replaying a delivery changes no rows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstay import schemas
from nearstay.cleaning.businesses import DEFAULT_SCOPE, Scope, get_business_changes
from nearstay.cleaning.listings import clean_listings, deduplicate_listings
from nearstay.cleaning.quarantine import count_per_file, get_rejected_lines
from nearstay.operators.versions import classify_changes
from nearstay.sources.keyed_table import KeyedTable
from nearstay.sources.lines import read_lines
from nearstay.sources.workspace import materialize


def quarantine(
    spark: SparkSession,
    deliveries: Mapping[str, str],
    output_dir: str,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write and return each source's rejected lines with their rejection reasons.

    Lines are written to `output_dir/rejected`, partitioned by source. Kept and rejected counts
    per file are written to `output_dir/counts`.
    """
    lines_by_source = {
        source: read_lines(spark, path) for source, path in deliveries.items()
    }
    rejected = get_rejected_lines(lines_by_source, scope)
    rejected.write.partitionBy("source").parquet(f"{output_dir}/rejected")
    quarantined = (
        spark.read.schema(rejected.schema)
        .parquet(f"{output_dir}/rejected")
        .select(rejected.columns)
    )
    count_per_file(lines_by_source, quarantined).write.parquet(f"{output_dir}/counts")
    return quarantined


def listings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the listings table at `path`, keyed by `id`."""
    return KeyedTable(spark, path, schemas.LISTINGS, ["id"])


def businesses_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the businesses table at `path`, keyed by `business_id`."""
    return KeyedTable(spark, path, schemas.BUSINESSES, ["business_id"])


def upsert_listings(table: KeyedTable, lines: DataFrame) -> DataFrame:
    """Upsert the latest valid record for each listing in the delivery. No rows are deleted."""
    return merge(
        table,
        deduplicate_listings(clean_listings(lines)).withColumn("deleted", F.lit(False)),
    )


def merge_businesses(
    table: KeyedTable, lines: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Upsert the latest record for each business in the delivery, or delete the business if it is out of scope."""
    return merge(table, get_business_changes(lines, scope))


def merge(table: KeyedTable, updates: DataFrame) -> DataFrame:
    """Commit the updates, skipping no-ops, and return the merged table with `change_type`."""
    [key] = table.keys
    classified = materialize(
        classify_changes(table.read(), updates, key).drop("stored")
    )
    table.commit(
        classified.filter("change_type != if(deleted, 'inserted', 'unchanged')")
    )
    merged = table.read().join(classified.select(key, "change_type"), key, "left")
    return merged.fillna("not_delivered", ["change_type"])
