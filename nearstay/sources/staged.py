"""Staging for cleaned tables, so that downstream jobs don't have to clean them again.

Jobs read Parquet to benefit from column pruning and predicate pushdown on latitude. The `tsv`
format is for external systems. It has no header, and quotes values that contain a tab, a line break
or a quote. These files are not splittable, so the number of records per file is capped.
"""

import json
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nearstay import schemas
from nearstay.functions.delimited import format_delimited
from nearstay.functions.geo import NEIGHBORHOOD_KM
from nearstay.session import run_concurrently
from nearstay.sources.folders import glob_paths, read_first_bytes, write_text_file

STAGED_SCHEMAS = {
    "listings": schemas.LISTINGS,
    "businesses": schemas.BUSINESSES,
    "crimes": schemas.CRIMES,
}

RECORDS_PER_FILE = 500_000

_SETTINGS_FILE = "settings.json"

_TSV_READ_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "mode": "DROPMALFORMED",
    # With column pruning, the parser would not detect records that are missing an unselected column.
    "columnPruning": False,
}


class StagedTables(NamedTuple):
    """The three cleaned tables from which neighborhood features are derived."""

    listings: DataFrame
    businesses: DataFrame
    crimes: DataFrame


def write_staged_table(rows: DataFrame, path: str, file_format: str = "tsv") -> None:
    """Write all columns, in order, to a new directory."""
    if file_format == "tsv":
        records = rows.selectExpr(format_delimited(rows.columns, "\t") + " AS record")
        # At the start of a file, an unquoted U+FEFF would be dropped as a byte order mark.
        quoted = """regexp_replace(record, '^[^\t]*', '"$0"')"""
        rows = records.selectExpr(
            f"if(startswith(record, '\ufeff'), {quoted}, record) AS record"
        )
        rows.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    else:
        rows.write.save(path, format=file_format)


def read_staged_table(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "tsv"
) -> DataFrame:
    """Read a staged table. Malformed TSV records, such as truncated ones, are dropped."""
    if file_format != "tsv":
        return spark.read.load(path, format=file_format, schema=schema)
    return spark.read.options(**_TSV_READ_OPTIONS).csv(path, schema)


def write_staged_tables(
    tables: StagedTables, folder: str, km: float = NEIGHBORHOOD_KM
) -> None:
    """Stage the three tables under `folder/parquet` and record the radius used for their features."""
    spark = tables.listings.sparkSession
    sorted_tables = StagedTables(
        *(df.sortWithinPartitions("latitude") for df in tables)
    )
    _write_concurrently(sorted_tables, f"{folder}/parquet", "parquet")
    write_text_file(spark, f"{folder}/{_SETTINGS_FILE}", json.dumps({"km": km}))


def export_staged_tables(tables: StagedTables, folder: str) -> None:
    """Export each of the three tables as TSV to a subdirectory named after it."""
    _write_concurrently(tables, folder, "tsv")


def read_staged_tables(spark: SparkSession, folder: str) -> StagedTables:
    """Read the staged Parquet tables, falling back to the TSV export if there is no settings file."""
    root, file_format = (
        (f"{folder}/parquet", "parquet")
        if glob_paths(spark, f"{folder}/{_SETTINGS_FILE}")
        else (folder, "tsv")
    )
    tables = (
        read_staged_table(spark, f"{root}/{name}", STAGED_SCHEMAS[name], file_format)
        for name in STAGED_SCHEMAS
    )
    return StagedTables(*tables)


def resolve_staged_radius(
    spark: SparkSession, folder: str, km: float | None = None
) -> float:
    """Return the radius to use for pricing: the stored one if present, otherwise `km` or the default.

    Models are trained on counts within a specific radius, so a conflicting `km` is rejected.
    """
    for settings_path in glob_paths(spark, f"{folder}/{_SETTINGS_FILE}"):
        stored_km = json.loads(read_first_bytes(spark, settings_path))["km"]
        if km not in (None, stored_km):
            raise ValueError(
                f"{folder} was built with a radius of {stored_km} km, not {km} km."
            )
        return stored_km
    return NEIGHBORHOOD_KM if km is None else km


def _write_concurrently(tables: StagedTables, folder: str, file_format: str) -> None:
    writes = [
        partial(
            write_staged_table,
            df.selectExpr(*schema.names),
            f"{folder}/{name}",
            file_format,
        )
        for df, (name, schema) in zip(tables, STAGED_SCHEMAS.items(), strict=True)
    ]
    run_concurrently(tables.listings.sparkSession, writes)
