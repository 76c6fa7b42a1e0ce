"""Read Parquet tables and export results for external systems."""

from pyspark.sql import DataFrame, SparkSession

from nearstay import schemas

TABLE_SCHEMAS = {
    "listing_lines": schemas.LINES,
    "business_lines": schemas.LINES,
    "crime_lines": schemas.LINES,
    "feature_lines": schemas.LINES,
    "listings": schemas.SCRAPES,
    "businesses": schemas.BUSINESSES,
    "crimes": schemas.CRIME_REPORTS,
    "price_requests": schemas.PRICE_REQUESTS,
    "saved_searches": schemas.SAVED_SEARCHES,
    "saved_models": schemas.SAVED_MODELS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def export_results(df: DataFrame, path: str, file_format: str = "csv") -> DataFrame:
    """Write a DataFrame to a new directory and read it back. CSV output has no header."""
    df.write.save(path, format=file_format)
    return df.sparkSession.read.load(path, format=file_format, schema=df.schema)
