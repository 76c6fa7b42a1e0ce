"""Read raw text files as a table of numbered lines.

Cleaning processes each line independently and keeps the latest version of each record, so every
line needs an ID that reflects delivery order.
"""

from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstay import schemas
from nearstay.operators.joins import measured, skew_join
from nearstay.operators.ordering import with_running_totals
from nearstay.session import rebind_to_session, get_shuffle_partitions
from nearstay.sources.folders import read_first_bytes

FORMATS = ("text", "parquet")


class RawFiles(NamedTuple):
    """Input paths of the three raw sources, as accepted by `read_lines`."""

    listings: str
    businesses: str
    crimes: str


def detect_format(spark: SparkSession, path: str, expected: str | None = None) -> str:
    """Detect which of `FORMATS` a file or directory uses from its first file's content, ignoring extensions."""
    files = spark.read.text(path).inputFiles()
    if not files:
        return expected or "text"
    detected = (
        "parquet"
        if read_first_bytes(spark, unquote(min(files)), 4) == b"PAR1"
        else "text"
    )
    if expected not in (None, detected):
        raise ValueError(f"{path} holds {detected} files, not {expected} ones.")
    return detected


def read_lines(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read numbered lines from text files or Parquet. Tables without the `LINES` columns are rejected."""
    if detect_format(spark, path, file_format) == "text":
        return number_lines(spark, path)
    df = spark.read.parquet(path)
    if not set(schemas.LINES.names) <= set(df.columns):
        raise ValueError(f"{path} is not a table of numbered lines.")
    return df.to(schemas.LINES)


def number_lines(spark: SparkSession, path: str, first_line_id: int = 1) -> DataFrame:
    """Assign consecutive IDs to the lines of text files, ordered by file path and position.

    A first scan counts the lines in each input split, and each split's IDs are offset by the total of
    the preceding splits. No text is copied, no task has to read a whole file, and the IDs don't depend
    on split boundaries.
    """
    scanned = (
        _fixed_split_session(spark)
        .read.text(path, lineSep="\n")
        .select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "_metadata.file_name",
            F.col("value").alias("line"),
        )
    )
    lines = rebind_to_session(scanned, spark).withColumn(
        "scan_position", F.monotonically_increasing_id()
    )
    split_keys = ["file_path", "file_block_start"]
    split_stats = lines.groupBy(split_keys).agg(
        F.min("scan_position").alias("first_position"), F.count("*").alias("lines")
    )
    offsets = with_running_totals(split_stats, [], split_keys, ["lines"]).selectExpr(
        *split_keys, f"lines_before + {first_line_id} - first_position AS shift"
    )
    return skew_join(lines, measured(offsets), split_keys).selectExpr(
        "scan_position + shift AS line_id", "file_name", "line"
    )


def _fixed_split_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session with deterministic input splits.

    Split boundaries would otherwise depend on the number of executors, which may change between scans.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.files.minPartitionNum", get_shuffle_partitions(spark))
    return session


def first_record(lines: DataFrame) -> DataFrame:
    """Return the line with the lowest `line_id`. The lookup scans the IDs rather than all of the text."""
    min_line_id = lines.select(F.min("line_id")).scalar()
    return lines.filter(F.col("line_id") == min_line_id)
