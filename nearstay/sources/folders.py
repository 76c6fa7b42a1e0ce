"""File system helpers and atomic output commits.

Each write attempt uses its own directory and adds a commit marker when it finishes. Readers check
for the marker, so they never see partial output. Nothing is renamed, overwritten or deleted, which
makes this as safe on an object store as on HDFS.
"""

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMPLETE"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `Path` and its `FileSystem`, using the session's Hadoop configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    hadoop_path, file_system = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as file:
        file.write(text.encode())


def read_first_bytes(spark: SparkSession, path: str, size: int = 2**16) -> bytes:
    """Read up to `size` bytes from the start of a file."""
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return bytes(file.readNBytes(size))


def list_committed_outputs(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Map the name of each committed output that matches the pattern to its data directory."""
    markers = glob_paths(spark, f"{pattern}/attempt-*/{_COMMIT_MARKER}")
    return {
        marker.split("/")[-3]: marker.removesuffix(f"/{_COMMIT_MARKER}")
        for marker in markers
    }


def commit_output(
    spark: SparkSession, output_path: str, write: Callable[[str], object]
) -> str:
    """Write and commit an output idempotently, and return its data directory.

    `write` is called with a new attempt directory unless the output is already committed.
    """
    for attempt_dir in list_committed_outputs(spark, output_path).values():
        return attempt_dir
    attempt_dir = f"{output_path}/attempt-{uuid.uuid4().hex}"
    write(attempt_dir)
    marker, file_system = resolve_hadoop_path(spark, f"{attempt_dir}/{_COMMIT_MARKER}")
    file_system.createNewFile(marker)
    return file_system.makeQualified(marker.getParent()).toString()
