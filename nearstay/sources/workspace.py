"""Storage for intermediate results that survives executor loss.

Results are written to the shared directory set by `spark.checkpoint.dir`.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from nearstay.sources.folders import resolve_hadoop_path


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory. Only local mode may fall back to a temporary one."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = context.getCheckpointDir()
    if configured_dir:
        hadoop_path, file_system = resolve_hadoop_path(spark, configured_dir)
        if not (current_dir or "").startswith(
            f"{file_system.makeQualified(hadoop_path)}/"
        ):
            context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not context.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="nearstay-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    scratch_dir = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    hadoop_path, file_system = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage, so that reuse doesn't recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def is_single_partition(materialized_df: DataFrame) -> bool:
    """Return whether a materialized DataFrame has at most one partition."""
    return materialized_df.rdd.getNumPartitions() <= 1


def prepare_for_aggregation(materialized_df: DataFrame) -> DataFrame:
    """Apply `coalesce(1)` if a materialized DataFrame has one partition, so aggregations skip the shuffle."""
    return (
        materialized_df.coalesce(1)
        if is_single_partition(materialized_df)
        else materialized_df
    )


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but via Parquet: higher startup cost, but better for large data and loops.

    Readers get column pruning, and Spark gets accurate size statistics. A checkpoint keeps the old
    size estimate, which iterative joins multiply by itself until the planner stalls.
    """
    return _round_trip_parquet(df, create_scratch_folder(df.sparkSession))


class IterationCheckpoint:
    """Checkpoints loop state at every iteration. Only the latest checkpoint remains readable."""

    def __init__(self):
        self._folder = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Like `materialize_to_parquet`, but delete the previous iteration's directory after the write."""
        spark = df.sparkSession
        previous_dir = self._folder
        self._folder = create_scratch_folder(spark)
        materialized_df = _round_trip_parquet(df, self._folder)
        if previous_dir:
            hadoop_path, file_system = resolve_hadoop_path(spark, previous_dir)
            file_system.delete(hadoop_path, True)
        return materialized_df


def _round_trip_parquet(df: DataFrame, scratch_dir: str) -> DataFrame:
    df.write.parquet(f"{scratch_dir}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
