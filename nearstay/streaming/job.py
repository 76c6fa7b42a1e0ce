"""Shared infrastructure for streaming jobs: checkpointing and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from nearstay.session import rebind_to_session, create_local_df, unless_configured
from nearstay.sources.folders import commit_output, list_committed_outputs
from nearstay.sources.workspace import materialize

# Without a watermark, state holds every id ever seen, so store it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """Base class for jobs that stream Parquet files and store their checkpoints and results in `folder`.

    Spark replays interrupted batches, so writes must be idempotent. Each batch writes numbered outputs
    that are committed only once, and reads only the output of earlier batches.
    """

    input_schema: StructType
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Define the streaming transformations, including any stateful operations."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        """Write the changes from one micro-batch of `transform` output. Batches are numbered from 1."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def start(self, input_dir: str, **trigger) -> StreamingQuery:
        """Start the query, resuming from any checkpoint. `trigger` is passed to `DataStreamWriter.trigger`.

        Each batch includes all available deliveries, regardless of file count. A delivery is never split
        across batches, so the order of its files can't affect the result.
        """
        reader = self.spark.readStream.schema(self.input_schema).option(
            "recursiveFileLookup", True
        )
        writer = (
            self.transform(reader.parquet(input_dir))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._take_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
        )
        # A query copies the session configuration when it starts.
        with unless_configured(self.spark, STATE_SETTINGS):
            return writer.start()

    def catch_up(self, input_dir: str) -> None:
        """Process all available input, then stop."""
        self.start(input_dir, availableNow=True).awaitTermination()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits its state as the batch is computed. That has to happen exactly once, whether
        # `apply` reads the batch twice or, on a replay, not at all.
        materialized_df = materialize(batch_df)
        # The batch is bound to the stream's own session, which has AQE disabled and would
        # write one small file per shuffle partition.
        self.apply(rebind_to_session(materialized_df, self.spark), batch_id + 1)


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Emit each key once, in the first batch that contains it, however late its duplicates arrive.

    `dropDuplicates` would shuffle all duplicates of a key to one task, whereas partial aggregation
    combines them before the shuffle. A key is new if all of its rows have the same batch timestamp.
    """
    return (
        stream_df.selectExpr("*", "current_timestamp() AS batch_time")
        .groupBy(*keys)
        .agg(
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
            *map(F.expr, agg_exprs),
        )
        .filter("is_new")
        .drop("is_new")
    )


class BatchLog:
    """An append-only Parquet sink that commits each batch exactly once."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, df: DataFrame, batch_number: int) -> None:
        """Write a batch unless it is already committed."""
        commit_output(self.spark, f"{self.path}/batch-{batch_number}", df.write.parquet)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        batch_dirs = list_committed_outputs(self.spark, f"{self.path}/batch-*").values()
        if not batch_dirs:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*batch_dirs)
