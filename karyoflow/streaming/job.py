"""Base class for streaming jobs with checkpointing and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import StreamingQuery

from karyoflow.session import temporary_settings
from karyoflow.storage.scratch import scratch_scope

# Reads are much larger in memory than on disk. This partition size lets tasks sort and aggregate without spilling.
_PARTITION_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output under ``path``.

    On restart, Spark retries an unfinished batch with the same batch ID, and the tables in
    `karyoflow.storage.batches` skip IDs they have already committed. This gives exactly-once semantics.
    Jobs do not set a watermark because reads must be counted no matter how late they arrive.
    """

    input_schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def watch(
        self, input_dir: str, max_files_per_batch: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start streaming existing and new Parquet files from a directory and its subdirectories."""
        reader = self.spark.readStream.schema(self.input_schema).option(
            "recursiveFileLookup", True
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # By default, Spark ignores files more than a week older than the newest file.
        return self.start(
            reader.option("maxFileAge", "36500d").parquet(input_dir), **trigger
        )

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query on any stream. Without a ``trigger``, process the available data and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.store(batch_df, batch_id)

        # A query captures the session configuration when it starts.
        with temporary_settings(self.spark, _PARTITION_SIZE_CONF):
            return (
                self.transform(stream_df)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(process_batch)
                .option("checkpointLocation", f"{self.path}/checkpoint")
                .trigger(**(trigger or {"availableNow": True}))
                .start()
            )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Columns dropped here are pruned from the scan."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""


def keep_latest_by(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a `MergeTable` merge function that keeps the row with the highest ``batch_no`` per key."""

    def deduplicate(df: DataFrame) -> DataFrame:
        latest_values = [
            max_by(name, "batch_no").alias(name)
            for name in df.columns
            if name not in keys
        ]
        return df.groupBy(*keys).agg(*latest_values)

    return deduplicate
