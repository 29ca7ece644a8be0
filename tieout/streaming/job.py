"""Base class for streaming jobs: checkpointing, micro-batch handling and exactly-once output.

No job uses a watermark. A statement line may arrive weeks late and must still retract a seed or clear an entry, so
late data is never dropped. State is therefore unbounded, and `build_session` keeps it in RocksDB.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tieout.scratch import new_scratch_path, short_lived


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `folder`.

    `absorb` keys each table write by batch ID. Spark replays an incomplete micro-batch with the same rows and ID,
    so writes are idempotent and each update is stored exactly once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job with a trigger such as `processingTime="1 minute"`."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the micro-batch so its stateful plan runs exactly once and downstream work uses the job's own
        # session, where adaptive query execution is enabled.
        with short_lived(self.spark):
            path = new_scratch_path(self.spark, "batch")
            batch_df.write.parquet(path)
            self.absorb(self.spark.read.schema(batch_df.schema).parquet(path), batch_id)
