"""Base class for incremental jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from auctionlake.sources import folders


class IncrementalJob(ABC):
    """A streaming job that writes micro-batches to batch tables in its own folder, next to its checkpoint.

    After a restart, Spark replays the last batch with the same batch ID and input. The
    tables skip batch IDs that are already committed, which gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def bind_to(self, source_type: str) -> None:
        """Record the job's source type. Raise if it has changed, since every row would be reprocessed as new."""
        if other_types := set(
            folders.list_entries(self.spark, f"{self.folder}/source")
        ) - {source_type}:
            raise ValueError(
                f"{self.folder} has followed a {other_types.pop()}. A {source_type} needs a new folder."
            )
        folders.touch_file(self.spark, f"{self.folder}/source/{source_type}")

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as `5 minutes`. Without one, process available input and stop."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process the input that is new since the last run, and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of `transform` output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""
