"""An append-only Parquet table with atomic batch commits, so a file stream reads each row exactly once.

Each batch is written to a hidden staging folder and then renamed to `batch=<n>`. A failure before the
rename leaves nothing visible, and files are immutable after it. This requires a file system
with atomic folder renames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StructField, StructType

from auctionlake.sources import folders

_BATCH_PREFIX = "batch="
_RECEIPTS_PATH = "_receipts/rows"


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader for files of any age. By default Spark skips files a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class AppendLog:
    """An append-only table. Set `partition_by` to a date or numeric column to enable partition pruning in each batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._split_by = [partition_by] if partition_by else []
        # A stream started before the first batch needs the partition columns last in the schema, in path order.
        data_fields = [field for field in self.schema if field.name != partition_by]
        partition_fields = [
            StructField("batch", LongType()),
            *(self.schema[name] for name in self._split_by),
        ]
        self._stored_schema = StructType(data_fields + partition_fields)

    def exists(self) -> bool:
        return folders.exists(self.spark, self.path)

    def create(self) -> None:
        folders.create(self.spark, self.path)

    def last_batch(self) -> int:
        """Return the latest batch number, or 0 if there are no batches. Numbering starts at 1."""
        names = folders.list_entries(self.spark, self.path)
        return max(
            (
                int(name.removeprefix(_BATCH_PREFIX))
                for name in names
                if name.startswith(_BATCH_PREFIX)
            ),
            default=0,
        )

    def append(self, df: DataFrame, receipts: DataFrame | None = None) -> None:
        """Append a batch. `receipts` record which inputs it covers and are committed atomically with its rows."""
        staging = folders.ScratchFolder(self.spark, f"{self.path}/_pending")
        df.select(*self.schema.names).to(self.schema).write.partitionBy(
            *self._split_by
        ).parquet(staging.path)
        if receipts is not None:
            receipts.write.parquet(f"{staging.path}/{_RECEIPTS_PATH}")
        staging.publish_as(f"{self.path}/{_BATCH_PREFIX}{self.last_batch() + 1}")

    def read(self) -> DataFrame:
        if not self.last_batch():
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            self.spark.read.schema(self._stored_schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def receipts(self, schema: str) -> DataFrame:
        if not self.last_batch():
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(f"{self.path}/{_BATCH_PREFIX}*/{_RECEIPTS_PATH}")

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream all existing rows, then new batches as they are committed."""
        self.create()
        reader = file_stream_reader(self.spark, files_per_batch).schema(
            self._stored_schema
        )
        return reader.parquet(self.path).select(*self.schema.names)
