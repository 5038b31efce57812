"""Parquet tables written in numbered batches, so that replaying a batch is idempotent.

Each batch is one folder and is committed once Spark writes its success marker. An interrupted write
leaves nothing visible, and the cost of a batch scales with its own size rather than the table's.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Container, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, xxhash64
from pyspark.sql.types import StructType

from auctionlake.operators.execution import semi_join_on_keys
from auctionlake.sources import folders

_BATCH_FOLDER_PATTERN = re.compile(r"(?:batch|whole)-(\d+)")


class BatchTable:
    """An append-only table. Set `partition_by` to a date or numeric column to partition each batch by it."""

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
        self.split_by = partition_by

    def has_batch(self, batch_no: int) -> bool:
        return any(self._newest_first(lambda number: number == batch_no))

    def last_batch(self) -> int:
        """Return the highest committed batch number, or -1 if there is none."""
        return next((number for number, _ in self._newest_first()), -1)

    def commit(self, df: DataFrame, batch_no: int) -> None:
        """Write a batch unless it is already committed. New batch numbers must be non-negative and increasing."""
        last_batch_no = self.last_batch()
        if batch_no > last_batch_no:
            self._store(df.select(*self.schema.names).to(self.schema), batch_no)
        elif not self.has_batch(batch_no):
            raise ValueError(
                f"Batch {batch_no} comes after batch {last_batch_no} of {self.path}"
            )

    def read(
        self, before: int | None = None, only: Iterable | None = None
    ) -> DataFrame:
        """Read the table, or its state prior to batch `before`. `only` limits the read to those partition values."""
        return self._scan(list(self._folders_before(before)), only).drop("batch_no")

    def read_batches(
        self, batch_numbers: Container[int], only: Iterable | None = None
    ) -> DataFrame:
        """Read the rows written by the given batches."""
        folder_names = [
            name
            for _, name in self._newest_first(lambda number: number in batch_numbers)
        ]
        return self._scan(folder_names, only).drop("batch_no")

    def _store(self, df: DataFrame, batch_no: int, prefix: str = "batch") -> None:
        df = df.withColumn("batch_no", lit(batch_no).cast("bigint"))
        writer = df.write
        if self.split_by:
            writer = (
                df.withColumn("part", col(self.split_by))
                .hint("rebalance", "part")
                .write.partitionBy("part")
            )
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.options(**folders.SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.path}/{prefix}-{batch_no:010d}"
        )

    def _newest_first(
        self, predicate: Callable[[int], bool] = lambda number: True
    ) -> Iterator[tuple[int, str]]:
        """Yield the number and folder name of each committed batch that matches `predicate`, newest first.

        Success markers are checked lazily because each check costs a storage request.
        """
        matches = filter(
            None,
            map(
                _BATCH_FOLDER_PATTERN.fullmatch,
                folders.list_entries(self.spark, self.path),
            ),
        )
        for number, name in sorted(
            ((int(match[1]), match[0]) for match in matches), reverse=True
        ):
            if predicate(number) and folders.is_finished(
                self.spark, f"{self.path}/{name}"
            ):
                yield number, name

    def _folders_before(self, before: int | None) -> Iterator[str]:
        return (
            name
            for _, name in self._newest_first(
                lambda number: before is None or number < before
            )
        )

    def _scan(
        self, folder_names: Sequence[str], only: Iterable | None = None
    ) -> DataFrame:
        if only is not None:
            selected_folders = set(folder_names)
            partitions = [f"part={value}" for value in only]
            batch_partitions = (
                (name, part)
                for part in partitions
                for name in folders.list_folders_containing(self.spark, self.path, part)
            )
            folder_names = [
                f"{name}/{part}"
                for name, part in batch_partitions
                if name in selected_folders
            ]
        schema = StructType(list(self.schema)).add("batch_no", "long")
        if not folder_names:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/{name}" for name in folder_names))


class KeyedTable(BatchTable):
    """A merge-on-read table with one current row per key; each batch upserts its rows.

    Once a read would have to merge `compact_after` folders, the next batch is compacted with the rest of
    the table into a full snapshot, and reads start there. Older folders can then be expired by the storage.
    Set `compact_after` to None to disable compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: str | None = None,
        compact_after: int | None = 16,
    ):
        super().__init__(spark, path, schema, partition_by)
        self.key = list(key)
        self.compact_after = compact_after

    def read(
        self, before: int | None = None, only: Iterable | None = None
    ) -> DataFrame:
        folder_names = self._live_folders(before)
        versions = self._scan(folder_names, only)
        return (
            self._newest_rows(versions)
            if len(folder_names) > 1
            else versions.drop("batch_no")
        )

    def read_touched(
        self, keys: DataFrame, before: int | None = None, only: Iterable | None = None
    ) -> DataFrame:
        """Like `read`, but return only rows matching `keys`, which has some or all of the key columns.

        Other rows are filtered out in the scan stage, so a small batch shuffles little of a large table.
        Keys are compared by hash to bound their size, so a rare collision may let an extra key through.
        """
        folder_names = self._live_folders(before)
        key_hash = xxhash64(*keys.columns).alias("_digest")
        if not folder_names:
            return self._scan(folder_names).drop("batch_no")
        versions = self._scan(folder_names, only).select("*", key_hash)
        return self._newest_rows(
            semi_join_on_keys(versions, keys.select(key_hash).distinct())
        )

    def _store(self, df: DataFrame, batch_no: int, prefix: str = "batch") -> None:
        if (
            self.compact_after
            and len(folder_names := self._live_folders()) >= self.compact_after
        ):
            versions = df.withColumn("batch_no", lit(batch_no)).unionByName(
                self._scan(folder_names)
            )
            df, prefix = self._newest_rows(versions), "whole"
        super()._store(df, batch_no, prefix)

    def _live_folders(self, before: int | None = None) -> list[str]:
        """List batch folders from the newest back to and including the latest compacted snapshot."""
        folder_names = []
        for name in self._folders_before(before):
            folder_names.append(name)
            if name.startswith("whole"):
                break
        return folder_names

    def _newest_rows(self, versions: DataFrame) -> DataFrame:
        values = struct(*(name for name in self.schema.names if name not in self.key))
        latest = versions.groupBy(*self.key).agg(
            max_by(values, "batch_no").alias("values")
        )
        return latest.select(*self.key, "values.*").select(*self.schema.names)
