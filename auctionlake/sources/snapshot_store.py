"""Raw snapshot stores, partitioned by feed and date.

The zone is not a partition column, so the file count scales with data volume rather than with
the number of zones. An empty snapshot is stored as one placeholder row with `row_no` 0; otherwise
an older snapshot would be mistaken for the latest.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from auctionlake.feeds import FEEDS, SNAPSHOT_KEY, Feed, build_field_schema
from auctionlake.functions.dates import date_in_days
from auctionlake.operators.execution import broadcast_if_small
from auctionlake.operators.snapshots import join_snapshots
from auctionlake.session import materialize
from auctionlake.sources import folders
from auctionlake.sources.csv_export import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from auctionlake.sources.parquet import partition_overwrite_writer
from auctionlake.sources.rewrites import StagedRewrite


class SnapshotStore(ABC):
    """Base class for stores of full snapshots, each of which can be replaced independently."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._rewrite = StagedRewrite(spark, path, self._write)

    def exists(self) -> bool:
        return folders.exists(self.spark, self.path)

    def records(self) -> DataFrame:
        return self._read().filter(col("row_no") > 0)

    def snapshots(self) -> DataFrame:
        """Return every stored snapshot with its `record_count`, including empty snapshots."""
        return (
            self._read()
            .groupBy(*SNAPSHOT_KEY)
            .agg(count_if(col("row_no") > 0).alias("record_count"))
        )

    def replace(self, snapshots: DataFrame, records: DataFrame) -> None:
        """Overwrite the given snapshots with `records`. `snapshots` lists each one with its `record_count`.

        Only the affected feed and date partitions are read and rewritten. Other zones in those partitions are
        preserved even if the run is interrupted, because the next write first completes the pending rewrite.
        """
        placeholders = snapshots.filter(col("record_count") == 0).select(
            *SNAPSHOT_KEY, lit(0).alias("row_no")
        )
        new_rows = records.unionByName(placeholders, allowMissingColumns=True)
        if not self.exists():
            self._write(new_rows)
            return
        self._rewrite.finish_earlier()
        replaced_keys = broadcast_if_small(snapshots.select(*SNAPSHOT_KEY))
        unchanged_rows = (
            self._read()
            .filter(_snapshot_partition_filter(snapshots))
            .join(replaced_keys, list(SNAPSHOT_KEY), "anti")
        )
        self._rewrite.apply(
            new_rows.unionByName(unchanged_rows, allowMissingColumns=True)
        )

    def add_absent(self, records: DataFrame) -> None:
        """Insert the snapshots in `records` that are not yet stored, comparing by snapshot key only."""
        if not self.exists():
            self._write(records)
            return
        self._rewrite.finish_earlier()
        incoming_snapshots = records.groupBy(*SNAPSHOT_KEY).agg(
            count("*").alias("record_count")
        )
        new_snapshots = materialize(
            incoming_snapshots.join(self.snapshots(), list(SNAPSHOT_KEY), "anti")
        )
        if not new_snapshots.isEmpty():
            self.replace(new_snapshots, join_snapshots(records, new_snapshots, "semi"))

    @abstractmethod
    def _read(self) -> DataFrame: ...

    @abstractmethod
    def _write(self, rows: DataFrame) -> None: ...


class ParquetSnapshotStore(SnapshotStore):
    """Stores multiple feeds in one Parquet table. Records that came from a file carry its `file_id`."""

    def __init__(self, spark: SparkSession, path: str, feeds: Sequence[Feed] = FEEDS):
        super().__init__(spark, path)
        field_schema = build_field_schema(feeds)
        self._schema = f"zone_id bigint, row_no int, file_id bigint, {field_schema}, feed string, snapshot_date date"

    def _read(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(self.path)

    def _write(self, rows: DataFrame) -> None:
        partition_overwrite_writer(rows, "feed", "snapshot_date").parquet(self.path)


class CsvSnapshotStore(SnapshotStore):
    """Stores one feed as CSV with the source site's column headers, followed by `zone_id` and `row_no`."""

    def __init__(self, spark: SparkSession, folder: str, feed: Feed):
        super().__init__(spark, f"{folder}/{feed.name}_auctions")
        self.feed = feed

    def _read(self) -> DataFrame:
        reader = self.spark.read.schema(
            f"{build_field_schema([self.feed])}, zone_id bigint, row_no int, snapshot_date date"
        )
        return (
            reader.options(**CSV_READ_OPTIONS)
            .csv(self.path)
            .withColumn("feed", lit(self.feed.name))
        )

    def _write(self, rows: DataFrame) -> None:
        key_columns = ("zone_id", "row_no", "snapshot_date")
        renamed_df = rows.select(*self.feed.columns, *key_columns).toDF(
            *(field.header for field in self.feed.fields), *key_columns
        )
        partition_overwrite_writer(renamed_df, "snapshot_date").options(
            **CSV_WRITE_OPTIONS
        ).csv(self.path)


def _snapshot_partition_filter(snapshots: DataFrame) -> Column:
    """Build a partition filter for the snapshots' feeds and dates. Its size is bounded by the number of calendar days."""
    dates_by_feed = defaultdict(list)
    for feed, snapshot_date in (
        snapshots.select("feed", "snapshot_date").distinct().collect()
    ):
        dates_by_feed[feed].append(snapshot_date)
    feed_filters = (
        (col("feed") == feed) & date_in_days("snapshot_date", dates)
        for feed, dates in dates_by_feed.items()
    )
    return reduce(or_, feed_filters, lit(False))
