"""Crash-safe replacement of selected zones within a table's date partitions, preserving all other zones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from auctionlake.functions.dates import date_in_days
from auctionlake.operators.changes import added, net_changes, negate_changes
from auctionlake.operators.execution import broadcast_counted
from auctionlake.operators.unify import union_feeds
from auctionlake.session import materialize
from auctionlake.sources import folders
from auctionlake.sources.append_log import AppendLog
from auctionlake.sources.parquet import partition_overwrite_writer, replace_partitions

_APPLIED = "_APPLIED"


class StagedRewrite:
    """Overwrites table partitions with rows that were partly read from those same partitions.

    Spark replaces a partition in two non-atomic steps, so a crash between them loses its rows. The new content
    is therefore first written in full to `_staged/`, which readers ignore, and `write` can be retried from there.
    """

    def __init__(
        self, spark: SparkSession, table: str, write: Callable[[DataFrame], None]
    ):
        self._spark = spark
        self._folder = f"{table}/_staged"
        self._write = write

    def apply(self, rows: DataFrame) -> None:
        staging_folder = folders.ScratchFolder(self._spark, self._folder)
        rows.write.options(**folders.SUCCESS_MARKER_OPTIONS).parquet(
            staging_folder.path
        )
        self._write(self._spark.read.schema(rows.schema).parquet(staging_folder.path))
        staging_folder.remove()

    def finish_earlier(self) -> None:
        """Complete any interrupted rewrite. Its staged data is marked as applied and left for storage-level cleanup."""
        completed_folders = set(
            folders.list_completed_folders(self._spark, self._folder)
        )
        for name in completed_folders - set(
            folders.list_folders_containing(self._spark, self._folder, _APPLIED)
        ):
            self._write(self._spark.read.parquet(f"{self._folder}/{name}"))
            folders.touch_file(self._spark, f"{self._folder}/{name}/{_APPLIED}")


class DatePartitionedTable:
    """A plain Parquet table partitioned by the date column `dated_by`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        dated_by: str = "snapshot_date",
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.dated_by = dated_by
        self._rewrite = StagedRewrite(spark, path, self._write)

    def check_layout(self) -> None:
        """Raise if the table has data outside its date partitions, which Spark would ignore once partitions exist."""
        entries = folders.list_entries(self.spark, self.path)
        if unexpected_entries := [
            name
            for name in entries
            if not name.startswith((f"{self.dated_by}=", "_", "."))
        ]:
            raise ValueError(
                f"{self.path} is not stored in folders by {self.dated_by}: it has {unexpected_entries[0]}. "
                "Write to a new folder, which can be updated in place from then on."
            )

    def read(self) -> DataFrame:
        """Read the table after completing any interrupted rewrite. Return an empty DataFrame if it does not exist."""
        if not folders.exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema).limit(0)
        self._rewrite.finish_earlier()
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Replace the stored rows that match `keys` with `rows`. `keys` must be narrow and include the date column.

        Only the partitions for those dates are read and rewritten. `keys` is evaluated more than once.
        """
        self.check_layout()
        rows = rows.select(*self.schema.names)
        if not folders.exists(self.spark, self.path):
            partition_overwrite_writer(rows, self.dated_by).parquet(self.path)
        elif join_on_keys := self._joiner(keys):
            # Add a marker row per date so that partitions that become empty are also rewritten.
            date_markers = keys.select(
                self.dated_by, lit(True).alias("date_only")
            ).distinct()
            self._rewrite.apply(
                union_feeds([rows, join_on_keys(self.read(), "anti"), date_markers])
            )

    def _joiner(self, keys: DataFrame) -> Callable[[DataFrame, str], DataFrame] | None:
        """Return a function that prunes rows to the dates in `keys` and joins them to `keys`, or None if it is empty."""
        if not (counts_by_date := dict(keys.groupBy(self.dated_by).count().collect())):
            return None
        hinted_keys = broadcast_counted(keys, sum(counts_by_date.values()))
        return lambda df, how: df.filter(
            date_in_days(self.dated_by, counts_by_date)
        ).join(hinted_keys, keys.columns, how)

    def _write(self, staged_df: DataFrame) -> None:
        dates = [
            date
            for (date,) in staged_df.filter("date_only").select(self.dated_by).collect()
        ]
        replace_partitions(
            staged_df.filter("date_only IS NULL").drop("date_only"),
            self.path,
            self.dated_by,
            dates,
        )


class LoggedTable(DatePartitionedTable):
    """A date-partitioned table with a change log of signed rows that always sum to the table's contents.

    Rewriting a partition creates new files, which a file stream would treat as new rows. Streams read the log instead.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, log: AppendLog):
        super().__init__(spark, path, schema)
        self.log = log

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Replace rows and log the diff between table and log, so retries are idempotent. A new log gets all rows."""
        self.check_layout()
        self.log.create()
        super().replace(keys, rows)
        if not self.log.last_batch():
            self.log.append(added(self.read()))
        elif join_on_keys := self._joiner(keys):
            table_rows, logged_rows = (
                join_on_keys(source.read(), "semi") for source in (self, self.log)
            )
            changes = materialize(
                net_changes(added(table_rows), negate_changes(logged_rows))
            )
            if not changes.isEmpty():
                self.log.append(changes.hint("rebalance", self.dated_by))
