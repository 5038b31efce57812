"""Batch and streaming readers for the input tables, with explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from auctionlake.feeds import FEEDS, Feed, build_field_schema
from auctionlake.functions.dates import day, timestamp_ntz_lit
from auctionlake.operators.changes import SIGN, added
from auctionlake.operators.snapshots import build_combined_rows, latest_snapshots
from auctionlake.operators.unify import align_schema, union_feeds
from auctionlake.sources import folders
from auctionlake.sources.append_log import AppendLog, file_stream_reader
from auctionlake.sources.landing import read_landing_folder

RECORD_SCHEMA = "zone_id bigint, snapshot_date date, row_no int"
LISTING_VALUES_SCHEMA = "organisation string, location string, deadline timestamp_ntz, reserve_price string, emd string, category string"
UNIFIED_SCHEMA = f"auction_id string, {LISTING_VALUES_SCHEMA}, source string"

SCHEMAS = {
    "feed_snapshots": "snapshot_id bigint, zone_id bigint, feed string, snapshot_date date, arrived_at timestamp_ntz",
    **{
        f"{feed.name}_records": f"{RECORD_SCHEMA}, arrived_at timestamp_ntz, {build_field_schema([feed])}"
        for feed in FEEDS
    },
    "landed_files": "file_id bigint, zone_id bigint, file_name string, arrived_at timestamp_ntz, file_text string",
    "stored_exports": "export_id bigint, zone_id bigint, file_name string, arrived_at timestamp_ntz, file_text string",
    "list_pages": (
        "zone_id bigint, feed string, snapshot_date date, page_no int, url string, "
        "fetched_at timestamp_ntz, html string"
    ),
    "detail_pages": "zone_id bigint, snapshot_date date, url string, fetched_at timestamp_ntz, html string",
    "subscriptions": "subscription_id bigint, zone_id bigint, sender string, recipients string, days_threshold int",
    "browse_requests": (
        "request_id bigint, zone_id bigint, requested_at timestamp_ntz, source_choice string, "
        "min_days int, max_days int"
    ),
}


@dataclass(frozen=True)
class Tables:
    """Reads the input tables in `data_dir`, each a Parquet file or folder named `<name>.parquet`."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def has(self, name: str) -> bool:
        return folders.exists(self.spark, self.path(name))

    def is_same_folder(self, other: Tables) -> bool:
        return folders.is_same_path(self.spark, str(self.data_dir), str(other.data_dir))

    def dated(
        self, name: str, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read a table filtered to an inclusive `snapshot_date` range. Both bounds are optional."""
        df = self.read(name)
        if start_date:
            df = df.filter(col("snapshot_date") >= day(start_date))
        return df.filter(col("snapshot_date") <= day(end_date)) if end_date else df

    def landed(self, since: date | None = None) -> DataFrame:
        """Return the landed files, optionally only those that arrived at or after the date or timestamp `since`."""
        if landing_path := self.landing_folder():
            return read_landing_folder(self.spark, landing_path, since)
        landed_files = self.read("landed_files")
        return (
            landed_files.filter(col("arrived_at") >= timestamp_ntz_lit(since))
            if since
            else landed_files
        )

    def landing_folder(self) -> str | None:
        """Return the `landing/` folder, if any, as a fallback when there is no `landed_files` table; otherwise None."""
        landing_path = f"{self.data_dir}/landing"
        return (
            landing_path
            if not self.has("landed_files") and folders.exists(self.spark, landing_path)
            else None
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream that picks up newly added files."""
        path = self.path(name)
        if folders.is_file(self.spark, path):
            # A file stream requires a folder or a glob, so match a single file with a glob.
            path = f"{self.data_dir}/{{{name}}}.parquet"
        return (
            file_stream_reader(self.spark, files_per_batch)
            .schema(SCHEMAS[name])
            .parquet(path)
        )

    def records(self, feed: Feed) -> DataFrame:
        """Return a feed's stored records as published, with an added `feed` column."""
        return self.read(f"{feed.name}_records").withColumn("feed", lit(feed.name))

    def change_log(self, feed: Feed) -> AppendLog:
        """Return the log of signed inserts and deletes published to a feed's table. The log may not exist yet."""
        schema = f"{SCHEMAS[f'{feed.name}_records']}, {SIGN} int"
        return AppendLog(
            self.spark, self.path(f"{feed.name}_changes"), schema, "snapshot_date"
        )

    def record_stream(
        self, feed: Feed, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream a feed's signed records from its change log, falling back to its table, which must be append-only."""
        if (log := self.change_log(feed)).exists():
            records = log.stream(files_per_batch)
        else:
            records = added(self.stream(f"{feed.name}_records", files_per_batch))
        return records.withColumn("feed", lit(feed.name))

    def aligned(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Union the feeds' stored records under the common column names, ready for `normalize_records`."""
        return union_feeds(align_schema(self.records(feed), [feed]) for feed in feeds)

    def latest_snapshots(self, as_of: date) -> DataFrame:
        return latest_snapshots(self.read("feed_snapshots"), as_of)

    def zones(self, as_of: date) -> DataFrame:
        """Return the zones with at least one snapshot on or before the run date."""
        return self.latest_snapshots(as_of).select("zone_id").distinct()

    def combined(self, as_of: date) -> DataFrame:
        """Return the combined rows for a run date."""
        return build_combined_rows(self.aligned(), self.latest_snapshots(as_of), as_of)
