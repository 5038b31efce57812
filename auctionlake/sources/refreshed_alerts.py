"""Incremental state for the combined rows and outbox of one run date. Each batch appends only its changes.

All tables are append-only. A file's records are stored once, and a small table tracks the serving (currently
active) file for each zone and feed. The tables cover a single run date, so they are not compacted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from auctionlake.feeds import COMBINED_COLUMNS, DAYS_LEFT_COLUMN
from auctionlake.operators.changes import net_changes
from auctionlake.operators.execution import semi_join_on_keys
from auctionlake.operators.feed_files import ZONE_FEED
from auctionlake.session import materialize
from auctionlake.sources import folders
from auctionlake.sources.batch_table import BatchTable, KeyedTable
from auctionlake.sources.parquet import run_date_path
from auctionlake.sources.tables import RECORD_SCHEMA, UNIFIED_SCHEMA

_LOCATION_SCHEMA = "stored_in bigint, bucket int"
_RECORDS_SCHEMA = f"file_id bigint, feed string, {RECORD_SCHEMA}, {UNIFIED_SCHEMA}, {DAYS_LEFT_COLUMN} int, {_LOCATION_SCHEMA}"
_FILE_SCHEMA = "zone_id bigint, feed string, snapshot_date date, arrived_at timestamp_ntz, file_id bigint"
_SERVING_SCHEMA = f"{_FILE_SCHEMA}, status string, {_LOCATION_SCHEMA}"
_DELTAS_SCHEMA = (
    f"zone_id bigint, feed string, {DAYS_LEFT_COLUMN} int, closing bigint, bucket int"
)
_MESSAGES_SCHEMA = (
    "subscription_id bigint, zone_id bigint, sender string, recipients string, match_count bigint, "
    "subject string, body string, has_attachment boolean, days_threshold int, bucket int"
)


class AlertStateStore:
    """Four state tables under `folder`, each partitioned by zone bucket.

    `deltas` holds signed changes to the record count (`closing`) per zone, feed and days left. Its rows with
    null days left count valid serving files instead. A message with a null `match_count` is a tombstone.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: date):
        self.path = self.location(folder, as_of)
        self.records = BatchTable(
            spark, f"{self.path}/file_records", _RECORDS_SCHEMA, "bucket"
        )
        self.serving = KeyedTable(
            spark,
            f"{self.path}/serving_files",
            _SERVING_SCHEMA,
            ZONE_FEED,
            "bucket",
            None,
        )
        self.deltas = BatchTable(
            spark, f"{self.path}/closing_deltas", _DELTAS_SCHEMA, "bucket"
        )
        self.messages = KeyedTable(
            spark,
            f"{self.path}/messages",
            _MESSAGES_SCHEMA,
            ["subscription_id"],
            "bucket",
            None,
        )

    @staticmethod
    def location(folder: str, as_of: date) -> str:
        return run_date_path(f"{folder}/state", as_of)

    @classmethod
    def find(
        cls, spark: SparkSession, folder: str, as_of: date
    ) -> AlertStateStore | None:
        return (
            cls(spark, folder, as_of)
            if folders.exists(spark, cls.location(folder, as_of))
            else None
        )

    def combined(self) -> DataFrame:
        """Return the serving files' records with their `file_id`, as of the last batch committed to the outbox."""
        serving_files = self.serving.read(self._next_batch())
        valid_files = materialize(
            serving_files.filter(col("status") == "ok").select("file_id", "stored_in")
        )
        batch_ids = {
            batch_id
            for (batch_id,) in valid_files.select("stored_in").distinct().collect()
        }
        return semi_join_on_keys(
            self.records.read_batches(batch_ids), valid_files
        ).select("file_id", *COMBINED_COLUMNS)

    def closing_counts(self) -> DataFrame:
        """Return the number of combined records per zone and days left, for zero or more days left."""
        record_deltas = self.deltas.read(self._next_batch()).filter(
            col(DAYS_LEFT_COLUMN).isNotNull()
        )
        return net_changes(
            record_deltas.select("zone_id", DAYS_LEFT_COLUMN, "closing"),
            amount="closing",
        )

    def outbox(self) -> DataFrame:
        """Return the latest message for each subscription, unless it is a tombstone."""
        return (
            self.messages.read().filter(col("match_count").isNotNull()).drop("bucket")
        )

    def _next_batch(self) -> int:
        """Return the exclusive batch bound for a consistent read of all four tables. Messages are committed last."""
        return self.messages.last_batch() + 1
