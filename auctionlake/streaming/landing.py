"""Streaming jobs that process feed files as they land.

With `chunk_lines`, each file is parsed by multiple tasks. It does not affect results, so it may change between runs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, pmod

from auctionlake.defaults import LANDED_RUN_DATE
from auctionlake.feeds import DAYS_LEFT_COLUMN
from auctionlake.functions.dates import day
from auctionlake.operators.alerting import (
    OUTBOX_COLUMNS,
    build_digests_from_matches,
    filter_valid_subscriptions,
    with_match_counts_from_daily,
)
from auctionlake.operators.changes import net_changes, negate_changes
from auctionlake.operators.execution import semi_join_on_keys
from auctionlake.operators.feed_files import (
    ZONE_FEED,
    filter_feed_files,
    latest_by_date,
    unified_file_records,
)
from auctionlake.operators.file_chunks import inspect_and_materialize
from auctionlake.operators.unify import union_feeds, with_days_left
from auctionlake.session import materialize, resolve_output_folder, side_by_side
from auctionlake.sources.batch_table import BatchTable
from auctionlake.sources.manifest import DeliveryManifest
from auctionlake.sources.quarantine import quarantine
from auctionlake.sources.refreshed_alerts import AlertStateStore
from auctionlake.sources.tables import RECORD_SCHEMA, UNIFIED_SCHEMA, Tables
from auctionlake.streaming.base import IncrementalJob

_FILE_RECORDS_SCHEMA = (
    f"file_id bigint, {RECORD_SCHEMA}, {UNIFIED_SCHEMA}, {DAYS_LEFT_COLUMN} int"
)
NUM_BUCKETS = 16


class SnapshotIngest(IncrementalJob):
    """Appends the unified records of every valid file to a history table, and quarantines invalid files."""

    def __init__(
        self, spark: SparkSession, out_dir: str, chunk_lines: int | None = None
    ):
        super().__init__(spark, f"{out_dir}/snapshot_ingest")
        self.chunk_lines = chunk_lines
        self.history = BatchTable(spark, f"{self.folder}/history", _FILE_RECORDS_SCHEMA)

    def transform(self, landed_files: DataFrame) -> DataFrame:
        return filter_feed_files(landed_files)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        files, chunks = inspect_and_materialize(batch_df, chunk_lines=self.chunk_lines)
        records = with_days_left(unified_file_records(chunks), col("snapshot_date"))
        side_by_side(
            self.spark,
            lambda: self.history.commit(records, batch_id),
            lambda: quarantine(files, self.folder),
        )

    def read(self) -> DataFrame:
        return self.history.read()


class AlertRefresh(IncrementalJob):
    """Incrementally updates the combined rows and the outbox of one run date as files land.

    A file is parsed only if it is newer than the serving file for its zone and feed, by the date in its
    name and then by arrival time. Its records are counted by days left, and the counts of the file it
    supersedes are subtracted. Messages are derived from the counts, so earlier records are never reread, and
    are written only for zones whose counts changed. A batch therefore writes nothing for any other zone.

    `buckets` only controls partition pruning of the counts and serving files. It must not change within a run date.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        subscriptions: DataFrame,
        as_of: date,
        buckets: int = NUM_BUCKETS,
        chunk_lines: int | None = None,
    ):
        self.subscriptions = subscriptions
        self.as_of = as_of
        self.published = f"{out_dir}/alert_refresh"
        self.tables = AlertStateStore(spark, self.published, as_of)
        self.chunk_lines = chunk_lines
        super().__init__(spark, self.tables.path)
        self._bucket = pmod("zone_id", lit(buckets)).cast("int")

    def transform(self, landed_files: DataFrame) -> DataFrame:
        return filter_feed_files(landed_files)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def commit(table: BatchTable, rows: DataFrame) -> None:
            table.commit(
                rows.withColumns({"bucket": self._bucket, "stored_in": lit(batch_id)}),
                batch_id,
            )

        tables = self.tables
        file_metadata = materialize(batch_df.drop("file_text"))
        serving_files = tables.serving.read_touched(
            file_metadata.select(*ZONE_FEED), batch_id, self._buckets_of(file_metadata)
        )
        latest_files = latest_by_date(
            union_feeds([file_metadata, serving_files]), self.as_of
        )
        new_serving_files, chunks = inspect_and_materialize(
            batch_df, latest_files, self.chunk_lines
        )
        if not (buckets := self._buckets_of(new_serving_files)):
            return
        zones = new_serving_files.select("zone_id").distinct()
        previous_deltas, *_ = side_by_side(
            self.spark,
            lambda: materialize(
                semi_join_on_keys(tables.deltas.read(batch_id, buckets), zones).drop(
                    "bucket"
                )
            ),
            lambda: commit(
                tables.records,
                with_days_left(unified_file_records(chunks), day(self.as_of)),
            ),
            lambda: commit(tables.serving, new_serving_files),
        )
        deltas = materialize(
            _compute_count_deltas(
                new_serving_files,
                tables.records.read_batches({batch_id}),
                previous_deltas,
            )
        )
        commit(tables.deltas, deltas)
        commit(tables.messages, self._messages(previous_deltas, deltas))

    def combined(self) -> DataFrame:
        """Return the current combined rows."""
        return self.tables.combined()

    def read(self) -> DataFrame:
        """Return the outbox. A digest is retracted when its zone's last valid file is superseded by an invalid one."""
        return self.tables.outbox().select(*OUTBOX_COLUMNS)

    def _buckets_of(self, rows: DataFrame) -> set[int]:
        return {bucket for (bucket,) in rows.select(self._bucket).distinct().collect()}

    def _messages(self, previous_deltas: DataFrame, deltas: DataFrame) -> DataFrame:
        counts = net_changes(
            previous_deltas.drop("feed"), deltas.drop("feed"), amount="closing"
        )
        has_days_left = col(DAYS_LEFT_COLUMN).isNotNull()
        affected_subscriptions = filter_valid_subscriptions(
            semi_join_on_keys(self.subscriptions, deltas.select("zone_id").distinct())
        )
        return build_digests_from_matches(
            with_match_counts_from_daily(
                affected_subscriptions,
                counts.filter(has_days_left),
                counts.filter(~has_days_left),
            ),
            self.as_of,
        )


def stream_ingest_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    chunk_lines: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Normalize each newly landed file once, however late it arrives, and append its records to the history table.

    A physical file overwritten in place since the last run is treated as a new delivery with its own `file_id`.
    """
    job = SnapshotIngest(spark, resolve_output_folder(spark, out_dir), chunk_lines)
    return job.catch_up(
        _stream_deliveries(Tables(spark, data_dir), job.folder, files_per_batch)
    )


def stream_refresh_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LANDED_RUN_DATE,
    buckets: int = NUM_BUCKETS,
    files_per_batch: int | None = None,
    chunk_lines: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh the combined rows and the outbox as files land. A late-arriving older file never supersedes a newer one."""
    return _run_alert_refresh(
        Tables(spark, data_dir), as_of, buckets, files_per_batch, chunk_lines, out_dir
    ).read()


def stream_closing_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LANDED_RUN_DATE,
    buckets: int = NUM_BUCKETS,
    files_per_batch: int | None = None,
    chunk_lines: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally count notices per zone and closing date, from the run date onward, as files land.

    `stream_refresh_alerts` builds its messages from the same counts, so the two jobs can share an `out_dir`.
    """
    job = _run_alert_refresh(
        Tables(spark, data_dir), as_of, buckets, files_per_batch, chunk_lines, out_dir
    )
    counts = job.tables.closing_counts()
    closing_date = date_add(day(as_of), DAYS_LEFT_COLUMN).alias("closing_date")
    return counts.select(
        "zone_id", closing_date, DAYS_LEFT_COLUMN, col("closing").alias("closing_count")
    )


def _run_alert_refresh(
    tables: Tables,
    as_of: date,
    buckets: int,
    files_per_batch: int | None,
    chunk_lines: int | None,
    out_dir: str | None,
) -> AlertRefresh:
    folder = resolve_output_folder(tables.spark, out_dir)
    job = AlertRefresh(
        tables.spark, folder, tables.read("subscriptions"), as_of, buckets, chunk_lines
    )
    job.start(
        _stream_deliveries(tables, job.published, files_per_batch)
    ).awaitTermination()
    return job


def _stream_deliveries(
    tables: Tables, folder: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the append-only `landed_files` table directly, or a landing folder through a manifest in `folder`."""
    if not tables.landing_folder():
        return tables.stream("landed_files", files_per_batch)
    manifest = DeliveryManifest(tables, folder)
    manifest.take_in()
    return manifest.log.stream(files_per_batch)


def _compute_count_deltas(
    new_serving_files: DataFrame, records: DataFrame, previous_deltas: DataFrame
) -> DataFrame:
    """Return the new files' counts minus the previous counts for their zone and feed. Unchanged counts yield no rows."""
    open_records = records.filter(col(DAYS_LEFT_COLUMN) >= 0).select(
        *ZONE_FEED, DAYS_LEFT_COLUMN
    )
    valid_files = new_serving_files.filter(col("status") == "ok").select(*ZONE_FEED)
    new_counts = union_feeds([open_records, valid_files]).withColumn(
        "closing", lit(1).cast("bigint")
    )
    superseded_counts = previous_deltas.join(
        new_serving_files.select(*ZONE_FEED), list(ZONE_FEED), "semi"
    )
    return net_changes(
        new_counts, negate_changes(superseded_counts, "closing"), amount="closing"
    )
