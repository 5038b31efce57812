"""Running aggregates of the daily records, held in Spark's state store.

Every aggregate is independent of input order. Spark partially aggregates each key before the
shuffle and emits only the keys that a micro-batch updated.

For a published store, the jobs consume its change log, in which a correction withdraws records. Counts
subtract withdrawn records. A first or last record cannot be subtracted, so the aggregate flags when its
selected record is withdrawn, and only the affected listings are recomputed from the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
    window,
    xxhash64,
)

from auctionlake.feeds import BANK_E, LISTING_VALUE_COLUMNS, SNAPSHOT_KEY, WEB3, Feed
from auctionlake.functions.dates import day, days_left
from auctionlake.functions.text import folded
from auctionlake.operators.changes import SIGN, net_changes
from auctionlake.operators.execution import semi_join_on_keys
from auctionlake.operators.listings import (
    LISTING_KEY,
    RECORD_ORDER,
    first_per_key,
    filter_with_listing_id,
)
from auctionlake.operators.unify import (
    align_schema,
    dated,
    normalize_records,
    union_feeds,
)
from auctionlake.plans.deliveries import get_delivery_change_log, snapshot_change_log
from auctionlake.session import materialize, resolve_output_folder, side_by_side
from auctionlake.sources.append_log import AppendLog
from auctionlake.sources.batch_table import KeyedTable
from auctionlake.sources.tables import LISTING_VALUES_SCHEMA, Tables
from auctionlake.streaming.base import IncrementalJob

_RECORD_POSITION_TYPE = "struct<snapshot_date: date, zone_id: bigint, row_no: int>"
_DEADLINE_STATE_SCHEMA = f"auction_id string, deadline timestamp_ntz, first_record {_RECORD_POSITION_TYPE}, last_record {_RECORD_POSITION_TYPE}"
_TRACKED_LISTINGS_SCHEMA = (
    "auction_id string, first_deadline timestamp_ntz, current_deadline timestamp_ntz, last_seen date, "
    "deadline_count bigint, shift_days int"
)
_ARRIVAL_ORDER = ("arrived_at", *RECORD_ORDER)
_REGISTRY_COLUMNS = ("arrived_at", "zone_id", "snapshot_date", *LISTING_VALUE_COLUMNS)


class RunningAggregate(IncrementalJob):
    """Upserts the rows that each batch changed into one keyed table."""

    output_mode = "update"
    name: str
    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, f"{out_dir}/{self.name}")
        self.table = KeyedTable(spark, f"{self.folder}/rows", self.schema, self.key)

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        if self.table.has_batch(batch_no):
            # The state store advances only when the batch is evaluated, so evaluate replayed batches too.
            batch.write.format("noop").mode("append").save()
        else:
            self.table.commit(batch, batch_no)

    def read(self) -> DataFrame:
        return self.table.read()


class ListingRegistry(RunningAggregate):
    """Keeps the earliest record of each bank listing by arrival time, even if records are read out of order.

    A listing is removed from the registry once all of its records have been withdrawn from the `log`.
    """

    name = "listing_register"
    schema = (
        "auction_id string, first_arrived_at timestamp_ntz, zone_id bigint, snapshot_date date, "
        f"{LISTING_VALUES_SCHEMA}"
    )
    key = ("auction_id",)

    def __init__(self, spark: SparkSession, out_dir: str, log: AppendLog):
        super().__init__(spark, out_dir)
        self.log = log

    def transform(self, records: DataFrame) -> DataFrame:
        # A withdrawal sorts just before the record that it withdraws.
        earliest = min_by(
            struct(*_REGISTRY_COLUMNS, _is_withdrawal()), struct(*_ARRIVAL_ORDER, SIGN)
        )
        by_listing = filter_with_listing_id(align_schema(records, [BANK_E])).groupBy(
            *LISTING_KEY
        )
        earliest_records = by_listing.agg(
            earliest.alias("picked"), F.min("snapshot_date").alias("since")
        )
        return earliest_records.select(*LISTING_KEY, "picked.*", "since")

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        listings = materialize(batch)
        stale_keys = listings.filter("withdrawn").select(*LISTING_KEY, "since")
        if (
            active_records := _read_active_records(self.log, BANK_E, stale_keys)
        ) is not None:
            recomputed = stale_keys.join(
                first_per_key(
                    active_records, LISTING_KEY, _ARRIVAL_ORDER, _REGISTRY_COLUMNS
                ),
                list(LISTING_KEY),
                "left",
            )
            listings = union_feeds([listings.filter("NOT withdrawn"), recomputed])
        self.table.commit(
            normalize_records(listings).withColumnRenamed(
                "arrived_at", "first_arrived_at"
            ),
            batch_no,
        )

    def read(self) -> DataFrame:
        return super().read().filter(col("zone_id").isNotNull())


class DeadlineTracker(IncrementalJob):
    """Tracks the first deadline, current deadline and number of distinct deadlines of each government listing.

    The state has one small row per listing and deadline, holding the first and last record with that deadline.
    Row size is therefore bounded, however often a deadline changes. A batch re-aggregates only the affected listings.
    A deadline with no active record left in the `log` has a null first and last record and is not counted.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, out_dir: str, log: AppendLog):
        super().__init__(spark, f"{out_dir}/deadline_tracker")
        self.log = log
        self.deadlines = KeyedTable(
            spark,
            f"{self.folder}/deadlines",
            _DEADLINE_STATE_SCHEMA,
            ["auction_id", "deadline"],
        )
        self.listings = KeyedTable(
            spark, f"{self.folder}/rows", _TRACKED_LISTINGS_SCHEMA, ["auction_id"]
        )

    def transform(self, records: DataFrame) -> DataFrame:
        return self._stated(filter_with_listing_id(align_schema(records, [WEB3])))

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        updates, join_keys = materialize(batch), self.deadlines.key
        stale_keys = updates.filter("withdrawn").select(
            *join_keys, col("first_record.snapshot_date").alias("since")
        )
        if (
            active_records := _read_active_records(self.log, WEB3, stale_keys)
        ) is not None:
            recomputed = stale_keys.drop("since").join(
                self._stated(active_records), join_keys, "left"
            )
            updates = materialize(
                updates.filter("NOT withdrawn").unionByName(recomputed)
            )
        existing = self.deadlines.read_touched(updates.select("auction_id"), batch_no)
        listings = (
            union_feeds([updates, existing.join(updates, join_keys, "anti")])
            .groupBy("auction_id")
            .agg(
                min_by("deadline", "first_record").alias("first_deadline"),
                max_by("deadline", "last_record").alias("current_deadline"),
                F.max("last_record.snapshot_date").alias("last_seen"),
                count("first_record").alias("deadline_count"),
            )
            .withColumn(
                "shift_days", days_left(col("current_deadline"), col("first_deadline"))
            )
        )
        side_by_side(
            self.spark,
            lambda: self.deadlines.commit(updates, batch_no),
            lambda: self.listings.commit(listings, batch_no),
        )

    def read(self) -> DataFrame:
        return self.listings.read().filter(col("deadline_count") > 0)

    def _stated(self, records: DataFrame) -> DataFrame:
        """Return the first and last record per listing and deadline, and whether either has been `withdrawn`."""
        position = struct(*RECORD_ORDER)
        withdrawn_position = when(_is_withdrawal(), position)
        is_withdrawn = F.min(withdrawn_position).eqNullSafe(F.min(position)) | F.max(
            withdrawn_position
        ).eqNullSafe(F.max(position))
        bounds = F.min(position).alias("first_record"), F.max(position).alias(
            "last_record"
        )
        return (
            dated(normalize_records(records))
            .groupBy(*self.deadlines.key)
            .agg(*bounds, is_withdrawn.alias("withdrawn"))
        )


class ArrivalMonitor(RunningAggregate):
    """Counts total, late and undated records per bank in 24-hour windows that slide every six hours."""

    name = "arrival_monitor"
    schema = (
        "window_start timestamp_ntz, window_end timestamp_ntz, organisation string, record_count bigint, "
        "late_count bigint, undated_count bigint"
    )
    key = ("window_start", "organisation")

    def transform(self, records: DataFrame) -> DataFrame:
        arrivals = normalize_records(align_schema(records, [BANK_E])).select(
            "arrived_at",
            SIGN,
            folded(col("organisation")).alias("organisation"),
            (col("arrived_at").cast("date") > col("snapshot_date")).alias("late"),
            col("deadline").isNull().alias("undated"),
        )
        counts = arrivals.groupBy(
            window("arrived_at", "24 hours", "6 hours"), "organisation"
        ).agg(
            F.sum(SIGN).alias("record_count"),
            F.sum(when(col("late"), col(SIGN)).otherwise(0)).alias("late_count"),
            F.sum(when(col("undated"), col(SIGN)).otherwise(0)).alias("undated_count"),
        )
        return counts.withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )

    def read(self) -> DataFrame:
        return super().read().filter(col("record_count") > 0)


class CorrectionMonitor(RunningAggregate):
    """Counts the records that deliveries added to and withdrew from each snapshot, and tracks its last change time."""

    name = "correction_monitor"
    schema = (
        "zone_id bigint, feed string, snapshot_date date, added_count bigint, withdrawn_count bigint, "
        "last_changed_at timestamp_ntz"
    )
    key = SNAPSHOT_KEY

    def transform(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy(*self.key).agg(
            count_if(~_is_withdrawal()).alias("added_count"),
            count_if(_is_withdrawal()).alias("withdrawn_count"),
            F.max("arrived_at").alias("last_changed_at"),
        )


def stream_new_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Deduplicate the daily bank records into a registry of when each listing was first seen."""
    tables = Tables(spark, data_dir)
    job = ListingRegistry(
        spark, resolve_output_folder(spark, out_dir), tables.change_log(BANK_E)
    )
    return _process_available_records(job, tables, BANK_E, files_per_batch)


def stream_deadline_tracker(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Track each government listing's deadline. A late-arriving older record never overwrites the current one."""
    tables = Tables(spark, data_dir)
    job = DeadlineTracker(
        spark, resolve_output_folder(spark, out_dir), tables.change_log(WEB3)
    )
    return _process_available_records(job, tables, WEB3, files_per_batch)


def stream_arrival_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Count total, late and undated incoming records per bank in sliding windows."""
    job = ArrivalMonitor(spark, resolve_output_folder(spark, out_dir))
    return _process_available_records(
        job, Tables(spark, data_dir), BANK_E, files_per_batch
    )


def stream_snapshot_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Update `snapshot_change_log`, then stream it to count the added and withdrawn records per snapshot."""
    folder = resolve_output_folder(spark, out_dir)
    snapshot_change_log(spark, data_dir, out_dir=folder)
    return CorrectionMonitor(spark, folder).catch_up(
        get_delivery_change_log(spark, folder).stream(files_per_batch)
    )


def _process_available_records(
    job: IncrementalJob, tables: Tables, feed: Feed, files_per_batch: int | None
) -> DataFrame:
    job.bind_to("change_log" if tables.change_log(feed).exists() else "record_table")
    return job.catch_up(tables.record_stream(feed, files_per_batch))


def _is_withdrawal() -> Column:
    return (col(SIGN) < 0).alias("withdrawn")


def _read_active_records(
    log: AppendLog, feed: Feed, listings: DataFrame
) -> DataFrame | None:
    """Return the schema-aligned, non-withdrawn records of `listings`, or None if there is no log or no listing.

    The log is read from `since`, the earliest date on which any of the listings had an entry. It may be ahead of
    the stream, which is safe: the stream will consume those entries later and update the listing again.
    """
    if not log.exists() or (since := listings.agg(F.min("since")).first()[0]) is None:
        return None
    id_hash = xxhash64("auction_id").alias("short_id")
    entries = (
        log.read()
        .filter(col("snapshot_date") >= day(since))
        .withColumn("feed", lit(feed.name))
    )
    matching_entries = semi_join_on_keys(
        align_schema(entries, [feed]).select("*", id_hash),
        listings.select(id_hash).distinct(),
    )
    return net_changes(matching_entries.drop("short_id"))
