"""Append-only logs of delivered files and of the changes each delivery made."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, struct, when

from auctionlake.feeds import RECORD_KEY, SNAPSHOT_KEY, UNIFIED_COLUMNS
from auctionlake.functions.dates import epoch_hours
from auctionlake.operators.changes import SIGN, added, net_changes, negate_changes
from auctionlake.operators.execution import skew_safe_join
from auctionlake.operators.feed_files import (
    ARRIVAL_ORDER,
    filter_feed_files,
    unified_file_records,
)
from auctionlake.operators.ordering import BlockOrder, with_position, with_previous_row
from auctionlake.operators.snapshots import join_snapshots
from auctionlake.operators.unify import normalize_records, union_feeds
from auctionlake.plans.files import inspect_landed_files
from auctionlake.reporting import warn_on_failures
from auctionlake.session import materialize, resolve_output_folder, side_by_side
from auctionlake.sources.append_log import AppendLog
from auctionlake.sources.manifest import DeliveryManifest
from auctionlake.sources.quarantine import quarantine
from auctionlake.sources.tables import RECORD_SCHEMA, UNIFIED_SCHEMA, Tables

_DELIVERY_SCHEMA = "file_id bigint, arrived_at timestamp_ntz"
_ENTRY_SCHEMA = (
    f"{_DELIVERY_SCHEMA}, {SIGN} int, {RECORD_SCHEMA}, {UNIFIED_SCHEMA}, feed string"
)
_RECEIPT_SCHEMA = f"{_DELIVERY_SCHEMA}, zone_id bigint, feed string, snapshot_date date, status string"
_RECORD_COLUMNS = (*RECORD_KEY, *UNIFIED_COLUMNS, "feed")


def snapshot_change_log(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    chunk_lines: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Log the unified records each delivery inserts into the snapshot store (`sign` 1) or retracts from it (-1).

    The record tables are the initial state, and each valid file replaces its snapshot in arrival order. Records
    are compared by row position, so a correction logs only the differences and a duplicate delivery logs nothing.
    Replaying the log over the record tables gives the result of `upsert_feed_snapshots`. Invalid files are quarantined.

    A run parses only files not yet processed into `out_dir` and appends their entries and receipts atomically,
    so each is logged exactly once across reruns and restarts. A file discovered after a later delivery of its
    snapshot was logged is marked outdated and produces no entries. With `chunk_lines`, each file is parsed by
    multiple tasks. Returns the full log.
    """
    folder = resolve_output_folder(spark, out_dir)
    tables = Tables(spark, data_dir)
    log = get_delivery_change_log(spark, folder)
    files = filter_feed_files(tables.landed(since))
    logged_receipts = log.receipts(_RECEIPT_SCHEMA)
    inspected, parts = inspect_landed_files(
        tables,
        since,
        chunk_lines,
        files.join(logged_receipts.select("file_id"), "file_id", "anti"),
    )
    if not inspected.isEmpty():
        receipts = materialize(
            inspected.select(*ARRIVAL_ORDER, *SNAPSHOT_KEY, "status")
        )
        final_receipts = _mark_outdated(receipts, logged_receipts)
        entries, *_ = side_by_side(
            spark,
            lambda: _build_change_entries(
                _pending_deliveries(final_receipts), parts, tables, log
            ),
            lambda: quarantine(inspected, folder),
            lambda: warn_on_failures(receipts, "files"),
        )
        log.append(
            entries.hint("rebalance", "snapshot_date"), final_receipts.hint("rebalance")
        )
    return log.read().drop("feed")


def get_delivery_change_log(spark: SparkSession, folder: str) -> AppendLog:
    """Return the log that `snapshot_change_log` writes to `folder`, for batch or streaming reads."""
    return AppendLog(
        spark, f"{folder}/snapshot_changes", _ENTRY_SCHEMA, "snapshot_date"
    )


def read_applied_deliveries(log: AppendLog) -> DataFrame:
    """Return the files applied to the change log with their snapshot keys, including files that changed nothing."""
    return log.receipts(_RECEIPT_SCHEMA).filter(col("status") == "ok").drop("status")


def delivery_manifest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Archive and list every version of every landed file, including files that are overwritten in place.

    `take_no` numbers the versions of each zone and file name in arrival order. `kind` is `first`, `repeat` if the
    content matches the previous version, or `correction` otherwise. Versions are stored as `landed_files` in `out_dir`,
    so any job that reads landed files can use that folder as input and see versions that have since been overwritten.
    """
    manifest = DeliveryManifest(
        Tables(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    manifest.take_in()
    metadata_columns = {
        "length_bytes": octet_length("file_text").cast("bigint"),
        "digest": sha2("file_text", 256),
    }
    versions = materialize(
        manifest.log.read().withColumns(metadata_columns).drop("file_text")
    )
    order = _arrival_block_order("zone_id", "file_name")
    kind = when(col("previous").isNull(), "first").when(
        col("previous.digest") == col("digest"), "repeat"
    )
    return with_position(
        materialize(with_previous_row(versions, order, "digest")), order
    ).select(
        "file_id",
        "zone_id",
        "file_name",
        "arrived_at",
        col("position").alias("take_no"),
        *metadata_columns,
        kind.otherwise("correction").alias("kind"),
    )


def _arrival_block_order(*group_columns: str) -> BlockOrder:
    return BlockOrder(group_columns, epoch_hours(col("arrived_at")), ARRIVAL_ORDER)


def _mark_outdated(receipts: DataFrame, logged_receipts: DataFrame) -> DataFrame:
    """Mark valid files as `outdated` if they arrived before an already logged valid file of the same snapshot."""
    is_valid = col("status") == "ok"
    arrival = struct(*ARRIVAL_ORDER)
    latest_logged = (
        logged_receipts.filter(is_valid)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max(arrival).alias("logged"))
    )
    status = when(is_valid & (arrival < col("logged")), "outdated").otherwise(
        col("status")
    )
    return materialize(
        skew_safe_join(receipts, latest_logged, SNAPSHOT_KEY, "left")
        .withColumn("status", status)
        .drop("logged")
    )


def _pending_deliveries(receipts: DataFrame) -> DataFrame:
    """Return the files to apply, each with the `previous` pending file of the same snapshot."""
    pending = receipts.filter(col("status") == "ok").select(
        *SNAPSHOT_KEY, *ARRIVAL_ORDER
    )
    return materialize(with_previous_row(pending, _arrival_block_order(*SNAPSHOT_KEY)))


def _build_change_entries(
    pending: DataFrame, parts: DataFrame, tables: Tables, log: AppendLog
) -> DataFrame:
    """Insert each file's records and retract those it replaces. Identical records cancel out in a single aggregation.

    The first pending file of a snapshot replaces the initial records plus their logged changes.
    """
    delivery_key = (*SNAPSHOT_KEY, *ARRIVAL_ORDER)
    is_first = col("previous").isNull()
    inserts = added(pending.select(*delivery_key, col("file_id").alias("holder")))
    retractions = negate_changes(
        added(
            pending.filter(~is_first).select(
                *delivery_key, col("previous.file_id").alias("holder")
            )
        )
    )
    records = unified_file_records(parts).select(
        *_RECORD_COLUMNS, col("file_id").alias("holder")
    )
    first_deliveries = pending.filter(is_first).select(*delivery_key)
    file_changes, initial_records, logged_changes = side_by_side(
        tables.spark,
        lambda: join_snapshots(
            records, inserts.union(retractions), also_on=["holder"]
        ).drop("holder"),
        lambda: join_snapshots(tables.aligned().drop("arrived_at"), first_deliveries),
        lambda: join_snapshots(
            log.read().select(*_RECORD_COLUMNS, SIGN), first_deliveries
        ),
    )
    return net_changes(
        file_changes,
        negate_changes(
            union_feeds([added(normalize_records(initial_records)), logged_changes])
        ),
    )
