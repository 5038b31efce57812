"""Jobs that catalogue, validate, read and store landed feed files.

A later delivery always supersedes an earlier one, so jobs that write to a store can run incrementally
with `since`, reading only the files that arrived on or after that date.

By default each file is parsed by one task, which is fastest for many small files. With `chunk_lines`, files are
split into chunks of that many lines and parsed in parallel. Results are identical, and files on disk can be any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, lit, octet_length, sort_array

from auctionlake.defaults import LANDED_RUN_DATE
from auctionlake.feeds import (
    FEEDS,
    IBBI,
    RECORD_KEY,
    SNAPSHOT_KEY,
    UNIFIED_COLUMNS,
    Feed,
)
from auctionlake.functions.dates import days_left, epoch_hours
from auctionlake.operators.execution import broadcast_if_small
from auctionlake.operators.feed_files import (
    ARRIVAL_ORDER,
    ZONE_FEED,
    filter_feed_files,
    compute_feed_statuses,
    explode_file_cells,
    parse_file_headers,
    file_records,
    inspect_files,
    latest_per_snapshot,
    latest_by_arrival,
    latest_by_date,
    filter_selected_files,
    unified_file_records,
)
from auctionlake.operators.file_chunks import (
    CHUNK_LINES,
    InspectionResult,
    split_into_chunks,
    inspect_chunks,
    inspect_and_materialize,
)
from auctionlake.operators.ordering import BlockOrder, with_previous_row
from auctionlake.operators.unify import (
    align_schema,
    normalize_records,
    union_feeds,
    with_missing_as_null,
)
from auctionlake.reporting import warn_on_failures
from auctionlake.session import materialize, resolve_output_folder, side_by_side
from auctionlake.sources.landing import read_landing_chunks
from auctionlake.sources.parquet import write_table
from auctionlake.sources.quarantine import quarantine
from auctionlake.sources.snapshot_store import ParquetSnapshotStore
from auctionlake.sources.tables import Tables


def snapshot_catalog(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """List every feed file with its date, size and lateness, and whether a later delivery replaced it."""
    files = filter_feed_files(Tables(spark, data_dir).landed())
    current_files = latest_per_snapshot(files).select(
        "file_id", lit(False).alias("replaced")
    )
    file_metadata = files.select(
        "file_id",
        *SNAPSHOT_KEY,
        "arrived_at",
        octet_length("file_text").cast("bigint").alias("length_bytes"),
        days_left(col("arrived_at"), col("snapshot_date")).alias("days_late"),
    )
    catalog = file_metadata.join(current_files, "file_id", "left").fillna(
        {"replaced": True}
    )
    return write_table(
        catalog, f"{resolve_output_folder(spark, out_dir)}/snapshot_catalog"
    )


def latest_file_choice(
    spark: SparkSession, data_dir: str, *, as_of: date = LANDED_RUN_DATE
) -> DataFrame:
    """Compare each feed's latest file by file name date and by arrival. They differ when an old file arrives late."""
    files = filter_feed_files(Tables(spark, data_dir).landed())

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*ZONE_FEED, "file_id", "snapshot_date").toDF(
            *ZONE_FEED, f"{prefix}_file_id", f"{prefix}_snapshot"
        )

    by_date = prefix_columns(latest_by_date(files, as_of), "by_date")
    by_arrival = prefix_columns(latest_by_arrival(files), "by_arrival")
    choices_differ = ~col("by_date_file_id").eqNullSafe(col("by_arrival_file_id"))
    return by_date.join(by_arrival, list(ZONE_FEED), "right").withColumn(
        "choices_differ", choices_differ
    )


def scan_csv_feed(
    spark: SparkSession, data_dir: str, *, chunk_lines: int | None = None
) -> DataFrame:
    """Read every cell of the comma-separated feed files as a string, using each file's own header."""
    return _scan(Tables(spark, data_dir), ",", chunk_lines)


def scan_tsv_feed(
    spark: SparkSession, data_dir: str, *, chunk_lines: int | None = None
) -> DataFrame:
    """Read every cell of the tab-separated feed files, including columns that are not stored in snapshots."""
    return _scan(Tables(spark, data_dir), "\t", chunk_lines)


def scan_large_files(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    chunk_lines: int = CHUNK_LINES,
) -> DataFrame:
    """Return the unified records of every valid feed file, parsing each file's chunks in parallel."""
    parts = _inspect_in_chunks(Tables(spark, data_dir), since, chunk_lines).parts
    return unified_file_records(parts).select("file_id", *RECORD_KEY, *UNIFIED_COLUMNS)


def validate_landed_files(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    chunk_lines: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate every feed file, count the records in valid files, and quarantine invalid ones."""
    tables = Tables(spark, data_dir)
    if chunk_lines:
        inspected = inspect_landed_files(tables, since, chunk_lines).files
    else:
        inspected = materialize(
            inspect_files(filter_feed_files(tables.landed(since))).drop(
                "header", "records"
            )
        )
    quarantine(inspected, resolve_output_folder(spark, out_dir))
    return inspected.select(
        "file_id", *SNAPSHOT_KEY, "status", "record_count", "short_count"
    )


def feed_status(
    spark: SparkSession, data_dir: str, *, chunk_lines: int | None = None
) -> DataFrame:
    """Report whether the most recently arrived file for each zone and feed is valid, invalid or missing."""
    tables = Tables(spark, data_dir)
    files = filter_feed_files(landed := tables.landed())
    latest = latest_by_arrival(files)
    inspected = (
        inspect_landed_files(tables, None, chunk_lines, latest).files
        if chunk_lines
        else inspect_files(files, latest)
    )
    statuses = compute_feed_statuses(landed, inspected)
    return statuses.select(
        *ZONE_FEED, "status", "file_id", "snapshot_date", "record_count", "zone_usable"
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose header differs from the previous delivery, with the added and removed column names."""
    files = filter_feed_files(Tables(spark, data_dir).landed())
    headers = materialize(
        parse_file_headers(files).select(*ZONE_FEED, *ARRIVAL_ORDER, "names")
    )
    with_previous = with_previous_row(
        headers,
        BlockOrder(ZONE_FEED, epoch_hours(col("arrived_at")), ARRIVAL_ORDER),
        "names",
    )
    return with_previous.filter(col("names") != col("previous.names")).select(
        "file_id",
        *ZONE_FEED,
        col("previous.file_id").alias("previous_file_id"),
        sort_array(array_except("names", "previous.names")).alias("added"),
        sort_array(array_except("previous.names", "names")).alias("removed"),
    )


def load_ibbi_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    chunk_lines: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Store the liquidation exports, which are tab-separated text despite their file name, as dated snapshots.

    Only the latest delivery for each day is used. If it is invalid, it is quarantined and the day has no records.
    """
    folder = resolve_output_folder(spark, out_dir)
    tables = Tables(spark, data_dir)
    files = filter_feed_files(tables.landed(since), [IBBI])
    latest_files, parts = inspect_landed_files(
        tables, since, chunk_lines, latest_per_snapshot(files)
    )
    records = with_missing_as_null(file_records(parts, [IBBI]), IBBI.columns)
    store = ParquetSnapshotStore(spark, f"{folder}/ibbi_snapshots", [IBBI])
    side_by_side(
        spark,
        lambda: store.replace(latest_files.fillna({"record_count": 0}), records),
        lambda: quarantine(latest_files, folder),
        lambda: warn_on_failures(latest_files, "files"),
    )
    return records.select(*RECORD_KEY, "file_id", *IBBI.columns)


def upsert_feed_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    chunk_lines: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert landed files into the raw snapshot store and return its full contents in the unified schema.

    The store is seeded from the record tables. The latest valid file for a zone, feed and day overwrites that
    entire snapshot, even if the file has no records. Invalid files are quarantined and leave the store unchanged.
    """
    folder = resolve_output_folder(spark, out_dir)
    tables = Tables(spark, data_dir)
    store = ParquetSnapshotStore(spark, f"{folder}/snapshot_store")

    def select_latest_valid_files() -> InspectionResult:
        inspected, parts = inspect_landed_files(tables, since, chunk_lines)
        quarantine(inspected, folder)
        latest_ids = broadcast_if_small(
            latest_per_snapshot(inspected.filter(col("status") == "ok")).select(
                "file_id"
            )
        )
        return InspectionResult(
            inspected.join(latest_ids, "file_id", "semi"),
            parts.join(latest_ids, "file_id", "semi"),
        )

    initial_records = union_feeds(
        tables.records(feed).drop("arrived_at") for feed in FEEDS
    )
    selected, _ = side_by_side(
        spark, select_latest_valid_files, lambda: store.add_absent(initial_records)
    )
    store.replace(selected.files, file_records(selected.parts))
    return normalize_records(align_schema(store.records())).select(
        *RECORD_KEY, *UNIFIED_COLUMNS, "file_id"
    )


def inspect_landed_files(
    tables: Tables,
    since: date | None,
    chunk_lines: int | None,
    selected_files: DataFrame | None = None,
) -> InspectionResult:
    """Parse all feed files, or only `selected_files`, whole or in chunks, and materialize the result for reuse.

    Invalid files keep their text for quarantine, except files read from disk in chunks, which may not fit in one value.
    """
    if not (chunk_lines and (landing_dir := tables.landing_folder())):
        return inspect_and_materialize(
            filter_feed_files(tables.landed(since)), selected_files, chunk_lines
        )
    chunks = filter_feed_files(
        read_landing_chunks(tables.spark, landing_dir, chunk_lines, since)
    )
    inspected, parts = inspect_chunks(
        chunks
        if selected_files is None
        else filter_selected_files(chunks, selected_files)
    )
    return InspectionResult(
        inspected.withColumn("broken_text", lit(None).cast("string")), parts
    )


def _inspect_in_chunks(
    tables: Tables, since: date | None, chunk_lines: int, feeds: Sequence[Feed] = FEEDS
) -> InspectionResult:
    if landing_dir := tables.landing_folder():
        return inspect_chunks(
            filter_feed_files(
                read_landing_chunks(tables.spark, landing_dir, chunk_lines, since),
                feeds,
            )
        )
    return inspect_chunks(
        split_into_chunks(filter_feed_files(tables.landed(since), feeds), chunk_lines)
    )


def _scan(tables: Tables, separator: str, chunk_lines: int | None) -> DataFrame:
    feeds = [feed for feed in FEEDS if feed.separator == separator]
    if chunk_lines:
        return explode_file_cells(
            _inspect_in_chunks(tables, None, chunk_lines, feeds).parts
        )
    return explode_file_cells(inspect_files(filter_feed_files(tables.landed(), feeds)))
