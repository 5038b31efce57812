"""Build a run date's combined table: the latest snapshot of each feed in the unified schema, with days left."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from auctionlake.defaults import (
    BACKFILL_START_DATE,
    BACKFILL_END_DATE,
    LANDED_RUN_DATE,
    RUN_DATE,
)
from auctionlake.feeds import COMBINED_COLUMNS, SNAPSHOT_KEY
from auctionlake.functions.dates import day
from auctionlake.operators.feed_files import (
    filter_feed_files,
    compute_feed_statuses,
    latest_by_arrival,
    unified_file_records,
)
from auctionlake.operators.snapshots import (
    build_combined_rows_by_day,
    compute_validity_periods,
)
from auctionlake.operators.unify import with_days_left
from auctionlake.plans.files import inspect_landed_files
from auctionlake.reporting import (
    warn_on_failures,
    warn_on_unparseable_deadlines,
    warn_on_unusable_zones,
)
from auctionlake.session import materialize, resolve_output_folder, side_by_side
from auctionlake.sources.csv_export import export_name, read_export, write_export
from auctionlake.sources.parquet import run_date_path, write_run_dates
from auctionlake.sources.tables import Tables
from auctionlake.sources.takes import OutputTransaction, supersede_staged_outputs


def combine_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Build a run date's combined table from the stored snapshots, and write it to that date's partition.

    Snapshot dates may differ between feeds. Duplicate, expired and undated records are retained.
    """
    with OutputTransaction(spark, resolve_output_folder(spark, out_dir)) as txn:
        write_combined(Tables(spark, data_dir).combined(as_of), txn, as_of)
    combined = txn.table(run_date_path("combined", as_of))
    warn_on_unparseable_deadlines(combined)
    return combined.withColumn("as_of", day(as_of))


def combine_landed_files(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LANDED_RUN_DATE,
    chunk_lines: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build a run date's combined CSV export from each feed's most recently landed file.

    A malformed file excludes only that feed for its zone, with no fallback to an earlier file. The run date's
    `feed_status` table records the excluded feeds and zones. With `chunk_lines`, each file is parsed in parallel chunks.
    """
    tables = Tables(spark, data_dir)
    landed_files = tables.landed()
    latest_files, file_parts = inspect_landed_files(
        tables, None, chunk_lines, latest_by_arrival(filter_feed_files(landed_files))
    )

    def export_combined() -> DataFrame:
        combined = materialize(
            with_days_left(unified_file_records(file_parts), day(as_of)).select(
                "file_id", *COMBINED_COLUMNS
            )
        )
        txn.write(
            export_name(as_of),
            lambda path: write_export(combined, path, skip_empty=True),
        )
        warn_on_unparseable_deadlines(combined)
        return combined

    statuses = compute_feed_statuses(
        landed_files,
        latest_files.select(*SNAPSHOT_KEY, "file_id", "status", "record_count"),
    )
    with OutputTransaction(spark, resolve_output_folder(spark, out_dir)) as txn:
        return side_by_side(
            spark, export_combined, lambda: report_feed_statuses(statuses, txn, as_of)
        )[0]


def backfill_combined_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = BACKFILL_START_DATE,
    last: date = BACKFILL_END_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the combined table for each run date in a range, using only data that had arrived by that date.

    The whole range is computed in one pass over the records. Partitions outside the range are unchanged.
    """
    if first > last:
        raise ValueError(f"The first run date, {first}, lies after the last, {last}")
    folder = resolve_output_folder(spark, out_dir)
    tables = Tables(spark, data_dir)
    rows = build_combined_rows_by_day(
        tables.aligned(),
        compute_validity_periods(tables.read("feed_snapshots"), first, last),
    )
    stored = write_run_dates(
        rows.select("as_of", *COMBINED_COLUMNS), f"{folder}/combined", first, last
    )
    run_dates = (
        first + timedelta(days=offset) for offset in range((last - first).days + 1)
    )
    supersede_staged_outputs(
        spark, folder, (run_date_path("combined", as_of) for as_of in run_dates)
    )
    return stored


def export_combined_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export a run date's combined rows as CSV, and return the rows read back from the export."""
    folder = resolve_output_folder(spark, out_dir)
    combined = Tables(spark, data_dir).combined(as_of)
    with OutputTransaction(spark, folder) as txn:
        txn.write(export_name(as_of), lambda path: write_export(combined, path))
    return read_export(spark, f"{folder}/{export_name(as_of)}")


def write_combined(
    combined: DataFrame, txn: OutputTransaction, as_of: date
) -> DataFrame:
    """Overwrite the run date's partition of `combined`, and return its rows for reuse within the transaction."""
    return txn.write_table(
        run_date_path("combined", as_of), combined.select(*COMBINED_COLUMNS)
    )


def report_feed_statuses(
    statuses: DataFrame, txn: OutputTransaction, as_of: date
) -> None:
    """Write each zone's feed statuses for a run date, and log warnings for failures and unusable zones."""
    stored = txn.write_table(run_date_path("feed_status", as_of), statuses)
    warn_on_failures(stored, "zones")
    warn_on_unusable_zones(stored)
