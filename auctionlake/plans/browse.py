"""Batch jobs that implement the listing filter page."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from auctionlake.defaults import RUN_DATE
from auctionlake.feeds import BANK_E, COMBINED_COLUMNS, DAYS_LEFT_COLUMN
from auctionlake.operators.browsing import (
    ALL_SOURCES,
    count_request_matches,
    filter_by_day_range,
    filter_by_source,
    preview_per_zone,
    build_filter_options,
)
from auctionlake.session import materialize, resolve_output_folder
from auctionlake.sources.csv_export import (
    export_name,
    format_export_text,
    find_latest_export,
    read_export_values,
    write_export,
    write_rendered_export,
)
from auctionlake.sources.tables import Tables
from auctionlake.sources.takes import OutputTransaction

FILTERED_EXPORT = "combined_auctions_filtered"


def browse_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    source: str = BANK_E.source,
    day_range: tuple[int, int] | None = (1, 10),
    out_dir: str | None = None,
) -> DataFrame:
    """Filter the combined rows by source and days-left range, and write the result as a CSV export.

    The source `All` matches every source. If `day_range` is None, expired and undated rows are retained.
    """
    filtered = filter_by_day_range(
        filter_by_source(Tables(spark, data_dir).combined(as_of), source), day_range
    )
    rows = materialize(filtered.select(*COMBINED_COLUMNS))
    with OutputTransaction(spark, resolve_output_folder(spark, out_dir)) as txn:
        txn.write(
            export_name(as_of, FILTERED_EXPORT), lambda path: write_export(rows, path)
        )
    return rows


def browse_newest_export(
    spark: SparkSession,
    out_dir: str,
    *,
    source: str = ALL_SOURCES,
    day_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Filter the latest combined export by source and stored days left, and write the result to the same folder.

    An export without the days-left column is filtered by source only, so its expired and undated rows are retained.
    """
    path, export_date = find_latest_export(spark, out_dir)
    export = read_export_values(spark, path, ["source"])
    has_days_left = DAYS_LEFT_COLUMN in export.columns
    rows = materialize(
        filter_by_day_range(
            filter_by_source(export, source), day_range if has_days_left else None
        )
    )
    formatted = (
        rows.withColumn(DAYS_LEFT_COLUMN, format_export_text(col(DAYS_LEFT_COLUMN)))
        if has_days_left
        else rows
    )
    with OutputTransaction(spark, out_dir) as txn:
        txn.write(
            export_name(export_date, FILTERED_EXPORT),
            lambda folder: write_rendered_export(formatted, folder),
        )
    return rows


def browse_choices(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each zone's source filter options, with the row count and days-left slider bounds for each option."""
    tables = Tables(spark, data_dir)
    return build_filter_options(tables.combined(as_of), tables.zones(as_of))


def preview_listings(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE, size: int = 5
) -> DataFrame:
    """Return the first `size` rows of each zone's unfiltered combined table."""
    return preview_per_zone(Tables(spark, data_dir).combined(as_of), size).select(
        "position", *COMBINED_COLUMNS
    )


def answer_browse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged filter request against its zone's combined rows as of the request date."""
    tables = Tables(spark, data_dir)
    return count_request_matches(
        tables.read("browse_requests"), tables.read("feed_snapshots"), tables.aligned()
    )
