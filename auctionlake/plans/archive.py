"""Import historical combined exports into a typed table, covering dates that precede the snapshot store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, regexp_extract

from auctionlake.feeds import DAYS_LEFT_COLUMN, Feed, Field
from auctionlake.functions.dates import DASHED_DATE, parse_date
from auctionlake.operators.execution import with_column_no_pushdown
from auctionlake.operators.feed_files import (
    filter_feed_files,
    file_records,
    inspect_files,
    latest_per_snapshot,
)
from auctionlake.operators.unify import with_days_left, with_missing_as_null
from auctionlake.reporting import log, warn_on_failures
from auctionlake.session import materialize, resolve_output_folder, side_by_side
from auctionlake.sources.csv_export import EXPORT_HEADERS
from auctionlake.sources.parquet import write_table
from auctionlake.sources.quarantine import quarantine
from auctionlake.sources.rewrites import DatePartitionedTable
from auctionlake.sources.tables import UNIFIED_SCHEMA, Tables

# Exports follow the file naming and layout of a feed called `combined`. Only the source column is required.
_EXPORT_FEED = Feed(
    name="combined",
    source="",
    fields=tuple(Field(column, header) for column, header in EXPORT_HEADERS.items()),
    mapping={"source": "source"},
    date_shape=DASHED_DATE,
)
_ARCHIVE_SCHEMA = f"zone_id bigint, as_of date, row_no int, export_id bigint, {UNIFIED_SCHEMA}, {DAYS_LEFT_COLUMN} int, stored_days int"


def import_stored_exports(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the stored combined CSV exports into `export_archive/rows`, a typed table partitioned by run date.

    The latest file per zone and file name overwrites the rows for that zone and date. If that file is
    malformed, it is quarantined and the zone has no rows for the date. Days left are recomputed from the
    deadline, and the file's original value is kept as `stored_days`; `export_archive/day_count_report` lists
    the exports in which the two differ. Returns the full table.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/export_archive"
    stored_exports = (
        Tables(spark, data_dir)
        .read("stored_exports")
        .withColumnRenamed("export_id", "file_id")
    )
    files = filter_feed_files(stored_exports, [_EXPORT_FEED])
    exports = materialize(
        inspect_files(files, latest_per_snapshot(files), [_EXPORT_FEED])
    )

    raw_records = with_missing_as_null(
        file_records(exports, [_EXPORT_FEED]), _EXPORT_FEED.columns
    )
    typed_records = (
        with_column_no_pushdown(
            raw_records,
            "deadline",
            parse_date(col("last_date_of_submission"), _EXPORT_FEED.date_shape),
        )
        .withColumn(
            "stored_days",
            regexp_extract(DAYS_LEFT_COLUMN, r"\A(-?\d{1,9})(?:\.0)?\z", 1).try_cast(
                "int"
            ),
        )
        .withColumnsRenamed({"file_id": "export_id", "snapshot_date": "as_of"})
    )
    archive = DatePartitionedTable(spark, f"{folder}/rows", _ARCHIVE_SCHEMA, "as_of")
    keys_to_replace = exports.select("zone_id", col("snapshot_date").alias("as_of"))
    side_by_side(
        spark,
        lambda: archive.replace(
            keys_to_replace, with_days_left(typed_records, col("as_of"))
        ),
        lambda: quarantine(exports, folder),
        lambda: warn_on_failures(exports, "exports"),
    )
    _report_day_count_mismatches(archive.read(), f"{folder}/day_count_report")
    return archive.read()


def _report_day_count_mismatches(df: DataFrame, path: str) -> None:
    mismatches_by_export = df.filter(
        ~col("stored_days").eqNullSafe(col(DAYS_LEFT_COLUMN))
    ).groupBy("zone_id", "as_of", "export_id")
    count_exprs = count("stored_days").alias("wrong_counts"), count_if(
        isnull("stored_days")
    ).alias("absent_counts")
    if export_count := write_table(
        mismatches_by_export.agg(*count_exprs), path
    ).count():
        log.warning(
            "%d exports have day counts that differ from the days left", export_count
        )
