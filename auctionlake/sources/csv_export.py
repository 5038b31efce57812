"""The nine-column CSV export of combined rows. An export is a folder of UTF-8 part files, each with a header row."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_format, lit, when

from auctionlake.feeds import DAYS_LEFT_COLUMN
from auctionlake.functions.text import PLACEHOLDER, present
from auctionlake.sources import folders
from auctionlake.sources.takes import resolve_current_path, list_pending_transactions

# Export columns in order, mapped to the headers that downstream consumers expect.
EXPORT_HEADERS = {
    "auction_id": "Auction ID",
    "organisation": "Bank/Organisation Name",
    "location": "City/District/Location",
    "last_date_of_submission": "last_date_of_submission",
    "reserve_price": "Reserve Price",
    "emd": "EMD",
    "category": "Category",
    "source": "Source",
    "days_until_submission": "days_until_submission",
}

# Spark's defaults would trim values and escape quotes with a backslash. Files with multiline
# fields are not splittable, so the part file size is capped to keep reads manageable.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 1_000_000,
    **folders.SUCCESS_MARKER_OPTIONS,
}
# The reader treats NUL as any special character that is left unset, so set them all explicitly.
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
}


def export_name(as_of: date, prefix: str = "combined_auctions") -> str:
    return f"{prefix}_{as_of:%Y%m%d}"


def format_export_date(deadline: Column) -> Column:
    return date_format(deadline.cast("date"), "dd-MM-yyyy")


def format_export_text(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(PLACEHOLDER))


def render_export(combined: DataFrame) -> DataFrame:
    """Format the deadline and day count as export strings, using a dash for nulls."""
    formatted = combined.withColumn(
        "last_date_of_submission",
        format_export_text(format_export_date(col("deadline"))),
    )
    return formatted.withColumn(
        DAYS_LEFT_COLUMN, format_export_text(col(DAYS_LEFT_COLUMN))
    )


def with_export_headers(
    rendered: DataFrame, extra_columns: Sequence[str] = ("zone_id",)
) -> DataFrame:
    """Select the available export columns, renamed to their headers, followed by `extra_columns`."""
    columns = [name for name in EXPORT_HEADERS if name in rendered.columns]
    return rendered.select(*columns, *extra_columns).toDF(
        *map(EXPORT_HEADERS.get, columns), *extra_columns
    )


def write_rendered_export(rendered: DataFrame, path: str) -> None:
    """Write rows that are already formatted for export. Reading the part files in name order preserves row order."""
    with_export_headers(rendered).write.mode("overwrite").options(
        **CSV_WRITE_OPTIONS
    ).csv(path)


def write_export(combined: DataFrame, path: str, skip_empty: bool = False) -> None:
    """Write combined rows as an export, with `zone_id` as a tenth column. A rerun overwrites it.

    With `skip_empty`, empty input writes no file, but still clears an earlier export so no stale rows remain.
    """
    if not (skip_empty and combined.isEmpty()):
        write_rendered_export(render_export(combined), path)
    elif folders.exists(combined.sparkSession, path):
        # An empty partitioned write produces no part files, whereas an unpartitioned one produces a header-only file.
        writer = (
            with_export_headers(render_export(combined))
            .write.partitionBy("zone_id")
            .mode("overwrite")
        )
        writer.options(
            partitionOverwriteMode="static",
            **dict.fromkeys(folders.SUCCESS_MARKER_OPTIONS, False),
        ).csv(path)


def read_export(
    spark: SparkSession, path: str, required_columns: Iterable[str] = EXPORT_HEADERS
) -> DataFrame:
    """Read an export's columns as strings, matched by header. Raise ValueError if a required column is missing.

    Empty fields are read as null; all other text is unchanged.
    """
    options = dict(CSV_READ_OPTIONS)
    if folders.is_file(spark, path):
        # A single file comes from an external writer, so let Spark detect its line endings.
        del options["lineSep"]
    export = spark.read.options(**options).csv(path)
    available_headers = {
        name: header
        for name, header in EXPORT_HEADERS.items()
        if header in export.columns
    }
    if missing_headers := [
        EXPORT_HEADERS[name]
        for name in required_columns
        if name not in available_headers
    ]:
        raise ValueError(
            f"The export {path} lacks these columns: {', '.join(missing_headers)}"
        )
    zone_id = col("zone_id") if "zone_id" in export.columns else lit(None)
    return export.select(zone_id.cast("bigint"), *available_headers.values()).toDF(
        "zone_id", *available_headers
    )


def find_latest_export(spark: SparkSession, folder: str) -> tuple[str, date]:
    """Return the path and date of the latest combined export, either a completed folder or a single `.csv` file."""
    search_paths = (folder, *list_pending_transactions(spark, folder))
    names = [
        name
        for path in search_paths
        for name in folders.list_completed_folders(spark, path)
    ]
    names += [
        name for name in folders.list_entries(spark, folder) if name.endswith(".csv")
    ]
    exports = [
        name
        for name in names
        if re.fullmatch(r"combined_auctions_[0-9]{8}(\.csv)?", name)
    ]
    if not exports:
        raise FileNotFoundError(f"There is no combined export in {folder}")
    latest = max(exports)
    as_of = datetime.strptime(
        latest.removesuffix(".csv"), "combined_auctions_%Y%m%d"
    ).date()
    return resolve_current_path(spark, folder, latest), as_of


def stored_day_count(text: Column) -> Column:
    """Parse an exported day count, accepting the `3.0` format of legacy writers. A dash becomes null."""
    return when(text != PLACEHOLDER, text).try_cast("double").try_cast("int")


def read_export_values(
    spark: SparkSession, path: str, required_columns: Iterable[str]
) -> DataFrame:
    """Read an export, converting missing values to null and parsing the stored day counts as integers."""
    export = read_export(spark, path, required_columns)
    parsed_columns = {
        name: present(col(name)) for name in EXPORT_HEADERS if name in export.columns
    }
    if DAYS_LEFT_COLUMN in parsed_columns:
        parsed_columns[DAYS_LEFT_COLUMN] = stored_day_count(
            parsed_columns[DAYS_LEFT_COLUMN]
        )
    return export.withColumns(parsed_columns)
